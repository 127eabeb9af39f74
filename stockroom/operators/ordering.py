"""Global ranks and running totals without funnelling rows into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a
single partition.  :func:`rank_with_running_total` range-partitions
the rows on the ordering, pins that layout by writing it to the shared checkpoint folder (so
both passes below see the same partitions), ranks and sums within each
partition, and adds per-partition offsets computed from a table with one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

def rank_with_running_total(
    df: DataFrame,
    order_by: list[Column],
    value: str | None = None,
    rank_col: str = "rank_no",
    running_col: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global rank (and the running sum of ``value``) in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = materialize(df.repartitionByRange(n, *order_by).withColumn("_pid", F.spark_partition_id()), "ranked")
    local = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = laid_out.withColumn("_local_rank", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_by)))
    stats_aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        with_local = with_local.withColumn("_local_sum", F.sum(F.col(value)).over(local))
        stats_aggs.append(F.sum(F.col(value)).alias("_s"))
    stats = laid_out.groupBy("_pid").agg(*stats_aggs)
    # One row per partition: the offsets are a prefix sum over at most n rows.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_off")] if value is not None else []),
    )
    joined = with_local.join(F.broadcast(offsets), "_pid")
    out = joined.withColumn(rank_col, (F.col("_local_rank") + F.col("_n_off")).cast("bigint"))
    if value is not None:
        out = out.withColumn(running_col, F.col("_local_sum") + F.col("_s_off"))
    return out.drop("_pid", "_local_rank", "_local_sum", "_n_off", "_s_off")


def first_rows(df: DataFrame, cap: int) -> DataFrame:
    """At most ``cap`` rows of ``df``, taken in partition order without a single-task funnel.

    Rows are numbered inside their partition (``monotonically_increasing_id``
    keeps the partition in its upper bits), partition sizes are counted into
    a one-row-per-partition table, and each partition keeps the rows that
    fall below ``cap`` after the rows of earlier partitions.  The input must
    be deterministic (a file scan is).
    """
    numbered = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    kept = numbered.join(F.broadcast(offsets), "_pid").where(F.col("_off") + F.col("_local") < F.lit(cap))
    return kept.drop("_pid", "_local", "_off")


def running_sums_by_key(
    df: DataFrame,
    key: str,
    order_col: str,
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sums per ``key`` in ``order_col`` order, without one task per key.

    Rows are range-partitioned on (key, order), so a key holding a large
    share of the rows spans several partitions; the layout (partition id as
    a column) is written to the shared checkpoint folder.  Within a partition a window gives each key's
    running sum; only the first key of a partition can continue from
    earlier partitions, and its carry-in comes from a table with one row
    per partition (first key, last key, sums of the last key's rows),
    which is small by construction and broadcast.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(sums)
    base = df.withColumns({f"_v_{c}": e for c, e in sums.items()})
    laid_out = materialize(
        base.repartitionByRange(n, F.col(key), F.col(order_col)).withColumn("_pid", F.spark_partition_id()),
        "running-sums",
    )
    w = Window.partitionBy("_pid", key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = laid_out.withColumns({f"_l_{c}": F.sum(f"_v_{c}").over(w) for c in names})
    # One row per partition: its first and last key, and the sums of its last key's rows.
    per_key = laid_out.groupBy("_pid", key).agg(*[F.sum(f"_v_{c}").alias(f"_s_{c}") for c in names])
    # Keys follow the range order inside a partition (ascending, nulls first).
    ordered = Window.partitionBy("_pid").orderBy(F.col(key).asc_nulls_first())
    edges = per_key.withColumn("_rank", F.row_number().over(ordered)).withColumn(
        "_nkeys", F.count(F.lit(1)).over(Window.partitionBy("_pid"))
    )
    first_keys = edges.where(F.col("_rank") == 1).select("_pid", F.col(key).alias("_first_key"))
    last_keys = edges.where(F.col("_rank") == F.col("_nkeys")).select(
        "_pid", F.col(key).alias("_last_key"), *[F.col(f"_s_{c}") for c in names]
    )
    # Carry into partition p for its first key: sums of earlier partitions whose last key it is.
    carries = first_keys.alias("f").join(
        last_keys.alias("l"),
        F.col("l._last_key").eqNullSafe(F.col("f._first_key")) & (F.col("l._pid") < F.col("f._pid")),
        "left",
    ).groupBy(F.col("f._pid").alias("_pid"), F.col("f._first_key").alias("_first_key")).agg(
        *[F.coalesce(F.sum(f"l._s_{c}"), F.lit(0)).alias(f"_c_{c}") for c in names]
    )
    joined = local.join(F.broadcast(carries), "_pid", "left")
    is_first = F.col(key).eqNullSafe(F.col("_first_key"))
    out = joined.withColumns(
        {c: F.col(f"_l_{c}") + F.when(is_first, F.col(f"_c_{c}")).otherwise(F.lit(0)) for c in names}
    )
    drop = ["_pid", "_first_key"] + [f"_{p}_{c}" for p in ("v", "l", "c") for c in names]
    return out.drop(*drop)
