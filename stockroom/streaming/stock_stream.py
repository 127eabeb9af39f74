"""Stock on hand per variant, kept current as ledger movements stream in.

The streaming aggregation keys its state by (variant, product, class),
where the class separates product-inclusion rows from all others.  The
inclusion rule can remove rows counted earlier (a variant inclusion of
the same product may arrive later), so product-inclusion sums are kept
apart and only dropped when the final table is read.  First and last
values carry the ``seq`` they came from, so groups combine in arrival
order.  Each micro-batch upserts the changed groups into a table
bucketed by variant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.plans import refresh
from stockroom.plans.stock import FIRSTS, LASTS, combine_variant_groups, stock_report_from_balances, variant_groups
from stockroom.settings import DEFAULT, Vocabulary
from stockroom.sources.fact_store import VersionedTable, empty_frame
from stockroom.streaming.sources import run_until_caught_up

BUCKETS = 64

GROUP_STATE_SCHEMA = T.StructType(
    [
        T.StructField("variant_code", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("cls", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("sum_in", T.DecimalType(28, 3)),
        T.StructField("sum_out", T.DecimalType(28, 3)),
        T.StructField("last_date", T.DateType()),
        T.StructField("has_grade", T.BooleanType()),
        T.StructField("product_seq", T.LongType()),
    ]
    + [f for c in FIRSTS for f in (T.StructField(c, T.StringType()), T.StructField(f"{c}_seq", T.LongType()))]
    + [f for _, c in LASTS for f in (T.StructField(c, T.StringType()), T.StructField(f"{c}_seq", T.LongType()))]
)


def group_state(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Streaming aggregation of stock-relevant rows per (variant, product, class)."""
    return variant_groups(ledger, vocab)


def with_bucket(groups: DataFrame) -> DataFrame:
    """Storage bucket of a variant: the upsert rewrites only the buckets a batch touches."""
    return groups.withColumn("bucket", F.pmod(F.hash("variant_code"), F.lit(BUCKETS)).cast("int"))


def stock_from_groups(groups: DataFrame, dim: DataFrame | None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The stock report from stored group aggregates (inclusion rule applied here)."""
    return stock_report_from_balances(combine_variant_groups(groups.drop("bucket"), vocab), dim)


def run_stock_stream(
    spark: SparkSession, ledger_stream: DataFrame, table_path: str, checkpoint: str, vocab: Vocabulary = DEFAULT
) -> None:
    """Upsert changed (variant, product, class) groups into a variant-bucketed table."""
    keys = ["variant_code", "product_code", "cls"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store = VersionedTable(spark, table_path, GROUP_STATE_SCHEMA, partition_by="bucket")
        now = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=batch_id)
        rows = with_bucket(batch).persist()
        buckets = {str(r[0]) for r in rows.select("bucket").distinct().collect()}
        old = store.read(only_parts=buckets)
        merged = rows if old is None else refresh.upsert_by_key(old, rows, keys)
        store.write(merged, refresh.RunRecord(started_at=now, mode="stream"), replace_all=False)
        rows.unpersist()

    agg = group_state(ledger_stream, vocab)
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_stock(spark: SparkSession, table_path: str, dim: DataFrame | None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    groups = VersionedTable(spark, table_path, GROUP_STATE_SCHEMA).read()
    if groups is None:
        groups = empty_frame(spark, GROUP_STATE_SCHEMA)
    return stock_from_groups(groups, dim, vocab)
