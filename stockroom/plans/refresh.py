"""Incremental loads: load windows, keyed upserts and fact refreshes.

The outflow target and the sales facts live in
:class:`~stockroom.sources.fact_store.VersionedTable` folders partitioned
by month, so a run rewrites only the months it touches and commits by
appending one run-log row after its data is written.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.columns import has_marker, month_start, round2
from stockroom.operators.dimension import DIMENSION_COLUMNS
from stockroom.operators.ledger import cancelled_keys
from stockroom.plans import outflow as outflow_plan
from stockroom.plans import sales as sales_plan
from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary
from stockroom.sources.fact_store import RunRecord, VersionedTable

OVERLAP = dt.timedelta(hours=2)
OUTFLOW_KEYS = outflow_plan.GROUP_KEYS

OUTFLOW_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in [
            ("store", T.StringType()),
            ("movement_date", T.DateType()),
            ("movement_time", T.StringType()),
            ("user_name", T.StringType()),
            ("product_code", T.StringType()),
            ("variant_code", T.StringType()),
            ("description", T.StringType()),
            ("color", T.StringType()),
            ("size", T.StringType()),
            ("unit", T.StringType()),
            ("group_name", T.StringType()),
            ("subgroup_name", T.StringType()),
            ("brand_name", T.StringType()),
            ("qty", T.DoubleType()),
            ("cost", T.DoubleType()),
            ("price", T.DoubleType()),
            ("markup", T.DoubleType()),
            ("revenue", T.DoubleType()),
            ("total_cost", T.DoubleType()),
            ("gross_profit", T.DoubleType()),
            ("margin", T.DoubleType()),
            ("movement_type", T.StringType()),
        ]
    ]
)

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("subgroup_name", T.StringType()),
    ]
)

DAILY_FACT_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("weekday", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("net", "items", "orders", "discount", "surcharge", "gross", "returns", "credit")
    ]
)

SELLER_FACT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("seller", T.StringType()),
        T.StructField("net_sales", T.DoubleType()),
    ]
)


# ---------------------------------------------------------------- load window


def load_cutoff(now: dt.datetime, last_run: dt.datetime | None = None, days: int | None = None) -> dt.date | None:
    """First day a load must re-read.

    ``date(now - days)`` for a day window, else ``date(last_run - 2h)``: the
    whole day of the overlap start is re-read, which is what makes
    replacing whole day groups safe.  ``None`` means read everything.
    """
    if days is not None and days > 0:
        return (now - dt.timedelta(days=days)).date()
    if last_run is not None:
        return (last_run - OVERLAP).date()
    return None


def load_window(ledger: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Ledger rows on or after the cutoff (all rows, null dates included, without one).

    A plain comparison on ``movement_date``: pushed into the scan, and a
    partition filter when the ledger is stored by month.
    """
    if cutoff is None:
        return ledger
    return ledger.where(F.col("movement_date") >= F.lit(cutoff))


# ---------------------------------------------------------------- keyed merges


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def upsert_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Old rows whose key is absent from ``new``, plus every new row.

    Keys compare null-safely; duplicates on either side are kept; nothing
    is deleted.  The anti-join shuffles old rows and the distinct new keys.
    """
    nk = new.select(*[F.col(k).alias(f"_n_{k}") for k in keys]).distinct()
    kept = old.join(nk, _key_match(old, nk, keys, "_n_"), "left_anti")
    return kept.unionByName(new)


def upsert_counts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: distinct keys in both (updates) and only in ``new`` (inserts)."""
    nk = new.select(*keys).distinct()
    ok = old.select(*[F.col(k).alias(f"_o_{k}") for k in keys]).distinct().withColumn("_in_old", F.lit(True))
    j = nk.join(ok, _key_match(nk, ok, keys, "_o_"), "left")
    return j.agg(
        F.count_if(F.col("_in_old").isNotNull()).alias("updates"),
        F.count_if(F.col("_in_old").isNull()).alias("inserts"),
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the whole last row per key (largest ``order_col``); null keys are equal."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def union_aligned(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    return old.unionByName(new, allowMissingColumns=True)


# ---------------------------------------------------------------- dimension snapshot


def dimension_snapshot(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], reuse: bool, started_at: dt.datetime
) -> DataFrame:
    """The product dimension, reused from its snapshot or rebuilt and saved.

    Incremental runs (``reuse``) read the saved snapshot; other runs, or a
    missing snapshot, build it (a failing lookup read raises) and save it.
    """
    store = VersionedTable(spark, path, DIMENSION_SCHEMA)
    if reuse:
        saved = store.read()
        if saved is not None:
            return saved
    dim = build().select(*DIMENSION_COLUMNS)
    store.write(dim, RunRecord(started_at=started_at, mode="full"), replace_all=True)
    return store.read()


# ---------------------------------------------------------------- outflow load


def outflow_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, OUTFLOW_SCHEMA, partition_by=month_start("movement_date"))


def choose_mode(full: bool, days: int | None, target: VersionedTable) -> str:
    """Full flag, then a day window, then incremental when the target has runs, else full."""
    if full:
        return "full"
    if days is not None and days > 0:
        return "days"
    return "incremental" if target.exists() else "full"


def refresh_outflow(
    spark: SparkSession,
    ledger: DataFrame,
    build_dimension: Callable[[], DataFrame],
    target_path: str,
    dimension_path: str,
    now: dt.datetime,
    full: bool = False,
    days: int | None = None,
    vocab: Vocabulary = DEFAULT,
) -> RunRecord:
    """One scheduled outflow load; returns the run-log record it committed.

    * full: the target becomes the outflow of the whole ledger (or of the
      day window when ``days`` is also given);
    * days: the target is replaced by the outflow of the last ``days`` days;
    * incremental: whole days since ``last_run - 2h`` are re-read, their
      groups recomputed (cancellations seen only in that window) and
      upserted by (variant, date, user, type) into the touched months.

    An empty incremental batch leaves the data alone but still logs the
    run, so the next window starts from this run.
    """
    clock = time.monotonic()
    target = outflow_table(spark, target_path)
    mode = choose_mode(full, days, target)
    last = target.last_run() if mode == "incremental" else None
    cutoff = load_cutoff(now, last["started_at"] if last is not None else None, days)
    dim = dimension_snapshot(spark, dimension_path, build_dimension, mode == "incremental", now)
    window = load_window(ledger, cutoff)
    new = materialize(outflow_plan.outflow_report(window, dim, vocab), "outflow-window")
    processed = new.count()
    record = RunRecord(started_at=now, mode=mode, records_processed=processed, clock_start=clock)
    if mode != "incremental":
        record.total_records = processed
        target.write(new, record, replace_all=True)
    elif processed == 0:
        record.total_records = last["total_records"]
        record.updates, record.inserts = 0, 0
        target.commit(record)
    else:
        months = {r[0] for r in new.select(month_start("movement_date").cast("string")).distinct().collect()}
        old = target.read(only_parts=months)
        counts = upsert_counts(old, new, OUTFLOW_KEYS).collect()[0]
        merged = materialize(upsert_by_key(old, new, OUTFLOW_KEYS), "outflow-merged")
        record.updates, record.inserts = int(counts["updates"]), int(counts["inserts"])
        record.total_records = last["total_records"] - old.count() + merged.count()
        target.write(merged, record, replace_all=False)
    return record


# ---------------------------------------------------------------- nightly replay


def replay_groups(ledger: DataFrame, dim: DataFrame | None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """What nightly incremental loads leave in the outflow target, in one pass.

    A nightly run on day D re-reads the rows of D-2 and D-1 and upserts
    their groups.  The last write of day d's groups is the run of d+2
    (rows of d, cancellations seen on d and d+1); groups that run does not
    produce survive from the run of d+1 (cancellations seen on d-1 and d).
    Both versions are computed for all days at once by scoping the
    cancelled orders to (order number, day), and meet in one row per key.
    """
    return outflow_plan.with_money(loaded_groups(ledger, vocab), dim)


NIGHT_COUNTS = ("records_processed", "updates", "inserts", "grown")


def replay_log(ledger: DataFrame, loads: DataFrame, dim: DataFrame) -> DataFrame:
    """What each nightly load processed, updated and inserted, and the rows of the target after it.

    A load holds the early groups of the day before and the late groups of
    the day before that; only the latter can update.  Catalog codes that
    repeat multiply rows, as in the target.
    """
    repeated = dim.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    keys = loads.select("movement_date", "in_early", "in_late", "early_code", F.col("product_code").alias("late_code"))
    for load in ("early", "late"):
        codes = repeated.select(F.col("product_code").alias(f"{load}_code"), F.col("copies").alias(load))
        keys = keys.join(codes, f"{load}_code", "left").withColumn(load, F.when(F.col(f"in_{load}"), F.coalesce(load, F.lit(1))))
    early, late = F.col("early"), F.col("late")
    known = early.isNotNull()

    def night(day, *counts):
        """What a key adds to a night's counts, and by how many rows the target grows."""
        return F.struct(day.alias("run_date"), *[c.cast("long").alias(name) for c, name in zip(counts, NIGHT_COUNTS)])

    none = F.lit(0)
    first = night(F.date_add("movement_date", EARLY), F.coalesce(early, none), none, known, F.coalesce(early, none))
    second = night(F.date_add("movement_date", LATE), F.coalesce(late, none), late.isNotNull() & known, late.isNotNull() & ~known, F.coalesce(late, early) - F.coalesce(early, none))
    days = ledger.agg(F.min("movement_date").alias("first"), F.max("movement_date").alias("last")).where("first is not null")
    nights = days.select(F.explode(F.sequence(F.date_add("first", EARLY), F.date_add("last", LATE))).alias("run_date"), *[F.lit(0).alias(c) for c in NIGHT_COUNTS])
    counts = keys.select(F.inline(F.array(first, second))).union(nights)
    counts = counts.groupBy("run_date").agg(*[F.sum(c).alias(c) for c in NIGHT_COUNTS])
    # One row per night, as many as the calendar has days.
    so_far = Window.orderBy("run_date")
    mode = F.when(F.row_number().over(so_far) == 1, "full").otherwise("incremental")
    return counts.select("run_date", mode.alias("mode"), "records_processed", "updates", "inserts", F.sum("grown").over(so_far).alias("total_records"))


def replay_outflow(spark: SparkSession, ledger: DataFrame, dim: DataFrame, target_path: str, log_path: str, now: dt.datetime, vocab: Vocabulary = DEFAULT) -> None:
    """Write what nightly loads over the whole ledger leave in the target, and their log with one row per night."""
    clock = time.monotonic()
    loads = loaded_groups(ledger, vocab)
    log = materialize(replay_log(ledger, loads, dim), "replay-log")
    total = log.agg(F.sum("records_processed"), F.max_by("total_records", "run_date")).first()
    record = RunRecord(started_at=now, mode="replay", records_processed=total[0] or 0, total_records=total[1] or 0, clock_start=clock)
    outflow_table(spark, target_path).write(outflow_plan.with_money(loads, dim), record, replace_all=True)
    log.coalesce(1).write.mode("append").parquet(log_path)


EARLY, LATE = 1, 2  # days after a movement's day on which a nightly load reads it


def loaded_groups(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The outflow groups that the nightly loads leave, one row per key; null dates never load.

    The load ``n`` days after day d knows the cancellations dated from d + n -
    2 to d + n - 1.  A key holds its late group, or its early one where the
    late load has none.  ``in_early`` and ``in_late`` say which loads had the
    key, ``early_code`` the product code of its early group.  One wide scan
    serves both loads, and its rows move twice: to meet the cancellations of
    their order and day, then the others of their key.
    """
    cancels = cancelled_keys(cancelled_order_numbers_by_day(ledger, vocab))
    days = F.inline(F.array(*[
        F.struct(F.date_add("movement_date", shift).alias("movement_date"), F.lit(early).alias("not_early"), F.lit(late).alias("not_late"))
        for shift, early, late in ((1, True, False), (0, True, True), (-1, False, True))
    ]))
    meet_by = ["order_key", "movement_date"]
    known = cancels.select("order_key", days).groupBy(*meet_by).agg(F.max("not_early").alias("not_early"), F.max("not_late").alias("not_late"))
    groups = outflow_plan.order_groups(ledger, vocab, meet_by).join(known, meet_by, "left")
    in_early, in_late = (~F.coalesce(F.col(c), F.lit(False)) for c in ("not_early", "not_late"))
    groups = groups.withColumns({"in_early": in_early, "in_late": in_late}).where("in_early or in_late")

    def load(flag):
        """The group that a load makes of the key's rows."""
        firsts = [F.min_by(c, F.when(F.col(flag), F.col(f"{c}_seq"))).alias(c) for c in outflow_plan.FIRSTS]
        return F.struct(F.coalesce(F.sum(F.when(F.col(flag), F.col("qty"))), F.lit(0)).cast("double").alias("qty"), *firsts)

    both = groups.repartition(*OUTFLOW_KEYS).groupBy(*OUTFLOW_KEYS).agg(
        F.max("in_early").alias("in_early"), F.max("in_late").alias("in_late"), load("in_early").alias("early"), load("in_late").alias("late")
    )
    left = F.when(F.col("in_late"), F.col("late")).otherwise(F.col("early"))
    both = both.select(*OUTFLOW_KEYS, "in_early", "in_late", F.col("early.product_code").alias("early_code"), left.alias("left"))
    return materialize(both.select(*OUTFLOW_KEYS, "in_early", "in_late", "early_code", "left.*"), "nightly-groups")


def cancelled_order_numbers_by_day(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct (order_no, movement_date) of cancellation rows."""
    return (
        ledger.where(has_marker("history", vocab.cancel_marker))
        .select("order_no", "movement_date")
        .distinct()
    )


def replay_nightly_loads(
    spark: SparkSession,
    ledger: DataFrame,
    build_dimension: Callable[[], DataFrame],
    target_path: str,
    dimension_path: str,
    first_day: dt.date,
    last_day: dt.date,
    run_hour: int = 1,
    vocab: Vocabulary = DEFAULT,
) -> list[RunRecord]:
    """Run the scheduled load once per night, as a scheduler would.

    Run D (at ``run_hour`` on D) sees ledger rows dated before D; the first
    run is full, the others incremental.  One upsert and one run-log row
    per night.
    """
    records = []
    day = first_day
    while day <= last_day:
        now = dt.datetime(day.year, day.month, day.day, run_hour)
        visible = ledger.where(F.col("movement_date") < F.lit(day))
        records.append(
            refresh_outflow(spark, visible, build_dimension, target_path, dimension_path, now, vocab=vocab)
        )
        day += dt.timedelta(days=1)
    return records


# ---------------------------------------------------------------- sales facts


def sanitize_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null, NaN, infinite and text that is no number become 0; the rest is rounded half to even at 2 decimals."""
    out = {}
    for c in cols:
        x = F.col(c).try_cast("double")
        bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
        out[c] = F.when(bad, F.lit(0.0)).otherwise(round2(x))
    return df.withColumns(out)


def daily_fact_rows(orders: DataFrame, cash: DataFrame, start=None, end=None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One run's daily fact rows: the daily detail without averages, cleaned and rounded."""
    d = sales_plan.daily_detail(orders, cash, start, end, vocab).where(F.col("day").isNotNull())
    d = d.select("day", "weekday", "net", "items", F.col("orders").cast("double").alias("orders"),
                 "discount", "surcharge", "gross", "returns", "credit")
    return sanitize_numbers(d, ["net", "items", "orders", "discount", "surcharge", "gross", "returns", "credit"])


def seller_fact_rows(orders: DataFrame, start=None, end=None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """One run's seller-day rows: net sales of (day, seller) with a sale, rounded."""
    m = sales_plan.day_seller_measures(orders, start, end, vocab)
    return sanitize_numbers(sales_plan.seller_daily_net(m), ["net_sales"])


def merge_fact(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    rows: DataFrame,
    keys: Sequence[str],
    now: dt.datetime,
    csv_path: str | None = None,
    skip_empty: bool = False,
) -> RunRecord | None:
    """Merge a run's rows into a fact kept by month of ``day``; the run's rows win.

    Only the months the run touches are rewritten; the old rows of those
    months and the new rows are unioned with a batch ordinal and the last
    row per key is kept.  With ``csv_path`` the whole fact is also exported
    as UTF-8 CSV (day as YYYY-MM-DD, numbers with two decimals).
    """
    clock = time.monotonic()
    store = VersionedTable(spark, path, schema, partition_by=month_start("day"))
    rows = materialize(rows, "fact-rows")
    n = rows.count()
    if n == 0 and skip_empty:
        return None
    months = {r[0] for r in rows.select(month_start("day").cast("string")).distinct().collect()}
    old = store.read(only_parts=months)
    new = rows.withColumn("_batch", F.lit(1))
    if old is not None:
        new = old.withColumn("_batch", F.lit(0)).unionByName(new)
    merged = keep_last(new, keys, "_batch").drop("_batch")
    record = RunRecord(started_at=now, mode="merge", records_processed=n, clock_start=clock)
    store.write(merged, record, replace_all=False)
    if csv_path is not None:
        from stockroom.sources.csv_io import write_fact_csv

        write_fact_csv(store.read(), csv_path, decimals=2)
    return record
