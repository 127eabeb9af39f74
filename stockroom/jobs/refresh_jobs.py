"""Incremental load jobs: outflow loads, nightly replay and sales-fact refreshes.

Each job here builds its history in a fresh folder under the session's
shared checkpoint folder (see :mod:`stockroom.session`) and returns the
target as it stands after the last run, so it can be run and inspected
end to end.  Production schedules call :func:`stockroom.plans.refresh.refresh_outflow`
and :func:`stockroom.plans.refresh.merge_fact` with their own paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.plans import refresh
from stockroom.session import new_work_dir
from stockroom.sources.fact_store import VersionedTable, empty_frame

# Default schedule, relative to the ledger's last movement day L: "now" is
# 10:00 on L, the previous load ran at 01:00 thirty days before L and saw
# the rows dated before that day.
NOW_HOUR = 10
RUN_HOUR = 1
LOOKBACK_DAYS = 30


def _default_now(spark, tables_dir) -> dt.datetime:
    last = inputs.last_movement_day(spark, tables_dir)
    return dt.datetime.combine(last, dt.time(NOW_HOUR))


def _default_previous_run(spark, tables_dir) -> tuple[dt.date, dt.datetime]:
    d = inputs.last_movement_day(spark, tables_dir) - dt.timedelta(days=LOOKBACK_DAYS)
    return d, dt.datetime.combine(d, dt.time(RUN_HOUR))


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_work_dir(spark, purpose)
    return f"{root}/outflow", f"{root}/dimension"


def outflow_refresh_full(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """A full load replacing whatever the target held (here: a prior 7-day load)."""
    now = now or _default_now(spark, tables_dir)
    target, dim = _paths(spark, "outflow-full")
    led = inputs.ledger(spark, tables_dir)

    def build():
        return inputs.dimension(spark, tables_dir)

    refresh.refresh_outflow(spark, led, build, target, dim, now - dt.timedelta(days=1), days=7)
    refresh.refresh_outflow(spark, led, build, target, dim, now, full=True)
    return refresh.outflow_table(spark, target).read()


def outflow_refresh_last_days(
    spark: SparkSession, tables_dir: str, now: dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """A load of the last ``days`` days, replacing the target."""
    now = now or _default_now(spark, tables_dir)
    target, dim = _paths(spark, "outflow-days")
    led = inputs.ledger(spark, tables_dir)
    refresh.refresh_outflow(spark, led, lambda: inputs.dimension(spark, tables_dir), target, dim, now, days=days)
    return refresh.outflow_table(spark, target).read()


def _incremental_history(spark, tables_dir, d: dt.date | None, t: dt.datetime | None):
    if d is None or t is None:
        default_d, default_t = _default_previous_run(spark, tables_dir)
        d, t = d or default_d, t or default_t
    target, dim = _paths(spark, "outflow-incremental")
    led = inputs.ledger(spark, tables_dir)

    def build():
        return inputs.dimension(spark, tables_dir)

    refresh.refresh_outflow(spark, led.where(F.col("movement_date") < F.lit(d)), build, target, dim, t)
    second = refresh.refresh_outflow(spark, led, build, target, dim, t + dt.timedelta(days=1))
    return target, second


def outflow_incremental_refresh(
    spark: SparkSession, tables_dir: str, d: dt.date | None = None, t: dt.datetime | None = None
) -> DataFrame:
    """Run 1 (full) sees rows before ``d`` at time ``t``; run 2 is incremental from ``t``."""
    target, _ = _incremental_history(spark, tables_dir, d, t)
    return refresh.outflow_table(spark, target).read()


def upsert_change_counts(
    spark: SparkSession, tables_dir: str, d: dt.date | None = None, t: dt.datetime | None = None
) -> DataFrame:
    """Updates, inserts, rows processed and total rows logged by the incremental run."""
    target, _ = _incremental_history(spark, tables_dir, d, t)
    log = VersionedTable(spark, target, refresh.OUTFLOW_SCHEMA).log()
    return log.where(F.col("mode") == "incremental").select("updates", "inserts", "records_processed", "total_records")


def load_window_movements(
    spark: SparkSession,
    tables_dir: str,
    now: dt.datetime | None = None,
    last_run: dt.datetime | None = None,
    days: int | None = None,
) -> DataFrame:
    """Ledger rows a load must read, from its last run or its day window.

    Without arguments: now and the previous run of the default schedule.
    """
    led = inputs.ledger(spark, tables_dir)
    if now is None:
        now = _default_now(spark, tables_dir)
        if last_run is None and days is None:
            last_run = _default_previous_run(spark, tables_dir)[1]
    out = refresh.load_window(led, refresh.load_cutoff(now, last_run, days))
    return out.withColumns({"qty_in": F.col("qty_in").cast("double"), "qty_out": F.col("qty_out").cast("double")})


def _replay(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    root = new_work_dir(spark, "replay")
    now = dt.datetime.now().replace(microsecond=0)
    refresh.replay_outflow(spark, inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir), f"{root}/target", f"{root}/log", now)
    return f"{root}/target", f"{root}/log"


def outflow_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What nightly incremental loads over the whole span leave in the target."""
    return refresh.outflow_table(spark, _replay(spark, tables_dir)[0]).read()


def outflow_replay_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of these nightly loads processed, updated and inserted."""
    return spark.read.parquet(_replay(spark, tables_dir)[1])


# Default fact runs, relative to the last order day: run 1 ends 240 days
# before it, run 2 starts 180 days before it.
RUN1_END_DAYS_BACK = 240
RUN2_START_DAYS_BACK = 180


def _default_fact_days(spark, tables_dir) -> tuple[dt.date, dt.date]:
    last = inputs.last_order_day(spark, tables_dir)
    return last - dt.timedelta(days=RUN1_END_DAYS_BACK), last - dt.timedelta(days=RUN2_START_DAYS_BACK)


def daily_sales_fact_refresh(
    spark: SparkSession, tables_dir: str, d1: dt.date | None = None, d2: dt.date | None = None
) -> DataFrame:
    """Run 1 (end ``d1``) then run 2 (start ``d2``) merged into the daily fact."""
    if d1 is None or d2 is None:
        d1, d2 = _default_fact_days(spark, tables_dir)
    root = new_work_dir(spark, "daily-fact")
    o, c = inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir)
    path = f"{root}/fact"
    refresh.merge_fact(
        spark, path, refresh.DAILY_FACT_SCHEMA, refresh.daily_fact_rows(o, c, end=d1), ["day"],
        dt.datetime.combine(d1, dt.time(23)), csv_path=f"{root}/csv/run1",
    )
    refresh.merge_fact(
        spark, path, refresh.DAILY_FACT_SCHEMA, refresh.daily_fact_rows(o, c, start=d2), ["day"],
        dt.datetime.combine(d2, dt.time(23)), csv_path=f"{root}/csv/run2",
    )
    return VersionedTable(spark, path, refresh.DAILY_FACT_SCHEMA).read()


def seller_daily_fact_refresh(
    spark: SparkSession, tables_dir: str, d1: dt.date | None = None, d2: dt.date | None = None
) -> DataFrame:
    """Run 1 (end ``d1``) then run 2 (start ``d2``) merged into the seller-day fact."""
    if d1 is None or d2 is None:
        d1, d2 = _default_fact_days(spark, tables_dir)
    root = new_work_dir(spark, "seller-fact")
    o = inputs.orders(spark, tables_dir)
    path = f"{root}/fact"
    for rows, when, name in (
        (refresh.seller_fact_rows(o, end=d1), d1, "run1"),
        (refresh.seller_fact_rows(o, start=d2), d2, "run2"),
    ):
        refresh.merge_fact(
            spark, path, refresh.SELLER_FACT_SCHEMA, rows, ["day", "seller"],
            dt.datetime.combine(when, dt.time(23)), csv_path=f"{root}/csv/{name}", skip_empty=True,
        )
    out = VersionedTable(spark, path, refresh.SELLER_FACT_SCHEMA).read()
    if out is None:
        return empty_frame(spark, refresh.SELLER_FACT_SCHEMA)
    return out
