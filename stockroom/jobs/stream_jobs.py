"""Streaming jobs, run until they have caught up with the extracts.

Each job starts its queries with ``trigger(availableNow=True)`` over the
extract files, writing state, checkpoints and results under a fresh
folder in the session's shared checkpoint folder, and returns the result
table read back.  In production the same ``run_*`` functions run with a
processing-time trigger over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.session import new_work_dir
from stockroom.streaming import archive, outflow_stream, sales_stream, stock_stream, watch
from stockroom.streaming.sources import read_stream, stream_location


def _stream(spark, tables_dir, name, max_files=None):
    return read_stream(spark, stream_location(tables_dir, name), name, max_files)


def ledger_stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger stream landed once per row, partitioned by movement month."""
    root = new_work_dir(spark, "ledger-archive")
    archive.archive_ledger_stream(_stream(spark, tables_dir, "ledger"), f"{root}/archive", f"{root}/checkpoint")
    out = archive.read_archive(spark, f"{root}/archive")
    return out.withColumns({"qty_in": F.col("qty_in").cast("double"), "qty_out": F.col("qty_out").cast("double")})


def hourly_sales_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale orders and net sales per one-hour event-time window."""
    root = new_work_dir(spark, "hourly-windows")
    sales_stream.run_hourly_windows(spark, _stream(spark, tables_dir, "sales_orders"), f"{root}/table", f"{root}/checkpoint")
    return sales_stream.read_hourly_windows(spark, f"{root}/table")


def daily_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales detail kept current from the order and till streams."""
    root = new_work_dir(spark, "daily-stream")
    sales_stream.run_daily_sales_stream(
        spark,
        _stream(spark, tables_dir, "sales_orders"),
        _stream(spark, tables_dir, "cash_movements"),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    return sales_stream.read_daily_detail(spark, f"{root}/table")


def stock_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand per variant kept current from the ledger stream."""
    root = new_work_dir(spark, "stock-stream")
    stock_stream.run_stock_stream(spark, _stream(spark, tables_dir, "ledger"), f"{root}/table", f"{root}/checkpoint")
    return stock_stream.read_stock(spark, f"{root}/table", inputs.dimension(spark, tables_dir))


def late_cancellation_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups whose cancellation arrived later in the ledger stream."""
    root = new_work_dir(spark, "cancel-watch")
    watch.run_cancellation_watch(spark, _stream(spark, tables_dir, "ledger"), f"{root}/out", f"{root}/checkpoint")
    return watch.read_watch(spark, f"{root}/out")


def outflow_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outflow target kept current by a stream that recomputes touched days."""
    root = new_work_dir(spark, "outflow-stream")
    archive.archive_ledger_stream(_stream(spark, tables_dir, "ledger"), f"{root}/archive", f"{root}/archive-checkpoint")
    dim = inputs.dimension(spark, tables_dir)
    outflow_stream.run_outflow_stream(spark, f"{root}/archive", f"{root}/target", f"{root}/checkpoint", dim)
    from stockroom.plans import refresh

    return refresh.outflow_table(spark, f"{root}/target").read()
