"""Source and sink jobs: snapshots, manifests, charset decoding, CSV round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.jobs import inputs
from stockroom.jobs.stock_jobs import stock_by_variant
from stockroom.plans import refresh
from stockroom.session import new_work_dir
from stockroom.sources import csv_io, snapshots
from stockroom.sources.charsets import decode_legacy_text
from stockroom.sources.tables import read_table

STOCK_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in [
            ("store", T.StringType()),
            ("product_code", T.StringType()),
            ("variant_code", T.StringType()),
            ("description", T.StringType()),
            ("unit", T.StringType()),
            ("group_name", T.StringType()),
            ("subgroup_name", T.StringType()),
            ("brand_name", T.StringType()),
            ("cost", T.DoubleType()),
            ("price", T.DoubleType()),
            ("balance", T.DoubleType()),
            ("cost_value", T.DoubleType()),
            ("retail_value", T.DoubleType()),
            ("color", T.StringType()),
            ("size", T.StringType()),
            ("last_user", T.StringType()),
            ("last_date", T.DateType()),
            ("last_time", T.StringType()),
        ]
    ]
)


def table_snapshots(spark: SparkSession, tables_dir: str, tables=None, limit: int | None = None) -> DataFrame:
    """Copy the chosen tables (default all) to a fresh snapshot folder and report each copy."""
    dest = new_work_dir(spark, "snapshots")
    return snapshots.snapshot_tables(spark, tables_dir, dest, tables, limit)


def table_manifest(spark: SparkSession, tables_dir: str, name_contains: str | None = None) -> DataFrame:
    """Row and column counts of the tables whose name contains a fragment."""
    return snapshots.table_manifest(spark, tables_dir, name_contains)


def decode_legacy_product_names(spark: SparkSession, tables_dir: str, preferred: str | None = None) -> DataFrame:
    """Product names decoded from raw bytes with one charset for the whole table."""
    raw = read_table(spark, tables_dir, "product_name_bytes")
    return decode_legacy_text(raw, "name_raw", "name", preferred).select("product_id", "name", "charset")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, repeatable when ``order_by`` is given (a per-partition top-n, then a merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def ledger_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` ledger rows with the smallest seq."""
    led = inputs.ledger(spark, tables_dir)
    return preview(led, n, ["seq"]).withColumns(
        {"qty_in": F.col("qty_in").cast("double"), "qty_out": F.col("qty_out").cast("double")}
    )


def stock_report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report written as CSV (size guarded) and read back with its schema."""
    path = new_work_dir(spark, "stock-csv")
    csv_io.write_fact_csv(stock_by_variant(spark, tables_dir), path, guarded=["size"])
    back = csv_io.read_fact_csv(spark, path, STOCK_SCHEMA, guarded=["size"])
    text = [f.name for f in STOCK_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return back.withColumns({c: F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)) for c in text})


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension, saved as a snapshot and read back as incremental runs reuse it."""
    path = f"{new_work_dir(spark, 'dimension')}/dimension"
    now = dt.datetime.now()
    refresh.dimension_snapshot(spark, path, lambda: inputs.dimension(spark, tables_dir), reuse=False, started_at=now)
    return refresh.dimension_snapshot(
        spark, path, lambda: inputs.dimension(spark, tables_dir), reuse=True, started_at=now
    )
