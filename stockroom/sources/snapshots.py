"""Table snapshots and manifests.

A snapshot copies chosen extracts, optionally capped at a row count, into
a snapshot folder; each table is a :class:`VersionedTable`, so a new
snapshot replaces the older one for readers without deleting its files.
The manifest sizes extracts (rows, columns) to plan and verify copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators.ordering import first_rows
from stockroom.sources import schemas
from stockroom.sources.fact_store import RunRecord, VersionedTable, empty_frame
from stockroom.sources.tables import read_table

ALL_TABLES = tuple(schemas.TABLES)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)


def snapshot_tables(
    spark: SparkSession,
    tables_dir: str,
    dest: str,
    tables: Sequence[str] | None = None,
    limit: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Copy tables (default all) to ``dest/<table>``, optionally capped, and verify each copy.

    Returns one row per table: rows written (counted by reading the copy
    back) and its column count.  A copy whose row count disagrees with
    its source raises.
    """
    now = now or dt.datetime.now()
    rows = []
    for name in tables or ALL_TABLES:
        src = read_table(spark, tables_dir, name)
        copy = src if limit is None else first_rows(src, limit)
        store = VersionedTable(spark, f"{dest.rstrip('/')}/{name}", src.schema)
        store.write(copy, RunRecord(started_at=now, mode="snapshot"), replace_all=True)
        written = store.read().count()
        expected = src.count() if limit is None else min(limit, src.count())
        if written != expected:
            raise RuntimeError(f"snapshot of {name} holds {written} rows, expected {expected}")
        rows.append((name, written, len(src.columns)))
    out = empty_frame(spark, SNAPSHOT_SCHEMA)
    for name, written, ncols in rows:
        one = spark.range(1).select(
            F.lit(name).alias("table_name"),
            F.lit(written).cast("bigint").alias("rows_written"),
            F.lit(ncols).cast("int").alias("column_count"),
        )
        out = out.unionByName(one)
    return out


def read_snapshot(spark: SparkSession, dest: str, name: str) -> DataFrame | None:
    """The current snapshot of one table."""
    return VersionedTable(spark, f"{dest.rstrip('/')}/{name}", schemas.TABLES[name]).read()


def table_manifest(
    spark: SparkSession, tables_dir: str, name_contains: str | None = None, tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Row and column counts of the tables whose name contains a fragment (any case).

    One aggregate per table (a metadata-only count for Parquet), stacked
    with ``unionByName``.
    """
    chosen = [t for t in tables if name_contains is None or name_contains.lower() in t.lower()]
    out = None
    for name in chosen:
        df = read_table(spark, tables_dir, name)
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        out = one if out is None else out.unionByName(one)
    if out is None:
        return empty_frame(spark, T.StructType([
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("column_count", T.IntegerType()),
        ]))
    return out
