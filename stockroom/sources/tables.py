"""Reading the ERP extracts.

Every job reads its inputs through :func:`read_table`, which applies the
declared schema so Parquet column pruning and filter pushdown reach the
scan, and codes stay strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one extract with its declared schema, optionally a column subset."""
    schema = schemas.TABLES.get(name) or schemas.STORE_LOGS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` from a JDBC source.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries, one per task.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table_or_query,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    return spark.read.jdbc(url, table_or_query, properties=props)


def read_source(
    spark: SparkSession,
    source: str,
    table_or_query: str,
    columns: Iterable[str] | None = None,
    properties: dict[str, str] | None = None,
    **partitioning,
) -> DataFrame:
    """Read a table from a folder of Parquet extracts or a JDBC URL.

    ``table_or_query`` is a table name, or for JDBC also ``(SELECT ...) alias``;
    ``columns`` selects a subset (pruned at the scan for Parquet).
    ``partitioning`` holds the arguments with which :func:`read_jdbc` splits a
    table over tasks; Parquet is split by itself.
    """
    if source.startswith("jdbc:"):
        df = read_jdbc(spark, source, table_or_query, properties, **partitioning)
        return df.select(*columns) if columns is not None else df
    return read_table(spark, source, table_or_query, columns)
