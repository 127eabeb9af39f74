"""Loading the extracts a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.dimension import product_dimension
from stockroom.sources.tables import read_table


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_orders")


def cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cash_movements")


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension built from the catalog and the three code lookups."""
    return product_dimension(
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "product_groups"),
        read_table(spark, tables_dir, "brands"),
        read_table(spark, tables_dir, "product_subgroups"),
    )


def last_movement_day(spark: SparkSession, tables_dir: str):
    """The ledger's latest movement day (one aggregate; a single value reaches the driver)."""
    from pyspark.sql import functions as F

    return ledger(spark, tables_dir).agg(F.max("movement_date")).first()[0]


def last_order_day(spark: SparkSession, tables_dir: str):
    """The latest calendar day of an order header."""
    from pyspark.sql import functions as F

    return orders(spark, tables_dir).agg(F.max(F.to_date("sold_at"))).first()[0]
