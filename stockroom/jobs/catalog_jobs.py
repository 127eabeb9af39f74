"""Catalog jobs: valuation, product dimension and master-data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import inputs
from stockroom.plans import catalog, stock
from stockroom.session import checkpoint_root
from stockroom.sources.csv_io import write_fact_csv


def product_valuation(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Implied quantity, retail value and purchase status per product, by product id.

    Also written as CSV to ``csv_path``, by default a folder beside the jobs'
    other state, in place of the last one.
    """
    valued = catalog.product_valuation(inputs.products(spark, tables_dir)).orderBy("product_id")
    write_fact_csv(valued, csv_path or f"{checkpoint_root(spark)}/product-valuation")
    return valued


def product_valuation_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation totals per purchase status and order level."""
    return catalog.valuation_by_status(inputs.products(spark, tables_dir))


def duplicate_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes carried by more than one catalog row."""
    return catalog.duplicate_product_codes(inputs.products(spark, tables_dir))


def unknown_product_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger movements per product code missing from the catalog."""
    return catalog.unknown_product_movements(inputs.ledger(spark, tables_dir), inputs.products(spark, tables_dir))


def catalog_vs_ledger_stock_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog implied quantity against the ledger balance per product."""
    balances = stock.variant_balances(inputs.ledger(spark, tables_dir))
    return catalog.catalog_vs_ledger_gap(inputs.products(spark, tables_dir), balances)
