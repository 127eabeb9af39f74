"""Stock jobs: balances and values per variant, and reports derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.plans import goods_flow, outflow, stock


def stock_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand, cost value and retail value per size/colour variant."""
    return stock.stock_report(inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir))


def stock_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The stock report as it stood at the end of ``as_of``.

    By default, the last month-end before the ledger's latest month.
    """
    if as_of is None:
        last = inputs.last_movement_day(spark, tables_dir)
        as_of = last.replace(day=1) - dt.timedelta(days=1)
    return stock.stock_as_of(inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir), as_of)


def stock_movements_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that count toward stock balances, with the filled variant."""
    return stock.cleaned_movements(inputs.ledger(spark, tables_dir))


def stock_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants in total, real and placeholder, in stock and at zero, and total units."""
    return stock.stock_summary(inputs.ledger(spark, tables_dir))


def negative_stock_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants whose balance is below zero before clipping."""
    return stock.negative_stock(inputs.ledger(spark, tables_dir))


def stock_by_store_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock per store and variant, stores kept apart."""
    return stock.stock_by_store(inputs.ledger(spark, tables_dir))


def stock_value_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock units and values rolled up per product group."""
    return stock.stock_value_rollup(stock_by_variant(spark, tables_dir), "group_name")


def stock_value_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock units and values rolled up per brand."""
    return stock.stock_value_rollup(stock_by_variant(spark, tables_dir), "brand_name")


def running_balance_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of each variant after every counted movement, in arrival order."""
    return stock.running_balances(inputs.ledger(spark, tables_dir))


def stockout_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of movements during which a variant's running balance was <= 0."""
    return stock.stockout_intervals(inputs.ledger(spark, tables_dir))


def month_end_stock_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end balance of every variant, gaps included."""
    return stock.month_end_balances(inputs.ledger(spark, tables_dir))


def ledger_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows affected by each cleaning and classification rule."""
    return stock.ledger_audit(inputs.ledger(spark, tables_dir))


def stock_age_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which receipts the units in stock came from, first in, first out, and how old they are."""
    return stock.age_layers(inputs.ledger(spark, tables_dir))


def stock_turnover_by_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of goods sold over average stock value per product group and month."""
    ledger, dim = inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir)
    return stock.turnover_by_group(ledger, dim, outflow.outflow_report(ledger, dim))


def stock_bridge_by_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening units, what each kind of movement added or took, and closing units per group and month."""
    return goods_flow.stock_bridge(inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir))


def sell_through_by_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the goods received that was sold one, two, three and more months after products arrived."""
    return goods_flow.sell_through(inputs.ledger(spark, tables_dir))
