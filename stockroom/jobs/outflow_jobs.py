"""Outflow jobs: classified sales and returns, and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.operators.ledger import cancelled_order_numbers
from stockroom.plans import baskets, outflow, stock


def outflow_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation-aware sales and returns per variant, day, user and type, with money."""
    return outflow.outflow_report(inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir))


def _groups(spark, tables_dir):
    return outflow.outflow_groups(inputs.ledger(spark, tables_dir))


def sale_and_return_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level classified movements before aggregation."""
    m = outflow.movements(inputs.ledger(spark, tables_dir))
    return m.select(
        "seq", "movement_type", "variant_code", "product_code", F.col("qty").cast("double").alias("qty"),
        "movement_date", "user_name", "order_no",
    )


def cancelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers with a cancellation movement, with the number of such rows."""
    from stockroom.functions.columns import has_marker
    from stockroom.settings import DEFAULT

    led = inputs.ledger(spark, tables_dir)
    return led.where(has_marker("history", DEFAULT.cancel_marker)).groupBy("order_no").agg(F.count(F.lit(1)).alias("cancel_rows"))


def outflow_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the full outflow table."""
    return outflow.summary_stats(outflow_by_variant(spark, tables_dir))


def outflow_margin_by_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, money and margin per product group and type."""
    return outflow.margin_by_group_month(outflow_by_variant(spark, tables_dir))


def outflow_by_user_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and revenue per user and type."""
    return outflow.by_user_month(outflow_by_variant(spark, tables_dir))


def top_variants_by_units_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling variants of each month."""
    return outflow.top_variants_by_month(_groups(spark, tables_dir), 10)


def variant_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned and the return rate per variant."""
    return outflow.return_rates(_groups(spark, tables_dir))


def size_sales_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each size in its product's units sold."""
    g = _groups(spark, tables_dir)
    return outflow.size_curve(g).select("product_code", "size", "units", "share")


def abc_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC classes of products by cumulative sales revenue."""
    return outflow.abc_classes(outflow_by_variant(spark, tables_dir))


def store_daily_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per store and day."""
    return outflow.store_daily(outflow.movements(inputs.ledger(spark, tables_dir)))


def cancellation_rate_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, cancellations and cancellation rate per user."""
    return outflow.cancellation_rates(inputs.ledger(spark, tables_dir))


def days_of_cover(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, window_days: int = 30) -> DataFrame:
    """Days of stock cover per variant from sales in the window ending at ``as_of`` (default: the ledger's last day)."""
    led = inputs.ledger(spark, tables_dir)
    as_of = as_of or inputs.last_movement_day(spark, tables_dir)
    return outflow.days_of_cover(stock.variant_balances(led), _groups(spark, tables_dir), as_of, window_days)


def dead_stock_variants(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Variants in stock with no sale in the ``days`` days up to ``as_of`` (default: the ledger's last day)."""
    led = inputs.ledger(spark, tables_dir)
    as_of = as_of or inputs.last_movement_day(spark, tables_dir)
    return outflow.dead_stock(stock.variant_balances(led), _groups(spark, tables_dir), as_of, days)


def approx_top_selling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty variants with the most units sold."""
    return outflow.top_selling_variants(outflow.movements(inputs.ledger(spark, tables_dir)), 20)


def approx_distinct_variants_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct variants sold per day."""
    return outflow.approx_distinct_variants(outflow.movements(inputs.ledger(spark, tables_dir)))


def cancelled_order_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cancelled order numbers (the set the outflow rules exclude)."""
    return cancelled_order_numbers(inputs.ledger(spark, tables_dir))


def brand_net_sales_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, revenue and gross profit per brand, net of returns."""
    return outflow.brand_net_sales_month(outflow_by_variant(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products sold in the same order, and how much more often than by chance."""
    return baskets.bought_together(outflow.movements(inputs.ledger(spark, tables_dir)))
