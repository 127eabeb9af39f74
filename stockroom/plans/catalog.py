"""Catalog jobs: valuation, status rollups and master-data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import normalized, ratio_or_null, round_digits

VALUATION_COLUMNS = (
    "product_id",
    "product_code",
    "name",
    "unit",
    "qty",
    "cost",
    "price",
    "stock_value",
    "retail_value",
    "registered_on",
    "status",
    "level",
)

# Name form that marks a product bought for stock, and the purchase-code pattern
# (last four characters, each a digit or X) that marks a product on order.
STOCK_STATUS = "ESTOQUE"
PURCHASE_STATUS = "COMPRA"
PURCHASE_LEVEL_PREFIX = "PEDIDO "
PURCHASE_CODE_PATTERN = r"^[0-9X]{4}$"


def implied_quantity(stock_value="stock_value", cost="cost"):
    """stock_value / cost on doubles; null when cost is null or 0 (negative cost divides)."""
    return ratio_or_null(stock_value, cost)


def product_valuation(products: DataFrame) -> DataFrame:
    """Implied stock quantity, retail value and purchase status per catalog row.

    One projection over the catalog: no filter, no shuffle until the final
    sort by ``product_id``.
    """
    n = normalized("name")
    qty = implied_quantity()
    retail = F.col("price").cast("double") * qty
    suffix = F.substring(n, -4, 4)
    is_stock = (n == STOCK_STATUS) | n.endswith(" " + STOCK_STATUS)
    is_purchase = (F.length(n) >= 4) & suffix.rlike(PURCHASE_CODE_PATTERN)
    status = F.when(is_stock, F.lit(STOCK_STATUS)).when(is_purchase, F.lit(PURCHASE_STATUS))
    level = F.when(~is_stock & is_purchase, F.concat(F.lit(PURCHASE_LEVEL_PREFIX), suffix))
    return products.select(
        "product_id",
        "product_code",
        "name",
        "unit",
        round_digits(qty, 3).alias("qty"),
        F.col("cost").cast("double").alias("cost"),
        F.col("price").cast("double").alias("price"),
        round_digits("stock_value", 2).alias("stock_value"),
        round_digits(retail, 2).alias("retail_value"),
        "registered_on",
        status.alias("status"),
        level.alias("level"),
    )


def valuation_by_status(products: DataFrame) -> DataFrame:
    """Valuation totals per (status, level); nulls are their own group."""
    v = product_valuation(products)
    return v.groupBy("status", "level").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("qty").alias("qty"),
        F.sum("stock_value").alias("stock_value"),
        F.sum("retail_value").alias("retail_value"),
    )


def duplicate_product_codes(products: DataFrame) -> DataFrame:
    """Codes carried by two or more catalog rows, with their product ids ascending."""
    return (
        products.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("products") >= 2)
    )


def unknown_product_movements(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger movements per product code that no catalog row carries.

    The ledger is aggregated per code first (map-side partial aggregation
    collapses hot codes), so only one row per code reaches the anti-join.
    """
    per_code = (
        ledger.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.coalesce(F.sum("qty_in"), F.lit(0)).cast("double").alias("qty_in"),
            F.coalesce(F.sum("qty_out"), F.lit(0)).cast("double").alias("qty_out"),
            F.min("movement_date").alias("first_date"),
            F.max("movement_date").alias("last_date"),
        )
    )
    known = products.where(F.col("product_code").isNotNull()).select("product_code").distinct()
    return per_code.join(known, "product_code", "left_anti")


def catalog_vs_ledger_gap(products: DataFrame, variant_balances: DataFrame) -> DataFrame:
    """Catalog implied quantity against the ledger balance of each product."""
    units = variant_balances.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.sum("balance").alias("ledger_units")
    )
    p = products.where(F.col("product_code").isNotNull()).select(
        "product_id", "product_code", implied_quantity().alias("catalog_qty")
    )
    joined = p.join(units, "product_code", "left")
    ledger_units = F.coalesce(F.col("ledger_units"), F.lit(0.0))
    return joined.select(
        "product_id",
        "product_code",
        "catalog_qty",
        ledger_units.alias("ledger_units"),
        (ledger_units - F.col("catalog_qty")).alias("gap"),
    )
