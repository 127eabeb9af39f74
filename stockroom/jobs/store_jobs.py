"""Jobs that follow up transfers, pickups, receipts, stocktakes and stores without stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import inputs
from stockroom.plans import stores
from stockroom.sources.tables import read_table


def transfer_balance_between_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sent and received per pair of stores, to find transfers booked on one side only."""
    return stores.transfer_balance(read_table(spark, tables_dir, "store_transfers"))


def open_pickups(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Pickups still neither collected nor cancelled at a date, by default the ledger's last day."""
    as_of = as_of or inputs.last_movement_day(spark, tables_dir)
    return stores.open_pickups(inputs.ledger(spark, tables_dir), read_table(spark, tables_dir, "pickup_handovers"), as_of)


def supplier_purchase_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value received per purchase invoice and month."""
    return stores.purchase_receipts(inputs.ledger(spark, tables_dir), inputs.products(spark, tables_dir))


def stocktake_shrinkage_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value that stocktakes found missing or extra, against units sold."""
    return stores.stocktake_shrinkage(inputs.ledger(spark, tables_dir), inputs.products(spark, tables_dir))


def restock_from_other_stores(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Variants that a store sells but has run out of while another store has stock."""
    return stores.restock_proposals(inputs.ledger(spark, tables_dir), inputs.last_movement_day(spark, tables_dir), days)


def order_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without goods leaving, goods leaving without a sale order, and differing units."""
    return stores.order_differences(inputs.orders(spark, tables_dir), inputs.ledger(spark, tables_dir))
