"""Follow-ups between stores, customers and suppliers: transfers, pickups, receipts, stocktakes and restocking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import has_marker, month_start, normalized, ratio_or_null
from stockroom.operators.ledger import with_markers
from stockroom.plans import outflow, stock
from stockroom.plans.sales import role_of
from stockroom.settings import DEFAULT, Vocabulary


def total(c) -> F.Column:
    """Sum with nulls as 0."""
    return F.coalesce(F.sum(c), F.lit(0))


def transfer_balance(bookings: DataFrame, sending: str = "ENVIO", receipt: str = "RECEBIMENTO") -> DataFrame:
    """Units sent and received per pair of stores, and the transfers that one side only booked.

    A receipt names the store that the goods came from, so both sides of a
    transfer fall on one pair.  Null stores are a value of their own.
    """
    way = normalized("direction")
    sent = way == sending
    rows = bookings.where(way.isin(sending, receipt)).select(
        F.when(sent, F.col("store")).otherwise(F.col("other_store")).alias("from_store"),
        F.when(sent, F.col("other_store")).otherwise(F.col("store")).alias("to_store"),
        "transfer_no", sent.alias("sent"), "qty",
    )
    slips = rows.groupBy("from_store", "to_store", "transfer_no").agg(
        total(F.when(F.col("sent"), F.col("qty"))).alias("out"), total(F.when(~F.col("sent"), F.col("qty"))).alias("in"),
        F.max("sent").alias("sent"), F.max(~F.col("sent")).alias("received"),
    )
    known = F.col("transfer_no").isNotNull()
    pairs = slips.groupBy("from_store", "to_store").agg(
        F.sum("out").alias("out"), F.sum("in").alias("in"), F.count("transfer_no").alias("transfers"),
        F.count_if(known & ~F.col("received")).alias("sent_only"), F.count_if(known & ~F.col("sent")).alias("received_only"),
    )
    return pairs.select(
        "from_store", "to_store", F.col("out").cast("double").alias("units_sent"), F.col("in").cast("double").alias("units_received"),
        (F.col("out") - F.col("in")).cast("double").alias("difference"), "transfers", "sent_only", "received_only",
    )


def open_pickups(ledger: DataFrame, handovers: DataFrame, as_of: dt.date, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Pickups neither cancelled nor handed over by the end of ``as_of``, per store and order.

    A cancellation counts whichever came first; a handover, at any store,
    only from the pickup's day on.  Pickups without an order number are never
    collected, and any cancellation without one cancels them all.
    """
    seen = with_markers(ledger.where(F.col("movement_date") <= F.lit(as_of)), vocab)
    pickups = seen.where(F.col("is_pickup") & ~F.col("is_cancel") & (F.col("qty_out") > 0))
    # Grouped first, so that a frequent or null order number is a few rows in the joins.
    pickups = pickups.groupBy("store", "order_no", "movement_date").agg(F.count(F.lit(1)).alias("pickups"), F.sum("qty_out").alias("units"))
    cancelled = seen.where("is_cancel").select(F.col("order_no").alias("cancelled_no")).distinct()
    live = pickups.join(cancelled, F.col("order_no").eqNullSafe(F.col("cancelled_no")), "left_anti")
    handed = handovers.select(F.trim("order_no").alias("order_no"), F.to_date("handed_at").alias("day")).where(F.col("day") <= F.lit(as_of))
    last = handed.where("order_no is not null").groupBy("order_no").agg(F.max("day").alias("last_handover"))
    waiting = live.join(last, "order_no", "left").where("last_handover is null or last_handover < movement_date")
    found = waiting.groupBy("store", "order_no").agg(
        F.sum("pickups").alias("pickups"), F.sum("units").cast("double").alias("units"), F.min("movement_date").alias("open_since")
    )
    return found.withColumn("days_open", F.datediff(F.lit(as_of), "open_since"))


def unit_costs(products: DataFrame) -> DataFrame:
    """The cost of each product code; of several products with one code, that of the smallest id."""
    known = products.where("product_code is not null")
    return known.groupBy("product_code").agg(F.min_by("cost", "product_id").alias("cost"))


def after_receipt(receipt: str = "ENTRADA NF") -> F.Column:
    """The history text in upper case from the receipt's invoice number on; null for other rows."""
    return F.get(F.split(F.upper("history"), receipt, 2), F.lit(1))


def is_purchase(purchase: str = "COMPRA") -> F.Column:
    """Whether a ledger row receives purchased goods."""
    return F.coalesce(after_receipt().contains(purchase), F.lit(False))


def purchase_receipts(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value received per purchase invoice and month; the invoice number stands in the history text."""
    after = after_receipt()
    number = F.regexp_extract(after, "^ *([0-9]+)", 1)
    rows = ledger.where(is_purchase()).select(
        month_start("movement_date").alias("month_start"), F.when(number != "", number).alias("invoice_no"), "product_code", "qty_in"
    )
    # Few rows per invoice and product are left to join with the catalog.
    lines = rows.groupBy("month_start", "invoice_no", "product_code").agg(F.count(F.lit(1)).alias("n"), total("qty_in").cast("decimal(19,3)").alias("qty"))
    lines = lines.join(unit_costs(products), "product_code", "left")
    return lines.groupBy("month_start", "invoice_no").agg(
        F.sum("n").alias("receipt_rows"), F.sum("qty").cast("double").alias("units"),
        total(F.col("qty") * F.col("cost")).cast("double").alias("value"),
        total(F.when(F.col("cost").isNull(), F.col("qty"))).cast("double").alias("unpriced_units"),
    )


def stocktake_shrinkage(ledger: DataFrame, products: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """What stocktakes found missing or extra per store and month, against the units sold there."""
    month = month_start("movement_date").alias("month_start")
    counted = ledger.where(has_marker("history", vocab.stocktake_marker)).groupBy("store", month, "product_code")
    lines = counted.agg(total("qty_out").cast("decimal(19,3)").alias("missing"), total("qty_in").cast("decimal(19,3)").alias("extra"))
    net = (F.col("missing") - F.col("extra")).cast("decimal(19,3)")
    found = lines.join(unit_costs(products), "product_code", "left").groupBy("store", "month_start").agg(
        F.sum("missing").alias("missing"), F.sum("extra").alias("extra"), total(net * F.col("cost")).cast("double").alias("shrinkage_value")
    )
    sales = outflow.movements(ledger, vocab).where(F.col("movement_type") == vocab.sale_type)
    sold = sales.groupBy(F.col("store").alias("_store"), month.alias("_month")).agg(total("qty").cast("double").alias("sold"))
    same = F.col("store").eqNullSafe(F.col("_store")) & F.col("month_start").eqNullSafe(F.col("_month"))
    out = found.join(sold, same, "left").select(
        "store", "month_start", F.col("missing").cast("double").alias("missing_units"), F.col("extra").cast("double").alias("extra_units"),
        (F.col("missing") - F.col("extra")).cast("double").alias("shrinkage_units"), "shrinkage_value", F.coalesce("sold", F.lit(0.0)).alias("sold_units"),
    )
    return out.withColumn("shrinkage_rate", F.when(F.col("sold_units") > 0, ratio_or_null("shrinkage_units", "sold_units")))


def restock_proposals(ledger: DataFrame, last_day: dt.date, days: int = 90, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Variants that a store sold in the last ``days`` days and has none of, with the store that has most.

    Stores with equal stock follow their codes.  Stock is proposed, not
    reserved: one store may be named to several.
    """
    recent = (F.col("movement_date") > F.date_sub(F.lit(last_day), days)) & (F.col("movement_date") <= F.lit(last_day))
    sales = outflow.movements(ledger, vocab).where((F.col("movement_type") == vocab.sale_type) & recent & F.col("store").isNotNull())
    sold = sales.groupBy("store", "variant_code").agg(total("qty").cast("double").alias("sold")).where("sold > 0")
    stocked = stock.stock_by_store(ledger, vocab).where("balance > 0 and store is not null").select("store", "variant_code", "balance")
    most = F.min(F.struct((-F.col("balance")).alias("less"), "store")).alias("most")
    givers = stocked.groupBy("variant_code").agg(
        most, F.count(F.lit(1)).alias("other_stores"), F.collect_set("store").alias("stores")  # as many as there are stores
    )
    need = sold.join(givers, "variant_code").where(~F.array_contains("stores", F.col("store")))
    return need.select("store", "variant_code", "sold", F.col("most.store").alias("from_store"), (-F.col("most.less")).alias("available"), "other_stores")


def order_differences(orders: DataFrame, ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Order numbers where sale orders and the goods that left disagree, compared in exact decimals."""
    status = normalized("status")
    shipped = F.when(status == vocab.shipped_qty_status, F.col("shipped_qty")).otherwise(F.col("item_count"))
    sale = F.coalesce(role_of(status, vocab) == "sale", F.lit(False))
    headers = orders.select(
        F.col("order_id").cast("string").alias("order_no"), status.alias("status_norm"), sale.alias("is_sale"),
        F.when(sale, F.coalesce(shipped, F.lit(0))).otherwise(0).alias("ordered"),
    )
    moves = outflow.movements(ledger, vocab).where((F.col("movement_type") == vocab.sale_type) & F.col("order_no").isNotNull())
    left = moves.groupBy("order_no").agg(total("qty").alias("moved"))
    both = headers.join(left, "order_no", "full")
    is_sale, ordered, moved = F.coalesce("is_sale", F.lit(False)), F.coalesce("ordered", F.lit(0)), F.coalesce("moved", F.lit(0))
    finding = F.when(is_sale & F.col("moved").isNull(), "no_movement").when(~is_sale & F.col("moved").isNotNull(), "no_sale_order")
    finding = finding.when(is_sale & (ordered != moved), "units_differ")
    return both.select(
        "order_no", finding.alias("finding"), "status_norm", ordered.cast("double").alias("order_units"),
        moved.cast("double").alias("ledger_units"), (ordered - moved).cast("double").alias("difference"),
    ).where("finding is not null")
