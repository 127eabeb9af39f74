"""How goods flow through the stock: month by month per product group, and from arrival to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import has_marker, month_start
from stockroom.operators.ledger import (
    cancelled_keys,
    cancelled_order_numbers,
    drop_stocktakes,
    keep_real_movements,
    order_key,
    typed_movements,
)
from stockroom.plans.stores import is_purchase, total
from stockroom.settings import DEFAULT, Vocabulary

KINDS = ("cancelled", "returned", "sold", "purchased", "transferred", "other")


def movement_kind(vocab: Vocabulary = DEFAULT, transfer: str = "TRANSFERENCIA") -> F.Column:
    """What a ledger row did to the stock, one of :data:`KINDS`; the first that its history names counts."""
    kind = F.when(has_marker("history", vocab.cancel_marker), "cancelled").when(has_marker("history", vocab.return_marker), "returned")
    kind = kind.when(has_marker("history", [vocab.pos_sale_marker, vocab.pickup_marker]), "sold").when(is_purchase(), "purchased")
    return kind.when(has_marker("history", transfer), "transferred").otherwise("other")


def last_month(ledger: DataFrame):
    """The first day of the ledger's last movement month (null without one)."""
    return ledger.agg(month_start(F.max("movement_date"))).first()[0]


def stock_bridge(ledger: DataFrame, dim: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Opening units, what each kind of movement added or took, and closing units per product group and month.

    Counts the rows that stock balances count, if they have a date.  One scan
    adds them up per product and month; superseded product inclusions are
    sums of their own, so they drop out of the result of that, not out of
    the ledger.  Units may be negative.
    """
    rows = keep_real_movements(drop_stocktakes(ledger, vocab)).withColumn("kind", movement_kind(vocab))
    units = F.coalesce("qty_in", F.lit(0)) - F.coalesce("qty_out", F.lit(0))
    sums = [total(F.when(F.col("kind") == kind, units)).alias(kind) for kind in KINDS]
    inclusion = has_marker("history", vocab.product_inclusion_markers).alias("inclusion")
    monthly = rows.groupBy("product_code", month_start("movement_date").alias("month_start"), inclusion).agg(
        *sums, F.max(has_marker("history", vocab.variant_inclusion_markers)).alias("graded")
    )
    graded = F.col("product_code").isNotNull() & F.max("graded").over(Window.partitionBy("product_code"))
    monthly = monthly.withColumn("graded", graded).where("month_start is not null and not (inclusion and graded)")
    names = dim.where("product_code is not null").groupBy("product_code").agg(F.min_by("group_name", "product_id").alias("group_name"))
    grouped = monthly.join(names, "product_code", "left").groupBy("group_name", "month_start").agg(*(F.sum(kind).alias(kind) for kind in KINDS))
    # From here on there is a row per group and month.
    later = F.coalesce(
        F.lead("month_start").over(Window.partitionBy("group_name").orderBy("month_start")), F.add_months(F.lit(last_month(ledger)).cast("date"), 1)
    )
    gaps = F.explode(F.sequence("month_start", F.add_months("later", -1), F.expr("interval 1 month")))
    filled = grouped.withColumn("later", later).withColumn("month", gaps)
    own = [F.when(F.col("month") == F.col("month_start"), F.col(kind)).otherwise(0).alias(kind) for kind in KINDS]
    filled = filled.select("group_name", F.col("month").alias("month_start"), *own)
    change = sum((F.col(kind) for kind in KINDS[1:]), F.col(KINDS[0]))
    so_far = Window.partitionBy("group_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("change").over(so_far)
    filled = filled.withColumn("change", change).withColumn("closing", closing)
    return filled.select(
        "group_name", "month_start", (F.col("closing") - F.col("change")).cast("double").alias("opening_units"),
        *(F.col(kind).cast("double").alias(kind) for kind in KINDS), F.col("closing").cast("double").alias("closing_units"),
    )


def sell_through(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Share of the goods received that was sold by the end of each month after products first arrived.

    A product arrives in the month of its first purchase receipt; sales
    before that month don't count, returns count against sales.  Rows without
    a product or a date are left out.  Receipts and sales are added up per
    product and month before they meet.
    """
    known = ledger.where("product_code is not null and movement_date is not null")
    month = month_start("movement_date").alias("month_start")
    received = known.where(is_purchase()).groupBy("product_code", month).agg(total("qty_in").alias("received"))
    signed = F.when(F.col("movement_type") == vocab.return_type, -F.col("qty")).otherwise(F.col("qty"))
    # The order number stays only where a cancellation could matter.
    orders = typed_movements(known, vocab).groupBy("product_code", month, order_key(F.xxhash64("product_code", month_start("movement_date"))).alias("order_key"))
    moved = orders.agg(total(signed).alias("sold")).join(cancelled_keys(cancelled_order_numbers(ledger, vocab)), "order_key", "left_anti")
    none = F.lit(0).cast("decimal(28,3)")
    rows = received.select("product_code", "month_start", "received", none.alias("sold"), F.col("month_start").alias("arrival"))
    rows = rows.union(moved.select("product_code", "month_start", none, "sold", F.lit(None).cast("date")))
    monthly = rows.groupBy("product_code", "month_start").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"), F.min("arrival").alias("arrival"))
    monthly = monthly.withColumn("arrival_month", F.min("arrival").over(Window.partitionBy("product_code"))).where("month_start >= arrival_month")
    cohorts = monthly.groupBy("arrival_month", "month_start").agg(
        F.count_if(F.col("month_start") == F.col("arrival_month")).alias("products"), F.sum("received").alias("received"), F.sum("sold").alias("sold")
    )
    # From here on there is a row per pair of months; every arrival month has one with itself.
    months = F.explode(F.sequence("arrival_month", F.lit(last_month(ledger)).cast("date"), F.expr("interval 1 month")))
    grid = cohorts.where("month_start = arrival_month").select("arrival_month", months.alias("month_start"))
    so_far = Window.partitionBy("arrival_month").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(cohorts, ["arrival_month", "month_start"], "left")
    out = filled.select(
        "arrival_month", F.months_between("month_start", "arrival_month").cast("int").alias("months_after"), F.sum("products").over(so_far).alias("products"),
        F.sum("received").over(so_far).cast("double").alias("received_units"), F.sum(F.coalesce("sold", F.lit(0))).over(so_far).cast("double").alias("sold_units"),
    )
    return out.withColumn("sell_through", F.when(F.col("received_units") > 0, F.col("sold_units") / F.col("received_units")))
