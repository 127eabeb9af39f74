"""Outflow: cancellation-aware sales and returns per variant, day, user and type.

Plan shape: one ledger scan classifies rows (``inline`` of the rules a row
meets), shuffles them by order and aggregates them per (variant, date, user,
type), keeping the order number only where a cancellation could take a row out; the cancelled order numbers take out such groups;
the rest combine and are joined with the product dimension.  Money is computed on doubles and rounded half to
even at 2 decimals on the scaled value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start, ratio_or_null, round2
from stockroom.operators.dimension import enrich_with_products
from stockroom.operators.ledger import (
    cancelled_keys,
    cancelled_order_numbers,
    classify_movements,
    fill_variant_code,
    order_key,
    typed_movements,
    with_markers,
)
from stockroom.operators.ordering import rank_with_running_total
from stockroom.settings import DEFAULT, Vocabulary

GROUP_KEYS = ("variant_code", "movement_date", "user_name", "movement_type")

OUTFLOW_COLUMNS = (
    "store",
    "movement_date",
    "movement_time",
    "user_name",
    "product_code",
    "variant_code",
    "description",
    "color",
    "size",
    "unit",
    "group_name",
    "subgroup_name",
    "brand_name",
    "qty",
    "cost",
    "price",
    "markup",
    "revenue",
    "total_cost",
    "gross_profit",
    "margin",
    "movement_type",
)


def movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Classified sale/return rows with the filled variant (one row per rule met)."""
    return classify_movements(fill_variant_code(ledger, vocab), vocab)


# Columns whose first non-null value in arrival order a group reports.
FIRSTS = ("store", "product_code", "description", "color", "size", "movement_time")


def order_groups(ledger: DataFrame, vocab: Vocabulary = DEFAULT, meet_by: Sequence[str] = ("order_key",)) -> DataFrame:
    """Candidate sales and returns per (variant, date, user, type) and order to check, from one scan.

    Rows that need no cancellation check combine whatever their order.  First
    values keep the ``seq`` they came from, so groups combine in arrival
    order.  A null date or user drops.  Rows are shuffled by ``meet_by``, the
    columns on which cancellations are joined next: the join then moves only
    the cancellations.  Groups start with these columns too, so the join finds
    them in its order and needn't sort them again.
    """
    typed = typed_movements(fill_variant_code(ledger, vocab), vocab)
    typed = typed.where(F.col("movement_date").isNotNull() & F.col("user_name").isNotNull())
    spread = F.xxhash64("variant_code", "movement_date", "user_name")
    aggs = [F.sum("qty").alias("qty")]
    for c in FIRSTS:
        seq = F.when(F.col(c).isNotNull(), F.col("seq"))
        aggs += [F.min_by(c, seq).alias(c), F.min(seq).alias(f"{c}_seq")]
    rows = typed.select(*GROUP_KEYS, order_key(spread).alias("order_key"), "seq", "qty", *FIRSTS)
    keys = dict.fromkeys([*meet_by, *GROUP_KEYS, "order_key"])
    return rows.repartition(*meet_by).groupBy(*keys).agg(*aggs)


def combined_groups(groups: DataFrame) -> DataFrame:
    """One row per (variant, date, user, type) from :func:`order_groups`.

    Few groups span orders, so they move before they are combined; to combine
    them on both sides of the shuffle would sort them twice.
    """
    firsts = [F.min_by(c, f"{c}_seq").alias(c) for c in FIRSTS]
    return groups.repartition(*GROUP_KEYS).groupBy(*GROUP_KEYS).agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("qty"), *firsts)


def outflow_groups(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Sales and returns per (variant, date, user, type) after the cancellation rules.

    The ledger is aggregated first; the cancelled order numbers, from a scan
    of two columns, then take out groups instead of rows.
    """
    cancelled = cancelled_keys(cancelled_order_numbers(ledger, vocab))
    return combined_groups(order_groups(ledger, vocab).join(cancelled, "order_key", "left_anti"))


def with_money(groups: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Join catalog attributes and compute markup, revenue, cost, profit and margin."""
    attrs = ["unit", "group_name", "subgroup_name", "brand_name", "cost", "price"]
    if dim is None:
        enriched = groups.select("*", *[F.lit(None).cast("string").alias(a) for a in attrs])
    else:
        enriched = enrich_with_products(groups, dim, attrs)
    cost = F.col("cost").cast("double")
    price = F.col("price").cast("double")
    e = enriched.withColumns({"cost": cost, "price": price})
    e = e.withColumns(
        {
            "markup": F.when(F.col("cost") > 0, round2(F.col("price") / F.col("cost"))).otherwise(F.lit(0.0)),
            "revenue": round2(F.col("qty") * F.coalesce(F.col("price"), F.lit(0.0))),
            "total_cost": round2(F.col("qty") * F.coalesce(F.col("cost"), F.lit(0.0))),
        }
    )
    e = e.withColumns(
        {
            "gross_profit": round2(F.col("revenue") - F.col("total_cost")),
            "margin": F.when(F.col("total_cost") > 0, round2(F.col("revenue") / F.col("total_cost"))).otherwise(
                F.lit(0.0)
            ),
        }
    )
    return e.select(
        *[F.col(c).cast("string").alias(c) if c in ("unit", "group_name", "subgroup_name", "brand_name") else F.col(c) for c in OUTFLOW_COLUMNS]
    )


def outflow_report(ledger: DataFrame, dim: DataFrame | None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Outflow table of the given ledger rows (cancellations seen among those rows)."""
    return with_money(outflow_groups(ledger, vocab), dim)


def summary_stats(outflow: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows, distinct variants/dates/users, units, rows per type, money totals, mean ratios."""
    return outflow.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("variant_code").alias("variants"),
        F.count_distinct("movement_date").alias("dates"),
        F.count_distinct("user_name").alias("users"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("units"),
        F.count_if(F.col("movement_type") == vocab.sale_type).alias("sale_rows"),
        F.count_if(F.col("movement_type") == vocab.return_type).alias("return_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("gross_profit"), F.lit(0.0)).alias("gross_profit"),
        F.avg("markup").alias("mean_markup"),
        F.avg("margin").alias("mean_margin"),
    )


def margin_by_group_month(outflow: DataFrame) -> DataFrame:
    """Monthly units, revenue, cost, profit and margin per product group and type."""
    g = outflow.groupBy(month_start("movement_date").alias("month_start"), "group_name", "movement_type").agg(
        F.sum("qty").alias("qty"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    return g.withColumn(
        "margin", F.when(F.col("total_cost") > 0, F.col("revenue") / F.col("total_cost")).otherwise(F.lit(0.0))
    )


def by_user_month(outflow: DataFrame) -> DataFrame:
    """Monthly groups, units and revenue per user and type."""
    return outflow.groupBy(month_start("movement_date").alias("month_start"), "user_name", "movement_type").agg(
        F.count(F.lit(1)).alias("group_count"), F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")
    )


def top_variants_by_month(groups: DataFrame, k: int = 10, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The k best-selling variants of each month by units (ties by variant code).

    ``row_number() <= k`` lets Spark apply a per-partition group limit
    before the shuffle, so only k rows per month and partition move.
    """
    units = (
        groups.where(F.col("movement_type") == vocab.sale_type)
        .groupBy(month_start("movement_date").alias("month_start"), "variant_code")
        .agg(F.sum(F.col("qty").cast("decimal(18,3)")).alias("units"))
    )
    w = Window.partitionBy("month_start").orderBy(F.col("units").desc(), F.col("variant_code").asc())
    return (
        units.withColumn("rank_no", F.row_number().over(w).cast("int"))
        .where(F.col("rank_no") <= k)
        .select("month_start", "rank_no", "variant_code", F.col("units").cast("double").alias("units"))
    )


def return_rates(groups: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Units sold, units returned and the return rate per variant."""
    g = groups.groupBy("variant_code").agg(
        F.coalesce(F.sum(F.when(F.col("movement_type") == vocab.sale_type, F.col("qty"))), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("movement_type") == vocab.return_type, F.col("qty"))), F.lit(0.0)).alias(
            "returned"
        ),
    )
    return g.withColumn("return_rate", ratio_or_null("returned", "sold"))


def size_curve(groups: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Share of each size in a product's units sold."""
    per = (
        groups.where((F.col("movement_type") == vocab.sale_type) & F.col("product_code").isNotNull())
        .groupBy("product_code", "size")
        .agg(F.sum("qty").alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy("product_code"))
    return per.withColumn("share", F.when(total > 0, F.col("units") / total))


def abc_classes(outflow: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """ABC classes of products by cumulative share of sales revenue."""
    rev = (
        outflow.where((F.col("movement_type") == vocab.sale_type) & F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.sum(F.col("revenue").cast("decimal(18,2)")).alias("revenue"))  # exact, in any order of rows
    )
    total = rev.agg(F.sum("revenue")).scalar()
    ranked = rank_with_running_total(rev, [F.col("revenue").desc(), F.col("product_code").asc()], value="revenue")
    share = F.when(total > 0, F.col("running_total").cast("double") / total.cast("double"))
    cls = F.when(F.col("cumulative_share") <= 0.80, "A").when(F.col("cumulative_share") <= 0.95, "B").otherwise("C")
    return ranked.withColumn("cumulative_share", share).select(
        "product_code", F.col("revenue").cast("double").alias("revenue"), "rank_no", "cumulative_share", cls.alias("abc_class")
    )


def store_daily(moves: DataFrame) -> DataFrame:
    """Movements and units per store, day and type."""
    return (
        moves.where(F.col("movement_date").isNotNull())
        .groupBy("store", "movement_date", "movement_type")
        .agg(F.count(F.lit(1)).alias("movements"), F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("qty"))
    )


def cancellation_rates(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Pickups, cancellations and the cancellation rate per ledger user."""
    f = with_markers(ledger, vocab)
    g = f.groupBy("user_name").agg(
        F.count_if(F.col("is_pickup") & ~F.col("is_cancel")).alias("pickups"),
        F.count_if("is_cancel").alias("cancellations"),
    )
    return g.where((F.col("pickups") + F.col("cancellations")) > 0).withColumn(
        "rate", ratio_or_null("cancellations", "pickups")
    )


def _window_days(col: str, as_of: dt.date, days: int) -> F.Column:
    a = F.lit(as_of).cast("date")
    return (F.col(col) > F.date_sub(a, days)) & (F.col(col) <= a)


def days_of_cover(balances: DataFrame, groups: DataFrame, as_of: dt.date, window_days: int = 30, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Balance divided by average daily units sold over the window ending at ``as_of``."""
    sold = (
        groups.where((F.col("movement_type") == vocab.sale_type) & _window_days("movement_date", as_of, window_days))
        .groupBy("variant_code")
        .agg(F.sum("qty").alias("sold"))
    )
    b = balances.select("variant_code", "balance").join(sold, "variant_code", "left")
    b = b.withColumn("sold", F.coalesce(F.col("sold"), F.lit(0.0)))
    b = b.withColumn("daily_rate", F.col("sold") / F.lit(float(window_days)))
    return b.withColumn("days_of_cover", F.when(F.col("daily_rate") > 0, F.col("balance") / F.col("daily_rate")))


def dead_stock(balances: DataFrame, groups: DataFrame, as_of: dt.date, days: int = 90, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Variants in stock without a sale in the ``days`` days up to ``as_of``."""
    sales = groups.where(
        (F.col("movement_type") == vocab.sale_type) & (F.col("qty") > 0) & (F.col("movement_date") <= F.lit(as_of))
    )
    last = sales.groupBy("variant_code").agg(F.max("movement_date").alias("last_sale_date"))
    stocked = balances.where(F.col("balance") > 0).select("variant_code", "product_code", "balance")
    idle = F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= F.date_sub(F.lit(as_of).cast("date"), days))
    return stocked.join(last, "variant_code", "left").where(idle)


def top_selling_variants(moves: DataFrame, k: int = 20, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The k variants with most units sold.

    Units per variant are summed exactly (partial aggregation collapses the
    ledger to one row per variant and partition before the shuffle), and
    ``orderBy().limit(k)`` keeps a per-partition top-k before the merge, so
    the answer is exact at the cost of an approximate one.
    """
    units = (
        moves.where(F.col("movement_type") == vocab.sale_type)
        .groupBy("variant_code")
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("units"))
    )
    top = units.orderBy(F.col("units").desc(), F.col("variant_code").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("variant_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "variant_code", "units")


def approx_distinct_variants(moves: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct variants sold per day, counted exactly in two aggregation steps.

    The first step keeps one row per (day, variant), deduplicated map-side
    before its shuffle; the second counts them per day.  Spark's
    HyperLogLog++ (``approx_count_distinct``) has no sparse mode, so at the
    small daily counts of a store a single register collision already
    exceeds a 5% error; the exact count costs one shuffle of distinct
    pairs, which grows with days x variants, not with ledger rows.
    """
    pairs = (
        moves.where((F.col("movement_type") == vocab.sale_type) & F.col("movement_date").isNotNull())
        .select("movement_date", "variant_code")
        .distinct()
    )
    return pairs.groupBy("movement_date").agg(F.count("variant_code").cast("double").alias("variants"))


def brand_net_sales_month(outflow: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Monthly units, revenue and gross profit per brand, returns netted against sales."""
    sale = F.col("movement_type") == vocab.sale_type
    ret = F.col("movement_type") == vocab.return_type

    def net(c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(sale, F.col(c))), F.lit(0.0)) - F.coalesce(F.sum(F.when(ret, F.col(c))), F.lit(0.0))

    g = outflow.groupBy(month_start("movement_date").alias("month_start"), "brand_name").agg(
        F.coalesce(F.sum(F.when(sale, F.col("qty"))), F.lit(0.0)).alias("sold_units"),
        F.coalesce(F.sum(F.when(ret, F.col("qty"))), F.lit(0.0)).alias("returned_units"),
        net("revenue").alias("net_revenue"),
        net("gross_profit").alias("net_gross_profit"),
    )
    return g.select(
        "month_start", "brand_name", "sold_units", "returned_units",
        (F.col("sold_units") - F.col("returned_units")).alias("net_units"), "net_revenue", "net_gross_profit",
    )
