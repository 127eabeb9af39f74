"""Stock on hand per size/colour variant, and the reports built on it.

Plan shape (``stock_report``): one ledger scan -> narrow cleaning filters ->
one aggregate per variant and kind of row (partial aggregation map-side,
so a hot variant such as the shopping bag is combined before the shuffle)
-> the inclusion rule as a window over those groups -> left join of the
much smaller per-variant result with the product dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import filled_variant, first_by_seq, month_start
from stockroom.operators.dimension import enrich_with_products
from stockroom.operators.ordering import running_sums_by_key
from stockroom.operators.ledger import (
    cancelled_order_numbers,
    classify_movements,
    drop_empty_placeholders,
    drop_stocktakes,
    fill_variant_code,
    keep_real_movements,
    stock_movements,
    superseded_inclusions,
    with_markers,
)
from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary

STOCK_COLUMNS = (
    "store",
    "product_code",
    "variant_code",
    "description",
    "unit",
    "group_name",
    "subgroup_name",
    "brand_name",
    "cost",
    "price",
    "balance",
    "cost_value",
    "retail_value",
    "color",
    "size",
    "last_user",
    "last_date",
    "last_time",
)


def cleaned_movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Ledger rows counted by the stock report, with the filled variant."""
    return stock_movements(ledger, vocab).select(
        "seq",
        "variant_code",
        "product_code",
        F.col("qty_in").cast("double").alias("qty_in"),
        F.col("qty_out").cast("double").alias("qty_out"),
        "movement_date",
        "history",
    )


# Columns whose first (arrival order) and last non-null value a variant reports.
FIRSTS = ("store", "description", "color", "size")
LASTS = (("user_name", "last_user"), ("movement_time", "last_time"))


def _seq_if(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), F.col("seq"))


def variant_groups(
    ledger: DataFrame,
    vocab: Vocabulary = DEFAULT,
    extra_keys: tuple[str, ...] = (),
    firsts: tuple[str, ...] = FIRSTS,
) -> DataFrame:
    """One aggregate of the counted rows per (variant, product, class).

    The class separates product-inclusion rows from all others, so the
    superseded-inclusion rule can be applied to groups afterwards instead
    of re-reading the ledger.  First and last values keep the ``seq`` they
    came from, so groups combine in arrival order.  Works on batch and
    streaming DataFrames alike.
    """
    f = with_markers(ledger, vocab)
    f = f.where(~F.col("is_stocktake") & ((F.col("qty_in") > 0) | (F.col("qty_out") > 0)))
    f = f.withColumns(
        {
            "variant_code": filled_variant("variant_code", "product_code", vocab),
            "cls": F.when(F.col("is_product_inclusion"), F.lit("product_inclusion")).otherwise(F.lit("other")),
            "grade_row": F.col("is_variant_inclusion") & F.col("product_code").isNotNull(),
        }
    )
    aggs = [
        F.sum("qty_in").cast("decimal(28,3)").alias("sum_in"),
        F.sum("qty_out").cast("decimal(28,3)").alias("sum_out"),
        F.max("movement_date").alias("last_date"),
        F.max("grade_row").alias("has_grade"),
        F.min("seq").alias("product_seq"),
    ]
    for c in firsts:
        aggs += [F.min_by(c, _seq_if(c)).alias(c), F.min(_seq_if(c)).alias(f"{c}_seq")]
    for c, out in LASTS:
        aggs += [F.max_by(c, _seq_if(c)).alias(out), F.max(_seq_if(c)).alias(f"{out}_seq")]
    return f.groupBy(*extra_keys, "variant_code", "product_code", "cls").agg(*aggs)


def combine_variant_groups(
    groups: DataFrame,
    vocab: Vocabulary = DEFAULT,
    clip_placeholders: bool = True,
    extra_keys: tuple[str, ...] = (),
    firsts: tuple[str, ...] = FIRSTS,
) -> DataFrame:
    """Per-variant stock from :func:`variant_groups`, with the inclusion rule applied.

    Product-inclusion groups of products that have a variant inclusion are
    dropped (a window over each product's groups, so the ledger is read
    once), then each variant's groups combine: sums add up, first values
    follow the smallest ``seq``.
    """
    # Groups without a product are spread by variant; the rule never drops them.
    product = Window.partitionBy(F.col("product_code").isNull(), F.coalesce("product_code", "variant_code"))
    superseded = (F.col("cls") == "product_inclusion") & F.col("product_code").isNotNull() & F.col("_graded")
    live = groups.withColumn("_graded", F.max("has_grade").over(product)).where(~superseded).drop("_graded")
    aggs = [
        F.sum("sum_in").alias("sum_in"),
        F.sum("sum_out").alias("sum_out"),
        F.max("last_date").alias("last_date"),
        F.min_by("product_code", F.when(F.col("product_code").isNotNull(), F.col("product_seq"))).alias("product_code"),
    ]
    aggs += [F.min_by(c, F.col(f"{c}_seq")).alias(c) for c in firsts]
    aggs += [F.max_by(out, F.col(f"{out}_seq")).alias(out) for _, out in LASTS]
    v = live.groupBy(*extra_keys, "variant_code").agg(*aggs)
    raw = F.coalesce(F.col("sum_in"), F.lit(0)) - F.coalesce(F.col("sum_out"), F.lit(0))
    out = v.withColumn("raw_balance", raw.cast("double")).withColumn(
        "balance", F.greatest(F.col("raw_balance"), F.lit(0.0))
    )
    if clip_placeholders:
        out = drop_empty_placeholders(out, vocab)
    return out


def variant_balances(ledger: DataFrame, vocab: Vocabulary = DEFAULT, clip_placeholders: bool = True) -> DataFrame:
    """Per-variant stock before the catalog join, from one scan of the ledger.

    Sums in exact decimals; first store/product/description/colour/size and
    last user/time follow arrival order (``seq``), skipping nulls per
    column.  ``balance`` is clipped at zero once, on the total; placeholder
    variants at zero are dropped.  The heavy aggregate is one shuffle with
    map-side partial aggregation; the inclusion rule runs on its output.
    """
    return combine_variant_groups(variant_groups(ledger, vocab), vocab, clip_placeholders)


def stock_report_from_balances(per_variant: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Join catalog attributes to per-variant balances and value them."""
    attrs = ["unit", "group_name", "subgroup_name", "brand_name", "cost", "price"]
    if dim is None:
        enriched = per_variant.select("*", *[F.lit(None).cast("string").alias(a) for a in attrs])
    else:
        enriched = enrich_with_products(per_variant, dim, attrs)
    cost = F.col("cost").cast("double")
    price = F.col("price").cast("double")
    return enriched.select(
        "store",
        "product_code",
        "variant_code",
        "description",
        F.col("unit").cast("string").alias("unit"),
        F.col("group_name").cast("string").alias("group_name"),
        F.col("subgroup_name").cast("string").alias("subgroup_name"),
        F.col("brand_name").cast("string").alias("brand_name"),
        cost.alias("cost"),
        price.alias("price"),
        F.col("balance"),
        (F.col("balance") * F.coalesce(cost, F.lit(0.0))).alias("cost_value"),
        (F.col("balance") * F.coalesce(price, F.lit(0.0))).alias("retail_value"),
        "color",
        "size",
        "last_user",
        "last_date",
        "last_time",
    )


def stock_report(ledger: DataFrame, dim: DataFrame | None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Stock on hand and its cost and retail value per variant, with catalog attributes.

    ``dim`` is the product dimension (``catalog.product_dimension``); with
    ``None`` the catalog columns are null and the values are 0.
    """
    return stock_report_from_balances(variant_balances(ledger, vocab), dim)


def stock_as_of(ledger: DataFrame, dim: DataFrame | None, as_of, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The stock report as it stood at the end of ``as_of`` (null dates excluded).

    The date filter is a plain comparison on ``movement_date`` and is pushed
    into the Parquet scan (row-group skipping, partition pruning when the
    ledger is partitioned by month).
    """
    cut = ledger.where(F.col("movement_date") <= F.lit(as_of).cast("date"))
    return stock_report(cut, dim, vocab)


def stock_summary(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Counts of variants (total, real, placeholder, in stock, at zero) and total units."""
    v = variant_balances(ledger, vocab)
    placeholder = F.col("variant_code").contains(vocab.placeholder_suffix)
    return v.agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_if(~placeholder).alias("real_variants"),
        F.count_if(placeholder).alias("placeholder_variants"),
        F.count_if(F.col("balance") > 0).alias("in_stock"),
        F.count_if(F.col("balance") == 0).alias("at_zero"),
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("total_units"),
    )


def negative_stock(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Variants whose unclipped balance is below zero."""
    v = variant_balances(ledger, vocab, clip_placeholders=False)
    return v.where(F.col("raw_balance") < 0).select("variant_code", "product_code", "raw_balance", "last_date")


def stock_by_store(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Stock per (store, variant), stores kept apart (null store is its own group).

    The same one-scan group aggregate as the stock report, keyed by store
    too; the inclusion rule still looks at a product's rows in every store.
    """
    firsts = tuple(c for c in FIRSTS if c != "store")
    groups = variant_groups(ledger, vocab, extra_keys=("store",), firsts=firsts)
    per = combine_variant_groups(groups, vocab, extra_keys=("store",), firsts=firsts)
    return per.select("store", "variant_code", "product_code", "balance", "last_date")


def stock_value_rollup(stock: DataFrame, by: str) -> DataFrame:
    """Units, cost value and retail value of the stock report rolled up by one attribute."""
    return stock.groupBy(by).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("balance").alias("units"),
        F.sum("cost_value").alias("cost_value"),
        F.sum("retail_value").alias("retail_value"),
    )


def exact_balances(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Balance of each variant after every counted movement, in arrival order.

    A keyed running sum that splits hot variants across partitions
    (:func:`running_sums_by_key`), so the shopping bag's movements are not
    summed in a single task.
    """
    rows = stock_movements(ledger, vocab).select("seq", "variant_code", "movement_date", "qty_in", "qty_out")
    delta = F.coalesce(F.col("qty_in"), F.lit(0)) - F.coalesce(F.col("qty_out"), F.lit(0))
    out = running_sums_by_key(rows, "variant_code", "seq", {"running_balance": delta})
    return out.select("seq", "variant_code", "movement_date", "running_balance")


def running_balances(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """:func:`exact_balances` with the balance as a double."""
    return exact_balances(ledger, vocab).withColumn("running_balance", F.col("running_balance").cast("double"))


def stockout_intervals(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Maximal runs of consecutive movements with running balance <= 0, per variant.

    Gaps and islands: a row's run id is the number of positive-balance rows
    up to it in its variant (a second keyed running sum); the runs are then
    one aggregate, combined map-side.
    """
    rb = exact_balances(ledger, vocab).withColumn("_out", F.col("running_balance") <= 0)
    numbered = running_sums_by_key(rb, "variant_code", "seq", {"_run": F.when(F.col("_out"), 0).otherwise(1)})
    runs = numbered.where("_out").groupBy("variant_code", "_run").agg(
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.min_by("movement_date", "seq").alias("start_date"),
        F.max_by("movement_date", "seq").alias("end_date"),
        F.count(F.lit(1)).alias("movements"),
        F.min("running_balance").cast("double").alias("min_balance"),
    )
    return runs.select("variant_code", "start_seq", "end_seq", "start_date", "end_date", "movements", "min_balance")


def month_end_balances(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Month-end balance of every variant from its first movement month to the ledger's last.

    Monthly net movements are aggregated first, in exact decimals, then the
    missing months are generated per variant with ``sequence`` and a running
    sum over the (small) variant x month grid gives the balances.
    """
    return month_ends(monthly_movements(ledger, vocab)).drop("product_code")


def monthly_movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Counted movements and their net units per variant and month (null without a date), and the first product code.

    Written once, since its readers need it several times.
    """
    delta = F.coalesce(F.col("qty_in"), F.lit(0)) - F.coalesce(F.col("qty_out"), F.lit(0))
    monthly = stock_movements(ledger, vocab).groupBy("variant_code", month_start("movement_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(delta).alias("net"),
        first_by_seq("product_code").alias("product_code"),
        F.min(_seq_if("product_code")).alias("product_seq"),
    )
    return materialize(monthly, "monthly-movements")


def month_ends(monthly: DataFrame) -> DataFrame:
    """Month-end balances from :func:`monthly_movements`, with each variant's first product code."""
    dated = monthly.where(F.col("month_start").isNotNull())
    last_month = dated.agg(F.max("month_start")).scalar()
    first = monthly.groupBy("variant_code").agg(F.min("month_start").alias("first_month"), F.min_by("product_code", "product_seq").alias("product_code"))
    grid = first.where(F.col("first_month").isNotNull()).select(
        "variant_code",
        "product_code",
        F.explode(F.sequence("first_month", last_month, F.expr("interval 1 month"))).alias("month_start"),
    )
    filled = grid.join(dated.drop("product_code", "product_seq"), ["variant_code", "month_start"], "left")
    w = Window.partitionBy("variant_code").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raw = F.sum(F.coalesce(F.col("net"), F.lit(0))).over(w)
    return filled.select(
        "variant_code",
        "month_start",
        F.coalesce(F.col("movements"), F.lit(0)).cast("bigint").alias("movements"),
        raw.cast("double").alias("raw_balance"),
        "product_code",
    ).select("variant_code", "month_start", "movements", "raw_balance", F.greatest("raw_balance", F.lit(0.0)).alias("balance"), "product_code")


def turnover_by_group(ledger: DataFrame, dim: DataFrame, outflow: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Cost of goods sold over average stock value per product group and month.

    ``outflow`` is the outflow table of ``ledger``.  A month's stock value is
    the average of its opening and closing value at today's cost.  Balances
    are added up per product before they meet the catalog.
    """
    units = month_ends(monthly_movements(ledger, vocab)).groupBy("month_start", "product_code").agg(F.sum("balance").alias("balance"))
    valued = enrich_with_products(units, dim, ["group_name", "cost"])
    value = F.col("balance") * F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    closing = valued.groupBy("month_start", "group_name").agg(F.sum(value).alias("closing_value"))
    cost = F.when(F.col("movement_type") == vocab.return_type, -F.col("total_cost")).otherwise(F.col("total_cost"))
    sold = outflow.groupBy(month_start("movement_date").alias("month_start"), "group_name").agg(F.sum(cost).alias("cogs"))
    # A closing value also opens the next month, if that month has rows of its own.
    zero = F.lit(0.0)
    parts = closing.select("month_start", "group_name", zero.alias("cogs"), zero.alias("opening_value"), "closing_value", F.lit(True).alias("own"))
    parts = parts.union(closing.select(F.add_months("month_start", 1), "group_name", zero, "closing_value", zero, F.lit(False)))
    parts = parts.union(sold.select("month_start", "group_name", "cogs", zero, zero, F.lit(True)))
    sums = [F.sum(c).alias(c) for c in ("cogs", "opening_value", "closing_value")]
    out = parts.groupBy("month_start", "group_name").agg(*sums, F.max("own").alias("own")).where("own").drop("own")
    out = out.withColumn("average_value", (F.col("opening_value") + F.col("closing_value")) / 2)
    return out.withColumn("turnover", F.when(F.col("average_value") > 0, F.col("cogs") / F.col("average_value")))


def age_layers(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The receipts that the units in stock came from, first in, first out.

    What is left came in last: a receipt keeps the part of the stock that the
    receipts after it don't cover.  Those are the variant's total less a
    running sum, which splits hot variants across tasks.  Stock beyond all
    receipts (from negative issues) has a row without a receipt.  Units add
    up to the variant's stock exactly.
    """
    moves = stock_movements(ledger, vocab).select("seq", "variant_code", "movement_date", "qty_in", "qty_out")
    moves = materialize(moves, "counted-movements")
    received, issued = (F.coalesce(F.sum(c), F.lit(0)) for c in ("qty_in", "qty_out"))
    receipts = moves.where(F.col("qty_in") > 0)
    on_hand = moves.groupBy("variant_code").agg((received - issued).alias("on_hand"), F.coalesce(F.sum(F.when(F.col("qty_in") > 0, F.col("qty_in"))), F.lit(0)).alias("received"))
    on_hand = on_hand.where(F.col("on_hand") > 0)
    summed = running_sums_by_key(receipts.select("seq", "variant_code", "movement_date", "qty_in"), "variant_code", "seq", {"so_far": F.col("qty_in")})
    left = F.least(F.col("qty_in"), F.col("on_hand") - (F.col("received") - F.col("so_far")))
    layers = summed.join(on_hand, "variant_code").select("variant_code", "seq", F.col("movement_date").alias("received_on"), left.alias("units"))
    rest = on_hand.select("variant_code", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("date").alias("received_on"), (F.col("on_hand") - F.col("received")).alias("units"))
    today = ledger.agg(F.max("movement_date")).scalar()
    out = layers.where(F.col("units") > 0).union(rest.where(F.col("units") > 0))
    return out.select("variant_code", "seq", "received_on", F.col("units").cast("double").alias("units"), F.datediff(today, "received_on").alias("age_days"))


def ledger_audit(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Rows affected by each cleaning and classification rule, in pipeline order.

    Rules that look at the same rows share one aggregate.
    """
    flagged = with_markers(ledger, vocab)
    moving = F.coalesce((F.col("qty_in") > 0) | (F.col("qty_out") > 0), F.lit(False))
    blank = F.col("variant_code").isNull() | (F.col("variant_code") == "")
    kept = fill_variant_code(keep_real_movements(drop_stocktakes(ledger, vocab)), vocab)
    placeholder_zero = F.col("variant_code").contains(vocab.placeholder_suffix) & (F.col("balance") == 0)
    moves = classify_movements(ledger, vocab)
    kept_row = ~F.col("is_stocktake") & moving
    shared = [
        flagged.agg(
            F.count_if("is_stocktake").alias("stocktakes"),
            F.count_if(~F.col("is_stocktake") & ~moving).alias("empty_rows"),
            F.count_if(kept_row & blank).alias("blank_variants"),
        ),
        superseded_inclusions(kept, vocab).agg(F.count(F.lit(1)).alias("superseded_inclusions")),
        variant_balances(ledger, vocab, clip_placeholders=False).agg(F.count_if(placeholder_zero).alias("empty_placeholders")),
        cancelled_order_numbers(ledger, vocab).agg(F.count(F.lit(1)).alias("cancelled_orders")),
        moves.agg(
            F.count_if(F.col("movement_type") == vocab.sale_type).alias("sale_rows"),
            F.count_if(F.col("movement_type") == vocab.return_type).alias("return_rows"),
        ),
    ]
    out, rule_no = None, 0
    for counts in shared:
        rows = []
        for rule in counts.columns:
            rule_no += 1
            rows.append(F.struct(F.lit(rule).alias("rule"), F.lit(rule_no).alias("rule_no"), F.col(rule).alias("row_count")))
        part = counts.select(F.inline(F.array(*rows)))
        out = part if out is None else out.unionByName(part)
    return out
