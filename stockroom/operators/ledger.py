"""Stock-ledger operators: movement markers, cleaning rules and outflow classification.

The ledger's movement kind is free text in ``history``; every rule here
is a substring test on its upper-cased form (accents kept).  The
operators are narrow transformations except where noted, so a ledger
scan feeds them without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import filled_variant, has_marker
from stockroom.settings import DEFAULT, Vocabulary

# Flag columns added by :func:`with_markers`.
MARKER_FLAGS = (
    "is_stocktake",
    "is_product_inclusion",
    "is_variant_inclusion",
    "is_pos_sale",
    "is_pickup",
    "is_return",
    "is_cancel",
)


def with_markers(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Add one boolean per history marker (null history matches nothing)."""
    h = F.col("history")
    return ledger.withColumns(
        {
            "is_stocktake": has_marker(h, vocab.stocktake_marker),
            "is_product_inclusion": has_marker(h, vocab.product_inclusion_markers),
            "is_variant_inclusion": has_marker(h, vocab.variant_inclusion_markers),
            "is_pos_sale": has_marker(h, vocab.pos_sale_marker),
            "is_pickup": has_marker(h, vocab.pickup_marker),
            "is_return": has_marker(h, vocab.return_marker),
            "is_cancel": has_marker(h, vocab.cancel_marker),
        }
    )


def drop_stocktakes(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Remove stocktake rows (history contains BALAN); null history stays."""
    return ledger.where(~has_marker("history", vocab.stocktake_marker))


def keep_real_movements(ledger: DataFrame) -> DataFrame:
    """Keep rows that move stock: qty_in > 0 or qty_out > 0 (nulls do not count)."""
    return ledger.where((F.col("qty_in") > 0) | (F.col("qty_out") > 0))


def fill_variant_code(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Replace blank variant codes by the product's placeholder variant."""
    return ledger.withColumn("variant_code", filled_variant("variant_code", "product_code", vocab))


def drop_superseded_inclusions(rows: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Drop product-inclusion rows of products that also have a variant-inclusion row.

    Only the (rare) product-inclusion rows take part in the anti-join, so the
    bulk of the ledger is never shuffled for this rule.  The set of products
    with a variant inclusion is pre-aggregated (``distinct``) before its
    shuffle, so a hot product contributes one row.  Null codes never match.
    """
    cols = rows.columns
    is_pi = has_marker("history", vocab.product_inclusion_markers)
    is_vi = has_marker("history", vocab.variant_inclusion_markers)
    graded = rows.where(is_vi & F.col("product_code").isNotNull()).select("product_code").distinct()
    inclusions = rows.where(is_pi).join(graded, "product_code", "left_anti").select(*cols)
    return rows.where(~is_pi).unionByName(inclusions)


def superseded_inclusions(rows: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The product-inclusion rows :func:`drop_superseded_inclusions` removes."""
    is_pi = has_marker("history", vocab.product_inclusion_markers)
    is_vi = has_marker("history", vocab.variant_inclusion_markers)
    graded = rows.where(is_vi & F.col("product_code").isNotNull()).select("product_code").distinct()
    return rows.where(is_pi).join(graded, "product_code", "left_semi")


def stock_movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Ledger rows that count toward stock balances.

    Stocktakes dropped, rows without a positive quantity dropped, variant
    filled, superseded product inclusions dropped.
    """
    kept = keep_real_movements(drop_stocktakes(ledger, vocab))
    return drop_superseded_inclusions(fill_variant_code(kept, vocab), vocab)


def cancelled_order_numbers(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct ``order_no`` of rows whose history contains CANC (null included)."""
    return ledger.where(has_marker("history", vocab.cancel_marker)).select("order_no").distinct()


def typed_movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Candidate sales and returns before the cancellation check, from one scan.

    Adds ``movement_type``, ``qty`` and ``needs_check``.  A row meeting both
    rules yields two rows.
    """
    flagged = with_markers(ledger, vocab)
    sale_candidate = F.col("is_pos_sale") | (F.col("is_pickup") & ~F.col("is_cancel"))
    return_candidate = F.col("is_return") & ~F.col("is_cancel")
    sale = F.struct(F.lit(vocab.sale_type).alias("movement_type"), F.col("qty_out").alias("qty"), (~F.col("is_pos_sale")).alias("needs_check"))
    returned = F.struct(F.lit(vocab.return_type).alias("movement_type"), F.col("qty_in").alias("qty"), F.lit(True).alias("needs_check"))
    types = F.array_compact(F.array(F.when(sale_candidate, sale), F.when(return_candidate, returned)))
    return flagged.where(sale_candidate | return_candidate).select(*ledger.columns, F.inline(types))


NULL_ORDERS = 64  # keys that share the rows without an order number


def order_key(spread_by: Column) -> Column:
    """A join key for :func:`cancelled_keys`, never null.

    Rows without an order number, and those that need no check, are spread by
    ``spread_by`` instead of meeting in one task.
    """
    without_order = F.concat(F.lit("?"), F.pmod(spread_by, F.lit(NULL_ORDERS)).cast("string"))
    return F.when(~F.col("needs_check"), F.concat(F.lit("-"), spread_by.cast("string"))).otherwise(F.coalesce(F.concat(F.lit("="), F.col("order_no")), without_order))


def cancelled_keys(cancelled: DataFrame) -> DataFrame:
    """The :func:`order_key` values that cancelled orders take; a null order number cancels null ones."""
    nulls = F.array(*[F.lit(f"?{i}") for i in range(NULL_ORDERS)])
    keys = F.when(F.col("order_no").isNull(), nulls).otherwise(F.array(F.concat(F.lit("="), F.col("order_no"))))
    return cancelled.select(F.explode(keys).alias("order_key"), *[c for c in cancelled.columns if c != "order_no"])


def classify_movements(ledger: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Row-level sales and returns after the cancellation rules.

    * sale (``VENDA``, qty = qty_out): history contains VENDA PDV (even if
      cancelled), or contains RETIRADA without CANC and its order is not
      cancelled;
    * return (``DEVOLUCAO``, qty = qty_in): contains DEVOLUÇÃO (accented
      only) without CANC and its order is not cancelled.

    A row meeting both rules yields two rows.  Only the pickup and return
    candidates go through the anti-join against the cancelled orders, so
    point-of-sale sales are never shuffled.
    """
    typed = typed_movements(ledger, vocab)
    checked = typed.where("needs_check").withColumn("order_key", order_key(F.xxhash64("seq")))
    checked = checked.join(cancelled_keys(cancelled_order_numbers(ledger, vocab)), "order_key", "left_anti").drop("order_key")
    return typed.where(~F.col("needs_check")).unionByName(checked).drop("needs_check")


def select_sales(moves: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The sale rows of :func:`classify_movements` (type VENDA, qty = qty_out)."""
    return moves.where(F.col("movement_type") == vocab.sale_type)


def select_returns(moves: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The return rows of :func:`classify_movements` (type DEVOLUCAO, qty = qty_in)."""
    return moves.where(F.col("movement_type") == vocab.return_type)


def drop_empty_placeholders(per_variant: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Remove placeholder variants (code containing the suffix) whose balance is 0."""
    return per_variant.where(
        ~(F.col("variant_code").contains(vocab.placeholder_suffix) & (F.col("balance") == 0))
    )
