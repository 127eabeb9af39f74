"""Products bought together: pairs that share sale orders, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary

BLOCK = 256  # products of one order compared in one task


def bought_together(moves: DataFrame, vocab: Vocabulary = DEFAULT, block: int = BLOCK) -> DataFrame:
    """Every pair of products that shares at least one order, from classified ledger rows.

    An order's basket is the set of its products.  A large basket is cut into
    blocks, and each pair of blocks meets under a key of its own, so an order
    number shared by many products doesn't land in one task.  ``lift`` is
    above 1 for products that meet more often than by chance.
    """
    sold = moves.where((F.col("movement_type") == vocab.sale_type) & F.col("order_no").isNotNull() & F.col("product_code").isNotNull())
    items = materialize(sold.select("order_no", "product_code").distinct(), "baskets")
    sizes = items.groupBy("order_no").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = items.join(sizes, "order_no").withColumn("own", F.pmod(F.xxhash64("product_code"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("order_no", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product_code")
    a, b = (dealt.withColumnsRenamed({"product_code": f"product_{side}", "own": f"own_{side}"}) for side in "ab")
    met = a.join(b, ["order_no", "low", "high"]).where("product_a < product_b and (low = high or own_a != own_b)")
    pairs = met.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    each = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(each.select(F.col("product_code").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    total = sizes.agg(F.count(F.lit(1))).scalar()
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
