"""Mix the sources of a corpus to target weights, in exact quotas of shuffled blocks.

Each source's documents are dealt at random into blocks.  A source's target
decides how often the mix takes each of its blocks.  A binary tree then
splits all taken blocks among the output shards: at every node a random half
goes either way, so each shard's share of each source follows the
multivariate hypergeometric law and the quotas stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.textbuffer import document_id, unused_name
from stockroom.session import materialize

BLOCKS = 4096  # over all sources; each has one at least
WORD = r"[^\x20\x09-\x0D]+"
MOST = 3  # times that a document may be taken
SPLITS = 64  # tasks that may write one output shard


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST) -> DataFrame:
    """The target of each source, from source and source_size.

    Sources in the order of their code points, null last, weigh ``weights``
    in turn and share the sum of all sizes.  No target exceeds ``most`` times
    its source's size; the others share the excess by weight.  Adds no
    (the source's number), weight and target.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    out = sizes.withColumn("no", F.row_number().over(every))
    out = out.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("no") - 1, F.lit(len(weights))) + 1))
    # Sources reach their bound in the order of bound / weight; the rest shares by weight what those leave.
    cap = F.col("source_size") * most
    order = Window.orderBy(cap / F.col("weight"), "no")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    out = out.withColumn("level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after))
    out = out.withColumn("free", F.col("level") * F.col("weight") < cap)
    shared = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.withColumn("target", F.when(F.col("free"), shared * F.col("weight")).otherwise(cap).cast("double")).drop("level", "free")


def planned(docs: DataFrame, shards: int = 32, seed: int = 11, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document (doc_id, text, source), and into which output shards.

    Sizes are words; null and empty texts have none.  Returns doc_id, id (for
    a row without doc_id, a number made from its text), source,
    size, source_size, target, times (0 to ``MOST``), taken (words) and
    output_shards (one per time).  What a source yields stays within its
    smallest untaken documents of its target.  ``seed`` and the ids decide
    everything, so reruns agree; rows with equal ids are taken alike.
    """
    rows = docs.select(F.col("doc_id").cast("long"), document_id().alias("id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows.withColumn("key", F.xxhash64("id", F.lit(seed))), "sized")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    every = F.sum("source_size").over(Window.partitionBy())
    targets = targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.lit(BLOCKS) * F.col("source_size") / F.greatest(every, F.lit(1)))))
    passes = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST))).otherwise(0)
    targets = materialize(targets.withColumn("passes", passes.cast("int")).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")), "targets")

    def dealt_by(table: DataFrame) -> DataFrame:
        """All rows with what ``table`` says of their source; it is read from files, so Spark knows it to be small."""
        return rows.join(table, rows["source"].eqNullSafe(table["source"])).drop(table["source"]).withColumn("block", F.pmod("key", "blocks"))

    # Whole blocks up to the rest of the target, then documents of the next block, then small ones that still fit.
    sums = dealt_by(targets).groupBy("no", "block", "rest").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("start", F.sum("words").over(Window.partitionBy("no").orderBy("block")) - F.col("words"))
    cut = sums.where("start <= rest and start + words > rest").select("no", F.col("block").alias("last"), "start")
    limits = materialize(targets.join(cut, "no", "left").withColumn("last", F.coalesce("last", "blocks")), "limits")
    dealt = materialize(dealt_by(limits), "dealt")
    # A block grows with the corpus, so its running sum is taken in cells.
    edge = dealt.where("block = last and size > 0").withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)))
    cells = edge.groupBy("no", "cell").agg(F.sum("size").alias("words"))
    cells = cells.select("no", "cell", (F.sum("words").over(Window.partitionBy("no").orderBy("cell")) - F.col("words")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("no", "cell").orderBy("key"))
    edge = edge.join(cells, ["no", "cell"]).withColumn("sum", F.col("start") + F.col("before") + within)
    chosen = edge.where("sum <= rest").select("no", "key", "size")
    reached = edge.groupBy("no").agg(F.coalesce(F.max(F.when(F.col("sum") <= F.col("rest"), F.col("sum"))), F.first("start")).alias("sum"))
    reached = materialize(reached, "reached")
    open_ = dealt.where("size > 0 and block >= last").join(chosen.select("no", "key"), ["no", "key"], "left_anti").join(reached, "no").where("size <= rest - sum")
    classes = open_.groupBy("no", "rest", "sum", F.floor(F.log2("size") * 4).alias("class")).agg(F.min(F.struct("key", "size")).alias("x"))
    classes = classes.groupBy("no", "rest", "sum").agg(F.sort_array(F.collect_list(F.struct("x.size", "x.key")), asc=False).alias("xs"))
    start = F.struct((F.col("rest") - F.col("sum")).alias("gap"), F.expr("cast(array() as array<bigint>)").alias("keys"))
    fill = F.aggregate("xs", start, lambda a, x: F.when(x["size"] <= a["gap"], F.struct((a["gap"] - x["size"]).alias("gap"), F.array_append(a["keys"], x["key"]).alias("keys"))).otherwise(a))
    extra = chosen.select("no", "key").union(classes.select("no", F.explode(fill["keys"]).alias("key"))).distinct().withColumn("picked", F.lit(True))
    dealt = dealt.join(extra, ["no", "key"], "left")
    times = F.col("passes") + ((F.col("block") < F.col("last")) & (F.col("rest") > 0) | F.coalesce("picked", F.lit(False))).cast("int")
    dealt = dealt.withColumn("times", F.when(F.col("size") > 0, times).otherwise(F.col("passes")))

    # Every block has a place for each time that it can be taken; the tree deals these places out.
    quota = targets.select("no", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "passes")
    quota = quota.select("no", "block", F.explode(F.sequence(F.lit(0), "passes")).alias("pass")).withColumn("node", F.lit(0))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("node")
        rank = F.row_number().over(node.orderBy(F.xxhash64("no", "block", "pass", F.lit(seed + level)), "no", "block", "pass"))
        quota = quota.withColumn("node", F.col("node") * 2 + (2 * rank > F.count(F.lit(1)).over(node)).cast("int"))
    places = quota.groupBy("no", "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("pass", "node"))), lambda x: F.pmod(x["node"], F.lit(shards))).alias("places"))
    return dealt.join(places, ["no", "block"]).select(
        "doc_id", "id", "source", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"),
        F.slice("places", F.lit(1), F.col("times")).alias("output_shards"),
    )


def mixed(docs: DataFrame, shards: int = 32, seed: int = 11) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns, grouped by output shard and shuffled in each.

    A shard is written by up to ``SPLITS`` tasks, fewer if it is small.
    """
    key, source, time, shard = (unused_name(docs, name) for name in ("mix_id", "mix_source", "mix_time", "mix_shard"))
    plan = planned(docs, shards, seed).select(F.col("id").alias(key), F.col("source").alias(source), F.posexplode("output_shards").alias(time, shard)).distinct()
    out = docs.join(plan, (document_id() == F.col(key)) & F.col("source").eqNullSafe(F.col(source)))
    order = F.xxhash64(key, time, F.lit(seed))
    return out.repartition(shard, F.pmod(order, F.lit(SPLITS))).sortWithinPartitions(shard, order).drop(key, source, time, shard)
