"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's best rows of its own label.

Scores are exact inner products of whole numbers.  Each vector is reduced
modulo several small primes; the products of these residues fit single
precision without rounding, so fast matrix multiplication gives every score
modulo each prime, and Chinese remaindering restores the signed score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.vectors import FINITE, matrix
from stockroom.session import materialize

PRIMES = [251, 241, 239, 233, 229, 227, 223, 211, 199]
EXACT = 2**24 // 125**2  # products of residues that single precision adds without rounding
PARTS = 32  # tasks that share the rows for one block of anchors
ANCHORS = 8192  # in a block
STEP = 1024  # rows and anchors multiplied at once
LARGEST = 2.0**62  # squared length of a vector


def residue(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``, from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return (x + half) % prime - half


def exact_scores(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their residues for the first primes.

    Exact if twice their size is below the product of these primes.
    """
    digits: list[np.ndarray] = []
    score, weight = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for prime, x, y in zip(PRIMES, a, b):
        left = np.zeros(score.shape, np.int32)
        for i in range(0, x.shape[1], EXACT):
            left += residue((x[:, i : i + EXACT] @ y[:, i : i + EXACT].T).astype(np.int32), prime)
        # Mixed radix: what the earlier digits leave, divided by the earlier primes.
        for digit, earlier in zip(digits, PRIMES):
            left = residue((residue(left, prime) - digit) * pow(earlier, -1, prime), prime)
        digits.append(residue(left, prime))
        score += digits[-1] * np.int64(weight)
        weight = (weight * prime + 2**63) % 2**64 - 2**63
    return score


class Best:
    """The ``k`` best rows of each search so far; rows arrive by rising id, so a later one must score higher."""

    def __init__(self, searches: int, k: int):
        self.k, self.bar = k, np.full(searches, -(2**63), np.int64)
        self.search, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        search, score, id_ = (np.concatenate(x) for x in ((self.search, search), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, search))
        rank = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        self.search, self.score, self.id = (x[order[rank < self.k]] for x in (search, score, id_))
        last = order[rank == self.k - 1]
        self.bar[search[last]] = score[last]


def search(rows: DataFrame, anchors: DataFrame, k: int, same: bool, scale: float, primes: int, width: int) -> DataFrame:
    """The ``k`` best rows for each anchor and range of scores, of the anchor's label (``same``) or of others.

    ``anchors`` have an array ``ranges`` of (low, high).  Returns anchor_id,
    place (of the range), id and score.  Every anchor meets every row: each
    row is sent once for a block of anchors and each anchor to ``PARTS``
    tasks, which read their rows in a stream.
    """
    blocks = -(-anchors.count() // ANCHORS) or 1
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(PARTS)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    rows = rows.withColumn("ranges", F.lit(None).cast("array<struct<low:long,high:long>>"))
    dealt = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), block.alias("block"), F.lit(False).alias("is_row"), *rows.columns)
    dealt = dealt.union(rows.select(part, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.lit(True), *rows.columns))
    cell = (F.col("block") * PARTS + F.col("part")).cast("int")
    dealt = dealt.repartitionById(blocks * PARTS, cell).drop("part", "block").sortWithinPartitions("is_row", "vec_id", "label", "embedding")

    def residues(column: pa.ListArray) -> list[np.ndarray]:
        x = np.floor(scale * matrix(column, width).astype(np.float64)).astype(np.int64)
        return [residue(x, prime).astype(np.float32) for prime in PRIMES[:primes]]

    def first_of_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if batch.num_rows:
                is_row, id_ = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
                new = np.concatenate(([before != (is_row[0], id_[0])], (is_row[1:] != is_row[:-1]) | (id_[1:] != id_[:-1])))
                before = (is_row[-1], id_[-1])
                yield batch.filter(pa.array(new))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, best = [], None
        for batch in first_of_id(batches):
            is_row = batch.column(0).to_numpy(zero_copy_only=False)
            held.append(batch.slice(0, int((~is_row).sum())))
            batch = batch.slice(held[-1].num_rows)
            if not batch.num_rows:
                continue
            if best is None:
                own = pa.Table.from_batches(held).combine_chunks()
                if not own.num_rows:
                    return
                ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
                ranges = own["ranges"].combine_chunks()
                first = ranges.offsets.to_numpy()
                low, high = (ranges.values.field(c).to_numpy() for c in ("low", "high"))
                of = np.repeat(np.arange(len(ids)), np.diff(first))
                vectors, best = residues(own["embedding"].combine_chunks()), Best(len(of), k)
            for i in range(0, batch.num_rows, STEP):
                some = batch.slice(i, STEP)
                row_id, row_label, others = some.column(1).to_numpy(), some.column(2).to_numpy(), residues(some.column(3))
                for j in range(0, len(ids), STEP):
                    scores = exact_scores([x[j : j + STEP] for x in vectors], others)
                    fit = (labels[j : j + STEP, None] == row_label) == same
                    fit &= ids[j : j + STEP, None] != row_id
                    start, end = first[j], first[min(j + STEP, len(ids))]
                    for a in range(start, end, STEP):
                        which = slice(a, min(a + STEP, end))
                        score = scores[of[which] - j]
                        good = fit[of[which] - j] & (score >= low[which, None]) & (score <= high[which, None]) & (score > best.bar[which, None])
                        at, row = np.nonzero(good)
                        if len(at):
                            best.add(at + a, score[at, row], row_id[row])
        if best is not None:
            anchor = of[best.search]
            columns = [ids[anchor], (best.search - first[anchor]).astype(np.int32), best.id, best.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "place", "id", "score"])

    found = dealt.mapInArrow(compare, "anchor_id long, place int, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column | str, positives: int = 5, negatives: int = 5, scale: float = 256, least: int = 80) -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; rows that meet the condition
    ``anchor`` are anchors.  Components become floor(``scale`` * x), and a
    row's score is its inner product with the anchor.  Higher scores come
    first, then smaller ids.  An anchor's positives are its first other rows
    of the same label; a positive's negatives are the first rows of other
    labels that score from ``least`` percent of the positive's score up to
    all of it, so a positive below zero has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows with a null id, label or vector,
    or a null or non-finite component, take no part, nor do vectors too long
    for 64-bit scores.  A shorter vector counts as ending in zeros.  Of rows
    with one id, the first by label and vector counts.
    """
    length = f"aggregate(embedding, 0D, (a, x) -> a + pow(abs({float(scale)}D * x) + 1, 2))"
    rows = vectors.where("vec_id is not null and label is not null").where(FINITE).withColumn("length", F.expr(length)).where(F.col("length") <= LARGEST)
    known = rows.agg(F.max("length"), F.max(F.size("embedding"))).first()
    primes, product = 0, 1
    while product <= 2 * (known[0] or 0) + 1:
        product, primes = product * PRIMES[primes], primes + 1
    settings = (scale, max(primes, 1), known[1] or 0)
    # Labels only need to be told apart.
    own = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), "embedding")
    chosen = rows.where(anchor).select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), "embedding")
    everything = F.array(F.struct(F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high")))
    best = search(own, chosen.withColumn("ranges", everything), positives, True, *settings)
    best = materialize(best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least score in whole numbers, without leaving 64 bits.
    score = F.col("positive_score")
    low = F.expr("positive_score div 100") * least + F.ceil(score % 100 * least / 100)
    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("place", low.alias("low"), score.alias("high")))).alias("x"))
    ranges = ranges.select("vec_id", F.expr("transform(x, r -> struct(r.low as low, r.high as high))").alias("ranges"))
    found = search(own, chosen.join(ranges, "vec_id"), negatives, False, *settings)
    found = found.withColumn("place", F.col("place") + 1).join(best, ["anchor_id", "place"])
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
