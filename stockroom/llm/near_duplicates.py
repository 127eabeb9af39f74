"""Find documents that are near copies of each other, text order included.

Order MinHash: of a document's five-word shingles, each labelled with how
often it occurred before, the few with the smallest hashes are kept in the
order of the text.  Documents that agree on such a sketch are candidates; a
banded alignment of their shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import components, near_components
from stockroom.llm.textbuffer import document_id, mix, pieces, powers, shingles, unused_name, with_line_end, words
from stockroom.session import materialize

WORDS = 5
TABLES = 18  # sketches of a document
KEPT = 4  # shingles in a sketch
BLOCK, BLOCK_WORDS = 1024, 1 << 19  # documents of a bucket compared at once, and their words
SEEDS = mix(np.arange(1, TABLES + 1, dtype=np.uint64))[:, None]


def labelled(values: np.ndarray) -> np.ndarray:
    """Shingles made different from their earlier occurrences."""
    order = np.argsort(values, kind="stable")
    run = np.concatenate(([True], values[order][1:] != values[order][:-1]))
    at = np.arange(len(values))
    seen = np.empty(len(values), np.uint64)
    seen[order] = at - np.maximum.accumulate(np.where(run, at, 0))
    return mix(values + seen * np.uint64(0xA24BAED4963EE407))


def sketches(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per table from the smallest labelled shingles in text order."""
    own = labelled(values)
    hashes = mix(own ^ SEEDS)
    kept = min(KEPT, len(own))
    at = np.argpartition(hashes, kept - 1, axis=1)[:, :kept] if kept < len(own) else np.tile(np.arange(kept), (TABLES, 1))
    at.sort(axis=1)
    return mix((own[at] * powers(KEPT)[:kept]).sum(1, dtype=np.uint64) + SEEDS[:, 0])


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence whose matches lie at most ``band`` places apart.

    Bit i of the state is clear if one more shingle of ``a`` is matched at i;
    each shingle of ``b`` updates all places at once.  Only a shingle with
    many places keeps a bit for each of ``a``, so long texts take little memory.
    """
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    often = {}
    for x, at in places.items():
        if len(at) > 4:
            bits = np.zeros(len(a), bool)
            bits[at] = True
            often[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    full = (1 << len(a)) - 1
    state, near = full, (1 << 2 * band + 1) - 1
    for j, x in enumerate(b):
        if x in often:
            match = often[x] & (near << j - band if j >= band else near >> band - j)
        else:
            match = 0
            for i in places.get(x, ()):
                if abs(i - j) <= band:
                    match |= 1 << i
        if match:
            match &= state
            state = (state + match | state - match) & full
    return len(a) - state.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles matched in order over all shingles of either text; 0 if that is certain to be below ``threshold``."""
    values, n = np.unique(np.concatenate((labelled(a), labelled(b))), return_counts=True)
    if (n > 1).sum() < threshold * len(values):
        return 0.0
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(a[::-1][: short - head] != b[::-1][: short - head])
    tail = int(differs[0]) if len(differs) else short - head
    band = int((len(a) + len(b)) * (1 - threshold) / (1 + threshold)) + 1
    common = head + tail + aligned(a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist(), band)
    return common / (len(a) + len(b) - common)


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, a key of all the words, the sketches (none for a text without words) and 16 bits of each word's hash."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, keys, short = [], [], []
            for _, data, offsets in pieces(batch, "text"):
                hashes, first = words(data, offsets)
                values, at = shingles(hashes, first, WORDS)
                for d in range(len(offsets) - 1):
                    word = hashes[first[d] : first[d + 1]]
                    whole = [(word * powers(len(word), base)).sum(dtype=np.uint64) for base in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]
                    same.append(np.array([*whole, len(word)], np.uint64).tobytes())
                    short.append((word >> np.uint64(48)).astype("<u2").tobytes())
                    keys.append(sketches(values[at[d] : at[d + 1]]).view(np.int64) if len(word) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(short, pa.binary())], ["doc_id", "same", "keys", "words"])

    texts = docs.select(document_id().alias("doc_id"), with_line_end("text", lower=True).alias("text"))
    return texts.mapInArrow(sketch, "doc_id long, same binary, keys array<long>, words binary")


def sequence(word: bytes) -> np.ndarray:
    """The shingles of a text from 16 bits of each word's hash."""
    own = mix(np.frombuffer(word, "<u2").astype(np.uint64))
    return shingles(own, np.array([0, len(own)]), WORDS)[0]


def verified(pairs: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of documents that are similar by their words (doc_id, words)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similarity(sequence(x.as_py()), sequence(y.as_py()), threshold) >= threshold for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(words.select(F.col("doc_id").alias("a"), F.col("words").alias("words_a")), "a")
    both = both.join(words.select(F.col("doc_id").alias("b"), F.col("words").alias("words_b")), "b")
    return both.select("a", "b", "words_a", "words_b").mapInArrow(align, "a long, b long")


def led(rows: DataFrame, threshold: float, *key: str, once: bool = False) -> DataFrame:
    """Pairs (a, b) of each row's document with one document of its bucket, picked by a hash of bucket and document.

    With ``once``, the smallest document leads a bucket and each document is
    paired only with the smallest of those that lead its buckets, which tends
    to be the same one all over a group.  Documents of one component aren't
    paired, nor those whose numbers of words ``n`` rule out the similarity.
    """
    order = F.col("doc_id") if once else F.xxhash64("doc_id", *key)
    first = F.min(F.struct(order.alias("h"), "doc_id", "component", "n")).alias("first")
    leader = rows.groupBy(*key).agg(first, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pairs = rows.join(leader, [*key]).where("component != first.component")
    # Shingles are four fewer than words.
    pairs = pairs.where(F.least("n", "first.n") >= threshold * F.greatest("n", "first.n") - WORDS)
    if once:
        pairs = pairs.groupBy("doc_id").agg(F.min("first").alias("first"))
    return pairs.select(F.least("doc_id", "first.doc_id").alias("a"), F.greatest("doc_id", "first.doc_id").alias("b")).distinct()


def joining_pairs(texts: list[np.ndarray], keys: np.ndarray, table: int, component: np.ndarray, block: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Similar pairs that join the components of one bucket's documents, given by their shingles.

    All pairs of different components count, except those that an earlier
    table has in one bucket.  With documents of two blocks, only pairs across
    them do.
    """
    root = np.unique(component, return_inverse=True)[1]
    size = np.array([len(x) for x in texts])
    start = np.concatenate(([0], np.cumsum(size)))
    values, at = np.unique(np.concatenate([labelled(x) for x in texts]), return_inverse=True)
    across = block[0] != block[-1]
    mine, found = np.zeros(len(values), bool), []
    for i in range(int((block == block[0]).sum()) if across else len(texts) - 1):
        open_ = root[i + 1 :] != root[i]
        if across:
            open_ &= block[i + 1 :] != block[i]
        if table:
            open_ &= (keys[i + 1 :, :table] != keys[i, :table]).all(1)
        if not open_.any():
            continue
        own = at[start[i] : start[i + 1]]
        mine[own] = True
        common = np.add.reduceat(mine[at[start[i + 1] :]], start[i + 1 : -1] - start[i + 1], dtype=np.int64)
        mine[own] = False
        for j in np.flatnonzero(open_ & (common >= threshold * (size[i] + size[i + 1 :] - common))) + i + 1:
            if root[i] != root[j] and similarity(texts[i], texts[j], threshold) >= threshold:
                root[root == root[j]] = root[i]
                found.append((i, int(j)))
    return found


def bucket_links(named: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs (a, b) that join what is still apart in the buckets (place, key) of documents with their component.

    A large bucket is cut into blocks, and each pair of blocks meets in a task
    of its own.  The bucket's largest component has separate blocks, which
    only meet those of the others.
    """

    def blocks(rows: str, n: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / BLOCK), F.ceil(F.col(n) / BLOCK_WORDS)).cast("int")

    sizes = named.groupBy("place", "key", "component").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"))
    sizes = sizes.groupBy("place", "key").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.max(F.struct("rows", "n", "component")).alias("most"))
    # Two documents alone in a bucket have been compared.
    sizes = sizes.where("rows > 2 and rows > most.rows").withColumn("large", F.when(blocks("rows", "n") > 1, blocks("most.rows", "most.n")).otherwise(0))
    sizes = sizes.withColumn("rows", F.col("rows") - F.col("most.rows")).withColumn("n", F.col("n") - F.col("most.n"))
    sizes = sizes.select("place", "key", "large", F.when(F.col("large") > 0, blocks("rows", "n")).otherwise(1).alias("small"), F.col("most.component").alias("most"))
    met = named.join(sizes, ["place", "key"]).withColumn("main", (F.col("large") > 0) & (F.col("component") == F.col("most")))
    dealt = F.xxhash64("doc_id")
    met = met.withColumn("block", F.when(F.col("main"), F.col("small") + F.pmod(dealt, F.greatest("large", F.lit(1)))).otherwise(F.pmod(dealt, "small")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("small") - 1 + F.when(F.col("main"), 0).otherwise(F.col("large")))))
    cell = F.xxhash64("place", "key", F.least("block", "other"), F.greatest("block", "other"))
    met = met.select("doc_id", cell.alias("cell"), "block", "place", "component", "keys").join(words, "doc_id")
    met = met.repartition("cell").sortWithinPartitions("cell", "block", "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = batch.column(5).flatten().to_numpy().reshape(-1, TABLES)
            yield from zip(*(batch.column(c).to_pylist() for c in range(5)), keys, batch.column(6).to_pylist())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), key=lambda row: row[1]):
            ids, _, block, place, component, keys, word = zip(*group)
            if len(set(component)) > 1:
                pairs = joining_pairs([sequence(x) for x in word], np.array(keys), place[0], np.array(component), np.array(block), threshold)
                if pairs:
                    a, b = np.array(ids)[np.array(pairs)].T
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near copies of each document (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of the class) and kept
    (true for that one).  Texts are compared in lower case without
    punctuation; their shingles matched in order must be ``threshold`` of all
    shingles of either text.  Texts with equal words always share a class.
    Null texts and texts without words stand alone.  Rows with equal ids give
    equal rows; a row without an id has one made from its text.

    A document is first compared with one other, the same for most of a group,
    so a large group of copies costs no more than its size.  Where that leaves
    a bucket in several components, its documents are compared with one of the
    bucket, another in each table, and then with all those of the bucket that
    are still in other components.
    """
    own = materialize(sketched(docs), "sketches")
    with_words = own.where(F.size("keys") > 0)
    bodies = with_words.select("doc_id", "words")
    same = with_words.groupBy("same").agg(F.min(F.struct("doc_id", "keys", (F.length("words") / 2).cast("int").alias("n"))).alias("x"))
    tables = materialize(same.select("x.doc_id", "x.n", F.posexplode("x.keys").alias("place", "key")), "buckets")
    links = verified(led(tables.withColumn("component", F.col("doc_id")), threshold, "place", "key", once=True), bodies, threshold)
    # Each document has one link to a smaller one at most: close enough to its component to tell most copies apart.
    links = materialize(links, "links")
    apart = tables.join(links, F.col("doc_id") == F.col("b"), "left").withColumn("component", F.coalesce("a", "doc_id")).drop("a", "b")
    links = materialize(links.union(verified(led(apart, threshold, "place", "key"), bodies, threshold)), "links")
    found = near_components(links)
    named = same.select("x.doc_id", "x.keys", "x.n").join(found, F.col("doc_id") == F.col("node"), "left")
    named = named.select("doc_id", "n", "keys", F.coalesce("component", "doc_id").alias("component"), F.posexplode("keys").alias("place", "key"))
    found = components(links.union(bucket_links(named, bodies, threshold)))
    member = with_words.select("doc_id", "same").join(same.select("same", F.col("x.doc_id").alias("node")), "same").join(found, "node", "left")
    member = member.select("doc_id", F.coalesce("component", "node").alias("class_id"))
    alone = own.where(F.size("keys") == 0).select("doc_id", F.col("doc_id").alias("class_id"))
    return member.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class of near copies, with all its columns; a row repeated with its id counts once."""
    key = unused_name(docs, "id")
    found = duplicate_classes(docs, threshold).groupBy(F.col("doc_id").alias(key)).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    special = materialize(found.where("not kept or rows > 1"), "special")
    # Usually few or none; read from files of its own, so Spark knows it to be small.
    repeated = materialize(special.where("kept").select(key), "repeated")
    once = docs.join(special, document_id() == F.col(key), "left_anti")
    return once.union(docs.join(repeated, document_id() == F.col(key), "left_semi").dropDuplicates(["doc_id", "text"]))
