"""Find documents that hold passages of a benchmark.

A document window of an item's length is compared with the item by SimHash
and then exactly.  Every window whose fingerprint lies within the radius is
found: the fingerprint has more blocks than half the radius, so one block of
any such pair differs in at most one bit, and each block is looked up with
every single bit flipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.textbuffer import ShingleSet, document_id, mix, pieces, shingles, unused_name, with_line_end, words

WORDS = 5  # words in a shingle
BLOCKS = 16  # of 8 bits each
RADIUS = 2 * BLOCKS - 1


def simhashes(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """128-bit SimHashes (16 bytes each) of the windows of ``size`` shingles at ``starts``; repeated shingles weigh more."""
    low = int(starts[0])
    part = values[low : starts[-1] + size]
    bits = np.unpackbits(np.stack((part, mix(part + np.uint64(1))), 1).view(np.uint8), axis=1)
    total = np.concatenate((np.zeros((1, 128), np.int32), bits.cumsum(0, dtype=np.int32)))
    return np.packbits(2 * (total[starts - low + size] - total[starts - low]) > size, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles: each weighs as often as it occurs."""
    values, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """Benchmark items by their number of shingles, with fingerprints indexed by block."""

    def __init__(self, ids: list[int], texts: list[str]):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        self.by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}  # items and their words, by the hash of all words
        for rows, data, offsets in pieces(batch, "text"):
            hashes, first = words(data, offsets)
            values, at = shingles(hashes, first, WORDS)
            for i, item in enumerate(ids[rows]):
                own, n = values[at[i] : at[i + 1]], int(first[i + 1] - first[i])
                if n >= WORDS:
                    self.by_size.setdefault(len(own), []).append((item, own))
                elif n:
                    self.short.setdefault(int(own[0]), []).append((item, n))
        self.known = ShingleSet([v for items in self.by_size.values() for _, v in items] + [np.array(list(self.short), np.uint64)])
        near = np.array([[bin(a ^ b).count("1") <= 1 for b in range(256)] for a in range(256)])
        self.prints = {n: np.concatenate([simhashes(v, np.zeros(1, np.int64), n) for _, v in items]) for n, items in self.by_size.items()}
        self.blocks = {n: near[p].transpose(1, 2, 0) for n, p in self.prints.items()}  # block, byte seen, item

    def matches(self, values: np.ndarray, known: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item that a document holds.

        A window can only reach the threshold if that share of its shingles
        occurs in items, so others need no fingerprint.  An item too short for
        a shingle must be the whole document.
        """
        if len(values) == 1:
            yield from ((item, 0, n, 1.0) for item, n in self.short.get(int(values[0]), ()))
        total = np.concatenate(([0], np.cumsum(known)))
        for n, items in self.by_size.items():
            if len(values) < n or total[-1] < threshold * n:
                continue
            best: dict[int, tuple[float, int]] = {}
            starts = np.flatnonzero(total[n:] - total[:-n] >= threshold * n)
            for some in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1) if len(starts) else []:
                own = simhashes(values, some, n)
                near = self.blocks[n][0][own[:, 0]]
                for block in range(1, BLOCKS):
                    near |= self.blocks[n][block][own[:, block]]
                at, item = np.nonzero(near)
                close = np.bitwise_count(self.prints[n][item] ^ own[at]).sum(1) <= RADIUS
                for w, i in zip(at[close], item[close]):
                    s = similarity(values[some[w] : some[w] + n], items[i][1])
                    if s >= threshold and s > best.get(i, (0.0, 0))[0]:
                        best[i] = s, int(some[w])
            for i, (s, start) in best.items():
                yield items[i][0], start, n + WORDS - 1, s


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_at_once: int = 20_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the place of the best window.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Texts are
    compared in lower case by their five-word shingles.  Returns doc_id,
    item_id, first_word (from 0), n_words and similarity (``threshold`` to
    1).  Null and empty texts match nothing.  Items of fewer than five words
    identify no source within a text, so they only match a document that
    consists of the same words.  Rows with equal ids give equal rows.
    The benchmark is a stated query set: it is broadcast ``items_at_once``
    items at a time, each time against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", with_line_end("text", lower=True).alias("text"))
    n_blocks = max(1, -(-items.count() // (items_at_once // 2)))
    out = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast((rows["item_id"].to_pylist(), rows["text"].to_pylist()))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value)
            for batch in batches:
                found = []
                for rows, data, offsets in pieces(batch, "text"):
                    values, at = shingles(*words(data, offsets), WORDS)
                    known = index.known.holds(values)
                    hits = np.concatenate(([0], np.cumsum(known)))
                    for d in np.flatnonzero(hits[at[1:]] > hits[at[:-1]]):
                        own = slice(at[d], at[d + 1])
                        doc = batch.column(0)[rows.start + d].as_py()
                        found += [(doc, *match) for match in index.matches(values[own], known[own], threshold)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        part = docs.select(F.col("doc_id").cast("long"), with_line_end("text", lower=True).alias("text")).mapInArrow(
            scan, "doc_id long, item_id long, first_word long, n_words long, similarity double"
        )
        out = part if out is None else out.unionByName(part)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = unused_name(docs, "held")
    held = benchmark_matches(docs.select(document_id().alias("doc_id"), "text"), benchmark, threshold).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(held, document_id() == F.col(key), "left_anti")
