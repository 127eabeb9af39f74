"""Remove passages that occur earlier in the corpus, down to single bytes.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier.
Finding such strings takes three steps:

1. Anchors.  In every string of ``LENGTH`` bytes, the ``GRAM`` bytes with the
   smallest hash are its anchor, wherever the string stands.  Only anchors
   that occur twice or more can belong to repeated strings.  If all the text
   that a string with this anchor can reach occurs earlier, it is repeated.
2. Passages.  For the other anchors, that text is one row of a collection of
   aligned passages.
3. Suffix order.  The collection is sorted column by column from the right:
   each round puts one more symbol before all suffixes, which updates their
   order (the Burrows-Wheeler permutation) and the common prefixes of
   neighbours.  Neighbours that share ``LENGTH`` bytes are repeats.

Passages wait in a column-wise file that a task reads once, so its memory
holds a few numbers for each passage and not their text.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockroom.llm.textbuffer import BASE, mix, pieces, powers
from stockroom.session import materialize

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # bytes of a string before or after its anchor
WIDTH = LENGTH + REACH  # bytes of a passage
NO_ID = -(2**63)


def sliding(x: np.ndarray, n: int, smaller: bool) -> np.ndarray:
    """Smallest (or largest) of each ``n`` neighbours, by doubling."""
    pick = np.minimum if smaller else np.maximum
    done = 1
    while done < n:
        step = min(done, n - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every anchor in a buffer of texts, the number of its text and a hash of its passage."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=total[1:])
    shift = powers(len(data) + 1, pow(BASE, -1, 2**64))
    hashes = mix((total[GRAM:] - total[:-GRAM]) * shift[: len(data) - GRAM + 1]) | np.uint64(1)
    least = sliding(hashes, REACH + 1, True)
    # Strings don't cross from one text to the next; no hash is 0.
    ends = offsets[1:]
    across = np.zeros(len(least) + 1, np.int64)
    np.add.at(across, np.clip(np.maximum(ends - LENGTH + 1, offsets[:-1]), 0, len(least)), 1)
    np.add.at(across, np.clip(ends, 0, len(least)), -1)
    least[np.cumsum(across[:-1]) > 0] = 0
    padded = np.concatenate((np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)))
    at = np.flatnonzero(sliding(padded, REACH + 1, False) == hashes)
    doc = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(at - REACH, offsets[doc]), np.minimum(at + LENGTH, offsets[doc + 1])
    around = mix((total[end] - total[start]) * shift[start] + (at - start).astype(np.uint64))
    return at, hashes[at], doc, around


def repeated_strings(columns: Iterator[np.ndarray], age: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each column, the passages whose string from there on also starts earlier.

    ``columns`` come from the right.  ``age`` orders passages by their place
    in the corpus.  A passage has text from column ``first`` to ``last``.
    """
    n = len(age)
    order, common = np.arange(n), np.zeros(n, np.int16)  # common: prefix shared with the neighbour before
    for column, symbols in zip(range(WIDTH - 1, -1, -1), columns):
        here = symbols[order]
        moved = np.argsort(here, kind="stable")
        # A pair of new neighbours with one symbol shares it and the least that lay between them before.
        levels = [common]
        while 2 << len(levels) <= 2 * n:
            half = 1 << len(levels) - 1
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        a, b = moved[:-1] + 1, moved[1:] + 1
        same = np.flatnonzero(here[moved[1:]] == here[moved[:-1]])
        common = np.zeros(n, np.int16)
        level = np.frexp((b - a)[same].astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = same[level == k]
            common[own + 1] = np.minimum(levels[k][a[own]], levels[k][b[own] - (1 << k)]) + 1
        order = order[moved]
        if column <= REACH:
            starts = np.concatenate(([0], np.flatnonzero(common[1:] < LENGTH) + 1))
            whole = (first[order] <= column) & (last[order] >= column + LENGTH)
            oldest = np.minimum.reduceat(np.where(whole, age[order], n), starts)
            later = whole & (age[order] > np.repeat(oldest, np.diff(np.append(starts, n))))
            yield column, order[later]


def repeated_passages(texts: DataFrame) -> DataFrame:
    """doc_id and the byte ranges (from, to) covered by strings that also start earlier, overlapping and unordered.

    A range may end beyond its text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, data, offsets in pieces(batch, "text"):
                at, gram, doc, around = anchors(data, offsets)
                columns = [gram.view(np.int64), around.view(np.int64), ids[rows][doc], (at - offsets[doc]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "around", "doc_id", "at"])

    found = texts.mapInArrow(find, "gram long, around long, doc_id long, at int")
    # Where the whole passage occurs earlier, nothing is left to compare.
    earlier = F.row_number().over(Window.partitionBy("gram", "around").orderBy("doc_id", "at")) > 1
    found = found.withColumn("known", earlier).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("n > 1")
    found = materialize(found.select(F.when(~F.col("known"), F.col("gram")).alias("gram"), "doc_id", "at"), "anchors")
    known = found.where("gram is null").select("doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("from"), (F.col("at") + LENGTH).alias("to"))
    marked = found.where("gram is not null").groupBy("doc_id").agg(F.collect_list(F.struct("at", "gram")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column(1)[row].as_buffer(), np.uint8)
                marks = batch.column(2)[row].values
                at = marks.field("at").to_numpy().astype(np.int64)
                padded = np.concatenate((np.zeros(REACH, np.uint8), text, np.zeros(REACH, np.uint8)))
                around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)
                for i in range(0, len(at), 4096):
                    some = at[i : i + 4096]
                    whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(some), [None, pa.py_buffer(around[some].tobytes())]).cast(pa.binary())
                    doc = pa.array(np.full(len(some), batch.column(0)[row].as_py(), np.int64))
                    yield pa.RecordBatch.from_arrays([marks.field("gram").slice(i, 4096), doc, pa.array(some.astype(np.int32)), pa.array(np.full(len(some), len(text), np.int32)), whole], ["gram", "doc_id", "at", "size", "passage"])

    passages = texts.join(marked, "doc_id").mapInArrow(cut, "gram long, doc_id long, at int, size int, passage binary")
    return known.union(passages.repartition("gram").mapInArrow(sort_passages, "doc_id long, from int, to int"))


def sort_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated bytes among the passages of one partition, which holds all passages of its anchors."""
    doc, at, size, blocks = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    with tempfile.TemporaryFile() as file:  # the task's own spill space, gone when it ends
        for batch in batches:
            if batch.num_rows:
                doc.append(batch.column(1).to_numpy())
                at.append(batch.column(2).to_numpy().astype(np.int64))
                size.append(batch.column(3).to_numpy().astype(np.int64))
                rows = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, WIDTH)
                blocks.append((file.tell(), len(rows)))
                file.write(np.ascontiguousarray(rows.T).tobytes())
        doc, at, size = map(np.concatenate, (doc, at, size))
        if not len(doc):
            return
        age = np.empty(len(doc), np.int64)
        age[np.lexsort((at, doc))] = np.arange(len(doc))

        def columns() -> Iterator[np.ndarray]:
            for column in range(WIDTH - 1, -1, -1):
                out = []
                for start, n in blocks:
                    file.seek(start + column * n)
                    out.append(np.frombuffer(file.read(n), np.uint8))
                yield np.concatenate(out)

        # Columns come from the right, so a range grows to the left until a column interrupts it.
        low, high = np.full(len(doc), WIDTH), np.full(len(doc), -1)

        def ranges(which: np.ndarray) -> pa.RecordBatch:
            start = at[which] - REACH
            return pa.RecordBatch.from_arrays([pa.array(doc[which]), pa.array((start + low[which]).astype(np.int32)), pa.array((start + high[which]).astype(np.int32))], ["doc_id", "from", "to"])

        for column, later in repeated_strings(columns(), age, REACH - at, size - at + REACH):
            apart = later[(high[later] >= 0) & (low[later] > column + 1)]
            if len(apart):
                yield ranges(apart)
                high[apart] = -1
            new = later[high[later] < 0]
            high[new] = column + LENGTH
            low[later] = column
        yield ranges(np.flatnonzero(high >= 0))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each text (doc_id, text) when repeated strings of ``LENGTH`` bytes go.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept (the remaining bytes, which may cut a character) and kept_sha256.
    A byte is removed if a string around it also starts in a document with a
    smaller id, or earlier in the same one.  Strings don't cross documents
    and are judged on the input.  A null text counts as empty.  Ids must be
    unique.
    """
    # Neither column can be null, so both joins with the texts read one shuffle of them.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_passages(texts).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                out = []
                for text, ranges in zip(part.column(1), part.column(2)):
                    text = np.frombuffer(text.as_buffer() or b"", np.uint8)
                    if ranges.is_valid:
                        edges = np.zeros(len(text) + 1, np.int64)
                        np.add.at(edges, ranges.values.field("from").to_numpy(), 1)
                        np.add.at(edges, np.minimum(ranges.values.field("to").to_numpy(), len(text)), -1)
                        gone = np.cumsum(edges[:-1]) > 0
                        kept, spans = text[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    else:
                        kept, spans = text.tobytes(), 0
                    out.append((len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c) for c in zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    cleaned = texts.join(ranges, "doc_id", "left").mapInArrow(drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
