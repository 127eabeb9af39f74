"""Remove passages of many words that stand in more than one place, every copy of them.

A word goes if a window of ``WINDOW`` consecutive words around it also starts
anywhere else.  Windows are compared at growing lengths, and only those that
are repeated at one length are extended to twice that length:

1. ``SHORT`` words.  In every window, the ``SHORT`` words with the smallest
   hash are its anchor, wherever the window stands.  Anchors that occur once
   are dropped.
2. Twice ``SHORT`` words, to the right and to the left of the anchor.
3. The whole window, at every start that such a repeated stretch belongs to.

Most copies are longer than a window.  Anchors with equal surroundings are
therefore recognised first: all of that text is repeated, and one of them
stands for the others in these steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.repeats import NO_ID, sliding
from stockroom.llm.textbuffer import BASE, mix, pieces, span_sums, with_line_end, word_spans
from stockroom.session import materialize

WINDOW = 35
SHORT = -(-WINDOW // 4)
REACH = WINDOW - SHORT  # words of a window before or after its anchor
OTHER_BASE = 0xD6E8FEB86659FD93  # for the second half of a 128-bit hash
#: Every byte except blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = ~np.isin(np.arange(256), [32, *range(9, 14)])


def hashed(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hashes of runs of words, as signed numbers."""
    return mix(span_sums(words, starts, ends, base)).view(np.int64)


def anchors(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Index of the anchors of all windows in a buffer of word hashes; ``first`` holds each text's first word."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    at = np.arange(len(words) - SHORT + 1)
    grams = mix(span_sums(words, at, at + SHORT)) | np.uint64(1)
    least = sliding(grams, REACH + 1, True)
    end = np.repeat(first[1:], np.diff(first))
    least[at[: len(least)] + WINDOW > end[: len(least)]] = 0  # no window spans two texts; no hash is 0
    edge = np.zeros(REACH, np.uint64)
    return np.flatnonzero(sliding(np.concatenate((edge, least, edge)), REACH + 1, False) == grams)


def anchored(texts: DataFrame) -> DataFrame:
    """Every anchor's text and place, with hashes of its words, as many before and after them, and all words within reach."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                starts, _, words = word_spans(data, NOT_BLANK)
                first = np.searchsorted(starts, offsets)
                at = anchors(words, first)
                doc = np.searchsorted(first, at, "right") - 1
                low, high = first[doc], first[doc + 1]
                start, left, right, end = at - REACH, at - SHORT, at + 2 * SHORT, at + WINDOW
                columns = [batch.column(c).slice(rows.start, rows.stop - rows.start).take(pa.array(doc)) for c in (0, 1)]
                columns += [pa.array((at - low).astype(np.int32)), pa.array(hashed(words, at, at + SHORT))]
                # These only tell apart anchors with equal words, so half a hash will do.
                columns.append(pa.array((hashed(words, np.maximum(left, 0), at) >> 32).astype(np.int32), mask=left < low))
                columns.append(pa.array((hashed(words, at + SHORT, np.minimum(right, len(words))) >> 32).astype(np.int32), mask=right > high))
                start = np.maximum(start, low)
                columns.append(pa.array(hashed(words, start, np.minimum(end, high)) + (at - start)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "at", "short", "before", "after", "near"])

    return texts.mapInArrow(find, "doc_id long, copy int, at int, short long, before int, after int, near long")


def repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs more than once.

    Keys are counted before the join, so a very frequent one is no group of
    its own, and Spark can split its rows among tasks.
    """
    often = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    return rows.join(materialize(often, "repeated"), [*key], "left_semi")


def windows(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Text, start and 128-bit hash of the windows that start between ``low`` and ``high`` of any mark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                starts, _, words = word_spans(data, NOT_BLANK)
                first = np.searchsorted(starts, offsets)
                own = batch.slice(rows.start, rows.stop - rows.start)
                edges = np.zeros(len(words) + 1, np.int64)
                for d, marks in enumerate(own.column(3)):
                    # No window starts in the last words of a text.
                    low, high = (np.clip(first[d] + marks.values.field(c).to_numpy(), first[d], max(first[d], first[d + 1] - WINDOW + 1)) for c in ("low", "high"))
                    np.add.at(edges, low, 1)
                    np.add.at(edges, high, -1)
                at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                doc = np.searchsorted(first, at, "right") - 1
                columns = [own.column(c).take(pa.array(doc)) for c in (0, 1)]
                columns.append(pa.array((at - first[doc]).astype(np.int32)))
                columns += [pa.array(hashed(words, at, at + WINDOW, base)) for base in (BASE, OTHER_BASE)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "from", "whole", "whole2"])

    marks = marks.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("low", "high")).alias("marks"))
    return texts.join(marks, ["doc_id", "copy"]).mapInArrow(cut, "doc_id long, copy int, from int, whole long, whole2 long")


def repeated_words(texts: DataFrame) -> DataFrame:
    """Ranges (from, to) of words in each text that repeated windows cover, overlapping and unordered.

    A range may begin before its text or end beyond it.
    """
    found = anchored(texts)  # read twice; hashing again takes less than keeping all anchors, and so for windows below
    place = F.struct("doc_id", "copy", "at", "before", "after")
    alike = materialize(found.groupBy("short", "near").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")), "surroundings")
    known = found.join(alike.where("n > 1").select("short", "near"), ["short", "near"], "left_semi")
    known = known.select("doc_id", "copy", (F.col("at") - REACH).alias("from"), (F.col("at") + WINDOW).alias("to"))
    # A window reaches far to the right of its anchor, or else far to the left.
    middle = F.col("one.at") - (WINDOW - 2 * SHORT)
    after = F.struct(F.lit(1).alias("side"), F.col("one.after").alias("more"), middle.alias("low"), (F.col("one.at") + 1).alias("high"))
    before = F.struct(F.lit(0).alias("side"), F.col("one.before").alias("more"), (F.col("one.at") - REACH).alias("low"), middle.alias("high"))
    longer = repeated(alike, "short").select("one.doc_id", "one.copy", "short", F.explode(F.array(after, before)).alias("x"))
    marks = repeated(longer.select("doc_id", "copy", "short", "x.*").where("more is not null"), "short", "side", "more")
    whole = repeated(windows(texts, materialize(marks, "marks")), "whole", "whole2")
    return known.union(whole.select("doc_id", "copy", "from", (F.col("from") + WINDOW).alias("to")))


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """What stays of each text (doc_id, text) when all windows of ``WINDOW`` words that stand elsewhere too go.

    Returns doc_id, n_words, n_removed, kept (the remaining words, joined by
    single spaces) and kept_sha256.  Words are runs of anything but blanks
    and are compared unchanged.  Every copy of a window goes, also within one
    document; windows don't span documents and are judged on the input.  Null
    texts have no words.  Rows with equal or null ids count as documents each.
    """
    text = F.coalesce("text", F.lit(""))
    # No column can be null, so both joins with the texts read one shuffle of them.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.hash(text).alias("copy"), with_line_end("text").alias("text"))
    ranges = repeated_words(texts).groupBy("doc_id", "copy").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                starts, ends, _ = word_spans(data, NOT_BLANK)
                first = np.searchsorted(starts, offsets)
                own = batch.slice(rows.start, rows.stop - rows.start)
                edges = np.zeros(len(starts) + 1, np.int64)
                for d, ranges in enumerate(own.column(3)):
                    if ranges.is_valid:
                        for end, step in (("from", 1), ("to", -1)):
                            np.add.at(edges, np.clip(first[d] + ranges.values.field(end).to_numpy(), first[d], first[d + 1]), step)
                stays = np.cumsum(edges[:-1]) == 0
                # Each remaining word keeps the blank after it, as a space.
                text = data.copy()
                text[ends] = 32
                flips = np.zeros(len(data) + 1, np.int8)
                flips[starts[stays]] = 1
                flips[ends[stays] + 1] -= 1
                text = text[np.cumsum(flips[:-1], dtype=np.int8) > 0]
                sizes = np.concatenate(([0], np.cumsum(np.where(stays, ends - starts + 1, 0))))[first]
                kept = [text[a : max(a, b - 1)].tobytes() for a, b in zip(sizes[:-1], sizes[1:])]
                n, left = np.diff(first), np.diff(np.concatenate(([0], np.cumsum(stays)))[first])
                columns = [own.column(0), pa.array(n), pa.array(n - left), pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    cleaned = texts.join(ranges, ["doc_id", "copy"], "left").mapInArrow(drop, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
