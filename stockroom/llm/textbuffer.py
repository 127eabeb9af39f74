"""Words and shingles of whole Arrow batches of text, as NumPy arrays.

Texts arrive from :func:`with_line_end`, so every document ends with a
newline and no word spans two documents.  Hashing works on the batch's byte
buffer at once: a word costs a few array operations, not a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 2 << 20  # texts handled at once; a longer text is a piece of its own
PART_BYTES = 1 << 20  # bytes hashed at once, which takes about 60 times as much memory
BASE = 0x9E3779B97F4A7C15
#: Letters, digits, underscore and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() or b == 95 or b >= 128 for b in range(256)])


def with_line_end(text: str | Column, lower: bool = False) -> Column:
    """The text (null: empty) with a closing newline, optionally in lower case."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(F.lower(text) if lower else text, F.lit("\n"))


def document_id() -> Column:
    """The doc_id; a row without one gets a large number made from its text."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def unused_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Row slices of about ``limit`` text bytes, with their bytes and the offset of each row in them."""
    col = batch.column(batch.schema.get_field_index(column))
    kind = np.int64 if pa.types.is_large_string(col.type) or pa.types.is_large_binary(col.type) else np.int32
    if not len(col):
        return
    offsets = np.frombuffer(col.buffers()[1], kind)[col.offset : col.offset + len(col) + 1].astype(np.int64)
    data = np.frombuffer(col.buffers()[2], np.uint8)
    first = 0
    while first < len(col):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = BASE, kept: dict = {}) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; kept between calls."""
    if len(kept.get(base, ())) < n:
        out = np.full(max(n, 4096), base, np.uint64)
        out[0] = 1
        kept[base] = np.cumprod(out, dtype=np.uint64)
    return kept[base][:n]


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """64-bit sums that are equal for equal runs ``values[start:end]``; :func:`mix` makes hashes of them."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values), base), out=total[1:])
    return (total[ends] - total[starts]) * powers(len(values) + 1, pow(base, -1, 2**64))[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, equal for equal strings."""
    return mix(span_sums(data, starts, ends))


def word_spans(data: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every longest run of bytes that ``inside`` marks.

    The buffer is read in parts, so the memory for a long text is that of its
    words; a word may span parts.
    """
    starts, ends, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for begin in range(0, len(data), PART_BYTES):
        part = data[begin : begin + PART_BYTES]
        marked = np.concatenate(([False], inside[part], [False]))
        edges = np.flatnonzero(marked[1:] != marked[:-1])
        start, end = edges[::2], edges[1::2]
        own = span_sums(part, start, end)
        if len(start) and start[0] == 0 and len(ends[-1]) and ends[-1][-1] == begin:
            before = pow(BASE, begin - int(starts[-1][-1]), 2**64)
            sums[-1][-1:] += own[:1] * np.uint64(before)
            ends[-1][-1] += end[0]
            start, end, own = start[1:], end[1:], own[1:]
        if len(start):
            starts.append(start + begin)
            ends.append(end + begin)
            sums.append(own)
    return np.concatenate(starts), np.concatenate(ends), mix(np.concatenate(sums))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each document's first word (one more entry at the end)."""
    starts, _, hashes = word_spans(data)
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words and each document's first index into them.

    A document of fewer than ``k`` words has one shingle, all its words; one
    without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= k, n - k + 1, (n > 0).astype(np.int64))
    at = np.concatenate(([0], np.cumsum(counts)))
    where = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], counts)
    padded = np.concatenate((hashes, np.zeros(k, np.uint64)))
    weights = powers(k, 0xD6E8FEB86659FD93)
    out = np.zeros(len(where), np.uint64)
    for j in range(k):
        out += padded[where + j] * weights[j]
    for d in np.flatnonzero((n > 0) & (n < k)):
        out[at[d]] = (hashes[first[d] : first[d + 1]] * weights[: n[d]]).sum(dtype=np.uint64) + np.uint64(n[d])
    return mix(out), at


class ShingleSet:
    """A sorted set of shingles behind a bit table that answers most lookups."""

    BITS = 22

    def __init__(self, parts: list[np.ndarray]):
        self.values = np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
        self.table = np.zeros(1 << self.BITS, bool)
        self.table[self.values >> np.uint64(64 - self.BITS)] = True

    def holds(self, values: np.ndarray) -> np.ndarray:
        """Which of ``values`` are in the set."""
        out = self.table[values >> np.uint64(64 - self.BITS)]
        maybe = np.flatnonzero(out)
        if len(maybe):
            at = np.minimum(np.searchsorted(self.values, values[maybe]), len(self.values) - 1)
            out[maybe] = self.values[at] == values[maybe]
        return out
