"""Link vectors of the same label that point in nearly the same direction.

Normalised vectors are hashed by Euclidean p-stable projections: each table
rounds a few random projections to a grid, and vectors in one cell are
candidates.  Cosines in double precision decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import components
from stockroom.session import materialize

TABLES = 24
PROJECTIONS = 8  # in a table
CELL = 2.0  # grid width; vectors at a cosine of 0.93 are 0.37 apart
BLOCK = 512  # vectors of a bucket compared at once


def keys(vectors: np.ndarray) -> np.ndarray:
    """One 32-bit key per table for each unit vector."""
    random = np.random.default_rng(5)
    directions = random.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((vectors @ directions + random.uniform(0, CELL, TABLES * PROJECTIONS)) / CELL).astype(np.int64)
    odd = random.integers(1, 2**62, PROJECTIONS) * 2 + 1
    return ((cells.reshape(-1, TABLES, PROJECTIONS) * odd).sum(2) >> 31).astype(np.int32)


def block_links(vectors: np.ndarray, key: np.ndarray, table: int, copies: np.ndarray, threshold: float, split: int | None) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the copies that it links with and the first vector of its component, within one bucket.

    A pair that an earlier table has in one bucket counts there.  ``split``
    is the number of rows of the first block if two blocks are compared.
    """
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if split is not None:
        linked[:split, :split] = linked[split:, split:] = False
    new = linked.copy()
    for t in range(table):
        new &= key[:, t, None] != key[None, :, t]
    root = np.arange(len(vectors))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(1))
        lower = lower[lower]
        if (lower == root).all():
            return new @ copies, root
        root = lower


def vector_links(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links of each vector (vec_id, embedding, label) with others of its label.

    Returns vec_id, n_links (other vectors at a cosine of ``threshold`` or
    more), component_id (the smallest vec_id reachable by links) and kept
    (true for that one).  A null label, and a vector that is null, empty,
    zero or holds null or non-finite components, links with nothing.  Equal
    vectors are compared once and count as often as they occur; vectors of
    different lengths don't link.  Rows with equal ids count each.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
    fit = "label is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)"
    rows = rows.withColumn("fit", F.coalesce(F.expr(fit), F.lit(False)))
    rows = materialize(rows.withColumn("same", F.when(F.col("fit"), F.xxhash64("label", "v"))), "vectors")
    good = rows.where("fit")
    classes = good.groupBy("label", "v", "same").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            size = np.diff(lists.offsets.to_numpy())
            out = np.empty(batch.num_rows, object)
            unit = np.empty(batch.num_rows, object)
            values, at = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(size)))
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                x = values[at[own][:, None] + np.arange(n)]
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, u, k in zip(own, x, keys(x)):
                    unit[i], out[i] = u.tobytes(), k.tobytes()
            columns = [*batch.columns[:3], pa.array(size, pa.int32()), pa.array(unit, pa.binary()), pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "copies", "n", "unit", "keys"])

    label = dict(rows.dtypes)["label"]
    units = classes.select("id", "label", "copies", "v").mapInArrow(hashed, f"id long, label {label}, copies long, n int, unit binary, keys binary")
    units = materialize(units, "units")

    tables = units.select("*", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))).alias("t"))
    tables = tables.withColumn("bucket", F.xxhash64("label", "n", "t", F.substring("keys", F.col("t") * 4 + 1, F.lit(4))))
    # A large bucket is cut into blocks; each pair of blocks meets in a task of its own.
    sizes = tables.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").withColumn("blocks", F.ceil(F.col("rows") / BLOCK).cast("int"))
    met = tables.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("id", "copies", "n", "unit", "keys", "t", "block", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    met = met.repartition("cell").sortWithinPartitions("cell", "block", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(table: pa.Table) -> pa.RecordBatch:
            ids, copies, t, block, cell = (table[c].to_numpy() for c in ("id", "copies", "t", "block", "cell"))
            units, key = table["unit"].to_pylist(), np.frombuffer(b"".join(table["keys"].to_pylist()), np.int32).reshape(-1, TABLES)
            links, first = np.zeros(len(ids), np.int64), ids.copy()
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a > 1:
                    own = np.frombuffer(b"".join(units[a:b])).reshape(b - a, -1)
                    split = int((block[a:b] == block[a]).sum())
                    links[a:b], root = block_links(own, key[a:b], int(t[a]), copies[a:b], threshold, split if split < b - a else None)
                    first[a:b] = ids[a:b][root]
            some = (links > 0) | (first != ids)
            return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, first)], ["id", "links", "first"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(7).to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if batch.num_rows else 0
            if last or held and batch.num_rows and held[-1].column(7)[-1].as_py() != cell[0]:
                yield results(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield results(pa.Table.from_batches(held))

    found = materialize(met.mapInArrow(compare, "id long, links long, first long"), "vector-links")
    total = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    classes = classes.join(total, "id", "left").join(named, F.col("id") == F.col("node"), "left")
    classes = classes.select("same", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = good.join(classes, "same").select("vec_id", "n_links", "component_id")
    alone = rows.where("not fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
