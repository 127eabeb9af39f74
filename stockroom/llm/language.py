"""Identify the language of a text by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its hashed letter trigrams.
Each language has a few centroids, found by clustering a bounded sample of
its texts, so that registers or scripts within a language need not average
out.  A text takes the language of the centroid with the highest cosine; one
that lies farther from it than the language's own texts is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.textbuffer import mix, pieces, with_line_end

BUCKETS = 1 << 13
UNKNOWN = "und"
#: ASCII letters and the bytes of non-ASCII characters; everything else separates words.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint64)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the number of trigrams in each bucket; those without a letter in the middle are left out."""
    x = np.append(LETTERS[data], np.uint64(32))
    grams = mix((x[:-2] << np.uint64(16)) | (x[1:-1] << np.uint64(8)) | x[2:]) & np.uint64(BUCKETS - 1)
    grams = grams.astype(np.int64)
    grams[x[1:-1] == 32] = BUCKETS
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield np.bincount(grams[a : b - 1], minlength=BUCKETS + 1)[:BUCKETS]


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vector; all zeros for a text without trigrams."""
    v = np.log1p(counts.astype(np.float32)) * idf
    return v / max(float(np.sqrt(v @ v)), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of a spherical k-means, started from texts far from each other."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        centroids = np.stack([vectors[own == c].mean(0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # cosine that a text of the centroid's language reaches


def train(labelled: DataFrame, per_language: int = 500, centroids: int = 4, outliers: float = 0.01) -> LanguageModel:
    """Learn from text and lang; rows where either is null teach nothing.

    Trigram frequencies count all rows.  Centroids come from at most
    ``per_language`` texts of each language, chosen by a hash of the text.
    The share ``outliers`` of a language's texts lies beyond its threshold.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, data, offsets in pieces(batch, "text"):
                for counts in trigram_counts(data, offsets):
                    total += counts > 0
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(total, n))], ["bucket", "texts"])

    text = rows.select(with_line_end("text", lower=True).alias("text"))
    seen = text.mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    seen = seen.set_index("bucket")["texts"].reindex(range(BUCKETS + 1), fill_value=0).to_numpy()
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(group[["text"]], preserve_index=False)
        vectors = np.stack([vector(c, idf) for _, data, offsets in pieces(batch, "text") for c in trigram_counts(data, offsets)])
        found = cluster(vectors, centroids)
        least = float(np.quantile((vectors @ found.T).max(1), outliers))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found.astype(np.float64)), "least": least})

    sample = sampled(rows, "lang", per_language).select("lang", with_line_end("text", lower=True).alias("text"))
    found = sample.groupBy("lang").applyInPandas(centres, "lang string, centroid array<double>, least double").toPandas()
    found = found.sort_values("lang", kind="stable")
    matrix = np.stack(found["centroid"]).astype(np.float32) if len(found) else np.zeros((0, BUCKETS), np.float32)
    return LanguageModel(idf, list(found["lang"]), matrix, found["least"].to_numpy(np.float64))


def sampled(rows: DataFrame, label: str, most: int, of: str = "text") -> DataFrame:
    """At most ``most`` different values of column ``of`` for each label, those with the smallest hashes.

    Labels are not null.  Values whose hash is too large to be chosen are left
    out before any shuffle, so no task receives more than about twice ``most``.
    """
    own = rows.select(label, of, F.xxhash64(of).alias("_hash"))
    counts = own.groupBy(label).agg(F.approx_count_distinct("_hash").alias("_values"))
    # One row per label, of which a model learns a few.
    near = own.join(F.broadcast(counts), label).where((F.col("_hash").cast("double") + 2.0**63) / 2.0**64 * F.col("_values") < 1.5 * most)
    near = near.groupBy(label, "_hash").agg(F.first(of).alias(of))
    order = Window.partitionBy(label).orderBy("_hash")
    return near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).select(label, of)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text.

    Returns doc_id, lang_pred (a learned language, or ``und`` if the text is
    null, has no letter, or nothing was learned), score (the cosine to the
    nearest centroid, 0 to 1) and accepted (false for ``und`` and for texts
    farther from the centroid than the language's own).  Ties go to the
    language that sorts first.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.idf, model.languages, model.centroids, model.least))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, centroids, least = sent.value
        for batch in batches:
            letters = batch.column(2).to_pylist()
            out = []
            for rows, data, offsets in pieces(batch, "text"):
                for has_letter, counts in zip(letters[rows], trigram_counts(data, offsets)):
                    if not has_letter or not languages:
                        out.append((UNKNOWN, 0.0, False))
                        continue
                    near = centroids @ vector(counts, idf)
                    best = int(near.argmax())
                    out.append((languages[best], min(1.0, max(0.0, float(near[best]))), bool(near[best] >= least[best])))
            if out:
                columns = [pa.array(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), with_line_end("text", lower=True).alias("text"), has_letter.alias("letters"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
