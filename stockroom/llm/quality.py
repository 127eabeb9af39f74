"""Score text quality with supervised subword embeddings.

A text is the average of learned vectors for its words, its pairs of
neighbouring words and the character n-grams inside its words, all hashed
into one table; a softmax layer turns the average into a probability.  The
average and the output layer are linear, so after training each table entry
shrinks to one number and scoring a text is a mean of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.language import sampled
from stockroom.llm.textbuffer import mix, pieces, span_hashes, unused_name, with_line_end

BITS = 18
GRAMS = (3, 4, 5)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of all features in a buffer of texts, and the number of the text of each.

    Words lie between white space; case and punctuation count.  Equal
    neighbouring words share one entry whatever the word.
    """
    inside = np.concatenate(([False], data > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    word = span_hashes(data, starts, ends)
    doc = np.searchsorted(offsets, starts, "right") - 1
    same = doc[1:] == doc[:-1]
    found = [word, mix(word[1:][same] ^ word[:-1][same])]
    owner = [doc, doc[1:][same]]
    padded = np.concatenate(([32], np.where(data > 32, data, 32))).astype(np.uint64)
    spaces = np.concatenate(([0], np.cumsum(padded == 32)))
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in GRAMS:
        at = np.flatnonzero(spaces[n - 1 : -1] == spaces[1 : 1 - n] if n > 2 else ())
        at = at[: np.searchsorted(at, len(padded) - n + 1)]
        code = np.full(len(at), n, np.uint64)
        for j in range(n):
            code = (code << np.uint64(8)) | padded[at + j]
        found.append(mix(code))
        owner.append(texts[at])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


@dataclass
class QualityModel:
    weights: np.ndarray  # what each table entry adds to the log-odds of label 1
    bias: float


def fit(texts: pa.RecordBatch, labels: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over the texts, one at a time, both labels weighing the same."""
    bags = []
    for _, data, offsets in pieces(texts, "text", 1 << 18):
        entry, doc = features(data, offsets)
        order = np.argsort(doc, kind="stable")
        cuts = np.searchsorted(doc[order], np.arange(len(offsets)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            ids, n = np.unique(entry[order[a:b]], return_counts=True)
            bags.append((ids.astype(np.int32), (n / max(1, b - a)).astype(np.float32)))
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    balance = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            ids, share = bags[i]
            mean = share @ table[ids]
            raw = mean @ out + bias
            p = np.exp(raw - raw.max())
            p /= p.sum()
            p[labels[i]] -= 1
            p *= step * balance[labels[i]]
            back = out @ p
            out -= np.outer(mean, p)
            bias -= p
            # Rare and frequent features learn at a like pace: the step follows the root of the share.
            table[ids] -= np.outer(np.sqrt(share), back)
    return QualityModel(table @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def train(labelled: DataFrame, per_label: int = 2000) -> QualityModel:
    """Learn from text and quality (0 or 1), at most ``per_label`` texts of each, chosen by a hash of the text.

    Null labels and other values teach nothing.  Without any labelled text
    every score is 0.5.
    """

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(rows[["text"]], preserve_index=False)
        model = fit(batch, rows["quality"].to_numpy(np.int64))
        return pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    rows = sampled(labelled.where("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "quality"), "quality", per_label)
    rows = rows.select(with_line_end("text").alias("text"), F.col("quality").cast("int"), F.lit(0).alias("all")).orderBy("quality", "text")
    model = rows.groupBy("all").applyInPandas(learn, "weights binary, bias double").toPandas()
    if not len(model):
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(model["weights"][0]), "<f4"), float(model["bias"][0]))


def probabilities(batch: pa.RecordBatch, column: str, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text of a batch."""
    out = [np.empty(0)]
    for _, data, offsets in pieces(batch, column, 1 << 19):
        entry, doc = features(data, offsets)
        n = len(offsets) - 1
        total = np.bincount(doc, weights[entry], n) / np.maximum(1, np.bincount(doc, minlength=n))
        out.append(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))
    return np.concatenate(out)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) of each text; null and empty texts score by the bias alone."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probabilities(batch, "text", *sent.value))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), with_line_end("text").alias("text")).mapInArrow(predict, "doc_id long, score double")


def keep(docs: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """The documents whose score is ``least`` or more, with all their columns and without a shuffle."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(range(batch.num_columns - 1))
            yield own.filter(pa.array(probabilities(batch, line, *sent.value) >= least))

    line = unused_name(docs, "line")
    return docs.withColumn(line, with_line_end("text")).mapInArrow(good, docs.schema)
