"""Count the tokens that a corpus gives at every context limit.

Documents are encoded once and grouped by their exact number of tokens.
Suffix sums over that histogram then answer, for each length as a limit,
how many documents fit, how many tokens survive truncation and how many are
cut off.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks (as ``\\s`` above matches them) too long for that pattern.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a local file of lines ``<base64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def token_count(encoding, text: str) -> int:
    """Number of tokens of a text.  A long run of blanks is one piece, except for its last blank if a word follows."""
    n = start = 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def document_lengths(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id and n_tokens of each whole text; null and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            lengths = [token_count(encoding, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "doc_id long, n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """The exact histogram of n_tokens, each length also read as a context limit.

    Returns n_tokens, documents and tokens of that length; documents_within
    and share_within (those not longer: the length is the quantile of that
    share); tokens_truncated (the corpus with every document cut at this
    limit) and tokens_lost.  The last row's tokens_truncated is the corpus
    total.  Has as many rows as there are different lengths.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    histogram = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    # The histogram is as long as the longest document at most, however many documents there are.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = histogram.withColumns({"_n": F.coalesce(F.sum("documents").over(longer), F.lit(0)), "_t": F.coalesce(F.sum("tokens").over(longer), F.lit(0))})
    every = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = above.withColumns({"_all": F.sum("documents").over(every), "_total": F.sum("tokens").over(every)})
    lost = F.col("_t") - F.col("_n") * F.col("n_tokens")
    within = F.col("_all") - F.col("_n")
    return above.select(
        "n_tokens", "documents", "tokens", within.alias("documents_within"), (within / F.col("_all")).alias("share_within"),
        (F.col("_total") - lost).alias("tokens_truncated"), lost.alias("tokens_lost"),
    )
