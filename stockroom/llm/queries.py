"""The corpus operators applied to the tables of a folder, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import decontaminate, language, licenses, mixing, near_duplicates, near_vectors, passages, quality, repeats, sharding, tokens, whitening
from stockroom.session import materialize


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return decontaminate.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fold(of: str, n: int):
    """A row's fold: the checksum of its id written as text, modulo ``n``."""
    return F.crc32(F.col(of).cast("string").cast("binary")) % n


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; held_out marks the rest."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 5) != 0))
    found = language.identify(docs, model).withColumn("held_out", fold("doc_id", 5) == 0)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_model(spark: SparkSession, tables_dir: str, per_label: int = 2000) -> quality.QualityModel:
    """Trained on at most ``per_label`` labelled documents of each label outside the held-out fold."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2).where("quality in (0, 1)")
    chosen = language.sampled(labels, "quality", per_label, "doc_id")
    # Two labels of per_label rows at most: small enough to send to every task.
    texts = table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return quality.train(materialize(texts, "labelled"), per_label)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; held_out marks the rest."""
    found = quality.score(table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_length_report(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens for every context limit; ``vocabulary`` is a rank file, by default one in TOKENIZER_DIR."""
    ranks = tokens.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.length_report(tokens.document_lengths(table(spark, tables_dir, "documents"), ranks))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document and which one is kept."""
    return near_duplicates.duplicate_classes(table(spark, tables_dir, "documents"))


def shards_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24, near equal in bytes, and its place there; equal texts stay together."""
    placed = sharding.shard_report(table(spark, tables_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes, and the output shards they go to."""
    plan = mixing.planned(table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "times", "output_shards")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return near_vectors.vector_links(table(spark, tables_dir, "embeddings"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with their place."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats strings of 100 bytes from earlier ones, and a digest of the rest."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).drop("kept")


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages that occur elsewhere too, and a digest of the rest."""
    return passages.without_shared_passages(table(spark, tables_dir, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to variance one."""
    return whitening.whitened(table(spark, tables_dir, "embeddings"))
