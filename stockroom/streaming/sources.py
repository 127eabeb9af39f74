"""Streaming reads of the extracts.

A stream source is a folder (or glob) where extract files land; each new
file is picked up once, and ``max_files_per_trigger`` bounds the size of
a micro-batch.  Progress lives in the query's checkpoint folder, so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.session import session_settings
from stockroom.sources import schemas


def stream_location(tables_dir: str, name: str) -> str:
    """Glob matching ``<name>.parquet`` in ``tables_dir``, whether a file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the files of one extract, with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def run_until_caught_up(writer, checkpoint: str, settings: dict[str, int] | None = None) -> None:
    """Start a query that processes everything available, in as many batches as its limits allow, then stops.

    ``settings`` are Spark settings that hold while the query runs; sinks read
    them from the session.
    """
    with session_settings(SparkSession.active(), settings or {}):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
