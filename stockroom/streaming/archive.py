"""Land the ledger stream as a table partitioned by movement month.

The Parquet file sink records each micro-batch in its own commit log
(``_spark_metadata``), so together with the query checkpoint every
ledger row lands exactly once, also across restarts; readers of the
folder see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.columns import month_start
from stockroom.session import SIDE_BY_SIDE
from stockroom.sources import schemas
from stockroom.streaming.sources import run_until_caught_up

ARCHIVE_SCHEMA = T.StructType(schemas.LEDGER.fields + [T.StructField("month_start", T.DateType())])


def archive_ledger_stream(ledger_stream: DataFrame, archive_path: str, checkpoint: str) -> None:
    """Append every ledger row, plus ``month_start``, to a month-partitioned Parquet folder."""
    rows = ledger_stream.withColumn("month_start", month_start("movement_date"))
    writer = rows.writeStream.format("parquet").partitionBy("month_start").option("path", archive_path)
    run_until_caught_up(writer, checkpoint, SIDE_BY_SIDE)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived ledger (committed files only)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
