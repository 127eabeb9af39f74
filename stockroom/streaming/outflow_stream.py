"""The outflow load as a stream.

Two standard queries:

1. the ledger stream is archived by month (:mod:`stockroom.streaming.archive`);
2. a second stream reads the archive's committed files; for each
   micro-batch it takes the movement days the batch touched, recomputes
   those days' outflow groups from *all* archived rows of those days
   (a micro-batch may hold only part of a day, so its own sums would be
   wrong), and upserts them by (variant, date, user, type) into the
   month-partitioned target, never deleting.  Cancellations count when
   they are dated on a recomputed day, as in the incremental batch load.

Re-running a micro-batch recomputes the same groups from the same
committed rows, so restarts neither lose nor double-count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import outflow as outflow_plan
from stockroom.plans import refresh
from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary
from stockroom.streaming.archive import ARCHIVE_SCHEMA, read_archive
from stockroom.streaming.sources import run_until_caught_up


def run_outflow_stream(
    spark: SparkSession,
    archive_path: str,
    target_path: str,
    checkpoint: str,
    dim: DataFrame | None,
    vocab: Vocabulary = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> None:
    target = refresh.outflow_table(spark, target_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.where(F.col("movement_date").isNotNull()).select("movement_date").distinct().collect()]
        if not days:
            return
        months = sorted({d.replace(day=1) for d in days})
        rows = read_archive(spark, archive_path).where(
            F.col("month_start").isin(months) & F.col("movement_date").isin(days)
        ).drop("month_start")
        new = materialize(outflow_plan.outflow_report(rows, dim, vocab), "stream-batch")
        parts = {r[0] for r in new.select(F.trunc("movement_date", "month").cast("string")).distinct().collect()}
        old = target.read(only_parts=parts)
        merged = new if old is None else refresh.upsert_by_key(old, new, refresh.OUTFLOW_KEYS)
        now = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=batch_id)
        target.write(merged, refresh.RunRecord(started_at=now, mode="stream", records_processed=0), replace_all=False)

    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(archive_path)
    run_until_caught_up(stream.writeStream.foreachBatch(upsert), checkpoint)
