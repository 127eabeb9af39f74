"""Versioned Parquet tables with a run log, for incremental loads.

Layout under a table folder::

    data/<run_id>/_part=<value>/*.parquet   rows written by one run
    _log/*.json                             one row per committed run

Each run writes new files only: the partitions it touched go into its own
``data/<run_id>`` folder, and the log row it appends *after* the write
maps every partition of the new version to the run folder holding it.
Readers follow the newest log row, so a run that stops half way leaves
the table as it was, and a rerun gives the same result.  Nothing is
deleted; old run folders can be expired by the storage's retention.

The table is partitioned by one column (a month for facts), so an
incremental run rewrites only the months it touches rather than the
whole history.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import SIDE_BY_SIDE, session_settings

PART = "_part"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit_no", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("updates", T.LongType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    ]
)


@dataclass
class RunRecord:
    started_at: dt.datetime
    mode: str
    records_processed: int = 0
    total_records: int = 0
    duration_seconds: float = 0.0
    updates: int | None = None
    inserts: int | None = None
    parts: dict[str, str] | None = None  # None: those of the version before; empty: no rows
    # time.monotonic() at the run's start; the duration is taken at commit.
    clock_start: float | None = None


class VersionedTable:
    """A table folder whose current version is named by its newest run-log row."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by=None):
        """``partition_by`` is a column name or a Column expression (e.g. a month)."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._last = None
        self._last_loaded = False

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def log(self) -> DataFrame:
        """All committed runs (empty when the table has never been written)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return empty_frame(self.spark, LOG_SCHEMA)

    def last_run(self, reload: bool = False):
        """The newest log row, or ``None``; read once per object unless ``reload``."""
        if reload or not self._last_loaded:
            rows = self.log().orderBy(F.col("commit_no").desc()).limit(1).collect()
            self._last = rows[0] if rows else None
            self._last_loaded = True
        return self._last

    def exists(self) -> bool:
        return self.last_run() is not None

    def _read_parts(self, parts: dict[str, str], only: set[str] | None = None) -> DataFrame:
        paths = [p for k, p in sorted(parts.items()) if only is None or k in only]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, only_parts: set[str] | None = None) -> DataFrame | None:
        """Current rows (optionally of some partitions only), or ``None`` if never written."""
        last = self.last_run()
        if last is None:
            return None
        return self._read_parts(dict(last["parts"] or {}), only_parts)

    def current_parts(self) -> dict[str, str]:
        last = self.last_run()
        return dict(last["parts"] or {}) if last is not None else {}

    def part_key(self) -> F.Column:
        if self.partition_by is None:
            return F.lit("all")
        c = F.col(self.partition_by) if isinstance(self.partition_by, str) else self.partition_by
        return F.coalesce(c.cast("string"), F.lit("__null__"))

    def write(self, rows: DataFrame, record: RunRecord, replace_all: bool) -> RunRecord:
        """Write ``rows`` as the new content of the partitions they fall in and commit.

        With ``replace_all`` the new version holds only these rows;
        otherwise partitions not present in ``rows`` keep their files.
        """
        run_id = f"{record.started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        run_dir = f"{self.path}/data/{run_id}"
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(PART, self.part_key())
        with session_settings(out.sparkSession, SIDE_BY_SIDE):
            out.write.partitionBy(PART).parquet(run_dir)
        # The partitions written are read back from the folder names (file
        # listing and footers only), not by recomputing the rows.
        listing_schema = T.StructType(self.schema.fields + [T.StructField(PART, T.StringType())])
        written = [r[0] for r in self.spark.read.schema(listing_schema).parquet(run_dir).select(PART).distinct().collect()]
        parts = {} if replace_all else self.current_parts()
        for key in written:
            parts[key] = f"{run_dir}/{PART}={_escape(key)}"
        record.parts = parts
        self.commit(record, run_id)
        return record

    def commit(self, record: RunRecord, run_id: str | None = None) -> None:
        """Append the run-log row that makes a version current."""
        last = self.last_run(reload=True)
        commit_no = (last["commit_no"] + 1) if last is not None else 1
        if record.clock_start is not None:
            record.duration_seconds = time.monotonic() - record.clock_start
        if record.parts is None:
            record.parts = dict(last["parts"] or {}) if last is not None else {}
        values = {
            "commit_no": commit_no,
            "run_id": run_id or f"{record.started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
            "started_at": record.started_at,
            "mode": record.mode,
            "records_processed": int(record.records_processed),
            "total_records": int(record.total_records),
            "duration_seconds": float(record.duration_seconds),
            "updates": None if record.updates is None else int(record.updates),
            "inserts": None if record.inserts is None else int(record.inserts),
        }
        cols = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields if f.name != "parts"]
        pairs = [F.lit(x) for kv in sorted(record.parts.items()) for x in kv]
        parts = (F.create_map(*pairs) if pairs else F.create_map()).cast(LOG_SCHEMA["parts"].dataType)
        committed = self.spark.range(1).select(*cols, parts.alias("parts"))
        committed.coalesce(1).write.mode("append").json(self.log_path)
        self._last = committed.first()
        self._last_loaded = True


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, planned on the JVM (no Python rows)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _escape(value: str) -> str:
    """Partition folder names as Spark writes them (URL-style escaping of special characters)."""
    special = set('"#%\'*/:=?\\\x7f{[]}^') | {chr(i) for i in range(0x20)}
    return "".join(f"%{ord(c):02X}" if c in special else c for c in value)
