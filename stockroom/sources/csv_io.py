"""CSV export and import of report tables.

Spark's CSV defaults escape quotes with a backslash and trim whitespace on
write; the options here double quotes instead and keep every space, so
codes with leading zeros, quotes, commas and accents survive a round trip.
Text columns that spreadsheet tools would reinterpret (sizes such as
``02``) are guarded with a leading apostrophe on export and unguarded on
import.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.fact_store import empty_frame

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

GUARD = "'"


def guard_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Prefix text columns with an apostrophe; null becomes a lone apostrophe."""
    return df.withColumns({c: F.concat(F.lit(GUARD), F.coalesce(F.col(c), F.lit(""))) for c in cols})


def unguard_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip all leading apostrophes; an empty result becomes null."""
    out = {}
    for c in cols:
        stripped = F.regexp_replace(F.col(c), "^'+", "")
        out[c] = F.when(stripped == "", F.lit(None)).otherwise(stripped)
    return df.withColumns(out)


def _newest_export(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest finished export under ``path`` (0 and ``None`` before the first)."""
    try:
        newest = spark.read.schema("export_no long, folder string").json(f"{path}/_exports").agg(F.max(F.struct("export_no", "folder"))).first()[0]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return 0, None
    return newest.export_no, f"{path}/{newest.folder}"


def write_csv(df: DataFrame, folder: str, decimals: int | None = None, guarded: Sequence[str] = ()) -> None:
    """Write a new UTF-8 CSV folder with a header; doubles fixed at ``decimals`` if given."""
    out = df
    if decimals is not None:
        casts = {
            f.name: F.col(f.name).cast(T.DecimalType(38, decimals))
            for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType))
        }
        out = out.withColumns(casts)
    if guarded:
        out = guard_text(out, guarded)
    out.write.options(**CSV_OPTIONS).csv(folder)


def write_fact_csv(df: DataFrame, path: str, decimals: int | None = None, guarded: Sequence[str] = ()) -> str:
    """:func:`write_csv` in place of the export that ``path`` held before.

    Each export is a new numbered folder under ``path``, and a note written
    after it makes it the current one.  Readers never see half an export, an
    export may be computed from the one before, and nothing is deleted.
    Returns the new folder.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    number = _newest_export(spark, path)[0] + 1
    folder = f"export-{number:05d}-{uuid.uuid4().hex[:8]}"
    write_csv(df, f"{path}/{folder}", decimals, guarded)
    note = spark.range(1).select(F.lit(number).alias("export_no"), F.lit(folder).alias("folder"))
    note.coalesce(1).write.mode("append").json(f"{path}/_exports")
    return f"{path}/{folder}"


def read_fact_csv(
    spark: SparkSession, path: str, schema: T.StructType, guarded: Sequence[str] = ()
) -> DataFrame:
    """Read the current CSV under ``path`` with a declared schema (no inference, codes stay text).

    ``path`` is one given to :func:`write_fact_csv`, or any CSV file or
    folder.  A missing one has no rows.
    """
    path = _newest_export(spark, path.rstrip("/"))[1] or path
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in guarded else f for f in schema.fields]
    )
    # Quoted values may span lines; each written file is then read by one
    # task, and the writer produced one file per partition.
    try:
        df = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_frame(spark, schema)
    if guarded:
        df = unguard_text(df, guarded)
    return df
