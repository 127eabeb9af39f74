"""Reports exported as CSV with the back office's column titles, and verified by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.sources.csv_io import GUARD, read_fact_csv, write_fact_csv
from stockroom.sources.labels import select_labelled

# Spreadsheets would read sizes such as 38/40 as dates.
GUARDED = ("size",)


def exported(report: DataFrame, name: str, labels: dict[str, str], path: str) -> DataFrame:
    """Write ``report`` under ``path`` with ``labels`` as titles and describe each column of the file.

    Returns report (``name``), title, row_count, filled (values neither null
    nor empty) and total (the sum of a column of numbers, else null), all
    counted from the written file.
    """
    titled = select_labelled(report, labels)
    guarded = [labels[c] for c in GUARDED if c in labels]
    folder = write_fact_csv(titled, path, guarded=guarded)
    # Read by position: titles may hold dots.
    plain = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(titled.schema.fields)])
    back = read_fact_csv(report.sparkSession, folder, plain)
    columns = []
    for field, title in zip(plain.fields, titled.columns):
        value = F.col(field.name)
        filled, total = value.isNotNull(), F.lit(None)
        if isinstance(field.dataType, T.StringType):
            filled = value != (GUARD if title in guarded else "")
        elif isinstance(field.dataType, T.NumericType):
            total = F.coalesce(F.sum(value.cast("double")), F.lit(0.0))
        described = [F.lit(name).alias("report"), F.lit(title).alias("title"), F.count(F.lit(1)).alias("row_count")]
        columns.append(F.struct(*described, F.count_if(filled).alias("filled"), total.cast("double").alias("total")))
    return back.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
