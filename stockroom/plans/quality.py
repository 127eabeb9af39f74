"""Ledger data-quality checks: double entries and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def double_entered(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``seq`` (nulls equal), with two or more rows.

    Nearly every row is a group of its own, so an aggregate holds as many
    wide keys as its task has rows.  Rows are therefore dealt out by their
    content to as many tasks as their number asks for, and not combined
    before that; copies of one row take no memory.
    """
    keys = [c for c in ledger.columns if c != "seq"]
    tasks = 1 + ledger.count() // ROWS_PER_TASK  # from the files' footers
    g = ledger.repartition(tasks, *keys).groupBy(*keys).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select(
        "first_seq",
        "copies",
        "product_code",
        "variant_code",
        "history",
        "movement_date",
        F.col("qty_in").cast("double").alias("qty_in"),
        F.col("qty_out").cast("double").alias("qty_out"),
    )


def late_arrivals(ledger: DataFrame) -> DataFrame:
    """Per movement day: rows, rows that arrived after a later day was recorded, and the largest lag.

    A row is late if its ``seq`` exceeds the first ``seq`` of any later day,
    and the day's last row lags most.  Both follow from a table with the
    first and last ``seq`` of each day, which is as long as the calendar.
    """
    dated = ledger.where(F.col("movement_date").isNotNull()).select("seq", "movement_date")
    days = dated.groupBy("movement_date").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    later = Window.orderBy("movement_date").rowsBetween(1, Window.unboundedFollowing)
    limits = days.select("movement_date", F.min("first_seq").over(later).alias("later_seq"))
    # In arrival order, the latest day that began before each day's last row.
    begun = days.select(F.col("first_seq").alias("seq"), F.col("movement_date").alias("begins"), F.lit(None).cast("date").alias("movement_date"))
    ended = days.select(F.col("last_seq").alias("seq"), F.lit(None).cast("date").alias("begins"), "movement_date")
    latest = F.max("begins").over(Window.orderBy("seq"))
    lags = begun.union(ended).withColumn("latest", latest).where("movement_date is not null")
    lags = lags.select("movement_date", F.datediff("latest", "movement_date").alias("max_lag_days"))
    rows = dated.join(limits, "movement_date").groupBy("movement_date").agg(
        F.count(F.lit(1)).alias("date_rows"), F.count_if(F.col("seq") > F.col("later_seq")).alias("late_rows")
    )
    return rows.where("late_rows > 0").join(lags, "movement_date").select("movement_date", "date_rows", "late_rows", "max_lag_days")
