"""Forecasts: daily net sales, and weekly units per product group.

Daily net sales follow an additive model fitted with SQL aggregates over the (small) daily
series: a linear trend over the whole history (``regr_slope`` /
``regr_intercept``), plus a weekday effect (mean residual per weekday),
with a normal prediction band from the residual spread.  Days without
orders count as zero sales.

Weekly units follow the season of all groups together, since a single group
sells too little to show one of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import week_start, weekday_name
from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary


def forecast_daily_net(
    detail: DataFrame,
    horizon_days: int = 28,
    z: float = 1.96,
    vocab: Vocabulary = DEFAULT,
) -> DataFrame:
    """Forecast ``net`` for the ``horizon_days`` days after the last day of ``detail``.

    Columns: day, weekday, horizon (1 = the day after the history), forecast_net,
    lower, upper (``z`` residual standard deviations around the forecast).  The
    ERP's zero date is no day of the history.
    """
    d = detail.where(F.col("day") > F.lit("1899-12-30").cast("date")).select("day", F.col("net").cast("double").alias("net"))
    last, start = d.agg(F.max("day")).scalar(), d.agg(F.min("day")).scalar()
    calendar = d.sparkSession.range(1).select(F.explode(F.sequence(start, last)).alias("day"))
    hist = calendar.join(d, "day", "left").select(
        "day", F.coalesce(F.col("net"), F.lit(0.0)).alias("net"), F.datediff("day", start).alias("t")
    )
    slope = hist.agg(F.regr_slope("net", "t")).scalar()
    intercept = hist.agg(F.regr_intercept("net", "t")).scalar()
    trend = F.coalesce(intercept, F.lit(0.0)) + F.coalesce(slope, F.lit(0.0)) * F.col("t")
    resid = hist.withColumn("resid", F.col("net") - trend).withColumn("wd", F.weekday("day"))
    effects = resid.groupBy("wd").agg(F.avg("resid").alias("effect"))
    sigma = (
        resid.join(F.broadcast(effects), "wd")
        .agg(F.stddev_samp(F.col("resid") - F.col("effect")))
        .scalar()
    )
    future = d.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day")
    ).withColumns({"t": F.datediff("day", start), "wd": F.weekday("day")})
    pred = future.join(F.broadcast(effects), "wd", "left").withColumn(
        "forecast_net", trend + F.coalesce(F.col("effect"), F.lit(0.0))
    )
    band = F.lit(z) * F.coalesce(sigma, F.lit(0.0))
    return pred.select(
        "day",
        weekday_name("day", vocab).alias("weekday"),
        F.datediff("day", last).cast("int").alias("horizon"),
        "forecast_net",
        (F.col("forecast_net") - band).alias("lower"),
        (F.col("forecast_net") + band).alias("upper"),
    )


def weekly_units(outflow: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Units sold per product group and week (its Monday)."""
    sold = outflow.where(F.col("movement_type") == vocab.sale_type)
    return sold.groupBy("group_name", week_start("movement_date").alias("week_start")).agg(F.sum("qty").alias("units"))


def forecast_weekly_units(units: DataFrame, history: DataFrame, cutoff: dt.date, weeks: int = 8) -> DataFrame:
    """Forecast weekly units per group for the ``weeks`` weeks from ``cutoff`` (a Monday) on, beside what was sold.

    ``units`` and ``history`` are :func:`weekly_units`; the forecast learns
    only from ``history``, which must end before ``cutoff``.  It is a group's
    share of all units so far, times the weekly units of all groups over the
    last ``weeks`` weeks, times the season: how the same weeks of earlier
    years compared with the weeks before them (1 without a whole year).
    ``plain`` is the group's mean over the last ``weeks`` weeks.

    Returns a row for each group that sold anything before ``cutoff`` and
    each week.
    """
    ago = F.datediff(F.lit(cutoff), "week_start") / 7  # weeks before the cutoff
    units, history = (materialize(x.withColumn("ago", ago.cast("int")), "weekly-units") for x in (units, history))
    total = history.groupBy("ago").agg(F.sum("units").alias("units"))
    years = F.floor((total.agg(F.max("ago")).scalar() - weeks) / 52)
    recent = total.agg(F.sum(F.when(F.col("ago") <= weeks, F.col("units"))) / weeks).scalar()
    before = total.withColumn("year", F.floor((F.col("ago") - 1) / 52)).where((F.col("year") >= 1) & (F.col("year") <= years))
    before = before.agg(F.sum(F.when(F.col("ago") - 52 * F.col("year") <= weeks, F.col("units"))) / weeks).scalar()
    season = total.withColumn("year", F.ceil(F.col("ago") / 52)).withColumn("ahead", (52 * F.col("year") - F.col("ago")).cast("int"))
    season = season.where((F.col("year") <= years) & (F.col("ahead") < weeks)).groupBy("ahead").agg(F.sum("units").alias("same"))

    def added(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0.0))

    seen, known = F.col("seen"), F.col("ago") > 0
    both = units.withColumn("seen", F.lit(False)).union(history.withColumn("seen", F.lit(True)))
    later = F.when(~seen & F.col("ago").between(1 - weeks, 0), F.struct(-F.col("ago"), "units"))
    rows = both.groupBy("group_name").agg(
        added(seen).alias("own"),
        added(~seen & known).alias("sold"),
        (added(~seen & F.col("ago").between(1, weeks)) / weeks).alias("plain"),
        F.map_from_entries(F.collect_list(later)).alias("later"),
    )
    rows = rows.where("sold > 0").withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).join(season, "ahead", "left")
    # Without a year to compare with, or units in it, the season is level.
    factor = F.when((years >= 1) & (before > 0), F.coalesce(F.col("same"), F.lit(0.0)) / before).otherwise(1.0)
    forecast = F.col("own") / total.agg(F.sum("units")).scalar() * recent * factor
    return rows.select(
        "group_name",
        F.date_add(F.lit(cutoff), F.col("ahead") * 7).alias("week_start"),
        F.coalesce(F.col("later")[F.col("ahead")], F.lit(0.0)).alias("units"),
        "plain",
        F.greatest(F.coalesce(forecast, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
    )
