"""Data-quality and forecasting jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.plans import forecast, outflow, quality, sales


def double_entered_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger movements entered more than once (equal in every column but seq)."""
    return quality.double_entered(inputs.ledger(spark, tables_dir))


def late_arriving_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movement day, rows that arrived after later days had been recorded."""
    return quality.late_arrivals(inputs.ledger(spark, tables_dir))


def daily_net_sales_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast of daily net sales for the weeks after the history."""
    detail = sales.daily_detail(inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir))
    return forecast.forecast_daily_net(detail, horizon_days)


def weekly_demand_forecast_by_group(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 10, 28)) -> DataFrame:
    """Units sold per product group in the eight weeks from ``cutoff`` on, forecast from the ledger before it."""
    ledger, dim = inputs.ledger(spark, tables_dir), inputs.dimension(spark, tables_dir)
    units, history = (forecast.weekly_units(outflow.outflow_report(rows, dim)) for rows in (ledger, ledger.where(F.col("movement_date") < F.lit(cutoff))))
    return forecast.forecast_weekly_units(units, history, cutoff)
