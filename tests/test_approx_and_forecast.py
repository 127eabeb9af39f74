"""Approximate queries against brute force, and the forecast on held-out days."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockroom.jobs import outflow_jobs, quality_jobs, sales_jobs
from stockroom.plans import forecast, outflow, sales
from stockroom.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_variants_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r.movement_date: r.variants for r in outflow_jobs.approx_distinct_variants_by_day(spark, d).collect()}
    moves = outflow.movements(read_table(spark, d, "ledger"))
    exact = {
        r.movement_date: r.n
        for r in moves.where((F.col("movement_type") == "VENDA") & F.col("movement_date").isNotNull())
        .groupBy("movement_date").agg(F.count_distinct("variant_code").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_value_quantiles_within_rank_bounds(spark, folder):
    d = data_dir(folder)
    got = {r.seller: r for r in sales_jobs.approx_order_value_quantiles(spark, d).collect()}
    o = sales.normalized_orders(read_table(spark, d, "sales_orders"))
    o = o.where((F.col("role") == "sale") & F.col("final_amount").isNotNull())
    amounts = {}
    for r in o.select("seller_clean", F.col("final_amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.seller_clean, []).append(r.a)
    assert set(got) == set(amounts)
    for seller, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[seller].orders == n
        for q, est in ((0.5, got[seller].p50), (0.9, got[seller].p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= est <= values[hi - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_selling_variants(spark, folder):
    d = data_dir(folder)
    got = outflow_jobs.approx_top_selling_variants(spark, d).orderBy("rank_no").collect()
    moves = outflow.movements(read_table(spark, d, "ledger")).where(F.col("movement_type") == "VENDA")
    exact = {r.variant_code: r.u for r in moves.groupBy("variant_code").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("u")).collect()}
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    listed = {r.variant_code for r in got}
    assert len(got) == min(20, len(exact))
    assert [r.rank_no for r in got] == list(range(1, len(got) + 1))
    assert all(v in listed for v, u in exact.items() if u > 1.01 * twentieth)
    assert all(exact[r.variant_code] >= 0.99 * twentieth for r in got)
    assert all(abs(r.units - exact[r.variant_code]) <= 0.01 * abs(exact[r.variant_code]) for r in got)


def test_forecast_beats_the_mean_on_held_out_weeks(spark):
    d = data_dir("sf0.1")
    orders, cash = read_table(spark, d, "sales_orders"), read_table(spark, d, "cash_movements")
    cutoff = dt.date(2024, 10, 31)
    history = sales.daily_detail(orders, cash, end=cutoff)
    pred = {r.day: r.forecast_net for r in forecast.forecast_daily_net(history, horizon_days=28).collect()}
    actual_detail = sales.daily_detail(orders, cash, start=cutoff + dt.timedelta(days=1), end=cutoff + dt.timedelta(days=28))
    actual = {r.day: r.net for r in actual_detail.collect()}
    days = [cutoff + dt.timedelta(days=i) for i in range(1, 29)]
    assert set(pred) == set(days)
    truth = [actual.get(x, 0.0) for x in days]
    hist = [r.net for r in history.where(F.col("day") > F.lit(cutoff - dt.timedelta(days=364))).collect()]
    mean = sum(hist) / 364
    model_err = sum(abs(pred[x] - t) for x, t in zip(days, truth)) / len(days)
    mean_err = sum(abs(mean - t) for t in truth) / len(days)
    assert model_err <= mean_err * 1.05


def test_forecast_job_shape(spark):
    rows = quality_jobs.daily_net_sales_forecast(spark, data_dir("sf0.001")).orderBy("horizon").collect()
    assert [r.horizon for r in rows] == list(range(1, 29))
    assert all(r.lower <= r.forecast_net <= r.upper for r in rows)


@pytest.mark.parametrize("folder,most", [("sf0.1", 0.5), ("sf0.01", 0.9), ("sf0.001", 1.1)])
def test_weekly_demand_beats_the_recent_mean(spark, folder, most):
    rows = quality_jobs.weekly_demand_forecast_by_group(spark, data_dir(folder)).collect()
    assert len(rows) == 8 * len({r.group_name for r in rows}) and None in {r.group_name for r in rows}
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - r.units) for r in rows) <= most * sum(abs(r.plain - r.units) for r in rows)


def test_weekly_demand_learns_the_season_from_the_past_only(spark):
    cutoff = dt.date(2024, 1, 1)
    # Two groups with a threefold season in the same weeks of every year, one that sells more from the cutoff on only.
    weeks = [(g, cutoff - dt.timedelta(weeks=w), share * (3.0 if w % 52 in (50, 51) else 1.0)) for w in range(1, 120) for g, share in (("A", 4.0), (None, 1.0))]
    history = spark.createDataFrame([*weeks, ("gone", weeks[0][1], -1.0)], "group_name string, week_start date, units double")
    later = spark.createDataFrame([("A", cutoff, 50.0), ("new", cutoff, 9.0)], history.schema)
    found = {(r.group_name, r.week_start): r for r in forecast.forecast_weekly_units(history.union(later), history, cutoff).collect()}
    assert len(found) == 16 and found["A", cutoff].units == 50 and found[None, cutoff].units == 0
    for w in range(8):
        r = found["A", cutoff + dt.timedelta(weeks=w)]
        assert r.plain == 4 and r.forecast == pytest.approx(12 if w in (1, 2) else 4, rel=0.05)
