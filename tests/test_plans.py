"""Physical-plan properties of the core jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from stockroom.jobs import catalog_jobs, inputs, outflow_jobs, sales_jobs, stock_jobs
from stockroom.plans import outflow, quality
from stockroom.session import session_settings
from tests import frames
from tests.conftest import data_dir


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


CORE = {
    "stock_by_variant": stock_jobs.stock_by_variant,
    "outflow_by_variant": outflow_jobs.outflow_by_variant,
    "daily_sales_detail": sales_jobs.daily_sales_detail,
    "product_valuation": catalog_jobs.product_valuation,
    "unknown_product_movements": catalog_jobs.unknown_product_movements,
}


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_in_core_plans(spark, name):
    text = plan(CORE[name](spark, data_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


@pytest.mark.parametrize("name", ["stock_by_variant", "outflow_by_variant", "daily_sales_detail"])
def test_no_unpartitioned_window(spark, name):
    text = plan(CORE[name](spark, data_dir("sf0.001")))
    for m in re.finditer(r"Window \[[^\n]*", text):
        assert "windowspecdefinition(" in m.group(0)
        assert not re.search(r"windowspecdefinition\((?:[a-z_]+#\d+ (?:ASC|DESC)|specifiedwindowframe)", m.group(0))


def test_day_bounds_reach_the_scan(spark):
    df = sales_jobs.daily_sales_detail(spark, data_dir("sf0.001"), start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 31))
    text = plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(sold_at", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(sold_at", text)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(moved_at", text)


def test_as_of_reaches_the_scan(spark):
    df = stock_jobs.stock_as_of(spark, data_dir("sf0.001"), as_of=dt.date(2024, 6, 30))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(movement_date,2024-06-30\)", plan(df))


def test_ledger_scan_is_pruned(spark):
    text = plan(stock_jobs.stock_by_variant(spark, data_dir("sf0.001")))
    ledger_schemas = [m.group(1) for m in re.finditer(r"ledger\.parquet\][^\n]*ReadSchema: struct<([^>]*)>", text)]
    assert ledger_schemas and all("order_no" not in s for s in ledger_schemas)


def test_lookups_are_broadcast(spark):
    text = plan(stock_jobs.stock_by_variant(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 3


def test_stock_reads_the_ledger_once(spark):
    df = stock_jobs.stock_by_variant(spark, data_dir("sf0.001"))
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("/ledger.parquet]") == 1


def test_outflow_reads_the_ledger_once_and_its_cancellations_from_two_columns(spark):
    df = outflow_jobs.outflow_by_variant(spark, data_dir("sf0.001"))
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    read = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*/ledger\.parquet\]", final)
    assert sorted(len(columns.split(",")) for columns in read) == [2, 14]


def test_cancelled_orders_join_without_moving_the_ledger_again(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        text = plan(outflow.outflow_groups(inputs.ledger(spark, data_dir("sf0.001"))))
    finally:
        spark.conf.set(threshold, before)
    # Of movements: by order, then by group; of cancelled orders: distinct ones, then their keys.
    assert text.count("Exchange hashpartitioning") == 4


@pytest.fixture
def no_broadcast(spark):
    """Joins planned as for tables too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("meet_by", [["order_key"], ["order_key", "movement_date"]])
def test_movements_meet_cancellations_in_the_order_they_were_grouped(spark, no_broadcast, meet_by):
    groups = outflow.order_groups(inputs.ledger(spark, data_dir("sf0.001")), meet_by=meet_by)
    cancelled = groups.select(*meet_by).distinct()
    text = plan(groups.join(cancelled, meet_by, "left_anti"))
    # The join's first input is the groups themselves, not a sort of them.
    joined = text[text.index("SortMergeJoin"):]
    assert re.match(r"[^\n]*\n[\s:+|-]*(?:Project[^\n]*\n[\s:+|-]*)?(?:Filter[^\n]*\n[\s:+|-]*)?SortAggregate", joined)


def test_outflow_groups_are_sorted_once_per_shuffle(spark, no_broadcast):
    text = plan(outflow.outflow_groups(inputs.ledger(spark, data_dir("sf0.001"))))
    # Movements by order and by group, and the cancelled keys.
    assert len(re.findall(r"[ -]Sort \[", text)) == 3


def test_double_entries_are_dealt_out_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = frames.ledger(spark, [dict(seq=i, product_code=str(i // 2)) for i in range(100)])
    found = quality.double_entered(rows)
    assert "REPARTITION_BY_NUM, " in plan(found) and re.search(r"hashpartitioning\([^\n]*, 11\)", plan(found))
    assert sorted((r.first_seq, r.copies) for r in found.collect()) == [(i, 2) for i in range(0, 100, 2)]
