"""Incremental loads: upsert semantics, modes, reruns, the nightly replay, sales facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.jobs import inputs
from stockroom.plans import outflow, refresh, sales
from stockroom.sources.csv_io import read_fact_csv
from stockroom.sources.fact_store import RunRecord, VersionedTable
from tests.conftest import data_dir


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_keeps_duplicates_and_matches_null_keys(spark):
    old = spark.createDataFrame([("a", 1, "old"), ("a", 1, "old2"), (None, 2, "old"), ("b", 3, "old")], "k string, n int, v string")
    new = spark.createDataFrame([("a", 1, "new"), (None, 2, "new"), ("c", 4, "new"), ("c", 4, "new2")], "k string, n int, v string")
    got = _bag(refresh.upsert_by_key(old, new, ["k", "n"]))
    assert got == sorted([("b", 3, "old"), ("a", 1, "new"), (None, 2, "new"), ("c", 4, "new"), ("c", 4, "new2")], key=str)
    counts = refresh.upsert_counts(old, new, ["k", "n"]).first()
    assert (counts.updates, counts.inserts) == (2, 1)


def test_keep_last_prefers_latest_batch(spark):
    df = spark.createDataFrame([(None, 1, 0), (None, 2, 1), ("d", 3, 0)], "day string, v int, b int")
    assert _bag(refresh.keep_last(df, ["day"], "b")) == sorted([(None, 2, 1), ("d", 3, 0)], key=str)


def test_load_cutoff_rules():
    now = dt.datetime(2024, 12, 31, 10)
    assert refresh.load_cutoff(now, days=30) == dt.date(2024, 12, 1)
    assert refresh.load_cutoff(now, last_run=dt.datetime(2024, 12, 1, 1)) == dt.date(2024, 11, 30)
    assert refresh.load_cutoff(now, last_run=dt.datetime(2024, 12, 1, 3)) == dt.date(2024, 12, 1)
    assert refresh.load_cutoff(now, last_run=dt.datetime(2024, 12, 1, 3), days=2) == dt.date(2024, 12, 29)
    assert refresh.load_cutoff(now) is None


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_modes_empty_batch_and_rerun(spark, tables, tmp_path):
    led = inputs.ledger(spark, tables)

    def build():
        return inputs.dimension(spark, tables)

    target, dim = str(tmp_path / "t"), str(tmp_path / "d")
    first = refresh.refresh_outflow(spark, led, build, target, dim, dt.datetime(2025, 1, 5, 1))
    assert first.mode == "full"
    full = _bag(refresh.outflow_table(spark, target).read())
    assert full == _bag(outflow.outflow_report(led, inputs.dimension(spark, tables)))
    # Nothing new since the last run: the data stays, the run is logged.
    second = refresh.refresh_outflow(spark, led, build, target, dim, dt.datetime(2025, 1, 6, 1))
    assert (second.mode, second.records_processed, second.total_records) == ("incremental", 0, len(full))
    assert _bag(refresh.outflow_table(spark, target).read()) == full
    log = VersionedTable(spark, target, refresh.OUTFLOW_SCHEMA).log().orderBy("commit_no").collect()
    assert [r.mode for r in log] == ["full", "incremental"]
    # A run that stopped after writing its data but before logging changes nothing.
    table = refresh.outflow_table(spark, target)
    outflow.outflow_report(led.limit(10), None).write.parquet(f"{target}/data/orphan")
    assert _bag(table.read()) == full
    # Rerunning the same window gives the same target.
    refresh.refresh_outflow(spark, led, build, target, dim, dt.datetime(2025, 1, 6, 1))
    assert _bag(refresh.outflow_table(spark, target).read()) == full


def test_days_mode_replaces_target(spark, tables, tmp_path):
    led = inputs.ledger(spark, tables)
    target, dim = str(tmp_path / "t"), str(tmp_path / "d")

    def build():
        return inputs.dimension(spark, tables)

    refresh.refresh_outflow(spark, led, build, target, dim, dt.datetime(2025, 1, 1, 1))
    rec = refresh.refresh_outflow(spark, led, build, target, dim, dt.datetime(2024, 12, 31, 10), days=20)
    assert rec.mode == "days"
    got = refresh.outflow_table(spark, target).read()
    assert got.agg(F.min("movement_date")).first()[0] >= dt.date(2024, 12, 11)
    window = led.where(F.col("movement_date") >= F.lit(dt.date(2024, 12, 11)))
    assert _bag(got) == _bag(outflow.outflow_report(window, inputs.dimension(spark, tables)))


def test_incremental_reuses_dimension_snapshot(spark, tables, tmp_path):
    led = inputs.ledger(spark, tables)
    target, dim = str(tmp_path / "t"), str(tmp_path / "d")
    refresh.refresh_outflow(spark, led.where("movement_date < DATE'2024-12-01'"), lambda: inputs.dimension(spark, tables),
                            target, dim, dt.datetime(2024, 12, 1, 1))

    def failing():
        raise AssertionError("an incremental run must reuse the saved dimension")

    rec = refresh.refresh_outflow(spark, led, failing, target, dim, dt.datetime(2024, 12, 2, 1))
    assert rec.mode == "incremental" and rec.records_processed > 0


def test_replay_matches_nightly_loop(spark, tables, tmp_path):
    led = inputs.ledger(spark, tables).where(F.col("movement_date").between(dt.date(2023, 3, 1), dt.date(2023, 3, 8)))
    dim = inputs.dimension(spark, tables)
    target = str(tmp_path / "t")
    records = refresh.replay_nightly_loads(spark, led, lambda: dim, target, str(tmp_path / "d"),
                                           dt.date(2023, 3, 2), dt.date(2023, 3, 10))
    assert len(records) == 9 and records[0].mode == "full" and all(r.mode == "incremental" for r in records[1:])
    assert _bag(refresh.outflow_table(spark, target).read()) == _bag(refresh.replay_groups(led, dim))
    # The one-pass replay writes the same target, and one log row per night.
    replayed, log = str(tmp_path / "replayed"), str(tmp_path / "log")
    refresh.replay_outflow(spark, led, dim, replayed, log, dt.datetime(2023, 3, 11))
    assert _bag(refresh.outflow_table(spark, replayed).read()) == _bag(refresh.outflow_table(spark, target).read())
    nights = [(r.run_date, r.records_processed, r.updates, r.inserts, r.total_records) for r in spark.read.parquet(log).orderBy("run_date").collect()]
    run = {r.started_at.date(): (r.started_at.date(), r.records_processed, r.updates or 0, r.inserts or 0, r.total_records) for r in records}
    days = led.agg(F.min("movement_date"), F.max("movement_date")).first()
    assert (nights[0][0], nights[-1][0]) == (days[0] + dt.timedelta(days=1), days[1] + dt.timedelta(days=2))
    assert nights == [run[n[0]] for n in nights]
    assert sum(n[3] for n in nights) == refresh.outflow_table(spark, replayed).read().select(*refresh.OUTFLOW_KEYS).distinct().count()


def test_tables_write_their_months_side_by_side(spark, tmp_path, monkeypatch):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (seen.append(int(spark.conf.get(key))), write(self, *a, **b))[1])
    before = spark.conf.get(key)
    table = VersionedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("month", T.IntegerType()), T.StructField("n", T.LongType())]), partition_by="month")
    # More months than a task has open at once.
    rows = spark.range(200).coalesce(1).select((F.col("id") % 70).cast("int").alias("month"), F.col("id").alias("n"))
    table.write(rows, RunRecord(started_at=dt.datetime(2024, 1, 1), mode="full"), replace_all=True)
    assert seen and min(seen) >= 24 and spark.conf.get(key) == before
    assert _bag(table.read()) == _bag(rows) and len(table.current_parts()) == 70


def test_replay_keeps_one_row_per_key(spark, tables):
    loads = refresh.loaded_groups(inputs.ledger(spark, tables))
    assert loads.count() == loads.select(*refresh.OUTFLOW_KEYS).distinct().count() > 0


def test_daily_fact_refresh(spark, tables, tmp_path):
    o, c = inputs.orders(spark, tables), inputs.cash(spark, tables)
    d1, d2 = dt.date(2023, 6, 30), dt.date(2024, 3, 1)
    path, schema = str(tmp_path / "fact"), refresh.DAILY_FACT_SCHEMA
    refresh.merge_fact(spark, path, schema, refresh.daily_fact_rows(o, c, end=d1), ["day"], dt.datetime(2023, 7, 1), csv_path=str(tmp_path / "csv"))
    refresh.merge_fact(spark, path, schema, refresh.daily_fact_rows(o, c, start=d2), ["day"], dt.datetime(2024, 3, 2), csv_path=str(tmp_path / "csv"))
    fact = VersionedTable(spark, path, schema).read()
    expected = refresh.daily_fact_rows(o, c, end=d1).unionByName(refresh.daily_fact_rows(o, c, start=d2))
    assert _bag(fact) == _bag(expected)
    assert fact.groupBy("day").count().where("count > 1").count() == 0
    text = T.StructType([T.StructField(c, T.StringType()) for c in fact.columns])
    csv = read_fact_csv(spark, str(tmp_path / "csv"), text)  # the second run's export
    assert csv.count() == fact.count()
    sample = csv.where(F.col("net") != "0.00").first()
    assert len(sample.day) == 10 and len(sample.net.split(".")[1]) == 2
    # Replacing days: a rerun of run 2 over a wider window wins for every day it recomputes.
    refresh.merge_fact(spark, path, schema, refresh.daily_fact_rows(o, c, start=d1), ["day"], dt.datetime(2024, 3, 3))
    assert _bag(VersionedTable(spark, path, schema).read()) == _bag(refresh.daily_fact_rows(o, c))


def test_seller_fact_skips_empty_runs(spark, tables, tmp_path):
    o = inputs.orders(spark, tables)
    path = str(tmp_path / "fact")
    assert refresh.merge_fact(spark, path, refresh.SELLER_FACT_SCHEMA, refresh.seller_fact_rows(o, start=dt.date(2031, 1, 1)),
                              ["day", "seller"], dt.datetime(2031, 1, 2), skip_empty=True) is None
    assert VersionedTable(spark, path, refresh.SELLER_FACT_SCHEMA).read() is None


def test_versioned_table_partitions(spark, tmp_path):
    schema = refresh.SELLER_FACT_SCHEMA
    t = VersionedTable(spark, str(tmp_path / "v"), schema, partition_by=F.trunc("day", "month"))
    rows = spark.createDataFrame([(dt.date(2024, 1, 5), "a", 1.0), (dt.date(2024, 2, 5), "a", 2.0)], schema)
    t.write(rows, RunRecord(started_at=dt.datetime(2024, 3, 1), mode="full"), replace_all=True)
    t.write(spark.createDataFrame([(dt.date(2024, 2, 6), "b", 3.0)], schema), RunRecord(started_at=dt.datetime(2024, 3, 2), mode="merge"), replace_all=False)
    assert _bag(t.read()) == sorted([(dt.date(2024, 1, 5), "a", 1.0), (dt.date(2024, 2, 6), "b", 3.0)], key=str)
    assert sorted(t.current_parts()) == ["2024-01-01", "2024-02-01"]


def test_sales_detail_bounds_drop_null_days(spark, tables):
    o, c = inputs.orders(spark, tables), inputs.cash(spark, tables)
    bounded = sales.daily_detail(o, c, start=dt.date(2023, 1, 1))
    assert bounded.where(F.col("day").isNull()).count() == 0
    unbounded = sales.daily_detail(o, c)
    assert unbounded.where(F.col("day") >= F.lit(dt.date(2023, 1, 1))).count() == bounded.count()
