"""Streaming jobs over extracts split into several files, with a stop and restart.

The inputs are the small tables cut into seq- or id-ordered slices; half
the slices are streamed, the query stops, the rest land and the query
resumes from its checkpoint.  The final tables must equal the batch jobs.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockroom.jobs import inputs
from stockroom.operators.ledger import cancelled_keys
from stockroom.plans import outflow, sales, stock
from stockroom.streaming import archive, outflow_stream, sales_stream, stock_stream
from stockroom.streaming.sources import read_stream, run_until_caught_up
from tests import frames
from tests.conftest import data_dir

SLICES = 4


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land(src: str, name: str, dest: Path, order: str, parts: range) -> str:
    """Write slices ``parts`` of ``name`` (ordered by ``order``) as files in ``dest/name``."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by(order)
    n = table.num_rows
    folder = dest / name
    folder.mkdir(parents=True, exist_ok=True)
    for i in parts:
        lo, hi = n * i // SLICES, n * (i + 1) // SLICES
        pq.write_table(table.slice(lo, hi - lo), folder / f"part-{i:02d}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def _two_phase(tmp_path, src, names_orders, run):
    """Stream the first half of the slices, stop, land the rest, resume."""
    landing = tmp_path / "landing"
    for name, order in names_orders:
        _land(src, name, landing, order, range(0, SLICES // 2))
    run(landing)
    for name, order in names_orders:
        _land(src, name, landing, order, range(SLICES // 2, SLICES))
    run(landing)


def test_ledger_archive_exactly_once(spark, src, tmp_path):
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")

    def run(landing):
        archive.archive_ledger_stream(read_stream(spark, str(landing / "ledger"), "ledger", 1), out, ck)

    _two_phase(tmp_path, src, [("ledger", "seq")], run)
    run(tmp_path / "landing")  # a third start with nothing new adds nothing
    got = archive.read_archive(spark, out)
    led = inputs.ledger(spark, src)
    assert got.count() == led.count()
    assert _bag(got.drop("month_start")) == _bag(led)
    assert got.where("month_start IS NULL").count() == led.where("movement_date IS NULL").count()


def test_stock_stream_equals_batch(spark, src, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")

    def run(landing):
        stock_stream.run_stock_stream(spark, read_stream(spark, str(landing / "ledger"), "ledger", 1), table, ck)

    _two_phase(tmp_path, src, [("ledger", "seq")], run)
    dim = inputs.dimension(spark, src)
    assert _bag(stock_stream.read_stock(spark, table, dim)) == _bag(stock.stock_report(inputs.ledger(spark, src), dim))


def test_daily_sales_stream_equals_batch(spark, src, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")

    def run(landing):
        sales_stream.run_daily_sales_stream(
            spark,
            read_stream(spark, str(landing / "sales_orders"), "sales_orders", 1),
            read_stream(spark, str(landing / "cash_movements"), "cash_movements", 1),
            table,
            ck,
        )

    _two_phase(tmp_path, src, [("sales_orders", "order_id"), ("cash_movements", "till_entry_id")], run)
    want = sales.daily_detail(inputs.orders(spark, src), inputs.cash(spark, src))
    got = sales_stream.read_daily_detail(spark, table)
    from tests.compare import diff_rows

    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_hourly_windows_equal_batch(spark, src, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")

    def run(landing):
        sales_stream.run_hourly_windows(spark, read_stream(spark, str(landing / "sales_orders"), "sales_orders", 1), table, ck)

    _two_phase(tmp_path, src, [("sales_orders", "order_id")], run)
    want = sales_stream.hourly_windows(inputs.orders(spark, src))
    assert _bag(sales_stream.read_hourly_windows(spark, table)) == _bag(want)


def test_settings_of_a_stream_hold_while_it_runs(spark, tmp_path):
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(key)
    frames.ledger(spark, [dict(seq=1)]).write.parquet(str(tmp_path / "ledger"))
    stream = read_stream(spark, str(tmp_path / "ledger"), "ledger")
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: seen.append(spark.conf.get(key)))
    run_until_caught_up(writer, str(tmp_path / "ck"), {key: 7})
    assert seen == ["7"] and spark.conf.get(key) == before


def test_outflow_stream_recomputes_touched_days(spark, src, tmp_path):
    arch, target = str(tmp_path / "archive"), str(tmp_path / "target")

    def run(landing):
        archive.archive_ledger_stream(read_stream(spark, str(landing / "ledger"), "ledger", 1), arch, str(tmp_path / "ck1"))
        outflow_stream.run_outflow_stream(spark, arch, target, str(tmp_path / "ck2"), inputs.dimension(spark, src), max_files_per_trigger=1)

    _two_phase(tmp_path, src, [("ledger", "seq")], run)
    from stockroom.plans import refresh

    got = refresh.outflow_table(spark, target).read()
    full = outflow.outflow_report(inputs.ledger(spark, src), inputs.dimension(spark, src))
    keys = list(refresh.OUTFLOW_KEYS)
    # Keys repeat only where the catalog repeats a product code.
    shared_codes = inputs.products(spark, src).groupBy("product_code").count().where("count > 1").select("product_code")
    repeated = got.groupBy(*keys, "product_code").count().where("count > 1")
    assert repeated.join(shared_codes, "product_code", "left_anti").count() == 0
    # Cancellations count within the days a batch recomputes: between the
    # whole-ledger rule (all cancellations) and a same-day-only rule.
    led = inputs.ledger(spark, src)
    cancelled = cancelled_keys(refresh.cancelled_order_numbers_by_day(led))
    same_day = outflow.combined_groups(outflow.order_groups(led).join(cancelled, ["order_key", "movement_date"], "left_anti"))
    got_keys = got.select(*keys).distinct()
    assert full.select(*keys).distinct().join(got_keys, keys, "left_anti").count() == 0
    assert got_keys.join(same_day.select(*keys), keys, "left_anti").count() == 0
