"""Small building blocks: labels, day normalisation, filters, ordering helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators.ledger import drop_empty_placeholders, select_returns, select_sales
from stockroom.operators.ordering import rank_with_running_total
from stockroom.plans import sales
from stockroom.sources.labels import STOCK_LABELS, select_labelled
from stockroom.sources.tables import read_source
from tests import frames
from tests.conftest import data_dir


def test_select_labelled_skips_missing(spark):
    df = spark.createDataFrame([("1", "P", 2.0)], "store string, product_code string, balance double")
    out = select_labelled(df, STOCK_LABELS)
    assert out.columns == ["LOJA", "CODIGO_PRODUTO", "SALDO_GRADE"]


def test_normalize_day(spark):
    df = spark.createDataFrame([("2024-03-05",), ("2024-03-05 10:11:12",), ("not a day",), (None,)], "v string")
    got = [r[0] for r in df.select(sales.normalize_day("v")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None]


def test_filters(spark):
    o = frames.orders(spark, [
        dict(sold_at=frames.ts("2024-01-01 00:00"), status=" venda sepd "),
        dict(sold_at=frames.ts("2024-01-31 23:59"), status="ORCAMENTO"),
        dict(sold_at=frames.ts("2024-02-01 00:00"), status="VENDA SEPD"),
        dict(sold_at=None, status="VENDA SEPD"),
    ])
    assert sales.filter_period(o, "sold_at", dt.date(2024, 1, 1), dt.date(2024, 1, 31)).count() == 2
    assert sales.filter_period(o, "sold_at").count() == 4
    assert sales.filter_status(o, ["VENDA SEPD"]).count() == 3
    ordered = sales.order_report(o.select(F.to_date("sold_at").alias("day")), ["day"]).collect()
    assert ordered[-1].day is None


def test_sales_and_returns_split(spark):
    led = frames.ledger(spark, frames.STOCK_CASE)
    from stockroom.plans.outflow import movements

    m = movements(led)
    assert select_sales(m).count() + select_returns(m).count() == m.count()
    per = spark.createDataFrame([("A_UNICO", 0.0), ("A-1", 0.0), ("B_UNICO", 1.0)], "variant_code string, balance double")
    assert sorted(r[0] for r in drop_empty_placeholders(per).collect()) == ["A-1", "B_UNICO"]


def test_global_rank_and_running_total(spark):
    df = spark.range(0, 500, 1, 7).select(F.col("id"), (F.col("id") % 13).cast("double").alias("v"))
    ranked = rank_with_running_total(
        df, [F.col("v").desc(), F.col("id").asc()], value="v"
    ).collect()
    order = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    by_rank = {r.rank_no: r for r in ranked}
    running = 0.0
    for i, (v, idx) in enumerate(order, start=1):
        running += v
        assert by_rank[i].id == idx and abs(by_rank[i].running_total - running) < 1e-9


def test_read_source_parquet(spark):
    df = read_source(spark, data_dir("sf0.001"), "brands", ["brand_code"])
    assert df.columns == ["brand_code"] and df.count() > 0


def test_running_sums_split_hot_keys(spark):
    from stockroom.operators.ordering import running_sums_by_key

    # One hot key holding most rows, a few small keys and a null key.
    rows = [("hot", i, float(i % 5 - 2)) for i in range(400)] + [(f"k{i % 7}", 1000 + i, 1.0) for i in range(50)]
    rows += [(None, 2000 + i, 2.0) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq long, v double")
    got = {r.seq: r.total for r in running_sums_by_key(df, "k", "seq", {"total": F.col("v")}, num_partitions=6).collect()}
    totals = {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        totals[k] = totals.get(k, 0.0) + v
        assert got[seq] == totals[k]
