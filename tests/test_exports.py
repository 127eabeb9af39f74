"""CSV exports that replace each other, and the back office's reports."""

import datetime as dt

from pyspark.sql import types as T

from stockroom.jobs import export_jobs, sales_jobs, stock_jobs
from stockroom.plans.exports import exported
from stockroom.sources import csv_io
from stockroom.sources.labels import DAILY_DETAIL_LABELS, STOCK_LABELS
from tests.conftest import data_dir

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("n", T.IntegerType())])


def test_an_export_replaces_the_one_before(spark, tmp_path):
    path = str(tmp_path / "facts")
    assert csv_io.read_fact_csv(spark, path, SCHEMA).collect() == []  # no history yet
    csv_io.write_fact_csv(spark.createDataFrame([("01", 1), ("02", 2)], SCHEMA), path)
    # Computed from the export that it replaces.
    csv_io.write_fact_csv(csv_io.read_fact_csv(spark, path, SCHEMA).where("n = 2"), path)
    assert [tuple(r) for r in csv_io.read_fact_csv(spark, path, SCHEMA).collect()] == [("02", 2)]
    csv_io.write_fact_csv(spark.createDataFrame([], SCHEMA), path)
    assert csv_io.read_fact_csv(spark, path, SCHEMA).schema == SCHEMA
    assert csv_io.read_fact_csv(spark, path, SCHEMA).count() == 0


def test_a_csv_of_another_program_is_read_as_it_is(spark, tmp_path):
    (tmp_path / "old.csv").write_text("code,n\n007,7\n", encoding="utf-8")
    assert [tuple(r) for r in csv_io.read_fact_csv(spark, str(tmp_path / "old.csv"), SCHEMA).collect()] == [("007", 7)]


def test_exported_columns_are_counted_from_the_file(spark, tmp_path):
    rows = [("1", "38", 1.5, dt.date(2024, 1, 2)), (None, None, None, None), ("", "'", 0.5, None), (' "a",\n b ', " ", -0.25, None)]
    report = spark.createDataFrame(rows, "store string, size string, balance double, last_date date")
    found = exported(report, "stock", {**STOCK_LABELS, "balance": "Tot. ($)"}, str(tmp_path / "stock"))
    assert [tuple(r) for r in found.collect()] == [
        ("stock", "LOJA", 4, 2, None), ("stock", "Tot. ($)", 4, 3, 1.75), ("stock", "COD_GRADE_TAMANHO", 4, 3, None), ("stock", "ULTIMA_MOVIMENTACAO_DATA", 4, 1, None),
    ]


def test_back_office_exports(spark, tmp_path):
    tables = data_dir("odd")
    for _ in range(2):
        found = {(r.report, r.title): r for r in export_jobs.back_office_exports(spark, tables, str(tmp_path)).collect()}
    assert len(found) == 18 + 22 + 12 + 12 + 11 + 2
    stock = stock_jobs.stock_by_variant(spark, tables).collect()
    for column, title in STOCK_LABELS.items():
        values, r = [row[column] for row in stock], found["stock_by_variant", title]
        assert r.row_count == len(stock) and r.filled == sum(v not in (None, "") for v in values)
        numbers = [v for v in values if isinstance(v, float)]
        assert (r.total is None) == (not numbers) and abs((r.total or 0) - sum(numbers)) < 1e-6 * max(1, abs(sum(numbers)))
    days = sales_jobs.daily_sales_detail(spark, tables).collect()
    assert found["daily_sales_detail", DAILY_DETAIL_LABELS["orders"]].total == sum(r.orders for r in days)
    text = next((tmp_path / "seller_net_ranking").glob("export-00002*/*.csv")).read_text(encoding="utf-8")
    assert text.startswith("Vendedor,Venda Líquida\n")
