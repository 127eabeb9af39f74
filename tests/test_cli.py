"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from stockroom.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "stock_by_variant:" in out and "daily_sales_detail:" in out
    assert len(available_jobs()) >= 70


def test_runs_a_job_to_csv(spark, tmp_path):
    out = str(tmp_path / "valuation")
    main(["product_valuation", data_dir("sf0.001"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() == spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet").count()


def test_csv_keeps_sizes_as_text(spark, tmp_path):
    out = str(tmp_path / "stock")
    main(["stock_by_variant", data_dir("sf0.001"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() and back.where("size is null or size not like \"'%\"").isEmpty()
