"""Export jobs: the reports as the back office reads them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockroom.jobs import catalog_jobs, outflow_jobs, sales_jobs, stock_jobs
from stockroom.plans.exports import exported
from stockroom.session import checkpoint_root
from stockroom.sources import labels

REPORTS = {
    "stock_by_variant": (stock_jobs.stock_by_variant, labels.STOCK_LABELS),
    "outflow_by_variant": (outflow_jobs.outflow_by_variant, labels.OUTFLOW_LABELS),
    "product_valuation": (catalog_jobs.product_valuation, labels.VALUATION_LABELS),
    "daily_sales_detail": (sales_jobs.daily_sales_detail, labels.DAILY_DETAIL_LABELS),
    "weekday_sales_summary": (sales_jobs.weekday_sales_summary, labels.WEEKDAY_LABELS),
    "seller_net_ranking": (sales_jobs.seller_net_ranking, labels.SELLER_LABELS),
}


def back_office_exports(spark: SparkSession, tables_dir: str, exports_dir: str | None = None) -> DataFrame:
    """Six reports as CSV files with the back office's titles, each in place of its last export.

    They go to ``exports_dir``, by default a folder beside the jobs' other
    state.  Returns the rows, filled values and total of every column written.
    """
    root = (exports_dir or f"{checkpoint_root(spark)}/back-office").rstrip("/")
    return reduce(DataFrame.unionByName, [exported(job(spark, tables_dir), name, titles, f"{root}/{name}") for name, (job, titles) in REPORTS.items()])
