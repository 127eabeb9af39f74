"""Every job with a SQL statement of its result matches it in DuckDB.

Runs on the smallest tables and on the odd tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from stockroom.jobs import (
    catalog_jobs,
    outflow_jobs,
    quality_jobs,
    refresh_jobs,
    sales_jobs,
    source_jobs,
    stock_jobs,
    stream_jobs,
)
from stockroom.plans.check_sql import STATEMENTS
from tests.compare import diff_rows, duckdb_connection, run_sql
from tests.conftest import data_dir

MODULES = (stock_jobs, outflow_jobs, sales_jobs, catalog_jobs, refresh_jobs, source_jobs, quality_jobs, stream_jobs)

# Slow jobs (several Spark runs each) are checked on one folder only.
SLOW = {"outflow_refresh_full", "outflow_stream_upsert", "daily_sales_stream", "stock_balance_stream",
        "hourly_sales_windows", "ledger_stream_archive", "late_cancellation_watch"}


def job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and getattr(f, "__module__", "") == m.__name__:
            return f
    raise KeyError(name)


CASES = [(n, "sf0.001") for n in sorted(STATEMENTS)] + [(n, "odd") for n in sorted(STATEMENTS) if n not in SLOW]


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_sql(spark, connections, name, folder):
    tables = data_dir(folder)
    con = connections.setdefault(folder, duckdb_connection(tables))
    df = job(name)(spark, tables)
    cols, rows = run_sql(con, STATEMENTS[name])
    assert df.columns == cols
    problems = diff_rows([tuple(r) for r in df.collect()], rows)
    assert not problems, "\n".join(problems)
