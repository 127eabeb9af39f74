"""Sources and sinks: charset decoding, CSV round trips, snapshots, manifests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.jobs import source_jobs
from stockroom.operators.ordering import first_rows
from stockroom.sources import csv_io, snapshots
from stockroom.sources.charsets import decode_legacy_text
from stockroom.sources.tables import read_table
from tests.conftest import data_dir

PY_CODECS = {"UTF-8": "utf-8", "windows-1252": "cp1252", "ISO-8859-1": "latin-1", "IBM850": "cp850"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_decoding_matches_python_codecs(spark, folder):
    d = data_dir(folder)
    got = {r.product_id: (r.name, r.charset) for r in source_jobs.decode_legacy_product_names(spark, d).collect()}
    raw = pq.read_table(f"{d}/product_name_bytes.parquet").to_pylist()
    charsets = {c for _, c in got.values()}
    assert len(charsets) == 1
    (charset,) = charsets
    # The chosen charset is the first under which every value decodes.
    for earlier in list(PY_CODECS)[: list(PY_CODECS).index(charset)]:
        with pytest.raises(UnicodeDecodeError):
            for r in raw:
                if r["name_raw"] is not None:
                    r["name_raw"].decode(PY_CODECS[earlier])
    for r in raw:
        expected = None if r["name_raw"] is None else r["name_raw"].decode(PY_CODECS[charset])
        assert got[r["product_id"]][0] == expected


def test_preferred_charset_and_fallbacks(spark):
    # Made-up byte strings: valid UTF-8 text, then a windows-1252-only byte, then an undefined one.
    schema = "product_id bigint, name_raw binary"
    utf8 = spark.createDataFrame([(1, "AÇÃO".encode("utf-8")), (2, None)], schema)
    assert decode_legacy_text(utf8, "name_raw").first().charset == "UTF-8"
    cp = spark.createDataFrame([(1, "CAFÉ “X”".encode("cp1252"))], schema)
    row = decode_legacy_text(cp, "name_raw").first()
    assert (row.name, row.charset) == ("CAFÉ “X”", "windows-1252")
    undefined = spark.createDataFrame([(1, b"A\x81\xc9")], schema)
    row = decode_legacy_text(undefined, "name_raw").first()
    assert (row.name, row.charset) == ("A\x81É", "ISO-8859-1")
    row = decode_legacy_text(undefined, "name_raw", preferred="IBM850").first()
    assert (row.name, row.charset) == (b"A\x81\xc9".decode("cp850"), "IBM850")


def test_csv_round_trip_keeps_text(spark, tmp_path):
    schema = T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ])
    import datetime as dt

    rows = [
        ("000123", ' quoted "x", and, commas ', "02", 1.5, dt.date(2024, 1, 2)),
        ("000124 ", "Ação – ç", None, None, None),
        ("0", "line\nbreak", "'M", 0.1, dt.date(2024, 12, 31)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    csv_io.write_fact_csv(df, path, guarded=["size"])
    back = csv_io.read_fact_csv(spark, path, schema, guarded=["size"])
    got = sorted((tuple(r) for r in back.collect()), key=str)
    # Leading apostrophes are stripped on import, so a size that began with one loses it.
    want = sorted([rows[0], rows[1], ("0", "line\nbreak", "M", 0.1, dt.date(2024, 12, 31))], key=str)
    assert got == want


def test_stock_report_round_trip_equals_report(spark):
    d = data_dir("odd")
    from stockroom.jobs.stock_jobs import stock_by_variant

    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=str)

    assert norm(source_jobs.stock_report_csv_roundtrip(spark, d).collect()) == norm(stock_by_variant(spark, d).collect())


def test_snapshots_capped_and_whole(spark, tmp_path):
    d = data_dir("sf0.001")
    dest = str(tmp_path / "snap")
    report = {r.table_name: r for r in snapshots.snapshot_tables(spark, d, dest, ["ledger", "brands"], limit=7).collect()}
    assert {k: (v.rows_written, v.column_count) for k, v in report.items()} == {"ledger": (7, 14), "brands": (7, 2)}
    copy = snapshots.read_snapshot(spark, dest, "ledger")
    assert copy.join(read_table(spark, d, "ledger"), "seq", "left_anti").count() == 0
    # A new snapshot replaces the older one for readers.
    snapshots.snapshot_tables(spark, d, dest, ["ledger"])
    assert snapshots.read_snapshot(spark, dest, "ledger").exceptAll(read_table(spark, d, "ledger")).count() == 0
    assert snapshots.read_snapshot(spark, dest, "ledger").count() == read_table(spark, d, "ledger").count()


def test_first_rows_across_partitions(spark):
    df = spark.range(0, 1000, 1, 8)
    assert first_rows(df, 333).count() == 333
    assert first_rows(df, 5000).count() == 1000


def test_manifest_filter(spark):
    rows = {r.table_name: (r.row_count, r.column_count) for r in snapshots.table_manifest(spark, data_dir("odd"), "PRODUCT").collect()}
    assert set(rows) == {"products", "product_name_bytes", "product_groups", "product_subgroups"}
    assert rows["products"] == (300, 11)
