"""Streaming sales reports: the daily detail and hourly sale windows.

Both are streaming aggregations in *update* mode: the state store keeps
one row per day (or hour) with exact running sums, and each micro-batch
emits the keys it changed, which ``foreachBatch`` upserts into a
month-partitioned table.  No watermark is set, because a late order
must still update its day; the state grows with the number of days or
hours, not with the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.columns import normalized, safe_ratio, weekday_name
from stockroom.plans import refresh
from stockroom.plans.sales import DETAIL_COLUMNS, normalized_orders
from stockroom.settings import DEFAULT, Vocabulary
from stockroom.sources.fact_store import VersionedTable, empty_frame
from stockroom.streaming.sources import run_until_caught_up

DAILY_STATE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("net", "items", "discount", "surcharge", "returns", "credit")
    ]
    + [T.StructField("orders", T.LongType()), T.StructField("order_rows", T.LongType())]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("orders", T.LongType()),
        T.StructField("net", T.DoubleType()),
    ]
)


def daily_facts(orders: DataFrame, cash: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Orders and credit till rows as one stream of per-day contributions."""
    o = normalized_orders(orders, vocab)
    sale = F.col("role") == "sale"
    ret = F.col("role") == "return"
    items = F.when(F.col("status_norm") == vocab.shipped_qty_status, F.col("shipped_qty")).when(sale, F.col("item_count"))
    dec = T.DecimalType(28, 4)
    from_orders = o.select(
        "day",
        F.when(sale, F.col("final_amount")).cast(dec).alias("net"),
        items.cast(dec).alias("items"),
        F.col("discount").cast(dec).alias("discount"),
        F.col("surcharge").cast(dec).alias("surcharge"),
        F.when(ret, F.col("final_amount")).cast(dec).alias("returns"),
        F.lit(None).cast(dec).alias("credit"),
        sale.cast("int").alias("is_sale"),
        F.lit(1).alias("is_order"),
    )
    from_cash = cash.where(normalized("document") == vocab.credit_document).select(
        F.to_date("moved_at").alias("day"),
        *[F.lit(None).cast(dec).alias(c) for c in ("net", "items", "discount", "surcharge", "returns")],
        F.col("on_account_amount").cast(dec).alias("credit"),
        F.lit(0).alias("is_sale"),
        F.lit(0).alias("is_order"),
    )
    return from_orders.unionByName(from_cash)


def daily_state(facts: DataFrame) -> DataFrame:
    """Running per-day sums (the streaming aggregation)."""
    def z(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c)

    return facts.groupBy("day").agg(
        z("net"), z("items"), z("discount"), z("surcharge"), z("returns"), z("credit"),
        F.sum("is_sale").cast("bigint").alias("orders"),
        F.sum("is_order").cast("bigint").alias("order_rows"),
    )


def detail_from_state(state: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The daily detail from stored day sums: days with an order only (credit alone is dropped)."""
    d = state.where(F.col("order_rows") > 0)
    d = d.withColumns(
        {
            "weekday": weekday_name("day", vocab),
            "avg_item": safe_ratio("net", "items"),
            "avg_order": safe_ratio("net", "orders"),
            "gross": F.col("net") + F.col("discount") - F.col("surcharge"),
        }
    )
    return d.select(*DETAIL_COLUMNS)


def run_daily_sales_stream(
    spark: SparkSession,
    orders_stream: DataFrame,
    cash_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    vocab: Vocabulary = DEFAULT,
) -> None:
    """Keep the per-day sums table current from the two streams."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=batch_id)
        refresh.merge_fact(spark, table_path, DAILY_STATE_SCHEMA, batch, ["day"], now)

    agg = daily_state(daily_facts(orders_stream, cash_stream, vocab))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_daily_detail(spark: SparkSession, table_path: str, vocab: Vocabulary = DEFAULT) -> DataFrame:
    state = VersionedTable(spark, table_path, DAILY_STATE_SCHEMA).read()
    if state is None:
        state = empty_frame(spark, DAILY_STATE_SCHEMA)
    return detail_from_state(state, vocab)


def hourly_windows(orders: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Sale orders and net sales per one-hour tumbling event-time window."""
    o = normalized_orders(orders, vocab).where((F.col("role") == "sale") & F.col("sold_at").isNotNull())
    g = o.groupBy(F.window("sold_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("final_amount"), F.lit(0)).cast("double").alias("net"),
    )
    return g.select(F.col("window.start").alias("window_start"), "orders", "net")


def run_hourly_windows(spark: SparkSession, orders_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the hourly window table current; late orders update their window."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("window_start"))
        now = dt.datetime(2000, 1, 1) + dt.timedelta(seconds=batch_id)
        schema = T.StructType(HOURLY_SCHEMA.fields + [T.StructField("day", T.DateType())])
        refresh.merge_fact(spark, table_path, schema, rows, ["window_start"], now)

    run_until_caught_up(hourly_windows(orders_stream).writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_hourly_windows(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType(HOURLY_SCHEMA.fields + [T.StructField("day", T.DateType())])
    t = VersionedTable(spark, table_path, schema).read()
    if t is None:
        return empty_frame(spark, HOURLY_SCHEMA)
    return t.select("window_start", "orders", "net")
