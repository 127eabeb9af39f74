"""Sales reports from order headers and till entries.

Everything derives from two fused aggregates, each one scan of its table:

* ``day_seller_measures``: per (day, seller) conditional sums of sales,
  returns, items, discount and surcharge, read once from the orders;
* ``daily_credit``: per day customer-credit sales from the till.

Days and sellers are few, so these aggregates are small; the daily
detail, weekday/week/month summaries, period matrix, payment split,
counters and seller ranking are cheap re-aggregations of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import (
    clean_seller,
    month_start,
    normalized,
    safe_ratio,
    week_start,
    weekday_name,
)
from stockroom.operators.ordering import rank_with_running_total
from stockroom.session import materialize
from stockroom.settings import DEFAULT, Vocabulary

DETAIL_COLUMNS = (
    "day",
    "weekday",
    "net",
    "items",
    "orders",
    "avg_item",
    "avg_order",
    "discount",
    "surcharge",
    "gross",
    "returns",
    "credit",
)
SUMMED = ("net", "items", "orders", "discount", "surcharge", "returns", "credit")


def _ts(d: dt.date) -> F.Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def within_days(df: DataFrame, ts_col: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Inclusive day bounds on a timestamp, written as a timestamp range so the
    Parquet scan can skip row groups; with any bound, null times drop out."""
    if start is not None:
        df = df.where(F.col(ts_col) >= _ts(start))
    if end is not None:
        df = df.where(F.col(ts_col) < _ts(end + dt.timedelta(days=1)))
    return df


def filter_period(df: DataFrame, ts_col: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Inclusive bounds on the calendar day of a timestamp; either bound may be open."""
    return within_days(df, ts_col, start, end)


def filter_status(orders: DataFrame, statuses, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Orders whose trimmed, upper-cased status is one of ``statuses``."""
    return orders.where(normalized("status").isin(*statuses))


def normalize_day(c: str) -> F.Column:
    """A timestamp, date or ``YYYY-MM-DD`` text as a date; invalid text becomes null."""
    return F.coalesce(F.try_to_date(F.col(c).cast("string"), "yyyy-MM-dd"), F.to_date(F.try_to_timestamp(F.col(c).cast("string"))))


def order_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Final ascending sort of a report (nulls last); the last step of a job."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def role_of(status_norm: F.Column, vocab: Vocabulary = DEFAULT) -> F.Column:
    return (
        F.when(status_norm.isin(*vocab.sale_statuses), F.lit("sale"))
        .when(status_norm == vocab.return_status, F.lit("return"))
        .otherwise(F.lit("other"))
    )


def normalized_orders(orders: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Order headers with day, normalised status, role and cleaned seller."""
    st = normalized("status")
    return orders.select(
        "order_id",
        F.to_date("sold_at").alias("day"),
        "sold_at",
        st.alias("status_norm"),
        role_of(st, vocab).alias("role"),
        clean_seller("seller", vocab).alias("seller_clean"),
        "final_amount",
        "gross_amount",
        "discount",
        "surcharge",
        "shipped_qty",
        "item_count",
    )


def day_seller_measures(
    orders: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    vocab: Vocabulary = DEFAULT,
) -> DataFrame:
    """One scan of the orders: exact decimal sums per (day, seller)."""
    o = normalized_orders(within_days(orders, "sold_at", start, end), vocab)
    sale = F.col("role") == "sale"
    ret = F.col("role") == "return"
    items = F.when(F.col("status_norm") == vocab.shipped_qty_status, F.col("shipped_qty")).when(sale, F.col("item_count"))
    return o.groupBy("day", "seller_clean").agg(
        F.sum(F.when(sale, F.col("final_amount"))).alias("net"),
        F.sum(items).alias("items"),
        F.count_if(sale).alias("orders"),
        F.sum("discount").alias("discount"),
        F.sum("surcharge").alias("surcharge"),
        F.sum(F.when(ret, F.col("final_amount"))).alias("returns"),
        F.count_if(ret).alias("return_orders"),
        F.sum(F.when(ret, F.col("gross_amount"))).alias("return_gross"),
        F.sum(F.when(ret, F.col("discount"))).alias("return_discount"),
        F.sum(F.when(F.col("status_norm") == vocab.return_surcharge_status, F.col("surcharge"))).alias(
            "return_surcharge"
        ),
    )


def daily_credit(
    cash: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    vocab: Vocabulary = DEFAULT,
) -> DataFrame:
    """Customer-credit sales per day of ``moved_at``; repeated till rows count each time."""
    c = within_days(cash, "moved_at", start, end).where(normalized("document") == vocab.credit_document)
    return c.groupBy(F.to_date("moved_at").alias("day")).agg(
        F.coalesce(F.sum("on_account_amount"), F.lit(0)).cast("double").alias("credit"),
        F.count(F.lit(1)).alias("entries"),
    )


def _z(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0))


def daily_measures(
    orders: DataFrame,
    cash: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    vocab: Vocabulary = DEFAULT,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Per day of any in-range order: the daily measures plus return totals.

    Credit is joined null-safely onto order days only; credit of a day
    without orders is dropped, as the daily report does.
    """
    if measures is None:
        measures = day_seller_measures(orders, start, end, vocab)
    per_day = measures.groupBy("day").agg(
        *[_z(c).alias(c) for c in ("net", "items", "discount", "surcharge", "returns")],
        _z("orders").alias("orders"),
        _z("return_orders").alias("return_orders"),
        _z("return_gross").alias("return_gross"),
        _z("return_discount").alias("return_discount"),
        _z("return_surcharge").alias("return_surcharge"),
    )
    credit = daily_credit(cash, start, end, vocab).select(F.col("day").alias("_cday"), "credit")
    joined = per_day.join(credit, per_day["day"].eqNullSafe(credit["_cday"]), "left").drop("_cday")
    return joined.withColumn("credit", F.coalesce(F.col("credit"), F.lit(0.0)))


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "avg_item": safe_ratio("net", "items"),
            "avg_order": safe_ratio("net", "orders"),
            "gross": F.col("net") + F.col("discount") - F.col("surcharge"),
        }
    )


def _as_report_types(df: DataFrame) -> DataFrame:
    casts = {c: F.col(c).cast("double") for c in ("net", "items", "discount", "surcharge", "returns", "credit")}
    casts["orders"] = F.col("orders").cast("bigint")
    return df.withColumns(casts)


def daily_detail(
    orders: DataFrame,
    cash: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    vocab: Vocabulary = DEFAULT,
    measures: DataFrame | None = None,
) -> DataFrame:
    """Daily sales report, one row per day of any in-range order."""
    d = _with_ratios(_as_report_types(daily_measures(orders, cash, start, end, vocab, measures)))
    d = d.withColumn("weekday", weekday_name("day", vocab))
    return d.select(*DETAIL_COLUMNS)


def _summed(detail: DataFrame, key: F.Column, key_name: str, with_days: bool) -> DataFrame:
    aggs = [F.sum(c).alias(c) for c in SUMMED]
    if with_days:
        aggs.insert(0, F.count(F.lit(1)).alias("days"))
    out = detail.where(F.col("day").isNotNull()).groupBy(key.alias(key_name)).agg(*aggs)
    return _with_ratios(out.withColumn("orders", F.col("orders").cast("bigint")))


def weekday_summary(detail: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Daily measures summed per weekday; always seven rows (Monday = 0)."""
    sums = detail.where(F.col("day").isNotNull()).groupBy(F.weekday("day").alias("weekday_no")).agg(
        *[F.sum(c).alias(c) for c in SUMMED]
    )
    spark = detail.sparkSession
    week = spark.range(7).select(F.col("id").cast("int").alias("weekday_no"))
    names = F.array(*[F.lit(n) for n in vocab.weekdays])
    out = week.join(F.broadcast(sums), "weekday_no", "left").select(
        "weekday_no",
        F.element_at(names, F.col("weekday_no") + 1).alias("weekday"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SUMMED if c != "orders"],
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    out = _with_ratios(out)
    return out.select(
        "weekday_no", "weekday", "net", "items", "orders", "discount", "surcharge", "returns", "credit",
        "avg_item", "avg_order", "gross",
    )


PERIOD_COLUMNS = ("net", "items", "orders", "discount", "surcharge", "returns", "credit", "avg_item", "avg_order", "gross")


def weekly_summary(detail: DataFrame) -> DataFrame:
    """Daily measures summed per week (Monday start)."""
    out = _summed(detail, week_start("day"), "week_start", True)
    return out.select("week_start", "days", *PERIOD_COLUMNS)


def monthly_summary(detail: DataFrame) -> DataFrame:
    """Daily measures summed per calendar month."""
    out = _summed(detail, month_start("day"), "month_start", True)
    return out.select("month_start", "days", *PERIOD_COLUMNS)


def period_totals(measures_by_day: DataFrame) -> DataFrame:
    """One row of period totals over all report days (null day included)."""
    return measures_by_day.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in (
            "net", "discount", "surcharge", "credit", "return_gross", "return_discount", "return_surcharge",
        )],
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("return_orders"), F.lit(0)).cast("bigint").alias("return_orders"),
    )


def period_matrix(totals: DataFrame) -> DataFrame:
    """Gross, discount, surcharge and net for sales, returns and their difference."""
    t = totals.select(
        (F.col("net") + F.col("discount") - F.col("surcharge")).alias("s_gross"),
        F.col("discount").alias("s_discount"),
        F.col("surcharge").alias("s_surcharge"),
        F.col("net").alias("s_net"),
        F.col("return_gross").alias("r_gross"),
        F.col("return_discount").alias("r_discount"),
        F.col("return_surcharge").alias("r_surcharge"),
        (F.col("return_gross") - F.col("return_discount") + F.col("return_surcharge")).alias("r_net"),
    )
    rows = t.selectExpr(
        "stack(4, 'gross', 1, s_gross, r_gross, 'discount', 2, s_discount, r_discount, "
        "'surcharge', 3, s_surcharge, r_surcharge, 'net', 4, s_net, r_net) as (measure, measure_no, sales, returns)"
    )
    return rows.select("measure", "sales", "returns", (F.col("sales") - F.col("returns")).alias("net_sales"))


def payment_split(totals: DataFrame) -> DataFrame:
    """Sales and returns split into cash, term and customer credit."""
    t = totals.select(
        F.col("net").alias("n"),
        F.col("credit").alias("k"),
        (F.col("return_gross") - F.col("return_discount") + F.col("return_surcharge")).alias("r"),
    )
    rows = t.selectExpr(
        "stack(3, 'cash', n - k, r, 'term', cast(0 as double), cast(0 as double), 'credit', k, cast(0 as double)) "
        "as (payment_type, sales, returns)"
    )
    return rows.select("payment_type", "sales", "returns", (F.col("sales") - F.col("returns")).alias("net_sales"))


def order_counters(totals: DataFrame) -> DataFrame:
    """Number of sale orders and return orders, as two rows."""
    return totals.selectExpr("stack(2, 'orders', orders, 'returns', return_orders) as (metric, order_count)")


def seller_totals(measures: DataFrame) -> DataFrame:
    """Sales and returns per cleaned seller, with the number of sale orders."""
    return measures.groupBy(F.col("seller_clean").alias("seller")).agg(
        _z("net").alias("sales"),
        _z("returns").alias("returns"),
        _z("orders").alias("sale_orders"),
        _z("return_orders").alias("return_orders"),
    )


def seller_ranking(measures: DataFrame) -> DataFrame:
    """Sellers with a sale, by net sales descending (ties by seller), ranked from 1."""
    s = seller_totals(measures).where(F.col("sale_orders") > 0)
    s = s.select("seller", (F.col("sales") - F.col("returns")).alias("net_sales"))
    ranked = rank_with_running_total(s, [F.col("net_sales").desc(), F.col("seller").asc()])
    return ranked.select("seller", F.col("net_sales").cast("double").alias("net_sales"), "rank_no")


def dropped_seller_returns(measures: DataFrame) -> DataFrame:
    """Returns of sellers without any sale in the period (the ranking drops them)."""
    s = seller_totals(measures)
    return s.where((F.col("sale_orders") == 0) & (F.col("return_orders") > 0)).select(
        "seller", F.col("return_orders").cast("bigint").alias("return_orders"), F.col("returns").cast("double").alias("returns")
    )


def seller_daily_net(measures: DataFrame) -> DataFrame:
    """Net sales per (day, seller) with a sale; null days dropped."""
    m = measures.where(F.col("day").isNotNull() & (F.col("orders") > 0))
    return m.select(
        "day",
        F.col("seller_clean").alias("seller"),
        (F.coalesce(F.col("net"), F.lit(0)) - F.coalesce(F.col("returns"), F.lit(0))).cast("double").alias("net_sales"),
    )


def monthly_seller_net(measures: DataFrame) -> DataFrame:
    """Sales, returns and net per (month, seller) with a sale that month."""
    m = measures.where(F.col("day").isNotNull())
    g = m.groupBy(month_start("day").alias("month_start"), F.col("seller_clean").alias("seller")).agg(
        _z("net").alias("sales"),
        _z("returns").alias("returns"),
        _z("orders").alias("sale_orders"),
    )
    return g.where(F.col("sale_orders") > 0).select(
        "month_start", "seller", "sales", "returns", (F.col("sales") - F.col("returns")).alias("net_sales")
    )


def lost_credit_days(orders: DataFrame, cash: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Credit days with no order of any status that day (null matches null)."""
    credit = daily_credit(cash, vocab=vocab)
    order_days = orders.select(F.to_date("sold_at").alias("_oday")).distinct()
    return credit.join(order_days, credit["day"].eqNullSafe(order_days["_oday"]), "left_anti")


def status_report(orders: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Raw status spellings with their normalised form, role and row count."""
    g = orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    st = normalized("status")
    return g.select("status", st.alias("normalised"), role_of(st, vocab).alias("role"), "orders")


def seller_spellings(orders: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Cleaned seller names that differ only in letter case."""
    per = orders.groupBy(clean_seller("seller", vocab).alias("seller")).agg(F.count(F.lit(1)).alias("orders"))
    per = per.withColumn("folded", F.upper("seller"))
    w = Window.partitionBy("folded")
    return per.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2).select("folded", "seller", "orders")


def order_total_mismatches(orders: DataFrame) -> DataFrame:
    """Orders whose final amount differs from gross - discount + surcharge (exact decimals)."""
    expected = F.col("gross_amount") - F.coalesce(F.col("discount"), F.lit(0)) + F.coalesce(F.col("surcharge"), F.lit(0))
    o = orders.where(F.col("final_amount").isNotNull() & F.col("gross_amount").isNotNull()).withColumn("_exp", expected)
    return o.where(F.col("final_amount") != F.col("_exp")).select(
        "order_id",
        "status",
        F.col("final_amount").cast("double").alias("final_amount"),
        F.col("_exp").cast("double").alias("expected"),
        (F.col("final_amount") - F.col("_exp")).cast("double").alias("difference"),
    )


def hourly_profile(orders: DataFrame, start=None, end=None, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Sale orders and net sales by weekday and hour of day."""
    o = normalized_orders(within_days(orders, "sold_at", start, end), vocab)
    o = o.where((F.col("role") == "sale") & F.col("sold_at").isNotNull())
    return o.groupBy(
        F.weekday("sold_at").cast("int").alias("weekday_no"), F.hour("sold_at").cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("orders"), _z("final_amount").cast("double").alias("net"))


def period_report(
    orders: DataFrame,
    cash: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    vocab: Vocabulary = DEFAULT,
) -> dict[str, DataFrame]:
    """The six report sections from one read of each input.

    The (day, seller) aggregate is written once and shared by all sections.
    """
    measures = materialize(day_seller_measures(orders, start, end, vocab), "day-seller")
    by_day = materialize(daily_measures(orders, cash, start, end, vocab, measures), "days")
    detail = daily_detail(orders, cash, start, end, vocab, measures)
    totals = period_totals(by_day)
    return {
        "daily_detail": detail,
        "weekday_summary": weekday_summary(detail, vocab),
        "period_matrix": period_matrix(totals),
        "payment_split": payment_split(totals),
        "counters": order_counters(totals),
        "seller_ranking": seller_ranking(measures),
    }
