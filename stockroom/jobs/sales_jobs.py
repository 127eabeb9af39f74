"""Sales report jobs over order headers and till entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.jobs import inputs
from stockroom.plans import sales


def normalized_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers with day, normalised status, report role and cleaned seller."""
    o = sales.normalized_orders(inputs.orders(spark, tables_dir))
    return o.select(
        "order_id",
        "day",
        "status_norm",
        "role",
        "seller_clean",
        *[F.col(c).cast("double").alias(c) for c in ("final_amount", "gross_amount", "discount", "surcharge")],
    )


def daily_sales_detail(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Daily sales report over the optional inclusive day bounds."""
    return sales.daily_detail(inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir), start, end)


def weekday_sales_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Weekday profile of the period, always seven rows."""
    return sales.weekday_summary(daily_sales_detail(spark, tables_dir, start, end))


def weekly_sales_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Daily measures summed per week."""
    return sales.weekly_summary(daily_sales_detail(spark, tables_dir, start, end))


def monthly_sales_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Daily measures summed per month."""
    return sales.monthly_summary(daily_sales_detail(spark, tables_dir, start, end))


def _totals(spark, tables_dir, start, end):
    by_day = sales.daily_measures(inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir), start, end)
    return sales.period_totals(by_day)


def period_sales_matrix(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Period gross, discount, surcharge and net for sales, returns and net."""
    return sales.period_matrix(_totals(spark, tables_dir, start, end))


def payment_type_split(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Period sales, returns and net split into cash, term and credit."""
    return sales.payment_split(_totals(spark, tables_dir, start, end))


def period_order_counters(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Number of sale and return orders in the period."""
    o = sales.normalized_orders(sales.within_days(inputs.orders(spark, tables_dir), "sold_at", start, end))
    one = o.agg(
        F.count_if(F.col("role") == "sale").alias("orders"), F.count_if(F.col("role") == "return").alias("return_orders")
    )
    return sales.order_counters(one)


def seller_net_ranking(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sellers with a sale ranked by net sales."""
    return sales.seller_ranking(sales.day_seller_measures(inputs.orders(spark, tables_dir), start, end))


def dropped_seller_returns(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Returns of sellers without a sale, which the ranking drops."""
    return sales.dropped_seller_returns(sales.day_seller_measures(inputs.orders(spark, tables_dir), start, end))


def monthly_seller_net_sales(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Net sales per seller and month for sellers with a sale that month."""
    return sales.monthly_seller_net(sales.day_seller_measures(inputs.orders(spark, tables_dir), start, end))


def daily_on_account_credit(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Customer credit sales per day from till entries, days without orders included."""
    return sales.daily_credit(inputs.cash(spark, tables_dir), start, end)


def lost_credit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit on days without any order, which the daily report drops."""
    return sales.lost_credit_days(inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir))


def status_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status spellings, normalised form and report role."""
    return sales.status_report(inputs.orders(spark, tables_dir))


def seller_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller names that differ only in letter case."""
    return sales.seller_spellings(inputs.orders(spark, tables_dir))


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose final amount differs from gross - discount + surcharge."""
    return sales.order_total_mismatches(inputs.orders(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Sale orders and net sales by weekday and hour."""
    return sales.hourly_profile(inputs.orders(spark, tables_dir), start, end)


def period_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The six period-report sections as one long table.

    Columns: section, row_no (order within the section), label (the row's
    day, weekday, measure, payment type, metric or seller), measure and
    value.  Each section keeps its own rows, so the table can be pivoted
    back to any one of them.
    """
    parts = sales.period_report(inputs.orders(spark, tables_dir), inputs.cash(spark, tables_dir), start, end)
    numeric = {
        "daily_detail": ("day", None, ["net", "items", "orders", "avg_item", "avg_order", "discount", "surcharge", "gross", "returns", "credit"]),
        "weekday_summary": ("weekday", "weekday_no", ["net", "items", "orders", "discount", "surcharge", "returns", "credit", "avg_item", "avg_order", "gross"]),
        "period_matrix": ("measure", None, ["sales", "returns", "net_sales"]),
        "payment_split": ("payment_type", None, ["sales", "returns", "net_sales"]),
        "counters": ("metric", None, ["order_count"]),
        "seller_ranking": ("seller", "rank_no", ["net_sales"]),
    }
    out = None
    for section, (label, order_col, cols) in numeric.items():
        df = parts[section]
        order = F.col(order_col).cast("bigint") if order_col else F.lit(None).cast("bigint")
        stack = F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])
        )
        long = df.select(
            F.lit(section).alias("section"),
            order.alias("row_no"),
            F.col(label).cast("string").alias("label"),
            stack.alias("m"),
        ).select("section", "row_no", "label", "m.measure", "m.value")
        out = long if out is None else out.unionByName(long)
    return out


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of sale value per seller.

    ``percentile_approx`` keeps a mergeable quantile sketch per seller, so
    no seller's orders are ever gathered into one place; its rank error is
    about 1/``accuracy``.
    """
    o = sales.normalized_orders(inputs.orders(spark, tables_dir))
    o = o.where((F.col("role") == "sale") & F.col("final_amount").isNotNull())
    q = F.percentile_approx(F.col("final_amount").cast("double"), [0.5, 0.9], accuracy)
    g = o.groupBy(F.col("seller_clean").alias("seller")).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("seller", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
