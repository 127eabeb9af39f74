"""Hand-worked cases of the stock, outflow, sales and catalog rules."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.operators.dimension import product_dimension
from stockroom.plans import catalog, outflow, refresh, sales, stock
from tests import frames
from tests.frames import day, ts


@pytest.fixture(scope="module")
def case(spark):
    led = frames.ledger(spark, frames.STOCK_CASE)
    dim = product_dimension(frames.products(spark, frames.STOCK_CASE_PRODUCTS))
    return led, dim


def test_stock_rules(case):
    led, dim = case
    rows = {r.variant_code: r for r in stock.stock_report(led, dim).collect()}
    # P1_UNICO is superseded by the variant inclusion, P3_UNICO is empty, P1-G is clipped from -4.
    assert set(rows) == {"P1-G", "P1-M", "P2_UNICO"}
    assert (rows["P1-G"].balance, rows["P1-G"].cost_value, rows["P1-G"].last_user) == (0.0, 0.0, None)
    m = rows["P1-M"]
    assert (m.balance, m.cost_value, m.retail_value, m.last_user, m.last_date) == (8.0, 64.0, 136.0, "u1", day("2024-01-03"))
    p2 = rows["P2_UNICO"]
    assert (p2.balance, p2.cost_value, p2.retail_value, p2.last_user, p2.last_date) == (6.0, 0.0, 30.0, "u1", day("2024-01-02"))


def test_outflow_rules(case):
    led, dim = case
    got = {
        (r.variant_code, r.movement_date, r.user_name, r.movement_type): (r.qty, r.markup, r.revenue, r.total_cost, r.gross_profit, r.margin)
        for r in outflow.outflow_report(led, dim).collect()
    }
    assert got == {
        ("P1-M", day("2024-01-02"), "u1", "VENDA"): (3.0, 2.12, 51.0, 24.0, 27.0, 2.12),
        ("P1-M", day("2024-01-03"), "u2", "DEVOLUCAO"): (1.0, 2.12, 17.0, 8.0, 9.0, 2.12),
        ("P3_UNICO", day("2024-01-02"), "u2", "VENDA"): (1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("P3_UNICO", day("2024-01-03"), "u2", "VENDA"): (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }


def test_null_order_cancels_null_orders(spark):
    # A cancellation without an order number excludes every pickup without one.
    led = frames.ledger(spark, [
        dict(seq=1, product_code="A", variant_code="A-1", history="RETIRADA", qty_out=1, order_no=None, user_name="u", movement_date=day("2024-02-01")),
        dict(seq=2, product_code="A", variant_code="A-1", history="CANC RETIRADA", qty_in=1, order_no=None, user_name="u", movement_date=day("2024-02-01")),
        dict(seq=3, product_code="A", variant_code="A-1", history="RETIRADA", qty_out=2, order_no="9", user_name="u", movement_date=day("2024-02-01")),
    ])
    rows = outflow.movements(led).collect()
    assert [(r.seq, r.movement_type) for r in rows] == [(3, "VENDA")]


def test_row_meeting_both_rules_counts_twice(spark):
    led = frames.ledger(spark, [
        dict(seq=1, product_code="A", variant_code="A-1", history="DEVOLUÇÃO DE RETIRADA", qty_in=2, qty_out=5, order_no="1", user_name="u", movement_date=day("2024-02-01")),
    ])
    got = sorted((r.movement_type, float(r.qty)) for r in outflow.movements(led).collect())
    assert got == [("DEVOLUCAO", 2.0), ("VENDA", 5.0)]


def test_decomposed_accents_do_not_match(spark):
    decomposed = "DEVOLUC\u0327A\u0303O"  # C + combining cedilla, A + combining tilde
    led = frames.ledger(spark, [
        dict(seq=1, product_code="A", variant_code="A-1", history=decomposed, qty_in=2, order_no="1", user_name="u", movement_date=day("2024-02-01")),
    ])
    assert outflow.movements(led).count() == 0


# Made-up orders and till entries for the period report; the seller names are invented.
PERIOD_ORDERS = [
    dict(sold_at=ts("2024-01-01 09:00"), status="VENDA SEPD", seller="Ana", final_amount=100, gross_amount=110, discount=10, surcharge=0, shipped_qty=2, item_count=9),
    dict(sold_at=ts("2024-01-01 23:59"), status=" pedido de venda ", seller=" ", final_amount=55, gross_amount=50, discount=0, surcharge=5, shipped_qty=9, item_count=3),
    dict(sold_at=ts("2024-01-01 12:00"), status="TROCA_MERC", seller="Ana", final_amount=20, gross_amount=22, discount=2, surcharge=0, shipped_qty=1, item_count=1),
    dict(sold_at=ts("2024-01-02 10:00"), status="ORCAMENTO", seller="Ana", final_amount=999, gross_amount=1006, discount=7, surcharge=None, shipped_qty=1, item_count=1),
    dict(sold_at=ts("2024-01-02 11:00"), status="TROCA_MERC", seller="Ana", final_amount=30, gross_amount=30, discount=None, surcharge=None, shipped_qty=1, item_count=1),
    dict(sold_at=ts("2024-01-02 12:00"), status="TROCA_MERC", seller="Bia", final_amount=8, gross_amount=8, discount=0, surcharge=0, shipped_qty=1, item_count=1),
    dict(sold_at=ts("2024-01-08 10:00"), status="VDA HOMOLOG", seller="Ana", final_amount=45, gross_amount=45, discount=0, surcharge=0, shipped_qty=None, item_count=1),
]
PERIOD_CASH = [(ts("2024-01-01 10:00"), "VENDA", 40), (ts("2024-01-01 11:00"), "SANGRIA", 500), (ts("2024-01-03 10:00"), "VENDA", 70)]


@pytest.fixture(scope="module")
def period(spark):
    return sales.period_report(frames.orders(spark, PERIOD_ORDERS), frames.cash(spark, PERIOD_CASH))


def test_daily_detail(period):
    rows = {r.day: r for r in period["daily_detail"].collect()}
    assert set(rows) == {day("2024-01-01"), day("2024-01-02"), day("2024-01-08")}  # credit of 01-03 is lost
    a = rows[day("2024-01-01")]
    assert (a.net, a.items, a.orders, a.avg_item, a.avg_order, a.discount, a.surcharge, a.gross, a.returns, a.credit) == (
        155.0, 5.0, 2, 31.0, 77.5, 12.0, 5.0, 162.0, 20.0, 40.0)
    b = rows[day("2024-01-02")]
    assert (b.net, b.orders, b.avg_item, b.discount, b.gross, b.returns, b.credit) == (0.0, 0, 0.0, 7.0, 7.0, 38.0, 0.0)
    assert rows[day("2024-01-08")].weekday == "Segunda-feira"


def test_weekday_summary(period):
    rows = {r.weekday_no: r for r in period["weekday_summary"].collect()}
    assert len(rows) == 7
    mon = rows[0]
    assert (mon.net, mon.items, mon.orders, mon.gross) == (200.0, 6.0, 3, 207.0)
    assert mon.avg_item == pytest.approx(200 / 6)
    assert rows[1].net == 0.0 and rows[1].discount == 7.0
    assert all(rows[i].net == 0 and rows[i].orders == 0 for i in range(2, 7))


def test_period_matrix_payments_counters_ranking(period):
    m = {r.measure: (r.sales, r.returns, r.net_sales) for r in period["period_matrix"].collect()}
    assert m == {"gross": (214.0, 60.0, 154.0), "discount": (19.0, 2.0, 17.0), "surcharge": (5.0, 5.0, 0.0), "net": (200.0, 63.0, 137.0)}
    p = {r.payment_type: (r.sales, r.returns, r.net_sales) for r in period["payment_split"].collect()}
    assert p == {"cash": (160.0, 63.0, 97.0), "term": (0.0, 0.0, 0.0), "credit": (40.0, 0.0, 40.0)}
    assert {r.metric: r.order_count for r in period["counters"].collect()} == {"orders": 3, "returns": 3}
    assert [(r.seller, r.net_sales, r.rank_no) for r in period["seller_ranking"].orderBy("rank_no").collect()] == [
        ("Ana", 95.0, 1), ("Sem Vendedor", 55.0, 2)]


def test_empty_period_gives_zeros(spark):
    empty = sales.period_report(frames.orders(spark, PERIOD_ORDERS), frames.cash(spark, PERIOD_CASH),
                                start=dt.date(2030, 1, 1), end=dt.date(2030, 1, 31))
    assert empty["daily_detail"].count() == 0
    assert {r.measure: r.sales for r in empty["period_matrix"].collect()} == {"gross": 0.0, "discount": 0.0, "surcharge": 0.0, "net": 0.0}
    assert {r.metric: r.order_count for r in empty["counters"].collect()} == {"orders": 0, "returns": 0}
    assert empty["weekday_summary"].count() == 7


def test_seller_days(spark):
    m = sales.day_seller_measures(frames.orders(spark, PERIOD_ORDERS))
    got = sorted((r.day, r.seller, r.net_sales) for r in sales.seller_daily_net(m).collect())
    assert got == [(day("2024-01-01"), "Ana", 80.0), (day("2024-01-01"), "Sem Vendedor", 55.0), (day("2024-01-08"), "Ana", 45.0)]


def test_product_valuation(spark):
    prods = frames.products(spark, [
        dict(product_id=1, name="Body estoque", cost=8, price=17, stock_value=100),
        dict(product_id=2, name="ESTOQUE", cost=0, price=5, stock_value=10),
        dict(product_id=3, name="Vestido 12x4 ", cost=3, price=100, stock_value=10),
        dict(product_id=4, name="REESTOQUE", cost=None, price=5, stock_value=10),
        dict(product_id=5, name="123", cost=2, price=None, stock_value=0),
    ])
    got = [(r.qty, r.retail_value, r.status, r.level) for r in catalog.product_valuation(prods).orderBy("product_id").collect()]
    assert got == [
        (12.5, 212.5, "ESTOQUE", None),
        (None, None, "ESTOQUE", None),
        (3.333, 333.33, "COMPRA", "PEDIDO 12X4"),
        (None, None, None, None),
        (0.0, None, None, None),
    ]


def test_half_even_rounding(spark):
    from pyspark.sql import functions as F

    from stockroom.functions.columns import round2

    df = spark.createDataFrame([(0.125,), (8.345,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.12, 8.35, 1.01]


def test_late_cancellation_cases(spark, tmp_path):
    led = frames.ledger(spark, frames.STOCK_CASE)
    dim = product_dimension(frames.products(spark, frames.STOCK_CASE_PRODUCTS))
    visible = led.where("movement_date <= DATE'2024-01-02'")
    from pyspark.sql import functions as F

    for started, expected_qty, updates, inserts in ((ts("2024-01-03 01:00"), 3.0, 2, 2), (ts("2024-01-03 03:00"), 6.0, 0, 2)):
        base = str(tmp_path / started.strftime("%H%M"))
        refresh.refresh_outflow(spark, visible, lambda: dim, f"{base}/t", f"{base}/d", started)
        rec = refresh.refresh_outflow(spark, led, lambda: dim, f"{base}/t", f"{base}/d", started + dt.timedelta(days=1))
        assert rec.mode == "incremental" and (rec.updates, rec.inserts) == (updates, inserts)
        target = refresh.outflow_table(spark, f"{base}/t").read()
        row = target.where((F.col("variant_code") == "P1-M") & (F.col("movement_date") == F.lit(day("2024-01-02"))) & (F.col("movement_type") == "VENDA")).collect()
        assert [r.qty for r in row] == [expected_qty]


def test_balance_of_fractions_reaches_zero_exactly(spark):
    from stockroom.plans.stock import stockout_intervals

    moves = [("0.1", "0"), ("0.2", "0"), ("0", "0.3")]
    rows = [{"seq": i, "product_code": "1", "variant_code": "1-01", "history": "VENDA PDV", "qty_in": a, "qty_out": b} for i, (a, b) in enumerate(moves)]
    assert [(r.start_seq, r.min_balance) for r in stockout_intervals(frames.ledger(spark, rows)).collect()] == [(2, 0.0)]


def test_sellers_tie_exactly(spark):
    from stockroom.plans.sales import day_seller_measures, seller_ranking

    rows = [("VENDA SEPD", "B", "0.3"), ("TROCA_MERC", "B", "0.1"), ("VENDA SEPD", "A", "0.2")]
    orders = frames.orders(spark, [{"order_id": i, "status": s, "seller": who, "final_amount": x, "sold_at": frames.ts("2024-01-02 10:00:00")} for i, (s, who, x) in enumerate(rows)])
    ranked = seller_ranking(day_seller_measures(orders)).collect()
    assert [(r.rank_no, r.seller) for r in sorted(ranked, key=lambda r: r.rank_no)] == [(1, "A"), (2, "B")]


def test_late_rows_by_first_arrivals(spark):
    from stockroom.plans.quality import late_arrivals

    days = ["2024-01-01", "2024-01-03", "2024-01-02", "2024-01-01", "2024-01-03"]
    rows = [{"seq": i, "movement_date": frames.day(d)} for i, d in enumerate(days)]
    found = {str(r.movement_date): (r.date_rows, r.late_rows, r.max_lag_days) for r in late_arrivals(frames.ledger(spark, rows)).collect()}
    assert found == {"2024-01-01": (2, 1, 2), "2024-01-02": (1, 1, 1)}


def test_text_that_is_no_number_counts_as_zero(spark):
    rows = spark.createDataFrame([("1.239",), ("n/a",), ("NaN",), (None,)], "x string")
    assert [r.x for r in refresh.sanitize_numbers(rows, ["x"]).collect()] == [1.24, 0.0, 0.0, 0.0]
