"""Small hand-built inputs for tests.

All rows are invented for the tests; they follow the extracts' schemas.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockroom.sources import schemas


def D(x):
    return None if x is None else Decimal(str(x))


def ledger_rows(rows: list[dict]) -> list[tuple]:
    cols = [f.name for f in schemas.LEDGER.fields]
    out = []
    for r in rows:
        r = dict(r)
        for q in ("qty_in", "qty_out"):
            if q in r:
                r[q] = D(r[q])
        out.append(tuple(r.get(c) for c in cols))
    return out


def ledger(spark, rows: list[dict]):
    return spark.createDataFrame(ledger_rows(rows), schemas.LEDGER)


def products(spark, rows: list[dict]):
    cols = [f.name for f in schemas.PRODUCTS.fields]
    out = []
    for r in rows:
        r = dict(r)
        for m in ("cost", "price", "stock_value"):
            if m in r:
                r[m] = D(r[m])
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, schemas.PRODUCTS)


def orders(spark, rows: list[dict]):
    cols = [f.name for f in schemas.SALES_ORDERS.fields]
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("order_id", i + 1)
        for m in ("final_amount", "gross_amount", "discount", "surcharge", "shipped_qty", "item_count"):
            if m in r:
                r[m] = D(r[m])
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, schemas.SALES_ORDERS)


def cash(spark, rows: list[tuple]):
    out = [(i + 1, t, doc, D(a)) for i, (t, doc, a) in enumerate(rows)]
    return spark.createDataFrame(out, schemas.CASH_MOVEMENTS)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# The stock and outflow case: inclusions, a superseded product inclusion, a
# cancelled pickup, a return, a stocktake, unaccented and null-keyed rows.
STOCK_CASE = [
    dict(seq=1, product_code="P1", variant_code=None, history="INCLUSÃO DE PRODUTO", qty_in=10, qty_out=0, order_no=None, user_name="u1", movement_date=day("2024-01-01")),
    dict(seq=2, product_code="P1", variant_code="P1-M", history="inclusao de grade", qty_in=10, qty_out=0, order_no=None, user_name="u1", movement_date=day("2024-01-01")),
    dict(seq=3, product_code="P1", variant_code="P1-M", history="VENDA PDV", qty_in=0, qty_out=2, order_no="1", user_name="u1", movement_date=day("2024-01-02")),
    dict(seq=4, product_code="P1", variant_code="P1-M", history="RETIRADA", qty_in=0, qty_out=3, order_no="2", user_name="u1", movement_date=day("2024-01-02")),
    dict(seq=5, product_code="P1", variant_code="P1-M", history="CANC. RETIRADA", qty_in=3, qty_out=0, order_no="2", user_name="u2", movement_date=day("2024-01-03")),
    dict(seq=6, product_code="P1", variant_code="P1-M", history="DEVOLUÇÃO", qty_in=1, qty_out=0, order_no="3", user_name="u2", movement_date=day("2024-01-03")),
    dict(seq=7, product_code="P1", variant_code="P1-M", history="BALANÇO", qty_in=50, qty_out=0, order_no=None, user_name="u3", movement_date=day("2024-01-04")),
    dict(seq=8, product_code="P1", variant_code="P1-M", history="RETIRADA", qty_in=0, qty_out=1, order_no="4", user_name="u1", movement_date=day("2024-01-02")),
    dict(seq=9, product_code="P1", variant_code="P1-G", history="VENDA PDV", qty_in=0, qty_out=4, order_no="5", user_name=None, movement_date=day("2024-01-02")),
    dict(seq=10, product_code="P2", variant_code=" ", history="INCLUSÃO DE PRODUTO", qty_in=5, qty_out=0, order_no=None, user_name="u1", movement_date=day("2024-01-01")),
    dict(seq=11, product_code="P2", variant_code=None, history="DEVOLUCAO", qty_in=1, qty_out=0, order_no="6", user_name="u1", movement_date=day("2024-01-02")),
    dict(seq=12, product_code="P3", variant_code="", history="VENDA PDV", qty_in=0, qty_out=1, order_no="7", user_name="u2", movement_date=day("2024-01-02")),
    dict(seq=13, product_code="P3", variant_code="", history="CANCELAMENTO VENDA PDV", qty_in=1, qty_out=0, order_no="7", user_name="u2", movement_date=day("2024-01-03")),
]

# Made-up catalog rows for the stock case.
STOCK_CASE_PRODUCTS = [
    dict(product_id=1, product_code="P1", name="Body", unit="UN", cost=8, price=17),
    dict(product_id=2, product_code="P2", name="Saia", unit="UN", cost=0, price=5),
]
