"""Goods by month and from arrival to sale, on a ledger small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.plans import goods_flow
from tests import frames

JAN, FEB, MAR = (dt.date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def ledger(spark):
    # Made up for the test.
    rows = [
        dict(history="INCLUSAO DE PRODUTO", qty_in=5, movement_date=JAN),
        dict(history="INCLUSAO DE GRADE", qty_in=4, movement_date=JAN),
        dict(history="ENTRADA NF 12 - COMPRA", qty_in=10, movement_date=JAN),
        dict(history="VENDA PDV 1", qty_out=3, movement_date=JAN),
        dict(history="DEVOLUÇÃO 1", qty_in=1, movement_date=MAR, order_no="1"),
        dict(history="RETIRADA PEDIDO 7", qty_out=2, movement_date=MAR, order_no="7"),
        dict(history="CANC. RETIRADA PEDIDO 7", qty_in=2, movement_date=MAR, order_no="7"),
        dict(history="TRANSFERENCIA", qty_out=20, movement_date=MAR),
        dict(history=None, qty_in=1, movement_date=None),
    ]
    return frames.ledger(spark, [dict(seq=i, product_code="001", variant_code="001-01", **row) for i, row in enumerate(rows)])


def test_bridge_adds_up_and_fills_gaps(spark, ledger):
    dim = spark.createDataFrame([(2, "001", "later"), (1, "001", "shirts")], "product_id long, product_code string, group_name string")
    found = sorted(tuple(r) for r in goods_flow.stock_bridge(ledger, dim).collect())
    assert found == [
        ("shirts", JAN, 0, 0, 0, -3, 10, 0, 4, 11),
        ("shirts", FEB, 11, 0, 0, 0, 0, 0, 0, 11),
        ("shirts", MAR, 11, 2, 1, -2, 0, -20, 0, -8),
    ]
    assert goods_flow.stock_bridge(ledger.limit(0), dim).count() == 0


def test_sell_through_nets_returns_and_skips_cancelled_pickups(ledger):
    found = sorted(tuple(r) for r in goods_flow.sell_through(ledger).collect())
    assert found == [(JAN, 0, 1, 10, 3, 0.3), (JAN, 1, 1, 10, 3, 0.3), (JAN, 2, 1, 10, 2, 0.2)]
    assert goods_flow.sell_through(ledger.limit(0)).count() == 0
