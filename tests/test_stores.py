"""Transfers, pickups, receipts, stocktakes and restocking on small made-up rows with hand-worked results."""

from stockroom.plans import stores
from stockroom.sources import schemas
from tests.frames import D, day, ledger, orders, products, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_transfer_balance(spark):
    bookings = [
        (1, 7, None, "1", "2", " envio ", "P", None, D(5)), (2, 7, None, "2", "1", "RECEBIMENTO", "P", None, D(4)),
        (3, 8, None, "1", "2", "ENVIO", "P", None, None), (4, None, None, "2", "1", "RECEBIMENTO", "P", None, D(1)),
        (5, 9, None, None, "1", "ENVIO", "P", None, D("0.3")), (6, 9, None, "1", "2", "CONFERENCIA", "P", None, D(9)),
    ]
    found = stores.transfer_balance(spark.createDataFrame(bookings, schemas.STORE_TRANSFERS))
    assert rows(found) == [("1", "2", 5.0, 5.0, 0.0, 2, 1, 0), (None, "1", 0.3, 0.0, 0.3, 1, 1, 0)]


def test_open_pickups(spark):
    pickup = dict(store="1", history="RETIRADA PEDIDO", qty_out=2, movement_date=day("2024-01-05"))
    moves = [
        dict(pickup, seq=1, order_no="10"), dict(pickup, seq=2, order_no="10"), dict(pickup, seq=3, order_no="11"),
        dict(pickup, seq=4, order_no="12"), dict(pickup, seq=5, order_no="13"), dict(pickup, seq=6, order_no=None),
        dict(pickup, seq=7, order_no="12", history="CANC. RETIRADA", movement_date=day("2024-01-02")),
        dict(pickup, seq=8, order_no="14", movement_date=day("2024-02-01")),
    ]
    handed = [(1, " 11 ", "2", ts("2024-01-05T08:00:00")), (2, "13", "1", ts("2024-01-04T23:00:00")), (3, "10", "1", ts("2024-01-11T00:00:00")), (4, None, "1", ts("2024-01-06T00:00:00"))]
    log = spark.createDataFrame(handed, schemas.PICKUP_HANDOVERS)
    found = stores.open_pickups(ledger(spark, moves), log, day("2024-01-10"))
    columns = ["store", "order_no", "pickups", "units", "open_since", "days_open"]
    since = day("2024-01-05")
    assert rows(found.select(columns)) == [("1", "10", 2, 4.0, since, 5), ("1", "13", 1, 2.0, since, 5), ("1", None, 1, 2.0, since, 5)]


CATALOG = [dict(product_id=2, product_code="P", cost=9), dict(product_id=1, product_code="P", cost="1.5"), dict(product_id=3, product_code="Q", cost=None)]


def test_purchase_receipts(spark):
    when = day("2024-03-09")
    moves = [
        dict(seq=1, product_code="P", history="Entrada NF  007 - Compra", qty_in=2, movement_date=when),
        dict(seq=2, product_code="Q", history="ENTRADA NF 007 - COMPRA, nota", qty_in=3, movement_date=when),
        dict(seq=3, product_code=None, history="ENTRADA NF X ENTRADA NF 5 COMPRA", qty_in=None),
        dict(seq=4, product_code="P", history="COMPRA ENTRADA NF 8", qty_in=1, movement_date=when),
    ]
    found = stores.purchase_receipts(ledger(spark, moves), products(spark, CATALOG))
    assert rows(found) == [(None, None, 1, 0.0, 0.0, 0.0), (day("2024-03-01"), "007", 2, 5.0, 3.0, 3.0)]


def test_stocktake_shrinkage(spark):
    own = dict(store="1", product_code="P", movement_date=day("2024-03-09"))
    moves = [
        dict(own, seq=1, history="BALANÇO", qty_out=4), dict(own, seq=2, history="balanço", qty_in=1),
        dict(own, seq=3, history="VENDA PDV", qty_out=6), dict(seq=4, history="BALANÇO", qty_in=2),
    ]
    found = rows(stores.stocktake_shrinkage(ledger(spark, moves), products(spark, CATALOG)))
    assert found == [("1", day("2024-03-01"), 4.0, 1.0, 3.0, 4.5, 6.0, 0.5), (None, None, 0.0, 2.0, -2.0, 0.0, 0.0, None)]


def test_restock_proposals(spark):
    own = dict(product_code="P", variant_code="P-1", movement_date=day("2024-03-09"))
    moves = [
        dict(own, seq=1, store="1", history="VENDA PDV", qty_out=2), dict(own, seq=2, store="3", history="ENTRADA", qty_in=5),
        dict(own, seq=3, store="2", history="ENTRADA", qty_in=5), dict(own, seq=4, store="3", history="VENDA PDV", qty_out=0),
        dict(own, seq=5, store="4", history="VENDA PDV", qty_out=1, movement_date=day("2023-01-01")),
    ]
    assert rows(stores.restock_proposals(ledger(spark, moves), day("2024-03-09"))) == [("1", "P-1", 2.0, "2", 5.0, 2)]


def test_order_differences(spark):
    heads = [
        dict(order_id=1, status=" venda sepd", shipped_qty="0.3", item_count=9), dict(order_id=2, status="VDA HOMOLOG", item_count=2),
        dict(order_id=3, status="ORCAMENTO", item_count=2), dict(order_id=4, status="PEDIDO DE VENDA"), dict(order_id=5, status=None),
    ]
    sale = dict(history="VENDA PDV")
    moves = [
        dict(sale, seq=1, order_no="1", qty_out="0.1"), dict(sale, seq=2, order_no="1", qty_out="0.2"), dict(sale, seq=3, order_no="2", qty_out=3),
        dict(sale, seq=4, order_no="3", qty_out=1), dict(sale, seq=5, order_no="04", qty_out=1), dict(sale, seq=6, order_no=None, qty_out=1),
    ]
    assert rows(stores.order_differences(orders(spark, heads), ledger(spark, moves))) == [
        ("04", "no_sale_order", None, 0.0, 1.0, -1.0), ("2", "units_differ", "VDA HOMOLOG", 2.0, 3.0, -1.0),
        ("3", "no_sale_order", "ORCAMENTO", 0.0, 1.0, -1.0), ("4", "no_movement", "PEDIDO DE VENDA", 0.0, 0.0, 0.0),
    ]
