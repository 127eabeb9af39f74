"""Age of stock and products bought together, on small made-up rows with results worked out by hand."""

import random
from collections import Counter
from itertools import combinations

from stockroom.plans import baskets, stock
from tests.frames import day, ledger


def test_stock_keeps_the_latest_receipts(spark):
    own = dict(product_code="P", movement_date=day("2024-03-01"))
    moves = [
        dict(own, seq=1, variant_code="A", qty_in="10"), dict(own, seq=2, variant_code="A", qty_out="4.5"),
        dict(own, seq=3, variant_code="A", qty_in="2.3", movement_date=None), dict(own, seq=4, variant_code="A", qty_in="0.1", movement_date=day("2024-03-09")),
        # Issued below zero: more in stock than was ever received.
        dict(own, seq=5, variant_code="B", qty_in="1", qty_out="-3"), dict(own, seq=6, variant_code="B", qty_in="2"),
        dict(own, seq=7, variant_code="C", qty_in="5"), dict(own, seq=8, variant_code="C", qty_out="5"),
        dict(seq=9, variant_code="D", history="BALANÇO", qty_in="9", movement_date=day("2024-03-11")),
    ]
    found = sorted(map(tuple, stock.age_layers(ledger(spark, moves)).collect()), key=str)
    since = day("2024-03-01")
    assert found == [
        ("A", 1, since, 5.5, 10), ("A", 3, None, 2.3, None), ("A", 4, day("2024-03-09"), 0.1, 2),
        ("B", 5, since, 1.0, 10), ("B", 6, since, 2.0, 10), ("B", None, None, 3.0, None),
    ]


def test_pairs_match_brute_force_whatever_the_blocks(spark):
    rng = random.Random(5)
    orders = {str(i): {f"P{rng.randrange(12)}" for _ in range(rng.randrange(1, 5))} for i in range(60)}
    orders["0"] = {f"P{i}" for i in range(40)}  # one order number shared by many products
    rows = [("VENDA", order, product) for order, basket in orders.items() for product in basket] * 2
    rows += [("VENDA", None, "P1"), ("VENDA", None, "P2"), ("VENDA", "7", None), ("DEVOLUCAO", "7", "P99")]
    moves = spark.createDataFrame(rows, "movement_type string, order_no string, product_code string")
    met = Counter(pair for basket in orders.values() for pair in combinations(sorted(basket), 2))
    each = Counter(product for basket in orders.values() for product in basket)
    wanted = sorted((a, b, n, each[a], each[b], n * len(orders) / (each[a] * each[b])) for (a, b), n in met.items())
    for block in (256, 3):
        assert sorted(map(tuple, baskets.bought_together(moves, block=block).collect())) == wanted
