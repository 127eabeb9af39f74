"""Hard negatives and whitening against brute force on made-up vectors."""

import math
import random

import numpy as np
import pytest

from stockroom.llm import hard_negatives, whitening

VECTORS = "vec_id long, embedding array<double>, label int, score int, n string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, 7, "extra") for i, v, label in rows], VECTORS)


def made_up(seed: int, n: int, width: int, near: float = 0.4) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, [x + rng.gauss(0, near) for x in rng.choice(centres)], rng.randrange(3)) for i in range(n)]


def mined(rows, every):
    """Scores in Python's whole numbers."""
    fit = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            fit.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    out = []
    for a, (label, v) in fit.items():
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m == label) for i, (m, w) in fit.items() if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                hard = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                out += [(a, positive, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(hard)]
    return sorted(out)


ODD = [(1000, None, 1), (1001, [math.nan] * 8, 1), (1002, [None] + [1.0] * 7, 1), (1003, [1.0] * 8, None), (1005, [], 1), (1010, [0.0] * 8, 2), (1020, [2.0, 1.0], 0)]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rows = made_up(1, 300, 8)
    rows += [(400 + i, rows[0][1], i % 3) for i in range(40)] + ODD  # ties
    wanted = mined(rows, 10)
    assert len(wanted) > 300
    found = hard_negatives.hard_negatives(frame(spark, rows), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == wanted
    # Several blocks of anchors and steps, and rows repeated with their id.
    for name, value in (("STEP", 16), ("ANCHORS", 8), ("PARTS", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    found = hard_negatives.hard_negatives(frame(spark, rows + rows[:50]), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == wanted


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.hard_negatives(frame(spark, []), "vec_id = 0").collect() == []
    assert hard_negatives.hard_negatives(frame(spark, ODD), "vec_id < 0").collect() == []


@pytest.mark.parametrize("size,width", [(2**8, 64), (2**20, 64), (2**27, 70), (2**8, 3000)])
def test_scores_are_exact(size, width):
    rng = np.random.default_rng(2)
    a, b = rng.integers(-size, size, (5, width)), rng.integers(-size, size, (7, width))
    b[:5] = a  # the largest scores
    parts = [[hard_negatives.residue(x, p).astype(np.float32) for p in hard_negatives.PRIMES] for x in (a, b)]
    assert hard_negatives.exact_scores(*parts).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_whitening_matches_a_full_decomposition(spark):
    rows = made_up(3, 400, 6, near=0.7)
    rows += [(500 + i, rows[0][1], 1) for i in range(100)]  # copies count once
    rows += [(700, None, 1), (701, [math.nan] * 6, 1), (702, [None] * 6, None), (703, [1e30] * 6, None)]
    found = whitening.whitened(frame(spark, rows)).collect()
    x = np.floor(256 * np.array([v for i, v, _ in rows if i < 700])).astype(np.int64)
    unique = np.unique(x, axis=0)
    n, total = len(unique), unique.sum(0)
    values, vectors = np.linalg.eigh(np.cov(unique.T, bias=True))
    assert len(found) == 4 * 500 and {r.n for r in found} == {n}
    of = {i: row for row, (i, _, _) in enumerate(rows)}
    for r in found:
        own = x[of[r.vec_id]]
        assert r.deviation == ((n * own - total) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((own - total / n) @ vectors[:, -r.component]) / values[-r.component] ** 0.5, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_whitening_of_few_dimensions(spark):
    flat = [(i, [float(i % 5), 1.0, 0.0], 0) for i in range(20)] + [(30, [2.0], 0)]
    found = whitening.whitened(frame(spark, flat[:-1])).collect()
    assert len(found) == 20 and {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
    assert len({r.component for r in whitening.whitened(frame(spark, flat)).collect()}) == 2
    assert whitening.whitened(frame(spark, flat[:1])).collect() == whitening.whitened(frame(spark, [])).collect() == []
    assert whitening.whitened(frame(spark, [(1, [], 0), (2, None, 0)])).collect() == []


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 1], [9, 9 - 1e-9, 3, 3, 0], [4, 3, 2, 1, 0.5]])
def test_components_of_close_eigenvalues_stand_at_right_angles(values):
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((5, 5)))[0]
    for turned in (q, np.eye(5)):
        a = turned @ np.diag(values) @ turned.T
        found, vectors = whitening.components((a + a.T) / 2, 4)
        assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12) and np.allclose(a @ vectors, vectors * found, atol=1e-8)
