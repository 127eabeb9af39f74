"""Removal of passages that stand in several places, against brute force on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockroom.llm import passages, textbuffer

DOCS = "doc_id long, text string, kept string, low int"


def made_up(seed: int, n: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Each text's words, removed words, rest and its digest."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - 34):
            if places[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return out


def texts() -> list[tuple[int | None, str | None]]:
    shared, long = made_up(1, 60), made_up(2, 300)
    rows = [(i, " ".join([*made_up(10 + i, 5 * i), *shared, *made_up(40 + i, 7 * i)])) for i in range(12)]
    edited = [w if i % 50 else "edit" for i, w in enumerate(long)]
    rows += [(20, " ".join(long)), (21, " ".join(edited)), (22, " \t\n ".join(long[100:180]) + "\x0b"), (23, " ".join(long[:35])), (24, " ".join(long[:34]))]
    rows += [(30, None), (31, ""), (32, "  "), (33, " ".join(["again"] * 90)), (34, " ".join(["again"] * 35)), (35, "é ü " * 20 + "　" * 80)]
    rows += [(40, " ".join(made_up(3, 70) * 2)), (41, " ".join(made_up(i, 200, 2)[0] for i in range(400)))]
    rows += [(None, " ".join(made_up(4, 50))), (None, " ".join(made_up(4, 50))), (None, None), (50, " ".join(made_up(5, 40))), (50, " ".join(made_up(5, 40))), (50, " ".join(made_up(6, 40)))]
    # Windows that only meet inside longer copies, each copy in a text of its own.
    rows += [(60 + i, " ".join([*made_up(70 + i, 30), *long[20 * i : 20 * i + 45], *made_up(90 + i, 30)])) for i in range(12)]
    return rows


def test_shared_passages_match_brute_force(spark):
    rows = texts()
    found = passages.without_shared_passages(spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], DOCS)).collect()
    wanted = [(i, *x) for (i, _), x in zip(rows, brute_force([t for _, t in rows]))]
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_random_texts_of_few_words_match_brute_force(spark):
    rng = random.Random(8)
    pool = [made_up(i, 80, 3) for i in range(6)]
    rows = []
    for i in range(120):
        a, b = rng.choice(pool), rng.choice(pool)
        rows.append((i, " ".join([*a[rng.randrange(40) :], *b[: rng.randrange(80)]])))
    found = passages.without_shared_passages(spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)).collect()
    assert sorted(map(tuple, found)) == [(i, *x) for (i, _), x in zip(rows, brute_force([t for _, t in rows]))]


def test_no_documents(spark):
    assert passages.without_shared_passages(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("part", [1, 3, 7, 64])
def test_words_don_t_depend_on_the_parts_they_are_read_in(monkeypatch, part):
    data = np.frombuffer(" one, two ünd one\n\nlonglonglongword one\n".encode(), np.uint8)
    whole = textbuffer.word_spans(data)
    monkeypatch.setattr(textbuffer, "PART_BYTES", part)
    for a, b in zip(whole, textbuffer.word_spans(data)):
        assert a.tolist() == b.tolist()
    assert len(set(whole[2].tolist())) == 4 and len(whole[2]) == 6
