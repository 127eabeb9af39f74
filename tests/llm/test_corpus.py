"""Corpus operators on small made-up rows, against brute force, round trips and odd inputs."""

import hashlib
import os
import random
import re
import tracemalloc

import pytest

from pyspark.sql import functions as F

from stockroom.llm import decontaminate, language, licenses, mixing, near_duplicates, near_vectors, quality, repeats, sharding, tokens

DOCS = "doc_id long, text string, source string, lang string"


def prose(seed: int, n: int, letters: str = "aeioulnrst") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300).split()
    edited = [*base[:150], "changed", *base[151:]]
    rows = [(0, " ".join(base)), (1, " ".join(edited)), (2, " ".join(base).upper() + "!"), (3, None), (4, ""), (5, "..."), (6, prose(2, 200)), (7, "é" * 400), (8, prose(3, 4000))]
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, "xx") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_share_a_class(docs, empty):
    found = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {i: (0 if i < 3 else i, i == 0 or i > 2) for i in range(9)}
    assert near_duplicates.duplicate_classes(empty).count() == 0
    assert {r.doc_id for r in near_duplicates.without_near_copies(docs).collect()} == {0, 3, 4, 5, 6, 7, 8}


def test_edited_copies_meet_through_an_original_in_their_midst(spark):
    base, rng = prose(12, 304).split(), random.Random(12)
    rows = []
    for i in range(400):
        own = list(base)
        for at in rng.sample(range(10, 290), 5 if i != 200 else 0):
            own[at] = f"edit{i}"
        rows.append((i, " ".join(own), None, None))
    # Any two copies are less than 0.8 similar; each is more than that to the original.
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 400 and {r.class_id for r in found} == {0}


@pytest.mark.parametrize("sizes", [(1024, 1 << 19), (16, 1 << 19), (1024, 4000)])
def test_every_pair_of_a_bucket_is_compared_whatever_its_blocks(spark, monkeypatch, sizes):
    monkeypatch.setattr(near_duplicates, "BLOCK", sizes[0])
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", sizes[1])
    # One bucket of 50 pairs of equal texts; the first 30 documents are one component already.
    named = [(i, 100, [7] * near_duplicates.TABLES, 0 if i < 30 else i, 0, 7) for i in range(100)]
    named = spark.createDataFrame(named, "doc_id long, n int, keys array<long>, component long, place int, key long")
    words = spark.createDataFrame([(i, bytearray(random.Random(i // 2).randbytes(200))) for i in range(100)], "doc_id long, words binary")
    found = near_duplicates.bucket_links(named, words, 0.8).collect()
    assert sorted(map(tuple, found)) == [(i, i + 1) for i in range(30, 100, 2)]


def test_repeated_strings_match_brute_force(spark, docs, empty):
    own = docs.union(spark.createDataFrame([(9, prose(3, 60)[50:] + "x" * 250 + prose(2, 90), None, None)], DOCS))
    found = {r.doc_id: r for r in repeats.without_repeats(own).collect()}
    seen = set()
    for row in sorted(own.collect()):
        data = (row.text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        got = found[row.doc_id]
        assert (got.n_bytes, got.n_removed, got.n_spans, got.kept_sha256) == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeats.without_repeats(empty).count() == 0


def test_surroundings_with_half_a_hash_in_common_are_no_repeat(spark):
    # The texts share 99 bytes; these two numbers make the upper 32 bits of their passages' hashes equal.
    rows = [(i, f"{i:06d}{prose(3, 60)[:99]}", None, None) for i in (70626, 100928)]
    assert [r.n_removed for r in repeats.without_repeats(spark.createDataFrame(rows, DOCS)).collect()] == [0, 0]


def test_benchmark_items_are_found_where_they_stand(spark, docs, empty):
    item = prose(9, 30)
    items = spark.createDataFrame([(1, item), (2, prose(10, 20)), (3, None), (4, "too short")], "item_id long, text string")
    leaky = docs.union(spark.createDataFrame([(20, f"{prose(11, 40)}. {item.upper()} {prose(12, 5)}", None, None)], DOCS))
    found = decontaminate.benchmark_matches(leaky, items).collect()
    assert [tuple(r) for r in found] == [(20, 1, 40, 30, 1.0)]
    assert {r.doc_id for r in decontaminate.without_benchmark(leaky, items).collect()} == set(range(9))
    assert decontaminate.benchmark_matches(empty, items).count() == decontaminate.benchmark_matches(leaky, items.limit(0)).count() == 0


def test_short_benchmark_items_match_whole_documents(spark):
    items = spark.createDataFrame([(1, "What is pi?"), (2, "Yes"), (3, "?")], "item_id long, text string")
    texts = ["what is PI", "What is pi? It is a number.", "yes.", "yes yes", "?", "is pi what"]
    found = decontaminate.benchmark_matches(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS), items).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, 3, 1.0), (2, 2, 0, 1, 1.0)]


def test_license_notices(spark, docs):
    text = f"{prose(4, 50)}\nLicensed under the Apache License, Version 2.0.\n{prose(5, 9)} Licensed under CC BY-NC 4.0."
    found = licenses.license_notices(docs.union(spark.createDataFrame([(30, text, None, None)], DOCS))).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [(30, "Apache-2.0", 50), (30, "CC-BY-NC-4.0", 67)]


GNU_HEADERS = [
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]


def test_file_headers_name_their_licence(spark):
    names = sorted({name for name, _ in licenses.TEMPLATES} - {"BSD", "all-rights-reserved"})
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"} <= set(names)
    notices = GNU_HEADERS + [(name, f"# SPDX-License-Identifier: {name}") for name in names]
    rows = [(i, f"{prose(i, 20)}\n{text}\n{prose(i + 99, 20)}", None, None) for i, (_, text) in enumerate(notices)]
    found = licenses.license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_language_of_held_out_texts(spark, docs, empty):
    kinds = {"ab": "aeioulnrst", "cd": "bcdfghkmpuy"}
    rows = [(i, prose(i, 40, letters), None, lang) for lang, letters in kinds.items() for i in range(100)]
    model = language.train(spark.createDataFrame([r for r in rows if r[0] < 80], DOCS))
    found = language.identify(spark.createDataFrame([(r[0] + 1000 * (r[3] == "cd"), *r[1:]) for r in rows if r[0] >= 80], DOCS), model).collect()
    assert all(r.lang_pred == ("cd" if r.doc_id > 1000 else "ab") and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert [odd[i] for i in (3, 4, 5)] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, docs):
    rows = [(prose(i, 60) if i % 2 else " ".join(w + "!!" for w in prose(i, 60).upper().split()), i % 2) for i in range(300)]
    model = quality.train(spark.createDataFrame(rows[:200], "text string, quality int"))
    held = spark.createDataFrame([(i, *rows[i]) for i in range(200, 300)], "doc_id long, text string, quality int")
    assert all((r.score >= 0.7) == bool(r.doc_id % 2) for r in quality.score(held, model).collect())
    assert quality.keep(held, model).columns == held.columns and quality.keep(held, model).count() == 50
    untrained = quality.train(spark.createDataFrame([], "text string, quality int"))
    assert {r.score for r in quality.score(docs, untrained).collect()} == {0.5}


def test_token_report_answers_every_limit(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = tokens.document_lengths(docs, tokens.read_vocabulary(path))
    each = [r.n_tokens for r in lengths.collect()]
    for r in tokens.length_report(lengths).collect():
        assert r.documents == each.count(r.n_tokens) and r.documents_within == sum(n <= r.n_tokens for n in each)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in each) == sum(each) - r.tokens_lost


def test_long_runs_of_blanks_count_as_the_tokenizer_splits_them(spark, monkeypatch):
    ranks = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    blanks = [" " * 300, "\n" * 300, " \t\u3000" * 90 + "\n", "\r\n" * 150 + " ", " " * 12, " ", "\x1c" * 300]
    rows = [(i, f"{a}word{b}it's, 12{c}", None, None) for i, (a, b, c) in enumerate((a, b, c) for a in ["", *blanks] for b in blanks for c in ("", *blanks[:4]))]
    frame = spark.createDataFrame(rows, DOCS)
    whole = sorted(map(tuple, tokens.document_lengths(frame, ranks).collect()))
    monkeypatch.setattr(tokens, "LONG_BLANKS", re.compile(tokens.LONG_BLANKS.pattern.replace("4096", "100")))
    assert sorted(map(tuple, tokens.document_lengths(frame, ranks).collect())) == whole
    monkeypatch.undo()
    long = spark.createDataFrame([(1, "a" + " " * 10**6 + "b", None, None)], DOCS)
    assert tokens.document_lengths(long, ranks).first().n_tokens == 10**6 + 1


def test_alignment_of_long_texts_takes_little_memory():
    rng = random.Random(6)
    a = [rng.randrange(10**9) for _ in range(60_000)]
    b = [x if i % 20 else -i for i, x in enumerate(a)]
    tracemalloc.start()
    assert near_duplicates.aligned(a, b, 15_000) == 57_000
    assert tracemalloc.get_traced_memory()[1] < 50_000_000
    tracemalloc.stop()
    assert near_duplicates.aligned([1] * 30_000, [1] * 29_000, 5_000) == 29_000  # takes long if places are gone through one by one


def test_alignment_matches_the_longest_common_subsequence_in_a_band():
    rng = random.Random(7)
    for n in [15] * 200 + [300] * 5:  # the long ones repeat each number often
        a, b = ([rng.randrange(3 if n > 15 else 6) for _ in range(rng.randrange(n // 2, n))] for _ in "ab")
        band = rng.randrange(1, n)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y and abs(i - j) <= band else max(best[i][j + 1], best[i + 1][j])
        assert near_duplicates.aligned(a, b, band) == best[-1][-1]


def test_stages_keep_columns_with_names_of_their_own(spark):
    names = ["line", "id", "held", "mix_id", "mix_source", "mix_time", "mix_shard", "slot_key", "slot_shards", "slot_part", "_id", "_slot"]
    rows = [(i, prose(i % 15, 60), "s", None, *range(len(names))) for i in range(30)]
    own = spark.createDataFrame(rows, ", ".join([DOCS, *(f"{name} int" for name in names)]))
    items = spark.createDataFrame([(1, prose(3, 60))], "item_id long, text string")
    untrained = quality.train(spark.createDataFrame([], "text string, quality int"))
    for stage, n in ((lambda d: quality.keep(d, untrained, 0.5), 30), (near_duplicates.without_near_copies, 15), (lambda d: decontaminate.without_benchmark(d, items), 28), (mixing.mixed, 30), (sharding.sharded, 30)):
        out = stage(own)
        found = out.collect()
        assert out.columns[: len(own.columns)] == own.columns and len(found) == n
        assert all([r[name] for name in names] == list(range(len(names))) for r in found)


VERSIONS = [
    ("GPL-1.0", "This file is licensed under the GNU General Public License, version 1."),
    ("LGPL-2.0", "This file is licensed under the GNU Lesser General Public License, version 2."),
    ("LGPL-2.1", "This file is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-1.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 1 of the License, or any later version."),
    ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nEveryone is permitted to copy and distribute verbatim copies"),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n\n1. Definitions"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under CC BY 3.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
    (None, "Licensed under the Apache License, Version 1.1"),
]


def test_versions_and_variants_of_licences_are_told_apart(spark):
    found = licenses.license_notices(spark.createDataFrame([(i, text, None, None) for i, (_, text) in enumerate(VERSIONS)], DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(VERSIONS) if name]


def test_license_notices_equal_a_search_of_all_windows(spark):
    def runs(tokens):
        return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]

    def told(tokens):
        return [w for w in tokens if w in licenses.TELLING]

    rng, texts = random.Random(5), []
    for _, text in licenses.TEMPLATES:
        tokens = re.findall(r"\w+", text.lower())
        if len(tokens) > 8:
            tokens[rng.randrange(len(tokens))] = "changed"
        texts.append(prose(len(texts), 12).split() + tokens + prose(-len(texts), 12).split())
    templates = [(name, re.findall(r"\w+", text.lower())) for name, text in licenses.TEMPLATES]
    expected = set()
    for i, tokens in enumerate(texts):
        best = []
        for name, own in templates:
            for at in range(len(tokens) - len(own) + 1):
                window = tokens[at : at + len(own)]
                held = len({*runs(own)} & {*runs(window)}) / len({*runs(own)})
                if held >= 0.8 and told(own) in ([], told(window)):
                    best.append((-held * len({*runs(own)}), -held, at, name))
        if best:
            expected.add((i, min(best)[3]))
    found = licenses.license_notices(spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert len(expected) > 60 and {(r.doc_id, r.license) for r in found} == expected


def test_shards_are_even_and_numbered_without_gaps(spark, docs, empty):
    many = docs.union(spark.createDataFrame([(100 + i, prose(i % 1500, 20), None, None) for i in range(2000)], DOCS))
    rows = sharding.shard_report(many, 4).collect()
    loads = {s: sum(r["size"] for r in rows if r.shard == s) for s in range(4)}
    assert len(rows) == 2009 and max(loads.values()) < 1.02 * min(loads.values())
    for s in range(4):
        assert sorted(r.position for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    assert sharding.shard_report(empty, 4).count() == 0


def test_only_a_text_heavier_than_a_shard_is_divided(spark, docs):
    heavy = prose(9, 40)
    slot = F.pmod(sharding.text_key(), F.lit(sharding.SLOTS))
    same = spark.createDataFrame([(heavy,)], "text string").select(slot).first()[0]
    names = spark.range(30000).select(F.concat(F.lit("word "), "id").alias("text")).where(slot == same).limit(3).collect()
    texts = [heavy] * 3000 + [r.text for r in names for _ in range(30)] + [prose(i, 40) for i in range(1500)] + [None] * 5
    many = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    rows = sharding.shard_report(many, 8).collect()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert len(names) == 3 and len(rows) == len(texts) and max(loads) < 1.02 * min(loads)
    placed = {}
    for r in rows:
        placed.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert {t for t, shards in placed.items() if len(shards) > 1} == {heavy}
    assert {r.doc_id: r.shard for r in rows} == {r.doc_id: r.shard for r in sharding.sharded(many, 8).collect()}


def test_slot_map_versions_move_little(spark, tmp_path):
    sizes = {slot: (100 + slot % 7, 10) for slot in range(1000)}
    first = sharding.assign(sizes, 4)
    second = sharding.rebalance(first, sizes, 5)
    moved = [slot for slot in sizes if first.parts[slot] != second.parts[slot]]
    assert len(moved) < 230 and all(set(second.parts[slot]) == {4} for slot in moved)
    sharding.save(spark, second, str(tmp_path))
    assert sharding.load(spark, str(tmp_path), 1) == second


def test_mixture_follows_targets(spark, docs, empty):
    many = docs.union(spark.createDataFrame([(100 + i, prose(i, 10 + i % 30), f"t{i % 4}", None) for i in range(2000)], DOCS))
    rows = mixing.planned(many).collect()
    assert len(rows) == 2009 and {r.doc_id: r for r in rows} == {r.doc_id: r for r in mixing.planned(many).collect()}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert all(r.taken <= 3 * r["size"] and len(r.output_shards) == r.times for r in rows)
    assert mixing.mixed(docs).columns == docs.columns and mixing.planned(empty).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    texts = [prose(i, 100) for i in range(40, 44)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    own = spark.createDataFrame([(i, t, "s", None) for i, t in rows], DOCS)
    kept = near_duplicates.without_near_copies(own).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, texts[0]), (2, texts[1]), (0, texts[2]), (0, texts[3])])
    items = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    assert sorted(r.text for r in decontaminate.without_benchmark(own, items).collect()) == sorted(t for _, t in rows[:-1])
    # One source fills its own target, so the mix takes every row once.
    assert sorted(r.text for r in mixing.mixed(spark.createDataFrame(kept, DOCS)).collect()) == sorted(texts)


def test_vector_links_match_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in base[i % 30]], i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, base[0], None), (304, rows[0][1], 0), (305, [], 1), (306, [None] * 16, 0)]
    found = {r.vec_id: r for r in near_vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    fit = [r for r in rows if r[0] < 300 or r[0] == 304]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    wanted = {i: sum(j != i and m == n and dot(a, b) >= 0.93 * (dot(a, a) * dot(b, b)) ** 0.5 for j, b, n in fit) for i, a, m in fit}
    got = sum(found[i].n_links for i in wanted)
    assert 0.99 * sum(wanted.values()) <= got <= sum(wanted.values()) and all(found[i].n_links <= n for i, n in wanted.items())
    assert all(found[i].n_links == 0 and found[i].kept for i in (300, 301, 302, 303, 305, 306))
