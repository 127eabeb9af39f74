"""Find licence notices in texts.

Overlapping windows of a text, each as long as a template, are compared with
the templates by MinHash bands: a window that holds 80% of a template's
shingles agrees with it in one band of ``BANDS`` at least with a probability
above 0.999.  Exact containment of the template's shingles then decides, and
the words that tell licences of one family apart must be the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.textbuffer import ShingleSet, mix, pieces, shingles, with_line_end, words

WORDS = 3  # notices are short
BANDS, ROWS = 16, 2
SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))[:, None]

#: Usual short notices and opening sentences, by SPDX licence identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Licences whose notices differ only in the name and version, and the date in the title of the full text.
GNU = [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.0", "Lesser General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-1.0", "Affero General", "1", "March 2002"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
# The program's name comes before "is free software".
HEADER = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
for name, kind, version, date in GNU:
    TEMPLATES += [
        (name, f"licensed under the GNU {kind} Public License, version {version}"),
        (name, f"GNU {kind} Public License Version {version}, {date}"),
        (name, f"{HEADER} {kind} Public License as published by the Free Software Foundation, either version {version} of the License"),
        (name, f"{HEADER} {kind} Public License version {version} as published by the Free Software Foundation"),
    ]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for short, long in CREATIVE_COMMONS.items():
    for version, scope in (("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES += [
            (f"CC-{short}-{version}", f"Licensed under CC {short} {version}"),
            (f"CC-{short}-{version}", f"licensed under a Creative Commons {long} {version} {scope} License"),
        ]
# The other two names aren't SPDX identifiers.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES} - {"BSD", "all-rights-reserved"})]

#: Words that tell licences of one family apart: versions and variants.
TELLING = "0 1 2 3 4 5 6 7 8 9 lesser library affero sharealike noderivatives noncommercial sa nd nc".split()


def band_keys(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The MinHash bands of the windows of ``size`` shingles at ``starts``."""
    low = int(starts[0])
    hashes = mix(values[low : starts[-1] + size] ^ SEEDS)
    least = np.lib.stride_tricks.sliding_window_view(hashes, size, axis=1)[:, starts - low].min(2)
    return mix(least[::ROWS] ^ mix(least[1::ROWS])).T


class TemplateIndex:
    """Templates by their number of shingles."""

    def __init__(self, templates: list[tuple[str, str]]):
        telling = "\n".join([*TELLING, ""]).encode()
        self.telling = words(np.frombuffer(telling, np.uint8), np.array([0, len(telling)]))[0]
        batch = pa.RecordBatch.from_arrays([pa.array([text.lower() + "\n" for _, text in templates], pa.string())], ["text"])
        self.by_size: dict[int, list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]] = {}
        for rows, data, offsets in pieces(batch, "text"):
            hashes, first = words(data, offsets)
            values, at = shingles(hashes, first, WORDS)
            for i, (name, _) in enumerate(templates[rows]):
                own = values[at[i] : at[i + 1]]
                self.by_size.setdefault(len(own), []).append((name, np.unique(own), band_keys(own, np.zeros(1, np.int64), len(own))[0], self.told(hashes[first[i] : first[i + 1]])))
        self.known = ShingleSet([own for group in self.by_size.values() for _, own, *_ in group])

    def told(self, hashes: np.ndarray) -> np.ndarray:
        """The telling ones of some words, in order."""
        return hashes[np.isin(hashes, self.telling)]

    def matches(self, hashes: np.ndarray, values: np.ndarray, known: np.ndarray, threshold: float) -> Iterator[tuple[str, int, int, float]]:
        """(licence, first word, words, containment) of each notice in a text's words and shingles, the best of overlapping windows."""
        total = np.concatenate(([0], np.cumsum(known)))
        found = []
        for n, group in self.by_size.items():
            if len(values) < n:
                continue
            # Containment needs that many known shingles; other windows can't match.
            starts = np.flatnonzero(total[n:] - total[:-n] >= threshold * n)
            for some in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1) if len(starts) else []:
                bands = band_keys(values, some, n)
                for name, own, template, told in group:
                    for w in np.flatnonzero((bands == template).any(1)):
                        held = float(np.isin(own, values[some[w] : some[w] + n]).mean())
                        if held >= threshold and (not len(told) or np.array_equal(told, self.told(hashes[some[w] : some[w] + n + WORDS - 1]))):
                            found.append((held * len(own), held, name, int(some[w]), n))
        taken: list[tuple[int, int]] = []
        for _, held, name, start, n in sorted(found, key=lambda x: (-x[0], -x[1], x[3], x[2])):
            if all(start + n <= a or start >= b for a, b in taken):
                taken.append((start, start + n))
                yield name, start, n + WORDS - 1, held


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence notices in documents (doc_id, text), one row each.

    Returns doc_id, license, first_word (from 0), n_words and containment
    (the share of the template's three-word shingles found).  Where templates
    overlap in a text, the one with most shingles found counts.  A template
    with a version or variant (``TELLING``) only matches a passage with the
    same ones.  Case and punctuation don't matter.  Null and empty texts hold no notice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            found = []
            for rows, data, offsets in pieces(batch, "text"):
                hashes, first = words(data, offsets)
                values, at = shingles(hashes, first, WORDS)
                known = index.known.holds(values)
                hits = np.concatenate(([0], np.cumsum(known)))
                for d in np.flatnonzero(hits[at[1:]] > hits[at[:-1]]):
                    own = slice(at[d], at[d + 1])
                    doc = batch.column(0)[rows.start + d].as_py()
                    found += [(doc, *match) for match in index.matches(hashes[first[d] : first[d + 1]], values[own], known[own], threshold)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["doc_id", "license", "first_word", "n_words", "containment"])

    texts = docs.select(F.col("doc_id").cast("long"), with_line_end("text", lower=True).alias("text"))
    return texts.mapInArrow(scan, "doc_id long, license string, first_word long, n_words long, containment double")
