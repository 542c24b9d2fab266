"""Find licence notices in documents and name their families.

A paragraph is a line of text; of a very long line it is the stretch around
the word that may tell of a licence. Sparse logistic regressions over word
uni- and bigrams say whether a paragraph is a notice at all, and which
families it names, one or several. A family counts only if the paragraph
also holds one of its names or enough of its usual text. A notice without
such a family is of family "unknown".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that notices use for each licence family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0", "Apache 2.0"],
    "mit": ["MIT License", "MIT"],
    "gpl": ["GNU General Public License", "GPL", "GPLv2", "GPLv3", "GPL-3.0-or-later"],
    "lgpl": ["GNU Lesser General Public License", "LGPL", "LGPLv3", "LGPL-2.1-only"],
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0-only"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD-style license", "BSD-2-Clause", "BSD"],
    "isc": ["ISC License", "ISC"],
    "mpl": ["Mozilla Public License", "MPL 2.0", "MPL-2.0"],
    "eclipse": ["Eclipse Public License", "EPL 2.0", "EPL-2.0"],
    "boost": ["Boost Software License", "BSL-1.0"],
    "cc-by": ["CC BY 4.0", "CC BY", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": ["CC BY-ND 4.0", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-sa": ["CC BY-NC-SA 4.0", "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "cc-by-nc-nd": ["CC BY-NC-ND 4.0", "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"],
    "public-domain": ["public domain", "CC0 1.0", "CC0", "Unlicense"],
    "all-rights-reserved": ["All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados"],
}
# Sentences of usual notices that need not name their family.
TEXTS = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted."],
    "boost": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license to use, reproduce, display and distribute it."],
}
# Licences without a family here, to learn notices of unknown families from.
OTHERS = ["Artistic License 2.0", "zlib License", "SIL Open Font License", "European Union Public Licence", "Python License",
          "license in the LICENSE file", "terms of the license agreement", "license of its author", "Example License 1.1"]
FRAMES = ["Licensed under the {}.", "Released under {}.", "This work is licensed under a {}.", "SPDX-License-Identifier: {}",
          "This software is distributed under the terms of the {}, version 2.", "This file is subject to the {}.",
          "Text is available under the {}.", "Use of this source code is governed by the {}.", "License: {}",
          "This project may be used under the {}; see the file LICENSE."]
PAIRED = ["Dual licensed under {} and {}.", "Available under either the {} or the {}.", "Licensed under the {} and the {}.",
          "{} or {} license"]
HOLDERS = ["Copyright (c) 2020 Example Company.", "Copyright 2019 by the authors.", "© 2021 Example Ltd.", "Copyright (C) 2018-2022 A. Person",
           "Copyright 2017"]
# Ordinary sentences with words that notices use too.
ORDINARY = [
    "The car has to pass its inspection before the license plate is issued.",
    "You need a driving license and a permission to use the public road.",
    "He lost his license after the accident.",
    "The general terms of the work are free to all members of the public.",
    "See the source of the river in version two of the map.",
    "She asked for permission to leave the room.",
    "Parking is not permitted in front of the house.",
    "The lecture on copyright begins at nine.",
    "Copyright was a subject of the public debate.",
    "A fishing license is sold at the office under the bridge.",
]
SIGNS = ["license", "licensed", "copyright", "permission", "permitted", "public", "rights", "free", "terms", "software"]

UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.3         # of a family; its name or text has to be there as well
LEAST_SIMILARITY = 0.6
BEFORE, AFTER = 400, 1200       # characters around a telling word that count in a very long line

# A line without any of these is no notice.
_TELLING = re.compile(r"licen[sc]|copyright|©|spdx|permi(?:ssion|tted)|creative commons|public domain|\b[al]?gpl|\bcc[ -]?(?:by|0)\b"
                      r"|rights reserved|rechte vorbehalten|droits réservés|derechos reservados", re.IGNORECASE)
_TOKEN = re.compile(r"©|[^\W_]+")
_YEAR = re.compile(r"(?:19|20)\d\d")

NOTICES = ("doc_id long, start long, end long, family string, probability double, similarity double, notice string")


def grams(paragraph: str) -> set[str]:
    """The words of a paragraph in lower case, alone and in pairs; all years are one word."""
    words = _TOKEN.findall(_YEAR.sub("year", paragraph.lower()))
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def _likeness(found: set[str]) -> dict[str, float]:
    """How much of the nearest name or text of each family a paragraph holds; a name counts as a whole or not at all."""
    return {family: max([float(found >= name) for name in names] + [len(found & text) / len(text) for text in texts])
            for family, (names, texts) in _TEMPLATES.items()}


_TEMPLATES = {family: ([grams(name) for name in names], [grams(text) for text in TEXTS.get(family, [])])
              for family, names in NAMES.items()}


@dataclass
class LicenseModel:
    weights: dict[str, np.ndarray]      # of each known gram: one for every family, then one for being a notice
    bias: np.ndarray
    least: float                        # probability from which a paragraph is a notice

    def probabilities(self, found: set[str]) -> np.ndarray:
        z = self.bias + sum((self.weights[g] for g in found & self.weights.keys()), np.zeros(len(self.bias)))
        return 1 / (1 + np.exp(-z))

    def classify(self, paragraph: str) -> list[tuple[str, float, float]]:
        """(family, its probability, likeness to the family's templates) for each family named; empty if it is no notice."""
        found = grams(paragraph)
        *of_families, notice = self.probabilities(found).tolist()
        if notice < self.least:
            return []
        alike = _likeness(found)
        named = [(family, p, alike[family]) for family, p in zip(NAMES, of_families, strict=True)
                 if p >= LEAST_PROBABILITY and alike[family] >= LEAST_SIMILARITY]
        # The name of one Creative Commons licence may begin another's; the longer one counts.
        named = [row for row in named if not any(other.startswith(row[0] + "-") for other, *_ in named)]
        return named or [(UNKNOWN, notice, max(alike.values()))]


def _notices(rng: np.random.Generator) -> list[tuple[str, list[str]]]:
    """Notices to learn from, each with its families."""
    families, reserved = [f for f in NAMES if f != "all-rights-reserved"], "all-rights-reserved"
    rows = [(frame.format(name), [family]) for family in families for name in NAMES[family] for frame in FRAMES]
    rows += [(text, [family]) for family, texts in TEXTS.items() for text in texts for _ in range(12)]
    rows += [(frame.format(name), []) for name in OTHERS for frame in FRAMES]
    for frame in PAIRED * 150:
        one, two = rng.choice(len(families), 2, replace=False)
        # The names of one Creative Commons licence are part of another's.
        if not (families[one].startswith("cc-") and families[two].startswith("cc-")):
            rows.append((frame.format(rng.choice(NAMES[families[one]]), rng.choice(NAMES[families[two]])), [families[one], families[two]]))
    rows += [(f"{holder} {text}", named) for n, (text, named) in enumerate(rows) if n % 6 == 0 for holder in [rng.choice(HOLDERS)]]
    rows += [(f"{holder} {name}.".strip(), [reserved]) for name in NAMES[reserved] for holder in [*HOLDERS, "", ""] for _ in range(3)]
    return rows + [(holder, []) for holder in HOLDERS * 30]


def fit(ordinary: list[str], steps: int = 800, seed: int = 5) -> LicenseModel:
    """Train on notices made from names and usual texts, against ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    # A sampled paragraph may be a notice itself, so those with telling words stay out.
    plain = [p for p in dict.fromkeys(ordinary) if p.strip() and not _TELLING.search(p)]
    notices = _notices(rng)

    def with_signs(paragraph: str) -> str:
        """An ordinary paragraph in which a word of notices turns up."""
        words = paragraph.split()[:60]
        words.insert(int(rng.integers(len(words) + 1)), str(rng.choice(SIGNS)))
        return " ".join(words)

    rows = notices + [(text, None) for text in ORDINARY * 8] + [(with_signs(text), None) for text in plain[:1500:2]]
    features = [grams(text) for text, _ in rows]
    times = Counter(g for found in features[:len(notices)] for g in found)
    index = {g: i for i, g in enumerate(sorted(g for g, n in times.items() if n >= 3))}
    x = np.zeros((len(rows), len(index) + 1), np.float32)
    x[:, -1] = 1
    for i, found in enumerate(features):
        x[i, [index[g] for g in found & index.keys()]] = 1
    y = np.array([[*(f in (named or []) for f in NAMES), named is not None] for _, named in rows], np.float32)
    heavier = np.where(y > 0, np.sqrt(len(rows) / y.sum(0)), 1).astype(np.float32)      # so that small families count
    w, squares = np.zeros((x.shape[1], y.shape[1]), np.float32), np.full((x.shape[1], y.shape[1]), 1e-8, np.float32)
    for _ in range(steps):
        slope = x.T @ ((1 / (1 + np.exp(-(x @ w))) - y) * heavier) / len(rows) + 1e-5 * w
        squares += slope ** 2
        w -= 0.3 * slope / np.sqrt(squares)
    model = LicenseModel({g: w[i] for g, i in index.items()}, w[-1], 0.0)
    held = [model.probabilities(grams(with_signs(text)))[-1] for text in plain[1:1500:2]]
    model.least = float(np.clip(np.quantile(held, 0.999), 0.5, 0.75)) if held else 0.5
    return model


def ordinary_paragraphs(documents: DataFrame, size: int = 1000, chars: int = 400) -> list[str]:
    """At most ``size`` stretches of ``chars`` characters, from all over the corpus, to learn ordinary text from."""
    stretch = F.substr("text", F.lit(1), F.lit(chars)).alias("stretch")
    # Those with the least hashes; of all others, most are left out before any task sends its least ones.
    share = min(1.0, 8 * size / max(1, documents.count()))
    rows = documents.where(F.length("text") > 0).select(stretch).where(
        F.xxhash64("stretch") <= F.lit(int(-(2**63) + share * (2**64 - 2**12)))).orderBy(
        F.xxhash64("stretch")).limit(size)
    return [line for r in rows.collect() for line in r.stretch.split("\n")]


def paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every paragraph of ``text`` that holds a telling word."""
    done = 0
    for hit in _TELLING.finditer(text):
        if hit.start() < done:
            continue
        start, end = text.rfind("\n", 0, hit.start()) + 1, text.find("\n", hit.start())
        end = len(text) if end < 0 else end
        if hit.start() - start > BEFORE:
            start = text.find(" ", hit.start() - BEFORE, hit.start()) + 1 or hit.start()
        if end - hit.start() > AFTER:
            end = max(text.rfind(" ", hit.end(), hit.start() + AFTER), hit.end())
        start, done = max(start, done), end
        yield start, end


def find_notices(documents: DataFrame, sample: int = 1000) -> DataFrame:
    """One row for each family that a licence notice in ``documents`` (doc_id, text) names, whole texts.

    Returns doc_id, the notice's place in code points, the family, the
    classifier's probability, the likeness to the family's templates and the
    notice itself. A notice that names no known family has one row of family
    "unknown". Null and empty texts have none, nor has an empty table.
    Repeated rows are searched each, and other columns are not read.
    ``sample`` bounds the texts that ordinary paragraphs come from.
    """
    model = fit(ordinary_paragraphs(documents, sample))
    names = [part.split()[0] for part in NOTICES.split(", ")]
    types = [pa.int64()] * 3 + [pa.string(), pa.float64(), pa.float64(), pa.string()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                rows += [(doc_id, start, end, *named, text[start:end]) for start, end in paragraphs(text)
                         for named in model.classify(text[start:end])]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, NOTICES)
