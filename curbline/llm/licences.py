"""Licences of files: notices compared with templates, and inheritance from folders.

Each line and paragraph of a file that speaks of a licence is compared with
notice templates by the cosine of sparse TF-IDF vectors.  A file without a
notice of its own takes the licence of the nearest folder above it (its own
folder first) that holds a licence file.  Paths are joined once per folder,
not once per file, so a folder with very many files costs no more than others.

Null and empty texts have no notice; files with a null path inherit nothing.
Ties go to the first licence in alphabetical order.  A BSD notice that does not
tell its variant counts as BSD-3-Clause.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.texts import whole_text

# Titles, short notices and openings of common licences, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license",
        "Use of this source code is governed by a BSD-style license; redistribution and use permitted",
        "Released under the BSD License",
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial"],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Licensed under CC BY-SA 4.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "GNU General Public License, version 2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
        "option) any later version",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License, version 2.1",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License, version 3",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, version 2.0"],
}
NOTICE = re.compile(
    r"licen[cs]e|copying|\bSPDX\b|creative commons|permission (?:is hereby|to use)|redistribution and use", re.I
)
TERM = re.compile(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
LEAST = 0.6
# Parts into which the files of each folder are dealt for the join.
PARTS = 64


class Templates:
    """TF-IDF vectors of notice templates and SPDX tags, kept by term."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, text) for name, own in sorted(templates.items()) for text in (*own, f"SPDX-License-Identifier: {name}")]
        terms = [(name, Counter(TERM.findall(text.lower()))) for name, text in texts]
        found_in = Counter(t for _, counts in terms for t in counts)
        self.idf = {t: math.log(1 + len(terms) / n) for t, n in found_in.items()}
        self.rare = math.log(1 + len(terms))
        self.names = [name for name, _ in terms]
        self.by_term: dict[str, list[tuple[int, float]]] = {}
        for k, (_, counts) in enumerate(terms):
            size = math.hypot(*(n * self.idf[t] for t, n in counts.items()))
            for t, n in counts.items():
                self.by_term.setdefault(t, []).append((k, n * self.idf[t] / size))

    def nearest(self, part: str) -> tuple[float, str | None]:
        counts = Counter(TERM.findall(part.lower()))
        weights = {t: n * self.idf.get(t, self.rare) for t, n in counts.items()}
        size = math.hypot(*weights.values()) or 1.0
        products: Counter = Counter()
        for t, weight in weights.items():
            for k, value in self.by_term.get(t, ()):
                products[k] += weight * value / size
        # Rounded, so that ties do not hang on the order of the terms.
        return max(((round(v, 9), self.names[k]) for k, v in sorted(products.items())), key=lambda x: x[0], default=(0.0, None))

    def notice(self, text: str) -> tuple[str | None, float]:
        """Licence and similarity of the best notice in the whole text."""
        if not NOTICE.search(text):
            return None, 0.0
        lines = text.split("\n")
        # A licence's title and its version often stand on two lines.
        pairs = map("\n".join, zip(lines, lines[1:]))
        parts = dict.fromkeys(p for p in [*lines, *pairs, *re.split(r"\n\s*\n", text)] if NOTICE.search(p))
        # A notice within a longer line is a sentence of its own.
        parts |= dict.fromkeys(s for p in list(parts) for s in re.split(r"(?<=[.!?])\s+(?=[A-Z])", p) if NOTICE.search(s))
        value, name = max(map(self.nearest, parts), key=lambda x: x[0])
        return (name, value) if value >= LEAST else (None, value)


def notices(text: Column, templates: dict[str, list[str]] = TEMPLATES) -> Column:
    """Struct (licence, similarity) of the notice in each text."""

    @F.pandas_udf("licence string, similarity double")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Templates(templates)
        for batch in texts:
            yield pd.DataFrame([known.notice(t) for t in batch], columns=["licence", "similarity"])

    return find(text)


def file_licences(files: DataFrame) -> DataFrame:
    """For each file (doc_id, path, text): its licence, the notice's similarity, and the folder it comes from.

    ``inherited_from`` is null for a licence stated in the file itself.
    """
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    own = files.select("doc_id", "path", folder.alias("folder"), notices(whole_text()).alias("own"))
    own = own.select("doc_id", "path", "folder", "own.*").checkpoint()
    stated = own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
    stated = stated.groupBy(F.col("folder").alias("above")).agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "licence"))["licence"].alias("found")
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")
    ))
    folders = own.where("licence is null and folder is not null").select("folder").distinct()
    nearest = folders.select("folder", F.inline(above)).join(stated, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "found")).alias("near")
    )
    inherits = F.col("licence").isNull()
    # Files of a very large folder meet its licence in many tasks.
    own = own.withColumn("part", F.pmod(F.xxhash64("doc_id", "path"), F.lit(PARTS)))
    nearest = nearest.select("folder", "near", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return own.join(nearest, ["folder", "part"], "left").select(
        "doc_id",
        "path",
        F.coalesce("licence", "near.found").alias("licence"),
        "similarity",
        F.when(inherits, F.col("near.above")).alias("inherited_from"),
    )
