"""License notices in texts, recognised by conditional compression.

Paragraphs that speak of licensing are compared with the usual wordings of known notices, over line
ends and comment signs. Where a wording aligns best, the place is cut out and compressed with zstandard
alone, and again with the notice as a raw dictionary: the notice that saves most bytes wins. The words
confirm it first. Few may differ, and no name or number, because one digit may be all that tells two
licenses apart.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUES = re.compile(r"licen[sc]|copyright|public domain|creative commons|\bCC[ -](?:BY|0)|warrant|redistribut|"
                  r"permission is hereby", re.IGNORECASE)
MIN_REDUCTION = 0.15
MAX_DIFFERENT_PCT = 25
LONG_QUOTE = 8  # words in common that tell a notice without its license's name
NEAR_CUE = 250  # characters looked at around each cue; more than any wording has
REMEMBERED_PLACES = 10_000
WORD = re.compile(r"\d+(?:\.\d+)*(?![^\W_])|[^\W_]+")
SPACE = re.compile(r"\s")
LINE_END = re.compile(r"\s*\n[\s*#/;-]*")  # with the comment signs of the next line
BLANK_LINES = re.compile(r"(\n\s*\n)")
VERSION_BEHIND = re.compile(r"(?:-|[\s,(]*)(?:v(?:ersion|\.)? *)?\d{1,2}(?!\d)", re.IGNORECASE)
# Besides numbers, words that tell one license from another.
NAMES = frozenset("mit apache gnu lesser affero gpl lgpl agpl mpl bsd mozilla cc cc0 by nc nd sa attribution sharealike "
                  "noncommercial noderivatives".split())

# Usual wording of notices, by SPDX identifier. A line that states the identifier itself is known for each.
NOTICES = {
    "MIT": "Released under the MIT License. Licensed under the MIT License. Permission is hereby granted, free of "
           "charge, to any person obtaining a copy of this software and associated documentation files",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0 "
                  "(the \"License\"); you may not use this file except in compliance with the License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. This program is free software; "
               "you can redistribute it and/or modify it under the terms of the GNU General Public License. "
               "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation; either version 2 of the License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: "
               "you can redistribute it and/or modify it under the terms of the GNU General Public License. "
               "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with "
                    "or without modification, are permitted provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Licensed under CC0 1.0. This work is dedicated to the public domain under CC0 1.0 Universal.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons "
                    "Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0. This work is licensed under a Creative Commons "
                    "Attribution-NoDerivatives 4.0 International License.",
}
FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("reduction", T.DoubleType()), T.StructField("different_words", T.LongType())]))


def placed_words(text: str) -> list[tuple[str, int, int]]:
    """Words in lower case with start and end. A version number is one word, and 2.0 equals 2."""
    return [(re.sub(r"(?<=\d)(\.0)+$", "", m.group().lower()), m.start(), m.end()) for m in WORD.finditer(text)]


def telling(word: str) -> bool:
    return word[0].isdigit() or word in NAMES


def best_stretch(words: list[str], wording: list[str]) -> tuple[int, int, int, int] | None:
    """Where a wording aligns best: start and end in ``words``, equal words, and different words.

    Names and numbers are never skipped, and the stretch must have all of the wording's.
    """
    names = [j for j, word in enumerate(wording) if telling(word)]
    none = (0, 0, 0, 0, 0)  # score, start in the words, start in the wording, equal and different words
    best, found, above = 0, None, [none] * (len(wording) + 1)
    for i, word in enumerate(words):
        row = [none]
        for j, other in enumerate(wording):
            if word == other:
                score, x, y, same, different = above[j] if above[j][0] else (0, i, j, 0, 0)
                cell = (score + 1, x, y, same + 1, different)
                whole = not names or (cell[2] <= names[0] and j >= names[-1])
                if whole and cell[0] > best:
                    best, found = cell[0], (cell[1], i + 1, cell[3], cell[4])
            else:
                steps = [] if telling(word) else [above[j + 1]]
                if not telling(other):
                    steps += [row[j]] if telling(word) else [row[j], above[j]]
                score, x, y, same, different = max(steps, default=none)
                cell = (score - 1, x, y, same, different + 1) if score > 1 else none
            row.append(cell)
        above = row
    return found if found and (names or found[2] >= LONG_QUOTE) else None


class Recogniser:
    def __init__(self, notices: dict[str, str]):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.with_notice, self.wordings = {}, []
        for name, text in notices.items():
            identifier = f"SPDX-License-Identifier: {name}"
            self.with_notice[name] = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
                f"{identifier} {text}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for sentence in [identifier, *re.split(r"(?<=[a-z\d]{2})\. |(?<=\d)\. ", text)]:
                self.wordings.append((name, [word for word, _, _ in placed_words(sentence)]))
        self.notices_near = lru_cache(REMEMBERED_PLACES)(self.notices_in)

    def sizes(self, text: str, name: str) -> tuple[int, int]:
        """Compressed bytes of a text alone, and with a notice as dictionary."""
        raw = text.encode()
        return len(self.alone.compress(raw)), len(self.with_notice[name].compress(raw))

    def notices_in(self, text: str) -> list[tuple]:
        """The clearest notice among other words, and any before it, as rows of ``FOUND`` in order."""
        if not CUES.search(text):
            return []
        placed = placed_words(text)
        words, choices = [word for word, _, _ in placed], []
        present = set(words)
        for name, wording in self.wordings:
            if not present.issuperset(filter(telling, wording)) or not (found := best_stretch(words, wording)):
                continue
            first, last, same, different = found
            start, end = placed[first][1], placed[last - 1][2]
            if (same < 2 or 100 * different > MAX_DIFFERENT_PCT * (same + different)
                    or not CUES.search(text, start, end) or VERSION_BEHIND.match(text, end)):
                continue
            alone, informed = self.sizes(LINE_END.sub(" ", text[start:end]), name)
            if (reduction := 1 - informed / alone) >= MIN_REDUCTION:
                choices.append((informed - alone, different, name, start, end, reduction))
        if not choices:
            return []
        _, different, name, start, end, reduction = min(choices)
        return [*self.notices_in(text[:start]), (name, start, end, reduction, different)]

    def scan(self, text: str | None) -> list[tuple]:
        found, start = [], 0
        for block in BLANK_LINES.split(text) if text and CUES.search(text) else ():
            done, cue = 0, CUES.search(block)
            while cue:
                first, last = max(cue.start() - NEAR_CUE, done), SPACE.search(block, cue.end() + NEAR_CUE)
                near = self.notices_near(block[first:last.start() if last else len(block)])
                found += [(name, start + first + s, start + first + e, *rest) for name, s, e, *rest in near]
                done = first + near[-1][2] if near else done
                cue = CUES.search(block, max(done, cue.end()))
            start += len(block)
        return found


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id`` and ``licenses``, the places that state a known license.

    Each has the license, start and end in the text (code points, end exclusive), the share by which
    the notice shrank the place, and the number of words that differ. A notice may wrap over lines, but
    not over blank ones. Texts are read whole, however long. NULL and empty texts have none; repeated
    rows are read one by one, and other columns are not read.
    """

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        recogniser = Recogniser(notices)
        for texts in batches:
            yield pd.Series([[dict(zip(FOUND.elementType.names, f)) for f in recogniser.scan(t)] for t in texts],
                            dtype=object)

    return docs.select("doc_id", scan("text").alias("licenses"))
