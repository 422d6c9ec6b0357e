"""Find license notices, standard file headers and whole license texts.

Each template is cut into passages, each passage into runs of a few words, and of every few
neighbouring runs the one with the smallest hash is kept. These fingerprints make an inverted
index. Where a text hits a passage often enough, both are aligned word by word within a
narrow band. Passages found in order make up a license.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.text import WORD, hashes, map_rows, windows

#: Notices by SPDX name, as they are commonly written.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted",
}
_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
    "the Free Software Foundation; either version {3} of the License, or (at your option) any later version."
)
#: Headers that license texts ask for at the top of each file, by SPDX name.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License.",
    "GPL-2.0": _GNU.format("program", ";", "General Public License", "2"),
    "GPL-3.0": _GNU.format("program", ":", "General Public License", "3"),
    "LGPL-2.1": _GNU.format("library", ";", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("library", ":", "Lesser General Public License", "3"),
    "AGPL-3.0": _GNU.format("program", ":", "Affero General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
#: Whole license texts, one file for each SPDX name.
TEXTS = Path(__file__).with_name("license_texts")

#: Words of a passage, of a run and of the band on either side; runs of which one is kept.
PASSAGE, RUN, BAND, NEIGHBOURS = 64, 3, 6, 3
#: Passages of no more runs keep them all.
SHORT = 20
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Punctuation and comment signs, which are left out of words.
_MARKS = b".,;:()\"'*#/-<>"
_WORD = re.compile(WORD)
#: The words that tell versions of a license apart: the first number of a version and the word before it.
_VERSION = re.compile(r"version\s+\d[\d.]*|\S+\s+\d+\.\d+", re.IGNORECASE)


def known_licenses() -> list[tuple[str, str]]:
    """(SPDX name, text) of all notices, headers and whole texts."""
    texts = [(f.stem, f.read_text("utf-8")) for f in sorted(TEXTS.glob("*.txt"))]
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def codes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A-Z in lower case and without marks, and which words they are.

    Words that are nothing but marks are left out.
    """
    plain = [w.translate(_LOWER, _MARKS) for w in (text or "").encode().split()]
    places = np.flatnonzero(np.fromiter(map(len, plain), np.int64, len(plain)))
    return hashes([w for w in plain if w]), places


class Templates:
    def __init__(self, texts: list[tuple[str, str]]):
        self.names = [name for name, _ in texts]
        self.sizes, self.versions = [], []
        #: Of each passage: its template, its number there, and its words.
        self.passages: list[tuple[int, int, np.ndarray]] = []
        index = set()
        for template, (_, text) in enumerate(texts):
            own, version = codes(text)[0], _VERSION.search(text)
            self.sizes.append(len(own))
            self.versions.append(windows(codes(version.group())[0], 2) if version else None)
            for number, start in enumerate(range(0, len(own), PASSAGE)):
                runs = windows(own[start : start + PASSAGE], RUN)
                # A changed word may leave a short passage a single run, so all of those count.
                neighbours = NEIGHBOURS if len(runs) > SHORT else 1
                for at in range(max(1, len(runs) - neighbours + 1)):
                    if len(near := runs[at : at + neighbours]):
                        place = at + int(near.argmin())
                        index.add((int(runs[place]), len(self.passages), place))
                self.passages.append((template, number, own[start : start + PASSAGE]))
        rows = sorted(index)
        self.keys, self.first = np.unique(np.array([r[0] for r in rows], np.uint64), return_index=True)
        self.first = np.append(self.first, len(rows))
        self.places = np.array([r[1:] for r in rows], np.int64).reshape(-1, 2)

    def candidates(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(passage, where it would start) wherever at least a twentieth of its words begin a fingerprint found."""
        runs = windows(text, RUN)
        if not len(runs) or not len(self.keys):
            return []
        key = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[key] == runs)
        found = [
            (passage, int(at) - place)
            for at in hits
            for passage, place in self.places[self.first[key[at]] : self.first[key[at] + 1]].tolist()
        ]
        found.sort()
        out, since = [], 0
        for i in range(1, len(found) + 1):
            passage, start = found[since]
            size = len(self.passages[passage][2])
            # Copies of a short notice may follow one another closely.
            if i == len(found) or found[i][0] != passage or found[i][1] - start > min(BAND, size // 4):
                passage, start = found[(since + i) // 2]
                if i - since >= size // 20:
                    out.append((passage, start))
                since = i
        return out

    def occurrences(self, text: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
        """(template, words matched, first, end) of the licenses in a text, before any choice among them."""
        aligned = []
        for passage, start in self.candidates(text):
            template, number, own = self.passages[passage]
            n, first, end = align(own, text, start)
            if 2 * n >= len(own):
                aligned.append((template, first, end, number, n))
        parts: list[tuple[int, int, int, int, int]] = []
        for part in sorted(aligned):
            # A place in the text belongs to the passage of a template that fits it best.
            if parts and parts[-1][0] == part[0] and parts[-1][2] - part[1] > min(BAND, part[4] // 2):
                if part[4] <= parts[-1][4]:
                    continue
                parts.pop()
            parts.append(part)
        chains: list[list[int]] = []  # template, matched, first, end, last passage
        for template, first, end, number, n in parts:
            last = chains[-1] if chains and chains[-1][0] == template else None
            if last and number > last[4] and -BAND <= first - last[3] <= (number - last[4]) * PASSAGE:
                last[1], last[3], last[4] = last[1] + n, max(end, last[3]), number
            else:
                chains.append([template, n, first, end, number])
        found = []
        for template, n, first, end, *_ in chains:
            n, version = min(n, self.sizes[template]), self.versions[template]
            if n >= least * self.sizes[template] and (version is None or np.isin(version, windows(text[first:end], 2)).all()):
                found.append((template, n, first, end))
        return found


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """Most words matched in order within ``BAND`` of the diagonal, and the span they cover."""
    if start >= 0 and np.array_equal(text[start : start + len(template)], template):
        return len(template), start, start + len(template)
    best = {}
    for i, word in enumerate(template):
        row = {}
        for at in range(max(0, start + i - BAND), min(len(text), start + i + BAND + 1)):
            options = [best.get(at, (0, 0, 0)), row.get(at - 1, (0, 0, 0))]
            if text[at] == word:
                n, since, _ = best.get(at - 1, (0, 0, 0))
                options.append((n + 1, since if n else -at, at + 1))
            row[at] = max(options)
        best = row
    n, since, end = max(best.values(), default=(0, 0, 0))
    return n, -since, end


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per license found: ``doc_id, license, coverage, start, end``.

    ``licenses`` are names and texts, several for a name if need be; the known ones by
    default. ``coverage`` is the share of the template's words that the text has in order,
    ``least`` at least; a version number that the template names has to be there. The span
    is in code points, end exclusive. Of overlapping templates the one with most words
    matched, less those missing, is returned. Whole texts are read; null and empty texts
    have none; repeated rows count each; other columns are ignored.
    """
    templates = Templates(known_licenses() if licenses is None else licenses)

    def scan(rows: dict) -> dict:
        out: dict[str, list] = {c: [] for c in ("doc_id", "license", "coverage", "start", "end")}
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            own, places = codes(text)
            found = templates.occurrences(own, least)
            if not found:
                continue
            spans, taken = [m.span() for m in _WORD.finditer(text)], []
            for template, n, first, end in sorted(found, key=lambda f: (templates.sizes[f[0]] - 2 * f[1], f)):
                at = bisect(taken, (first, end))
                if (at and taken[at - 1][1] > first) or (at < len(taken) and taken[at][0] < end):
                    continue
                insort(taken, (first, end))
                start, stop = spans[places[first]][0], spans[places[end - 1]][1]
                values = doc_id, templates.names[template], n / templates.sizes[template], start, stop
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
        return out

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
