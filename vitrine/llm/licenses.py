"""Finding license notices by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.word_hashes import positions_in_document, split_words, text_chunks

COVERAGE = 0.85
#: How short notices begin.
LEADS = ("Licensed under", "Released under", "Distributed under", "Published under", "Available under", "Provided under",
         "Under the terms of", "Subject to the terms of", "This work is licensed under")
#: Names by which short notices call a license, by its SPDX name.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "ISC": ["ISC License", "ISC Licence"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "Unlicense": ["Unlicense"],
}
#: Longer notices, as the licenses ask works to carry them. Words in brackets tell a license from its relatives.
TEXTS = {
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "LicenseRef-All-Rights-Reserved": ["[All rights reserved]."],
}
TEXTS["BSD-3-Clause"] = [
    TEXTS["BSD-2-Clause"][0] + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission."]
for _spdx, _full, _short, _versions in (("GPL", "GNU General Public License", "GPL", ("2", "3")),
                                        ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
                                        ("AGPL", "GNU Affero General Public License", "AGPL", ("3",))):
    for _version in _versions:
        _key = f"{_spdx}-{_version}" + ("" if "." in _version else ".0")
        NAMES[_key] = [f"{_name}{_link}{_version}" for _name in (_full, _short, f"GNU {_short}")
                       for _link in (" version ", " v", " v. ", " ")] + [f"{_short}v{_version}", f"version {_version} of the {_full}"]
        TEXTS[_key] = [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the [{_full}] as published "
            f"by the Free Software Foundation, either [version {_version}] of the License, or (at your option) any later version."]
for _marks, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_marks}-{_version}"] = [f"CC {_marks} {_version}", f"Creative Commons {_words} {_version}",
                                            f"Creative Commons {_words.replace('NonC', 'Non-C').replace('eA', 'e-A')} {_version}"]
#: Notices by the SPDX name of their license.
NOTICES = {
    _key: [f"Released under the [{_name}]." for _name in NAMES.get(_key, [])[:1]] + TEXTS.get(_key, [])
    + [f"{_lead}{_article} [{_name}]" for _name in NAMES.get(_key, []) for _lead in LEADS for _article in ("", " the", " a")]
    + [f"SPDX-License-Identifier: [{_key}]"] * (_key in NAMES) for _key in {**NAMES, **TEXTS}}
#: Words that may stand between the beginning of a notice and the name, as where a work has several licenses.
BETWEEN = 12


@dataclass
class Template:
    """The word hashes of a notice, and where its telling words begin and end."""

    license: str
    words: list[int]
    telling: list[tuple[int, int]]


def read_templates(notices: dict[str, list[str]]) -> list[Template]:
    """Notices as word hashes; brackets enclose words that must stand in a text side by side."""
    parts, kinds = [], []
    for name, texts in notices.items():
        for text in texts:
            for k, part in enumerate(re.split(r"[][]", text)):
                parts.append(part.encode())
                kinds.append((name, k))
    if not parts:
        return []
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    words = split_words(np.frombuffer(b"".join(parts), dtype=np.uint8), offsets, letters_only=True)
    cuts = np.searchsorted(words.docs, np.arange(len(parts) + 1))
    out: list[Template] = []
    for (name, k), low, high in zip(kinds, cuts[:-1], cuts[1:]):
        if k == 0:
            out.append(Template(name, [], []))
        if k % 2 and high > low:
            out[-1].telling.append((len(out[-1].words), len(out[-1].words) + int(high - low)))
        out[-1].words += words.hashes[low:high].tolist()
    return [t for t in out if t.words]


def patience_pairs(left: list, right: list) -> list[tuple[int, int]]:
    """Places of words that align, in order.

    Equal words at both ends align first. Words that occur once on each side
    are anchors; the longest run of them in the same order on both sides is
    kept, and the gaps between them are aligned in the same way.
    """
    pairs, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        low, high, start, stop = todo.pop()
        while low < high and start < stop and left[low] == right[start]:
            pairs.append((low, start))
            low, start = low + 1, start + 1
        while low < high and start < stop and left[high - 1] == right[stop - 1]:
            high, stop = high - 1, stop - 1
            pairs.append((high, stop))
        here, there = Counter(left[low:high]), Counter(right[start:stop])
        place = {word: k for k, word in enumerate(right[start:stop], start) if there[word] == 1}
        unique = [(k, place[left[k]]) for k in range(low, high) if here[left[k]] == 1 and left[k] in place]
        anchors = _rising(unique)
        edges = [(low - 1, start - 1), *anchors, (high, stop)]
        pairs += anchors
        if anchors:
            todo += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(edges[:-1], edges[1:]) if b > a + 1 and d > c + 1]
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise, found with one pile of cards per length."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int | None] = []
    for k, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        tops[pile:pile + 1], last[pile:pile + 1] = [value], [k]
        before.append(last[pile - 1] if pile else None)
    out, at = [], last[-1] if last else None
    while at is not None:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def _regions(member: np.ndarray, docs: np.ndarray, length: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of one document with at least ``least`` template words within half as many words again."""
    span = length + length // 2 + 1
    hits = np.flatnonzero(member)
    if len(hits) < least:
        return
    ends = hits[least - 1:]
    begins = hits[:len(ends)]
    dense = (ends - begins < span) & (docs[ends] == docs[begins])
    low = high = None
    for begin, end in zip(begins[dense], ends[dense]):
        if low is not None and begin <= high and docs[begin] == docs[low]:
            high = end
        else:
            if low is not None:
                yield low, high + 1
            low, high = begin, end
    if low is not None:
        yield low, high + 1


def _closest(template: list[int], text: list[int], at_end: bool) -> list[tuple[int, int]]:
    """Aligned places of a template and the beginning or end of a text, which may hold half as many words again.

    At the end of a text ``BETWEEN`` more words are allowed.
    """
    best: list[tuple[int, int]] = []
    near = len(template) + len(template) // 2 + 1
    for size in (len(template), near, near + BETWEEN) if at_end else (len(template), near):
        skipped = max(0, len(text) - size) if at_end else 0
        pairs = [(a, b + skipped) for a, b in patience_pairs(template, text[skipped:skipped + size])]
        best = max(best, pairs, key=len)
    return best


def _around(template: Template, text: list[int], at: int) -> list[tuple[int, int]]:
    """Aligned places when the template's first telling words stand at ``at``; none if others are torn apart."""
    low, high = template.telling[0]
    after = at + high - low
    reach = 2 * len(template.words) + BETWEEN
    start = max(0, at - reach)
    pairs = [(a, b + start) for a, b in _closest(template.words[:low], text[start:at], True)]
    pairs += [(low + k, at + k) for k in range(high - low)]
    pairs += [(high + a, after + b) for a, b in _closest(template.words[high:], text[after:after + reach], False)]
    place = dict(pairs)
    whole = all(place.get(k, -1) == place.get(first, -2) + k - first for first, last in template.telling for k in range(first, last))
    return pairs if whole else []


def _one_by_one(template: list[int], text: list[int], least: int) -> Iterator[list[tuple[int, int]]]:
    """Alignments from every place where a notice can begin, so that copies that follow each other stay apart."""
    firsts: dict[int, int] = {}
    for k, word in enumerate(template[:len(template) - least + 1]):
        firsts.setdefault(word, k)
    for at, word in enumerate(text):
        if word in firsts:
            skipped = firsts[word]
            pairs = _closest(template[skipped:], text[at:at + 2 * len(template) + 2], False)
            if len(pairs) >= least:
                yield [(a + skipped, b + at) for a, b in pairs]


class Scanner:
    """Finds the notices of many templates in hashed words."""

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        templates = [(t, max(1, int(np.ceil(coverage * len(t.words) - 1e-9)))) for t in read_templates(notices)]
        self.free = [(t, least, np.unique(np.array(t.words, dtype=np.uint64))) for t, least in templates if not t.telling]
        self.common = np.unique(np.concatenate([np.zeros(0, np.uint64), *(v for _, _, v in self.free)]))
        self.named: dict[int, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for t, least in templates:
            if t.telling:
                name = tuple(t.words[slice(*t.telling[0])])
                self.named[name[0]][name].append((t, least))
        self.heads = np.array(sorted(self.named), dtype=np.uint64)
        self.seconds = np.array(sorted({n[1] for names in self.named.values() for n in names if len(n) > 1}), dtype=np.uint64)
        self.alone = np.array(sorted({n[0] for names in self.named.values() for n in names if len(n) == 1}), dtype=np.uint64)

    def matches(self, hashes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, str, float, list[int], tuple[int, int]]]:
        """Aligned words of each notice: document, license, coverage, their places, and the span of the telling ones."""
        places = np.flatnonzero(np.isin(hashes, self.heads))
        following = hashes[np.minimum(places + 1, len(hashes) - 1)]
        places = places[np.isin(following, self.seconds) | np.isin(hashes[places], self.alone)]
        for at in places.tolist():
            low, high = np.searchsorted(docs, [docs[at], docs[at] + 1])
            for name, templates in self.named[int(hashes[at])].items():
                if at + len(name) > high or tuple(hashes[at:at + len(name)].tolist()) != name:
                    continue
                for template, least in templates:
                    start = max(low, at - 2 * len(template.words) - BETWEEN)
                    text = hashes[start:min(high, at + 3 * len(template.words) + 2)].tolist()
                    pairs = _around(template, text, at - start)
                    if len(pairs) >= least:
                        yield (int(docs[at]), template.license, len(pairs) / len(template.words),
                               [int(start + b) for _, b in pairs], (at, at + len(name)))
        if not len(self.common) or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        known = self.common[at] == hashes
        for template, least, vocabulary in self.free:
            member = known & np.isin(self.common, vocabulary)[at]
            for low, high in _regions(member, docs, len(template.words), least):
                for pairs in _one_by_one(template.words, hashes[low:high].tolist(), least):
                    found = [int(low + b) for _, b in pairs]
                    yield int(docs[low]), template.license, len(pairs) / len(template.words), found, (found[0], found[-1] + 1)


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """License notices in whole texts: ``doc_id, license, coverage, first_word, last_word``.

    Takes ``doc_id`` and ``text``; further columns are ignored. Words are runs
    of letters and digits in lower case. A row is a document and a license with
    the notice of it of which most words align, less the words between them: the part of its words found in order,
    at least ``coverage``, and where the first and last of them lie, counted
    in words from 0. Words in brackets in a notice, such as a license's name and
    version, must all stand in the text side by side. Where the telling words of two licenses
    overlap, the better aligned one counts. Documents without a notice, NULL and empty texts give no
    rows.
    """
    notices = NOTICES if notices is None else notices
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, coverage)
        for batch in batches:
            best: dict[tuple[int, str], tuple[int, float, int, int]] = {}
            for start, data, offsets in text_chunks(batch.column(1)):
                words = split_words(data, offsets, letters_only=True)
                index = positions_in_document(words)
                taken: dict[int, list[tuple[int, int, str]]] = defaultdict(list)
                found = sorted(scanner.matches(words.hashes, words.docs),
                               key=lambda m: (m[3][-1] - m[3][0] - 2 * len(m[3]), -m[2], m[3][0], m[1]))
                for doc, name, part, places, (low, high) in found:
                    if any(low < b and a < high and name != other for a, b, other in taken[doc]):
                        continue
                    taken[doc].append((low, high, name))
                    best.setdefault((start + doc, name), (len(places), part, int(index[places[0]]), int(index[places[-1]])))
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())), pa.array([n for _, n in rows], pa.string()),
                pa.array([best[r][1] for r in rows], pa.float64()),
                *(pa.array([best[r][k] for r in rows], pa.int64()) for k in (2, 3))],
                names=["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, coverage double, first_word long, last_word long")
