import random

from tests.llm.helpers import documents
from vitrine.llm.licenses import NOTICES, license_notices, patience_pairs


def test_alignment_is_a_common_subsequence_and_finds_planted_ones():
    rng = random.Random(5)
    for _ in range(300):
        left = [rng.randrange(30) for _ in range(rng.randint(0, 40))]
        right = [x for x in left if rng.random() > 0.2]
        for _ in range(rng.randint(0, 5)):
            right.insert(rng.randint(0, len(right)), rng.randrange(30))
        pairs = patience_pairs(left, right)
        assert all(left[a] == right[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    unique = list(range(50))
    assert len(patience_pairs(unique, unique[:20] + [99] + unique[25:])) == 45


def test_notices_in_texts(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choice(["version", "the", "of", "license", "work", "tree", "under"]) for _ in range(n))
    long = NOTICES["Apache-2.0"][1].split()
    del long[10:14]
    rows = [(1, f"{filler(40)}\n{NOTICES['MIT'][0]}"), (2, f"{' '.join(long)} tree tree"), (3, "tree " * 5000), (4, None), (5, ""),
            (6, NOTICES["GPL-3.0"][0].upper() + " " + NOTICES["CC-BY-NC-4.0"][0]), (7, "Released under the License of trees.")]
    found = {(r.doc_id, r.license): r for r in license_notices(documents(spark, rows)).collect()}
    assert set(found) == {(1, "MIT"), (2, "Apache-2.0"), (6, "GPL-3.0"), (6, "CC-BY-NC-4.0")}
    assert (found[1, "MIT"].coverage, found[1, "MIT"].first_word, found[1, "MIT"].last_word) == (1, 40, 44)
    assert 0.9 < found[2, "Apache-2.0"].coverage < 1
    assert license_notices(documents(spark, rows).where("false")).count() == 0


def named(spark, texts, **options):
    found = license_notices(documents(spark, list(enumerate(texts))), **options).collect()
    return [sorted(r.license for r in found if r.doc_id == k) for k in range(len(texts))]


def test_usual_wordings_of_common_licenses(spark):
    """The notices are made up for the test in the wordings that projects use."""
    texts = {
        "Licensed under the MIT License": "MIT", "This code is distributed under a BSD 3-Clause license.": "BSD-3-Clause",
        "Released under the ISC license": "ISC", "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "licensed under the LGPLv3": "LGPL-3.0",
        "Available under the terms of the GNU Affero General Public License v3.0": "AGPL-3.0", "Released under CC0 1.0": "CC0-1.0",
        "(c) A. Person. All rights reserved.": "LicenseRef-All-Rights-Reserved", "Licensed under Apache 2.0": "Apache-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC"}
    assert named(spark, list(texts)) == [[name] for name in texts.values()]


def test_relatives_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC-SA-3.0"], "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"]}
    assert named(spark, list(texts)) == list(texts.values())


def test_copies_of_a_notice_that_follow_each_other(spark):
    notice = "Licensed under the Apache License, Version 2.0. "
    assert named(spark, [f"the {notice * 2}the"]) == [["Apache-2.0"]]
    assert named(spark, [f"the {notice * 2}the"], notices={"own": [notice]}) == [["own"]]
