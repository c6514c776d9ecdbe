"""Operators that compare texts, against brute force, on rows made up for the tests."""

import hashlib
import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from adlake.llm import decontamination, licences, lines, similarity

SCHEMA = "doc_id long, text string, source string, _key string"


def _words(number, rng):
    return [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(number)]


def _plain(number, rng):
    """Words without digits."""
    return ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randrange(2, 10))) for _ in range(number)]


@pytest.fixture(scope="module")
def rows():
    """Unrelated texts, edited copies around the threshold, exact copies, and odd ones."""
    rng = random.Random(4)
    texts = [" ".join(_words(rng.randrange(3, 120), rng)) for _ in range(40)]
    base = _words(200, rng)
    for edits in [0, 0, *range(1, 12), *range(1, 12)]:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "edit"
        texts.append(" ".join(copy))
    texts += [None, "", " \n", "two words", "Two  words", "two words more"]
    rng.shuffle(texts)
    return [(i if i != 7 else None, text, "s", "k") for i, text in enumerate(texts)]


def _groups(rows):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, *_), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return [(row[0], len(s), least.get(g) if s else row[0]) for row, s, g in zip(rows, sets, group, strict=True)]


def test_similar_documents_against_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(similarity, "CELL", 5)  # so that families are split into several cells
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = similarity.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    expected = _groups(rows)
    assert Counter(tuple(row) for row in got) == Counter(expected)
    kept = similarity.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not n or doc_id == component for doc_id, n, component in expected)
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_components_of_links_that_differ_each_time_they_are_read(spark):
    def paths(batches):
        for batch in batches:
            turned = [random.Random().random() < 0.5 for _ in batch["a"]]
            ends = [(a, a - 1) if turn else (a - 1, a) for a, turn in zip(batch["a"], turned, strict=True)]
            yield pd.DataFrame(ends, columns=["a", "b"])

    links = spark.range(1, 400, numPartitions=1).toDF("a").mapInPandas(paths, "a long, b long")
    roots = similarity.components(links).collect()
    assert len(roots) == 400 and {row.root for row in roots} == {0}


def test_work_grows_with_a_family_not_with_its_square(spark, monkeypatch):
    sent, compare = [], similarity.compare
    monkeypatch.setattr(similarity, "CELL", 20)
    monkeypatch.setattr(similarity, "compare", lambda cells, sets: sent.append(cells.count()) or compare(cells, sets))
    rng = random.Random(11)
    base, totals = _words(200, rng), []
    for number in (200, 400):
        rows = [(i, " ".join([*base[: i % 190], f"edit{i}", *base[i % 190 + 1 :]]), "s", "k") for i in range(number)]
        sent.clear()
        got = similarity.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        assert {row.component_id for row in got} == {0}
        totals.append(sum(sent))
    assert totals[1] < 2.5 * totals[0]


def test_one_row_stays_of_a_table_delivered_twice(spark):
    rng = random.Random(7)
    texts = [" ".join(_words(30, rng)) for _ in range(4)]
    ids = [1, 2, None, None]
    rows = [(i, text, source, "k") for source in "ab" for i, text in zip(ids, texts, strict=True)]
    rows += [(1, texts[0] + " end", "c", "k"), (5, "", "a", "k"), (5, "", "b", "k")]
    kept = similarity.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(row.doc_id for row in kept) == {1: 1, 2: 1, None: 2, 5: 2}


@pytest.mark.parametrize("broadcast", [decontamination.BROADCAST_WINDOWS, 0])
def test_contamination_against_a_scan(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast)
    rng = random.Random(5)
    items = [(i, " ".join(_words(size, rng))) for i, size in enumerate((30, 13, 20, 6, 1))] + [(9, None), (8, "..."), (None, "solo")]
    filler = _words(300, rng)
    texts = [None, "", "-", " ".join(filler), "solo act"]
    for item, text in items[:5]:
        texts.append(" ".join(filler[:50]) + "; " + text.upper() + "! " + " ".join(filler[50 : 50 * (item + 2)]))
        texts.append(" ".join(text.split()[:12]))
    docs = spark.createDataFrame([(i, text, "s", "k") for i, text in enumerate(texts)], SCHEMA)
    tests = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = {}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[a-z0-9]+", (text or "").lower()), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    got = decontamination.contamination(docs, tests).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) for row in got} == expected
    clean = decontamination.decontaminated(docs, tests)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {i for i, row in expected.items() if not row[-1]}
    assert decontamination.contamination(docs, tests.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), tests).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(6)
    notice = "This notice number {} stands below every page of the made-up site, for all to read."
    own = [[" ".join(_words(15, rng)) for _ in range(6)] for _ in range(5)]
    texts = ["\n".join([*page[:3], notice.format(i), *page[3:]]) for i, page in enumerate(own)]
    copies = ["\n".join(" ".join(_words(12, rng)) for _ in range(8))] * 6
    docs = spark.createDataFrame([(i, text, "s", "k") for i, text in enumerate(texts + copies)], SCHEMA)
    got = {row.doc_id: row.text for row in lines.without_recurring_lines(docs).collect()}
    assert got == {i: text for i, text in enumerate(["\n".join(page) for page in own] + copies)}


def test_lines_that_recur_together_go(spark):
    # Made-up pages: some share a block of lines and have few of their own, one family is edited copies of one text.
    rng = random.Random(8)
    block = [" ".join(_plain(12, rng)) for _ in range(40)]
    notice = " ".join(_plain(60, rng))
    pages = [[" ".join(_plain(12, rng)) for _ in range(5)] for _ in range(20)]
    short = [" ".join(_plain(10, rng)) for _ in range(12)]
    story = [_plain(40, rng) for _ in range(6)]
    texts = ["\n".join([*page[:2], *block, *page[2:]]) for page in pages] + [f"{notice}\n{line}" for line in short] + [notice]
    copies = []
    for number in range(12):
        copy = [list(line) for line in story]
        copy[number % 6][number] = f"edit{number}"
        copies.append("\n".join(" ".join(line) for line in copy))
    docs = spark.createDataFrame([(i, text, "s", "k") for i, text in enumerate(texts + copies)], SCHEMA)
    got = {row.doc_id: row.text for row in lines.without_recurring_lines(docs).collect()}
    assert got == dict(enumerate(["\n".join(page) for page in pages] + short + [notice] + copies))


def test_short_lines_go_if_they_recur_often(spark):
    rng = random.Random(9)
    pages = [[" ".join(_plain(12, rng)) for _ in range(4)] for _ in range(15)]
    chance = ["So it goes." if i < 5 else "" for i in range(15)]
    texts = ["\n".join(["Home  About Contact", *page, chance[i], "---"]) for i, page in enumerate(pages)]
    docs = spark.createDataFrame([(i, text, "s", "k") for i, text in enumerate(texts)], SCHEMA)
    got = {row.doc_id: row.text for row in lines.without_recurring_lines(docs).collect()}
    assert got == {i: "\n".join([*page, chance[i], "---"]) for i, page in enumerate(pages)}


@pytest.mark.parametrize("number", [12, 1000])
def test_short_lines_of_content_stay(spark, number):
    # Made-up programs and interviews, which share short lines, and pages with a menu and a footer.
    rng = random.Random(10)
    texts = []
    for i in range(number):
        own = [" ".join(_plain(rng.randrange(4, 12), rng)) for _ in range(6)]
        code = ["import os", f"def {own[0]}:", f"    if {own[1]}:", "        return None", "    else:", f"        return {own[2]}"]
        talk = ["Introduction", own[3], own[4], "Yes.", own[5], "Thank you."]
        texts.append(("\n".join(code if i % 2 else talk), ""))
        page = "\n".join(" ".join(_plain(14, rng)) for _ in range(4))
        menu, footer = "Home\nNews and events\nAbout us\nOpening hours and prices\nContact", "Made by the Example Press"
        texts.append((page, f"{menu}\n{page}\n{footer}"))
    docs = spark.createDataFrame([(i, whole or text, "s", "k") for i, (text, whole) in enumerate(texts)], SCHEMA)
    got = {row.doc_id: row.text for row in lines.without_recurring_lines(docs).collect()}
    assert got == {i: text for i, (text, _) in enumerate(texts)}


def test_licences_of_headers_and_titles():
    known = licences.Notices(licences.NOTICES)
    gnu = "GNU GENERAL PUBLIC LICENSE\n   Version {}\n\n Copyright (C) Free Software Foundation, Inc."
    header = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    for text, licence in {
        "// SPDX-License-Identifier: MIT\ncode": "MIT", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0", "SPDX-License-Identifier: Zlib": "Zlib",
        gnu.format("2, June 1991"): "GPL-2.0", gnu.format("3, 29 June 2007"): "GPL-3.0", header: "GPL-2.0",
        "GNU GENERAL PUBLIC LICENSE": None, "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }.items():
        assert known.of_text(text, licences.LEAST_COSINE)[0] == licence, text


def test_relatives_of_licences_stay_apart():
    known = licences.Notices(licences.NOTICES)
    for text, licence in {
        "Eclipse Public License, Version 2.0": "EPL-2.0", "Licensed under the Common Public License, Version 1.0": None,
        "CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0", "CC BY 3.0": None, "Licensed under the GPL v3": "GPL-3.0", "Licensed under the BSD License": None,
        "SPDX-License-Identifier: MIT-0": "MIT-0", "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0",
        "# SPDX-License-Identifier: (MIT OR ISC)\n# SPDX-License-Identifier: Zlib": "(MIT OR ISC) AND Zlib", "SPDX-License-Identifier: NONE": None,
        "This is not released under the MIT License.": None, "It isn't\nreleased under the MIT License.": None,
        "Not released under the MIT License. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.\n\nPermission is hereby granted, free of charge, to any person "
        "obtaining a copy of the Font Software, to use, study, copy, merge and embed": "OFL-1.1",
    }.items():
        assert known.of_text(text, licences.LEAST_COSINE)[0] == licence, text


def test_whole_licence_texts_name_themselves():
    known = licences.Notices(licences.NOTICES)
    for licence, text in licences.TEXTS.items():
        wrapped = "\n".join(f" *   {line}" for line in textwrap.wrap(text.replace("copyright holder nor", "Example Company nor"), 60))
        # A bundled part's licence follows the file's own.
        for other in licences.TEXTS.values():
            assert known.of_text(f"/* Copyright 2020 Example\n{wrapped}\n*/\n{other}", licences.LEAST_COSINE)[0] == licence
    assert known.of_text(f"Apache License\nVersion 2.0, January 2004\n\n{licences.TEXTS['MIT']}", licences.LEAST_COSINE)[0] == "Apache-2.0"


def test_cosine_of_notices_equals_a_dense_computation():
    notices = {"A": ("alpha beta beta mit",), "B": ("beta gamma mit", "delta mit")}
    known = licences.Notices(notices, {})
    texts = ["alpha beta beta mit", "beta gamma mit", "delta mit"]
    words = ["alpha", "beta", "gamma", "delta", "mit", "other"]
    weight = [1 + math.log(4 / (1 + sum(word in text.split() for text in texts))) for word in words]
    vectors = np.array([[text.split().count(word) * w for word, w in zip(words, weight, strict=True)] for text in [*texts, "beta other mit gamma"]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors[:3] @ vectors[3]
    assert known.best("beta other mit gamma") == (pytest.approx(cosines.max()), "ABB"[int(cosines.argmax())])


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rng = random.Random(5)
    folders = ["/".join(rng.choices("abc", k=rng.randrange(5))) for _ in range(40)]
    files = [(f"{folder}/f{i}".lstrip("/"), "code") for i, folder in enumerate(folders)]
    grants = {folder: rng.choice(["MIT", "ISC", "Zlib"]) for folder in rng.sample(sorted(set(folders)), 8)}
    files += [(f"{folder}/LICENSE".lstrip("/"), f"Released under the {name} License") for folder, name in grants.items()]
    got = licences.licences(spark.createDataFrame(files + files[:3], "path string, text string")).collect()
    assert len(got) == len(files) + 3
    for row in got:
        above = row.path.split("/")[:-1]
        near = [folder for folder in ("/".join(above[:n]) for n in range(len(above), -1, -1)) if folder in grants]
        assert row.licence == (grants[near[0]] if near else None), row
    assert licences.licences(spark.createDataFrame([], "path string, text string, licence int")).count() == 0


def test_licences_of_files_and_directories(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING.txt", None),
        ("a/d/LICENSE", "This work is licensed under the GNU General Public License, version 3."), ("a/d/e/y.py", ""),
        ("a/d/z.py", "# Licensed under the Apache License, Version 2.0 (the License);\ncode"), ("q/w.py", "a driving licence is needed"),
        ("top.py", "code"), (None, "code"),
    ]
    got = licences.licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {row.path: (row.licence, row.origin, row.directory) for row in got} == {
        "a/LICENSE": ("MIT", "own", None), "a/b/c/x.py": ("MIT", "inherited", "a"), "a/b/COPYING.txt": ("MIT", "inherited", "a"),
        "a/d/LICENSE": ("GPL-3.0", "own", None), "a/d/e/y.py": ("GPL-3.0", "inherited", "a/d"), "a/d/z.py": ("Apache-2.0", "own", None),
        "q/w.py": (None, None, None), "top.py": (None, None, None), None: (None, None, None),
    }
