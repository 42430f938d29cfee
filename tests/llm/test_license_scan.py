import random
import re
import textwrap

import pytest

from flowkit.llm.license_scan import NOTICES, PUNCTUATION, find_licenses


@pytest.fixture(scope="module")
def filler():
    """Made-up words around the notices."""
    rng = random.Random(4)
    return lambda n: " ".join(f"f{rng.randrange(5000)}" for _ in range(n))


def test_every_notice_is_found_at_any_offset(spark, filler):
    rows, expected = [], set()
    for name, texts in NOTICES.items():
        for text in texts:
            for before in (0, 1, 2, 3, 50, 997):
                rows.append((len(rows), f"{filler(before)}\n{text.upper()}  {filler(20)}", "x"))
                expected.add((len(rows) - 1, name))
    clean = len(rows)
    rows += [(clean + i, t, "x") for i, t in enumerate([None, "", " ", "license", filler(3000), "licensed under the sea of stars"])]
    got = {(r.doc_id, r.license) for r in find_licenses(
        spark.createDataFrame(rows + rows[:3], "doc_id long, text string, license string")).collect()}
    assert expected <= got
    assert max(i for i, _ in got) < clean


@pytest.mark.parametrize("mark", ["# ", "// ", " * ", "-- ", "#"])
def test_notices_are_found_in_comments_rewrapped_and_unpunctuated(spark, filler, mark):
    rows, expected = [], set()
    for name, texts in NOTICES.items():
        for text in texts:
            wrapped = textwrap.wrap(text, 40, break_long_words=False, break_on_hyphens=False)
            plain = re.sub(r"[.,;:]+(?= |$)", "", text)
            for said in ("\n".join(mark + line for line in wrapped), plain, text.replace('"', "\u201d")):
                rows.append((len(rows), f"{filler(30)}\n{said}\n{mark}\n{filler(30)}"))
                expected.add((len(rows) - 1, name))
    got = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
           if r.containment == 1}
    assert expected <= got


def test_apache_header_in_a_script_is_found(spark):
    header = """#!/bin/sh
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    docs = spark.createDataFrame([(1, header), (2, "Released under the MIT License")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {(1, "Apache-2.0"), (2, "MIT")}


def test_containment_is_exact(spark):
    notice = " ".join(f"n{i}" for i in range(104))
    edited = notice.split()
    edited[50] = "changed"
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, " ".join(notice.split()[:60]))], "doc_id long, text string")
    got = find_licenses(docs, notices={"own": [notice]}).collect()
    assert [(r.doc_id, r.containment) for r in got] == [(1, 0.95)]
    assert find_licenses(docs.limit(0)).count() == 0


def test_edited_notices_match_brute_force(spark, filler):
    """Notices with a few words changed, dropped or added, compared with every text."""
    rng = random.Random(11)
    plain = lambda text: [w for w in text.translate(str.maketrans("", "", PUNCTUATION)).lower().split() if w]
    runs = lambda words: {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    texts = []
    for notice in [t for said in NOTICES.values() for t in said]:
        for edits in (0, 1, 2, 3):
            words = notice.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(["", "changed", "two words"])
            texts.append(f"{filler(rng.randrange(40))} {' '.join(words)} {filler(20)}")
    expected = {}
    for i, text in enumerate(texts):
        found = runs(plain(text))
        for name, said in NOTICES.items():
            share = max(len(runs(plain(t)) & found) / len(runs(plain(t))) for t in said)
            if share >= 0.8:
                expected[i, name] = share
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["doc_id"], r["license"]): r["containment"] for r in got.collect()} == expected
    assert len({v for v in expected.values()}) > 5
