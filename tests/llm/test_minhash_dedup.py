import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from flowkit.llm.jobs import near_duplicate_documents
from flowkit.llm.minhash_dedup import (HASHES, LOW_BITS, MISSED, _least_equal, _may_link, near_duplicate_groups,
                                       signatures, without_near_duplicates)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows, percent):
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of near copies of growing distance, exact copies and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    made = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 8, 60, 300]))
        for copy in range(12):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) * copy // 120)):
                text[rng.randrange(len(text))] = rng.choice(words)
            made.append(" ".join(text))
    made += [None, "", " \t\n", "One", "one", "oné", "a b c d", "A  b\tc\nd", "a b c d e", "x " * 30000, "y\x00z", "y z"]
    return [(7 * i + 3, t) for i, t in enumerate(made)]


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_groups_match_brute_force(spark, rows, percent):
    docs = spark.createDataFrame([(t, i, "s", 1) for i, t in rows], "text string, doc_id long, band string, node int")
    got = near_duplicate_groups(docs, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == _brute_force(rows, percent)


@pytest.mark.parametrize("threshold", [0.6, 0.7, 0.8, 0.85, 0.9])
def test_estimate_drops_links_no_more_often_than_bands_miss_them(threshold):
    agree = threshold + (1 - threshold) / 2 ** LOW_BITS
    dropped = sum(comb(HASHES, n) * agree ** n * (1 - agree) ** (HASHES - n) for n in range(_least_equal(threshold)))
    assert dropped <= MISSED


def test_parity_sketches_settle_near_misses_without_losing_links(spark):
    """A made-up group whose members are all similar: nearly every pair that is no link is told by its sketches."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(60):
        text = list(base)
        for at in rng.sample(range(200), rng.randrange(1, 5)):
            text[at] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = signatures(docs, "doc_id", "text").select("id", F.struct("n_shingles", "parity").alias("s"))
    pairs = (made.toDF("a", "x").join(made.toDF("b", "y"), F.col("a") < F.col("b"))
             .where(_may_link(F.col("x"), F.col("y"), 85)).select("a", "b").collect())
    sets = [_shingles(t) for t in texts]
    links = {(a, b) for b in range(60) for a in range(b)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    passed = {tuple(p) for p in pairs}
    assert links and links <= passed
    assert len(passed - links) < 0.05 * (60 * 59 // 2 - len(links))


def test_one_document_of_each_group_stays(spark, rows):
    schema = "doc_id long, text string, note string"
    data = [(i, t, None) for i, t in rows] + [(rows[0][0], rows[0][1], None), (None, "no id", "n"), (None, None, None)]
    left = without_near_duplicates(spark.createDataFrame(data, schema))
    assert left.columns == ["doc_id", "text", "note"]
    expected = sorted(i for i, _, _, kept in _brute_force(rows, 80) if kept)
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == expected
    assert ids.count(None) == 2


def test_copies_from_four_fifths_similarity_are_dropped(spark, tmp_path):
    """Two made-up texts of similarity 0.815; the table of groups links from 0.85 only."""
    base = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in without_near_duplicates(docs).collect()] == [1]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.component_id for r in near_duplicate_documents(spark, str(tmp_path)).collect()} == {1, 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert without_near_duplicates(docs).count() == 0
