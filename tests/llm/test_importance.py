import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from flowkit.llm.importance import resample
from flowkit.llm.word_runs import run_buckets

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                   for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _brute_force(docs, target, percent=5, seed=42):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_runs(text)[1])
    for text in target:
        t.update(_runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    scored = []
    for i, text in docs:
        words, runs = _runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in runs)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[2], r[3]))
    drawn = [(r[0], *r[2:], k + 1) for k, r in enumerate(able[:len(able) * percent // 100])]
    rest = Counter((r[0], *r[2:]) for r in scored) - Counter(r[:-1] for r in drawn)
    return sorted(drawn + [(*r, None) for r in rest.elements()], key=repr)


def _made_up_texts(n, seed=3):
    rnd = random.Random(seed)
    words = ["data", "Spark", "übung", "数据处理", "x1", "don't", "A-b", "the", "of", "long" * 40, "é" * 33]
    return ["".join(rnd.choice(words) + rnd.choice([" ", ", ", "\n", "\x00"]) for _ in range(rnd.randrange(0, 60)))
            for _ in range(n)]


def test_buckets_match_checksums_of_joined_words():
    texts = _made_up_texts(300) + [None, "", "...", "one", "b" * 5000 + " end", "字" * 70000] * 2
    texts = pa.array(["cut off", *texts]).slice(1)
    at = 0
    for buckets, ends, words in run_buckets(texts, 10000):
        for i, n in enumerate(words):
            expected = _runs(texts[at].as_py())
            assert n == len(expected[0])
            assert Counter(buckets[ends[i]:ends[i + 1]].tolist()) == Counter(expected[1])
            at += 1
    assert at == len(texts)
    assert list(run_buckets(pa.array([], pa.string()), 10)) == []


def test_draw_matches_brute_force_with_ties(spark):
    docs = list(enumerate(_made_up_texts(400))) + [(400, None), (401, ""), (None, "word " * 30)]
    docs += [(7, docs[7][1])] * 60 + [(500, "data of Spark " * 20)] * 5
    target = ["data of Spark", None, "the x1"]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, rank int")
    for percent in (5, 60, 0, 100):
        got = resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(docs, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r["rank"] for r in resample(some, none).collect()] == [None]
    assert np.isfinite(resample(some, none).first()["score"])
