import re
from collections import defaultdict

from flowkit.llm.source_mix import mix_plan, mixed_documents


def _targets(sizes):
    """Share by weight, again and again, until no source is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        share = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[t] for t in names if t not in capped)
                 for s in names}
        above = {s for s in names if share[s] > 3 * sizes[s] and s not in capped}
        if not above:
            return share
        capped |= above


def _docs(spark):
    rows = [(i, " ".join(["wörd"] * (i * 37 % 400)) + "\n", ["b", "a", "Z", "é", None, "tiny", "none"][i % 5], i) for i in range(400)]
    rows += [(1000, "a  b\tc", "tiny", 0), (1001, None, "none", 0), (1002, " ", "none", 0), (3, rows[3][1], "é", 0), (None, "x y", "a", 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_plan_meets_its_targets(spark):
    rows, docs = _docs(spark)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    plan = mix_plan(docs).collect()
    assert sorted(r.doc_id or -1 for r in plan) == sorted(i or -1 for i, *_ in rows)
    source_of = {i: s for i, _, s, _ in rows}
    taken, expected = defaultdict(int), _targets(sizes)
    for r in plan:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert abs(r.target - expected[source]) < 1e-6
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, plan)) == sorted(map(str, mix_plan(docs.repartition(7)).collect()))


def test_mixed_documents_hold_the_planned_words(spark):
    rows, docs = _docs(spark)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    got, cut = defaultdict(int), 0
    texts = {i: t for i, t, _, _ in rows}
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text)
        cut += texts[r.doc_id] != r.text
        got[r.doc_id] += len(r.text.split())
    planned = defaultdict(int)
    for r in mix_plan(docs).collect():
        planned[r.doc_id] += r.taken
    assert got == {i: n for i, n in planned.items() if n}
    assert cut <= 7


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_plan(docs).count() == mixed_documents(docs).count() == 0
