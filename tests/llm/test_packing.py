import os

import numpy as np
import pytest

from flowkit.llm.packing import ByteTokenizer, non_negative_least_squares, packed_sequences, packing_plan

TEXTS = ["Hello  world", None, "", " lead and trail ", "tabs\t\tand\n\n  lines \n x", "ünïcödé 日本語 text's don't", "a" * 5000,
         "word " * 9000, "end <|endoftext|> mark", "1234 5,678.90 !?! ...", "\u00a0odd\u2003spaces \u3000 here", "x\r\n y"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _reference_ids(path, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_word_reuse_keeps_the_ids(vocabulary):
    encode = ByteTokenizer(vocabulary)
    for text in TEXTS:
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == _reference_ids(vocabulary, text or "")


def test_sequences_hold_every_document_once(spark, vocabulary):
    rows = [(i, t, "n") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "n"), (0, TEXTS[0], "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found, used = {}, 0
    for r in packed_sequences(docs, vocabulary).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) <= 2048 and r.offsets[0] == 0
        used += len(ids)
        for doc, a, b in zip(r.doc_ids, r.offsets, [*r.offsets[1:], len(ids)]):
            found.setdefault(doc, []).append(ids[a:b])
    wanted = {}
    for i, text, _ in rows:
        wanted.setdefault(i, []).extend(_reference_ids(vocabulary, text or "") + [1])
    assert {i: sorted(sum(p, [])) for i, p in found.items()} == {i: sorted(w) for i, w in wanted.items()}
    assert packed_sequences(docs.limit(0), vocabulary).count() == 0


def test_plan_places_every_piece_with_little_padding():
    rng = np.random.default_rng(1)
    sizes = np.minimum(128, np.ceil(rng.lognormal(3, 1, 50_000))).astype(int)
    histogram = dict(zip(*map(np.ndarray.tolist, np.unique(sizes, return_counts=True))))
    plan = packing_plan(histogram)
    placed = {}
    for layout, times in plan:
        assert sum(layout) <= 128 and times > 0
        for size in layout:
            placed[size] = placed.get(size, 0) + times
    assert placed == histogram
    assert sizes.sum() / 128 / sum(t for _, t in plan) > 0.99
    assert packing_plan({}) == []


def test_least_squares_finds_the_non_negative_solution():
    rng = np.random.default_rng(2)
    a, wanted = rng.random((30, 12)), np.maximum(0, rng.normal(size=12))
    assert np.allclose(non_negative_least_squares(a, a @ wanted), wanted, atol=1e-6)
    x = non_negative_least_squares(a, -np.ones(30))
    assert (x == 0).all()
