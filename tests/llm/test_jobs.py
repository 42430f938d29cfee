"""The jobs over whole tables, held against plain calculations in Python."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from flowkit.llm import jobs
from flowkit.llm.minhash_dedup import without_near_duplicates
from flowkit.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").collect()}


def test_every_job_returns_each_document_once(spark, small_dir, texts):
    for job in (jobs.near_duplicate_documents, jobs.source_mix_plan, jobs.document_quality, jobs.document_shards,
                jobs.document_lines_once, jobs.documents_like_benchmark):
        assert sorted(r["doc_id"] for r in job(spark, small_dir).select("doc_id").collect()) == sorted(texts), job.__name__


def test_sizes_and_checksums_of_shards(spark, small_dir, texts):
    for r in jobs.document_shards(spark, small_dir).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(data) + 1
        if texts[r["doc_id"]] is not None:
            assert r["text_crc32"] == zlib.crc32(data)


def test_packed_pieces_cover_every_token(spark, small_dir, texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(jobs.default_tokenizer())
    pieces, placed = defaultdict(list), defaultdict(list)
    for r in jobs.packed_document_pieces(spark, small_dir).collect():
        pieces[r["doc_id"]].append(r)
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for key, rows in pieces.items():
        ids = whole.encode(texts[key] or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(rows, key=lambda r: r["start"]):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r["length"]])
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    for rows in placed.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= 2048


def test_lines_that_stay(spark, small_dir, texts):
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for r in jobs.document_lines_once(spark, small_dir).collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_of_rows_that_share_an_id_the_first_text_stays(spark):
    rows = [(1, "b " * 9, "x"), (1, "a " * 9, "y"), (1, "c " * 9, "z"), (None, "n", "x"), (None, "n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(3)
    got = sorted(map(tuple, without_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(1, "a " * 9, "y"), (None, "n", "x"), (None, "n", "x")], key=repr)
