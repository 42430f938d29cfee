import datetime as dt

from pyspark.sql import functions as F

from flowkit.llm.line_dedup import in_filter, repeat_filter
from flowkit.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, tag string"


def _at(hours):
    return dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.A.example/p#top", _at(0), 200, {"ETag": '"v1"', "Content-Length": "3", "Date": "d1"}, "one", None),
        (2, "https://a.example/p/", _at(5), 200, {"ETag": '"v2"', "Content-Length": "4"}, "two", None),
        (3, "https://a.example/p?utm_source=x", _at(0.5), 304, {"etag": 'W/"v1"', "content-length": "0", "date": "d2"}, None, None),
        (4, "https://a.example/p", _at(30), 304, {"etag": '"v2"'}, None, None),
        (5, "https://a.example/p", _at(31), 304, {"etag": '"v9"'}, None, None),
        (6, "https://a.example/p", _at(5), 304, None, None, None),
        (7, "https://a.example/p", _at(-1), 304, {}, None, None),
        (8, None, _at(9), 304, {}, None, None),
        (9, "https://a.example/p", None, 304, {}, None, None),
        (10, "https://a.example/p", _at(29), 404, {"etag": '"v2"'}, "gone", None),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.refers_to, r.outcome, r.body) for i, r in got.items()} == {
        3: (1, "resolved", "one"), 4: (2, "resolved", "two"), 5: (2, "changed", None), 6: (1, "unchecked", "one"),
        7: (None, "missing", None), 8: (None, "missing", None), 9: (None, "missing", None)}
    assert got[3].headers == {"etag": 'W/"v1"', "Content-Length": "3", "date": "d2"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://www.X.example:80/A?b=1&utm_source=q#f": "x.example/A?b=1", "https://x.example/?gclid=1&c=2": "x.example/?c=2",
            "https://x.example/": "x.example", "": "", "x.example": "x.example"}
    rows = spark.createDataFrame([(u,) for u in urls], "u string")
    assert {r[0]: r[1] for r in rows.select("u", canonical_url(rows.u)).collect()} == urls


def test_bodies_that_no_revisit_repeats_stay(spark):
    # Made-up captures: 200 pages with a response each, of which every tenth is repeated.
    rows = [(n, f"https://a.example/{n}", _at(0), 200, {"ETag": '"v"'}, f"body {n}", None) for n in range(200)]
    rows += [(1000 + n, f"https://a.example/{n}", _at(1), 304, {"ETag": '"v"'}, None, None) for n in range(0, 200, 10)]
    captures = spark.createDataFrame(rows, SCHEMA)
    assert {(r.refers_to, r.body) for r in resolve_revisits(captures).collect()} == {(n, f"body {n}") for n in range(0, 200, 10)}
    ids = spark.range(200).unionAll(spark.range(0, 200, 10)).select(F.array(F.xxhash64("id")))
    moved = spark.range(200).where(in_filter(spark, repeat_filter(ids))(F.xxhash64("id")))
    assert {r.id for r in moved.collect()} == set(range(0, 200, 10))
    assert "held(" in resolve_revisits(captures)._jdf.queryExecution().optimizedPlan().toString()
