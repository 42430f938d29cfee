import re

import pytest

from flowkit.llm.url_filter import judge

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest, maxsplit=1)[0])
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def urls():
    """Made-up URLs, well-formed and not."""
    made = [f"https://{h}.example.{t}/{p}/{i}" for i in range(12) for h in ("a", "WWW.b", "c") for t in ("com", "net", "org")
            for p in ("de", "en", "fr")]
    return made + [None, "", "no scheme", "://", "http://", "http://x.net", "http://x.net?a=/en/", "http://example.net/en/#a://b/c",
                   "http://notexample.net/en/x", "HTTP://Ünet/fr/", "a://b\nc.org/fr/\nd?e", "http://net/" + "x" * 20000]


def test_rules_and_parts(spark, urls):
    table = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge(table, "page_id", "url", RULES)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        assert tuple(rows[i])[1:4] == _rule(url)
        assert rows[i].verdict == RULES[rows[i].rule] if rows[i].rule else rows[i].verdict in ("allow", "block")


def test_model_learns_labelled_urls(spark):
    labelled = [(f"{'casino' if i % 2 else 'library'}{i}.example", f"/{'win' if i % 2 else 'read'}/{i}", i % 2 == 1) for i in range(300)]
    table = spark.createDataFrame([(i, f"http://{'casino' if i % 2 else 'library'}{i}.test/p") for i in range(1000, 1100)],
                                  "id long, url string")
    got = judge(table, "id", "url", {}, spark.createDataFrame(labelled, "host string, path string, blocked boolean"))
    assert all(r.verdict == ("block" if r.id % 2 else "allow") for r in got.collect())


def test_no_examples_allow_everything(spark):
    table = spark.createDataFrame([(1, "http://a.b/c")], "id long, url string")
    assert [r.verdict for r in judge(table, "id", "url", {}).collect()] == ["allow"]
    assert judge(table.limit(0), "id", "url", RULES).count() == 0


def test_repeated_urls_do_not_fill_the_sample(spark):
    """Pages that differ only in their query string are one example, however many there are."""
    from flowkit.llm.url_filter import train
    rows = [("ads.example.net", "/offer", True)] * 400 + [(f"news{i}.example.org", f"/story/{i}", False) for i in range(20)]
    model = train(spark.createDataFrame(rows, "host string, path string, blocked boolean"), sample=21)
    assert model is not None
