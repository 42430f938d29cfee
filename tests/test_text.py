import string

from hypothesis import given, settings
from hypothesis import strategies as st

from flowkit.functions.text import count_words, tokenize


def jvm_split(s: str) -> list[str]:
    """Python model of Java's String.split(" "): trailing empty tokens removed."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([("p  q  ",), (" p",), ("",), ("  ",), ("a\tb\r",), (None,)], "line string")
    got = [r[0] for r in df.select(tokenize("line")).collect()]
    assert got == [["p", "", "q"], ["", "p"], [""], [], ["a\tb\r"], None]


def test_tokenize_drop_empty(spark):
    df = spark.createDataFrame([("p  q  ",), ("",)], "line string")
    assert [r[0] for r in df.select(tokenize("line", drop_empty=True)).collect()] == [["p", "q"], []]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\rλ", max_size=12), min_size=1, max_size=8))
def test_tokenize_matches_jvm_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(tokenize("line")).collect()]
    assert got == [jvm_split(x) for x in lines]


def test_word_count_of_short_lines(spark):
    df = spark.createDataFrame([("red fox",), ("old tree",), ("red kite",)], "line string")
    got = {r["word"]: r["cnt"] for r in count_words(df, "line").collect()}
    assert got == {"red": 2, "fox": 1, "old": 1, "tree": 1, "kite": 1}


def test_word_count_doubles_with_a_copy(spark):
    df = spark.createDataFrame([("a b  a",), ("",), ("  ",), ("B a",)], "line string")
    once = {r["word"]: r["cnt"] for r in count_words(df, "line").collect()}
    twice = {r["word"]: r["cnt"] for r in count_words(df.unionByName(df), "line").collect()}
    assert once == {"a": 3, "b": 1, "": 2, "B": 1}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_word_count_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(x,) for x in string.ascii_lowercase], "line string")
    plan = count_words(df, "line")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "HashAggregate" in plan


def test_ranked_word_counts_are_saved_in_rank_order(spark, tmp_path):
    import glob

    from flowkit.plans import text_jobs
    lines = [("b a c a",), ("c  a",), ("d\r",), ("",)] * 50
    src = str(tmp_path / "lines")
    spark.createDataFrame(lines, "line string").repartition(3).write.parquet(src)
    out = str(tmp_path / "ranked")
    ranked = text_jobs.ranked_word_counts(spark, src, out).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(r["word"], r["cnt"]) for r in ranked][:3] == [("a", 150), ("", 100), ("c", 100)]
    saved = []
    for f in sorted(glob.glob(out + "/part-*")):
        with open(f, encoding="utf-8", newline="") as fh:
            saved += fh.read().split("\n")[:-1]
    assert saved == [f"{r['word']}\t{r['cnt']}" for r in ranked]


def test_ranked_word_counts_read_text_folders(spark, tmp_path):
    import gzip

    from flowkit.plans import text_jobs
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("b a\na\n")
    with gzip.open(tmp_path / "in" / "b.txt.gz", "wt") as file:
        file.write("a c b\n")
    got = text_jobs.ranked_word_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), fmt="text")
    assert sorted((r["rank"], r["word"], r["cnt"]) for r in got.collect()) == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]
