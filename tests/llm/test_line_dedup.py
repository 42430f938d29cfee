import random
from collections import defaultdict

from flowkit.llm.line_dedup import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _brute_force(rows, min_chars=10):
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[_key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(_key(x)) < min_chars or min(holders[_key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def _made_up_rows():
    rnd = random.Random(5)
    shared = ["A line that many pages hold", "  a LINE that many pages hold\r", "ÉTÉ in the title line", "été in the title line",
              "short", "123456789", "1234567890", " edge of the line", "edge of the line", ""]
    rows = [(i, "\n".join(rnd.choice(shared) if rnd.random() < 0.5 else f"own line {rnd.randrange(10 ** 6)}"
                          for _ in range(rnd.randrange(1, 9)))) for i in range(1, 300)]
    return rows + [(300, None), (301, ""), (302, "\n\n"), (303, "only here only here\nonly here only here"),
                   (304, "x" * 200000 + "\n" + shared[0]), (None, shared[0]), (305, "same id, first text\n" + shared[0]),
                   (305, "same id, other text\nsame id, first text"), (306, "whole text repeats"), (307, "whole text repeats"),
                   (307, "whole text repeats")]


def test_matches_brute_force_with_any_filter_size(spark):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lines string, version int")
    for size in (1 << 20, 64 * 8):
        got = without_repeated_lines(docs.repartition(7), filter_bytes=size)
        assert got.columns == ["doc_id", "n_lines", "n_dropped", "text"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
