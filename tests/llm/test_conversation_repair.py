import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from flowkit.llm import conversation_repair
from flowkit.llm.conversation_repair import repair_plans, repaired_digests, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def _brute_force(turns):
    """Faults and cheapest edits of one conversation (role, text), by uniform-cost search over whole edit strings."""
    blank = duplicate = truncated = 0
    seen, kinds = set(), []
    for turn in turns:
        if not turn[1].strip(SPACE):
            blank += 1
            kinds.append("gone")
        elif turn in seen:
            duplicate += 1
            kinds.append("gone")
        elif turn[1].strip(SPACE)[-1] not in ".!?":
            truncated += 1
            kinds.append("cut")
        else:
            kinds.append("")
        seen.add(turn)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, made = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        free = [("user", "u"), ("assistant", "a")]
        steps = [(5, "I", i, r, (name, "")) for name, r in free]
        if i < len(turns):
            steps.append((2, "D", i + 1, None, None))
            if kinds[i] != "gone":
                more = 5 if kinds[i] == "cut" else 0
                steps.append((more, "K", i + 1, turns[i][0][:1], turns[i]))
                steps += [(more + 1, "R", i + 1, r, (name, turns[i][1])) for name, r in free]
        for extra, edit, then, r, shown in steps:
            if r is None:
                heapq.heappush(heap, (cost + extra, audit + edit, then, last, made))
            elif r and r in follows[last]:
                heapq.heappush(heap, (cost + extra, audit + edit, then, r, (*made, shown)))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (blank, duplicate, truncated, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit), made


def _made_up_turns():
    """Invented chat turns with every kind of fault."""
    rnd = random.Random(11)
    rows = []
    for conv in range(120):
        for turn in range(rnd.randrange(1, 9) if conv else 150):
            role = rnd.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            text = rnd.choice([f"Turn {rnd.randrange(30)}.", "Yes!", "Why? ", "cut off he", "", None, " \n", "そうですか"])
            rows.append((conv if conv != 5 else None, turn * rnd.choice([1, 1, 1, 2]) if rnd.random() < 0.95 else None, role, text))
    return rows + rows[200:230]


@pytest.mark.parametrize("block", [64, 3])
def test_plans_and_repairs_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rows = _made_up_turns()
    frame = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, at int")
    plans = repair_plans(frame).cache()
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    fixed = defaultdict(list)
    for r in sorted(repaired_turns(frame, plans).collect(), key=lambda r: r["step"]):
        fixed[r["conv_id"]].append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in repaired_digests(frame, plans).collect()}
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, role or (" " if role is None else ""), " " if text is None else text))
    assert set(got) == set(groups) == set(digests)
    for conv, turns in groups.items():
        turns.sort(key=lambda t: (*t[:3], hashlib.sha256(t[3].encode()).digest()))
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults, made = _brute_force([t[2:] for t in turns])
        assert got[conv] == (gaps, *faults), conv
        assert fixed[conv] == list(made)
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = repair_plans(none)
    assert plans.collect() == [] and repaired_turns(none, plans).collect() == []
