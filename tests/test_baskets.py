"""Percentiles, items held together and steps in turn, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

from flowkit.operators.aggregate import exact_percentiles
from flowkit.operators.baskets import first_in_turn, items_together


def test_percentiles_are_values_that_occur(spark):
    rng = random.Random(1)
    rows = [("hot", round(rng.lognormvariate(3, 2) * rng.choice((1, 1, 1, -1)), 2)) for _ in range(3000)]
    rows += [("few", float(v)) for v in range(99)] + [("ties", 5.0)] * 99 + [("ties", 7.0)]
    rows += [("odd", v) for v in (math.inf, -math.inf, 0.0, -0.0, 1e-300)] + [("one", 3.5), (None, 1.0)]
    of_key = defaultdict(list)
    for key, value in rows:
        of_key[key].append(value)

    def smallest(values, percent):
        values = sorted(values)
        return next(v for i, v in enumerate(values) if sum(x <= v for x in values[i:]) * 100 + i * 100 >= percent * len(values))

    got = exact_percentiles(spark.createDataFrame(rows, "key string, price double"), "key", "price", {"low": 1, "mid": 50, "high": 99})
    want = {k: tuple(smallest(v, p) for p in (1, 50, 99)) for k, v in of_key.items() if k}
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert want["ties"] == (5.0, 5.0, 5.0) and want["few"] == (0.0, 49.0, 98.0)


def test_items_together(spark):
    rng = random.Random(2)
    rows = [(f"p{rng.randrange(60)}", rng.choice("abcdefghé\U0001f600￮")) for _ in range(300)]
    rows += rows[:50] + [("alone", "a"), ("nothing", None), (None, "a"), (None, "b")]
    held = defaultdict(set)
    for owner, item in rows:
        if owner:
            held[owner] |= {item} - {None}
    count = lambda *items: sum(set(items) <= s for s in held.values())
    want = {(a, b): (count(a, b), count(a), count(b), count(a, b) * len(held) / (count(a) * count(b)))
            for a, b in combinations(sorted(set().union(*held.values())), 2) if count(a, b)}
    got = items_together(spark.createDataFrame(rows, "who string, what string"), "who", "what").collect()
    assert len(got) == len(want)
    for r in got:
        both = want[r["item_a"], r["item_b"]]
        assert tuple(r)[2:5] == both[:3] and math.isclose(r["lift"], both[3])


def test_steps_count_only_after_the_step_before(spark):
    at = lambda m: dt.datetime(2024, 5, 1) + dt.timedelta(minutes=m)
    rows = [("all", "buy", 0), ("all", "view", 1), ("all", "cart", 1), ("all", "cart", 3), ("all", "buy", 3), ("all", "buy", 9),
            ("all", "view", 5), ("no cart", "view", 1), ("no cart", "buy", 2), ("no view", "cart", 1), ("no view", "buy", 2),
            ("", "view", 4), ("", "Cart", 5), (None, "view", 1)]
    events = spark.createDataFrame([(k, s, at(m)) for k, s, m in rows * 2], "key string, action string, at timestamp")
    got = first_in_turn(events, "key", "action", "at", {"viewed": "view", "carted": "cart", "bought": "buy"})
    assert got.columns == ["key", "viewed", "carted", "bought"]
    assert {tuple(r) for r in got.collect()} == {
        ("all", at(1), at(3), at(9)), ("no cart", at(1), None, None), ("", at(4), None, None)}
    assert first_in_turn(events.limit(0), "key", "action", "at", {"viewed": "view", "carted": "cart"}).count() == 0
