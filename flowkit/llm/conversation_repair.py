"""Find faults in conversations and repair each by its cheapest edits.

A conversation is well formed when it is empty or has an optional system turn
followed by user and assistant turns in alternation.  Each turn may be kept,
deleted or given another role, and empty turns may be inserted.  Iterative-deepening A*
finds the edits: a depth-first search tries them in alphabetical order under a
cost bound that rises until a path is accepted, and remembers from which states
it failed.  The first path accepted is thus the cheapest, and the first in
alphabetical order among equals.

A search only sees a block of up to ``BLOCK`` turns, once for each pair of
states before and after it.  Results of neighbouring blocks are joined level by
level, which gives the same path as one search over the whole: of two equally
cheap edits of the same turns between the same states, neither is the beginning
of the other.  A conversation of any length is so spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowkit.operators.layout import durable_checkpoint
from flowkit.operators.ordering import row_index

BLOCK = 64
VISIBLE = r"[^\x20\x09-\x0D]"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# States of a repaired conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
_KEPT = {("s", START): AFTER_SYSTEM, ("u", START): AFTER_USER, ("u", AFTER_SYSTEM): AFTER_USER,
         ("u", AFTER_ASSISTANT): AFTER_USER, ("a", AFTER_USER): AFTER_ASSISTANT}

_NAMES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

# A turn is written as one letter: its role's initial (o for others), capital if truncated; x if it must go.
MUST_GO = "x"


def _wanted(state: int) -> int:
    """The state after a turn whose role can be chosen."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of ``goals``; None if none do."""
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        least[i] = least[i + 1] + (2 if turn == MUST_GO or turn.isupper() else 1 if turn == "o" else 0)
    if START in goals and len(goals) == 1 and start != START:
        return None
    if AFTER_SYSTEM in goals and len(goals) == 1 and (start > AFTER_SYSTEM or start == START and
                                                      "s" not in turns and "S" not in turns):
        return None
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def search(i: int, state: int, left: int) -> bool:
        if left < least[i] or failed.get((i, state), -1) >= left:
            return False
        if i == n and state in goals:
            return True
        turn = turns[i] if i < n else None
        steps = [(DELETE, i + 1, state, 0)] if turn else []
        steps.append((INSERT, i, _wanted(state), 0))
        if turn and turn != MUST_GO:
            extra = TRUNCATED_COST if turn.isupper() else 0
            kept = _KEPT.get((turn.lower(), state))
            if kept is not None:
                steps.append((KEEP, i + 1, kept, extra))
            steps.append((REROLE, i + 1, _wanted(state), extra))
        for edit, then, reached, extra in steps:
            path.append(edit)
            if search(then, reached, left - COSTS[edit] - extra):
                return True
            path.pop()
        failed[i, state] = left
        return False

    bound = least[0]
    while not search(0, start, bound):
        bound += 1
    return bound, "".join(path)


def join_edits(left: list, right: list) -> list:
    """The cheapest ``(start, end, cost, edits)`` through two neighbouring stretches."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start, middle, cost, edits in left:
        for begin, end, more, then in right:
            if begin == middle:
                found = cost + more, edits + then
                if (start, end) not in best or found < best[start, end]:
                    best[start, end] = found
    return [(*ends, *found) for ends, found in best.items()]


_PATHS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("cost", "long").add("edits", "string"))


def _block_paths(turns: str, first: bool, last: bool) -> list:
    paths = []
    for start in (START,) if first else range(4):
        for goals in (COMPLETE,) if last else [(s,) for s in range(4)]:
            found = cheapest_edits(turns, start, goals)
            if found:
                paths.append((start, goals[-1], *found))
    return paths


def _as_paths(rows: list) -> pa.Array:
    names = ("start", "end", "cost", "edits")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    return pa.array([[dict(zip(names, p)) for p in paths] for paths in rows], kind)


@F.arrow_udf(_PATHS)
def _search_blocks(turns: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    return _as_paths([_block_paths(*row) for row in zip(turns.to_pylist(), first.to_pylist(), last.to_pylist())])


@F.arrow_udf(_PATHS)
def _join_blocks(stretches: pa.Array) -> pa.Array:
    joined = []
    for parts in stretches.to_pylist():
        parts = [[tuple(p.values()) for p in part] for part in parts]
        while len(parts) > 1:
            parts = [join_edits(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        joined.append(parts[0])
    return _as_paths(joined)


def _join_level(blocks: DataFrame, *group) -> DataFrame:
    """One row of paths for each group of neighbouring blocks."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "paths"))), lambda b: b["paths"])
    joined = blocks.groupBy(*group).agg(parts.alias("parts"))
    return joined.withColumn("paths", _join_blocks("parts")).drop("parts")


def _last_visible(text: Column) -> Column:
    return F.substring(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), -1, 1)


def _plain(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(key).alias("key"), F.col(order).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text"))


def _in_order(digest: Column) -> list[Column]:
    return [F.col("key").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), digest]


def repair_plans(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair it.

    Returns ``key, gaps, blank, duplicate, truncated, illegal, cost, audit``, one
    row per conversation; other columns are left out.  Turns are taken by
    ``order``, nulls first; ties by role, then by a digest of the text.  Null
    roles and texts count as one space.  Rows without a key are one conversation.

    ``gaps`` counts the missing numbers between the lowest and highest turn.  A
    turn is blank without visible characters, else a duplicate if its role and
    text came earlier, else truncated if its last visible character ends no
    sentence; only the first of these counts.  ``illegal`` counts neighbours
    whose roles may not follow each other.  Blank and duplicate turns must be
    deleted; keeping a truncated one costs extra.
    """
    digest = F.unhex(F.sha2("text", 256))
    ending = _last_visible(F.col("text"))
    light = _plain(turns, key, order, role, text).select(
        "key", "turn", "role", digest.alias("digest"), (ending == "").alias("blank"),
        (~ending.isin(".", "!", "?")).alias("open"))
    placed = durable_checkpoint(row_index(light, _in_order(F.col("digest")), "at"))
    firsts = placed.groupBy("key", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    duplicate = ~F.col("blank") & F.col("new").isNull()
    truncated = ~F.col("blank") & F.col("new").isNotNull() & F.col("open")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    marked = durable_checkpoint(placed.join(firsts, "at", "left").select(
        "key", "turn", "at", "blank", duplicate.alias("duplicate"), truncated.alias("truncated"), known.alias("initial"),
        F.when(F.col("blank") | duplicate, MUST_GO).when(truncated, F.upper(known)).otherwise(known).alias("letter")))
    after = marked.select((F.col("at") + 1).alias("at"), F.col("key").alias("_key"), F.col("initial").alias("_before"))
    illegal = marked.select("at", "key", "initial").join(after, "at").where(
        F.col("key").eqNullSafe(F.col("_key")) & ~F.concat("_before", "initial").isin("su", "ua", "au"))
    illegal = illegal.groupBy("key").agg(F.count(F.lit(1)).alias("illegal"))
    distinct = marked.groupBy("key", "turn").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    report = distinct.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    report = durable_checkpoint(report.join(illegal.withColumnRenamed("key", "_key"),
                                            F.col("key").eqNullSafe(F.col("_key")), "left").drop("_key"))
    blocks = marked.groupBy("key", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda t: t["letter"]), "")
        .alias("letters"), F.min("at").alias("low"), F.max("at").alias("high"))
    bounds = report.select(F.col("first").alias("low"), F.lit(True).alias("opens")), \
        report.select(F.col("last").alias("high"), F.lit(True).alias("closes"))
    blocks = blocks.join(bounds[0], "low", "left").join(bounds[1], "high", "left").select(
        "key", "block", _search_blocks("letters", F.col("opens").isNotNull(), F.col("closes").isNotNull()).alias("paths"))
    longest = report.agg(F.max(F.col("last") - F.col("first"))).first()[0] or 0
    span = longest // BLOCK + 2
    while span > BLOCK:
        blocks = _join_level(blocks, "key", F.floor(F.col("block") / BLOCK).alias("block"))
        span = span // BLOCK + 2
    best = _join_level(blocks, "key").select(F.col("key").alias("_key"), F.array_min(
        F.transform("paths", lambda p: F.struct(p["cost"], p["edits"]))).alias("best"))
    return report.join(best, F.col("key").eqNullSafe(F.col("_key"))).select(
        F.col("key").alias(key), "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"),
        F.col("best.cost").alias("cost"), F.col("best.edits").alias("audit"))


def _repaired(turns: DataFrame, plans: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """``(key, step, role, text)`` of all repaired turns, each conversation whole and in order within a partition."""
    rows = _plain(turns, key, order, role, text).withColumn("digest", F.unhex(F.sha2("text", 256)))
    heads = plans.select(F.col(key).alias("key"), F.col("audit").alias("edits"))
    stream = heads.unionByName(rows, allowMissingColumns=True).repartition("key").sortWithinPartitions(
        F.col("key").asc_nulls_first(), F.col("edits").asc_nulls_last(), *_in_order(F.col("digest"))[1:])
    kind = turns.schema[key].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, step = "", 0, START, 0
        for batch in batches:
            made = []

            def add(owner, shown: str, said: str) -> None:
                nonlocal step
                made.append((owner, step, shown, said))
                step += 1

            def inserted(owner) -> None:
                nonlocal at, state
                while at < len(edits) and edits[at] == INSERT:
                    state, at = _wanted(state), at + 1
                    add(owner, _NAMES[state], "")

            for owner, plan, said_by, said in zip(*(batch.column(c).to_pylist() for c in ("key", "edits", "role", "text"))):
                if plan is not None:
                    edits, at, state, step = plan, 0, START, 0
                    inserted(owner)
                    continue
                chosen, at = edits[at], at + 1
                if chosen == KEEP:
                    state = _KEPT[said_by[0], state]
                    add(owner, said_by, said)
                elif chosen == REROLE:
                    state = _wanted(state)
                    add(owner, _NAMES[state], said)
                inserted(owner)
            columns = list(zip(*made)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("key").type, pa.int64(), pa.string(),
                                                          pa.string()))], ["key", "step", "role", "text"])

    return stream.select("key", "edits", "role", "text").mapInArrow(edit, f"key {kind}, step long, role string, text string")


def repaired_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The repaired conversations: ``key, step, role, text`` with steps from 0.

    ``plans`` comes from ``repair_plans`` over the same ``turns``.  Inserted turns
    are empty.  A conversation of which no turn is left has no rows.
    """
    return _repaired(turns, plans, key, order, role, text).select(F.col("key").alias(key), "step", "role", "text")


def repaired_digests(turns: DataFrame, plans: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines ``role:text``: ``key, sha256``.

    A conversation's turns stream through one task, since this digest depends on
    all that came before; the task holds one batch of them at a time.
    """
    kind = turns.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, done = batch.column("key").to_pylist(), []
            for owner, step, said_by, said in zip(keys, *(batch.column(c).to_pylist() for c in ("step", "role", "text"))):
                if step == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = owner, hashlib.sha256()
                running.update(f"{'' if step == 0 else chr(10)}{said_by}:{said}".encode())
            yield _digest_rows(done, batch.schema.field("key").type)
            last_type = batch.schema.field("key").type
        if running:
            yield _digest_rows([(current, running.hexdigest())], last_type)

    found = _repaired(turns, plans, key, order, role, text).mapInArrow(digest, f"key {kind}, sha256 string")
    return plans.select(key).join(found, F.col(key).eqNullSafe(F.col("key")), "left").select(
        key, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("sha256"))


def _digest_rows(rows: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "sha256"])
