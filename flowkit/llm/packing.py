"""Pack tokenised documents into fixed-length sequences.

The method is histogram packing by non-negative least squares:

1. Documents become token ids in one pass.  Every full window of a document is
   a sequence of its own; what is left over is a shorter piece.
2. Pieces are counted by length, rounded up to a grid.  This histogram is small
   and does not grow with the data.
3. All ways to fill a window with at most ``DEPTH`` grid lengths are listed.
   Non-negative least squares finds how often to use each, so that together
   they consume the histogram.  Repeat counts are rounded down, and what
   remains is packed greedily, longest first.
4. Pieces of each length are numbered (a distributed running count) and take
   the places of the plan in turn.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowkit.llm.prefix import running_totals
from flowkit.operators.layout import durable_checkpoint

WINDOW = 2048
GRID = 16
DEPTH = 3
END_ID = 1


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary, as packed little-endian 32-bit integers.

    A word with its leading space is always tokenised alike, so its ids are kept
    for reuse.  Texts where that does not hold (runs of spaces, special tokens)
    go through the tokenizer as a whole.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    KEPT_WORDS = 400_000
    # In scripts without spaces a "word" can be a paragraph, which hardly ever comes again.
    LONGEST_KEPT = 32

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self._whole = Tokenizer.from_file(path)
        self._special = [t["content"] for t in stored["added_tokens"]]
        as_byte = _byte_of_character()
        ranks = {bytes(as_byte[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                 if token not in self._special}
        self._plain = tiktoken.Encoding("words", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._plain.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "  " in text:
            return self._encode(text)
        first, *words = text.split(" ")
        known = self._words
        if len(known) > self.KEPT_WORDS:
            known.clear()
        rare = {}
        for word in set(words).difference(known):
            (known if len(word) <= self.LONGEST_KEPT else rare)[word] = self._encode(" " + word)
        ids = (rare[w] if w in rare else known[w] for w in words) if rare else map(known.__getitem__, words)
        return self._encode(first) + b"".join(ids)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def _piece_rows(batches: Iterator[pa.RecordBatch], path: str, window: int) -> Iterator[pa.RecordBatch]:
    encode, end = tokenizer(path), np.array([END_ID], "<u4").tobytes()
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        rows, held = [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, window):
                part = ids[4 * start:4 * (start + window)]
                rows.append((key, start, len(part) // 4, total, part))
            held += len(ids)
            if held > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """Each document's ids, closed by id 1, in pieces of ``window`` ids and one shorter rest.

    Returns ``id, start, length, doc_tokens, ids``; ids are little-endian 32-bit
    integers.  A null text counts as an empty one.  ``tokenizer_path`` must be
    readable on every executor.
    """
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        lambda batches: _piece_rows(batches, tokenizer_path, window),
        "id long, start long, length long, doc_tokens long, ids binary")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` with an active set of columns."""
    gram, goal = a.T @ a, a.T @ b
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(goal).max(initial=0.0))
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, goal - gram @ x)
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while used.any():
            at = np.flatnonzero(used)
            trial = np.linalg.lstsq(gram[np.ix_(at, at)], goal[at], rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[at] = trial
                break
            falling = trial <= 0
            step = np.min(x[at][falling] / np.maximum(x[at][falling] - trial[falling], 1e-300))
            x[at] += step * (trial - x[at])
            drop = at[falling & (x[at] <= 1e-12 * max(1.0, x.max()))]
            if not len(drop):
                drop = at[falling][:1]
            x[drop], used[drop] = 0, False
    return x


def packing_plan(histogram: dict[int, int], window: int = WINDOW, grid: int = GRID,
                 depth: int = DEPTH) -> list[tuple[list[int], int]]:
    """Sequence layouts, as grid lengths from longest to shortest, and how often to use each.

    ``histogram`` counts pieces by grid length (1 to ``window / grid``).  Every
    piece gets exactly one place.
    """
    slots = window // grid
    left = np.zeros(slots + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    plan: list[tuple[list[int], int]] = []

    def use(layout: list[int], times: int) -> None:
        if times > 0:
            np.subtract.at(left, layout, times)
            plan.append((layout, times))

    use([slots], int(left[slots]))
    present = np.flatnonzero(left)
    layouts = [[slots - sum(rest), *rest] for n in range(1, depth)
               for rest in combinations_with_replacement(range(slots // 2, 0, -1), n)
               if slots - sum(rest) >= rest[0] and left[slots - sum(rest)] and all(left[r] for r in rest)]
    if layouts and len(present):
        a = np.zeros((slots + 1, len(layouts)))
        for i, layout in enumerate(layouts):
            np.add.at(a[:, i], layout, 1)
        for layout, times in zip(layouts, non_negative_least_squares(a, left.astype(float))):
            most = min(int(left[s]) // layout.count(s) for s in set(layout))
            use(layout, min(int(times), most))
    while left.any():
        layout, space, after = [], slots, left.copy()
        while space and (fit := np.flatnonzero(after[:space + 1])).size:
            size = int(fit[-1])
            layout.append(size)
            after[size] -= 1
            space -= size
        use(layout, min(int(left[s]) // layout.count(s) for s in set(layout)))
    return plan


def pack_pieces(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("id", "start"),
                window: int = WINDOW, grid: int = GRID, depth: int = DEPTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``window`` tokens.

    Offsets in a sequence are gapless from 0.  Other columns travel along, so
    leave out large ones and join them afterwards.  ``pieces`` is read three
    times; store it first if it is expensive.  ``order`` should identify pieces:
    it fixes which piece takes which place.
    """
    sized = (pieces.withColumn("_bin", F.ceil(F.col(length) / grid).cast("int")).withColumn("_one", F.lit(1))
             .withColumn("_order", F.xxhash64(*order)))
    histogram = {r._bin: r.n for r in sized.groupBy("_bin").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, taken, first = [], dict.fromkeys(histogram, 0), 0
    for layout, times in packing_plan(histogram, window, grid, depth):
        for slot, size in enumerate(layout):
            places.append((size, taken[size], taken[size] + times, first, slot))
            taken[size] += times
        first += times
    plan = pieces.sparkSession.createDataFrame(places, "_bin int, _from long, _to long, _first long, _slot int")
    ranked = running_totals(sized, "_bin", "_order", "_one", "_rank", order)
    placed = (ranked.join(F.broadcast(plan), "_bin").where("_rank >= _from AND _rank < _to")
              .withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from")))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("long"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_sequences(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """One row per training sequence: its ids and the documents they come from.

    Returns ``sequence_id, ids, doc_ids, offsets``: the token ids (at most
    ``window``, unpadded), and for each piece its document and where it begins.
    An empty table gives no sequences.  Repeated documents are packed each time.
    """
    pieces = durable_checkpoint(token_pieces(docs, tokenizer_path, key, text, window)
                                .withColumn("piece", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("piece", "length"), order=("piece",), window=window)
    part = F.struct("offset", "id", "ids")
    return (pieces.select("piece", "id", "ids").join(places, "piece").groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.ids))").alias("ids"),
                    F.col("parts.id").alias("doc_ids"), F.col("parts.offset").alias("offsets")))
