"""CRC-32 buckets of all runs of one to three words, computed on Arrow string buffers.

Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased.  A run is its words joined by one space.  The checksum of two
strings put together follows from their own checksums and the length of the
second (a linear map over bits), so runs are never built as strings: each word
is summed once and runs are combined from whole arrays of words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_SHORT = 64
_BYTE_CLASS = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _BYTE_CLASS[_low:_high + 1] = np.arange(_low, _high + 1)
_BYTE_CLASS[0x41:0x5B] = np.arange(0x61, 0x7B)


def _byte_table() -> np.ndarray:
    """What the checksum register does with each value of its lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


_STEP = _byte_table()


def _apply(maps: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``sums`` under the linear map given by its effect on each of the four bytes."""
    out = maps[0][sums & np.uint32(255)]
    for k in (1, 2, 3):
        out ^= maps[k][(sums >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def _shift_maps() -> tuple[np.ndarray, np.ndarray]:
    """Maps that append n zero bytes: for n below ``_SHORT``, and for ``_SHORT`` times each power of two."""
    state = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    near = [state]
    for _ in range(_SHORT):
        state = (state >> np.uint32(8)) ^ _STEP[state & np.uint32(255)]
        near.append(state)
    far = [near.pop()]
    for _ in range(30):
        far.append(_apply(far[-1], far[-1]))
    return np.stack(near), np.stack(far)


_NEAR, _FAR = _shift_maps()


def append(sums: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of strings put together, from those of both parts and the second part's length."""
    near = length % _SHORT
    out = _NEAR[near, 0, sums & np.uint32(255)]
    for k in (1, 2, 3):
        out ^= _NEAR[near, k, (sums >> np.uint32(8 * k)) & np.uint32(255)]
    blocks, power = length // _SHORT, 0
    while blocks.any():
        odd = np.flatnonzero(blocks & 1)
        out[odd] = _apply(_FAR[power], out[odd])
        blocks, power = blocks >> 1, power + 1
    return out ^ more


def _word_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksum of every word, byte by byte over all words at once; long words go one by one."""
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-np.minimum(lengths, _SHORT + 1), kind="stable")
    short = order[np.searchsorted(-lengths[order], -_SHORT):] if len(order) else order
    state, first, size = sums[short], starts[short], lengths[short]
    active = np.searchsorted(-size, -np.arange(1, _SHORT + 1), "right")
    for k, n in enumerate(active):
        if not n:
            break
        state[:n] = (state[:n] >> np.uint32(8)) ^ _STEP[(state[:n] ^ data[first[:n] + k]) & np.uint32(255)]
    sums[short] = state ^ np.uint32(0xFFFFFFFF)
    for i in order[:len(order) - len(short)]:
        sums[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return sums


def _chunk(data: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = len(bounds) - 1
    data = _BYTE_CLASS[data]
    inside = np.r_[False, data != 0, False]
    first_of_text = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins = inside[1:-1] & ~inside[:-2]
    begins[first_of_text] = inside[1:-1][first_of_text]
    ends = inside[1:-1] & ~inside[2:]
    last_of_text = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[last_of_text] = inside[1:-1][last_of_text]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    at = np.searchsorted(starts, bounds)
    words = np.diff(at)
    text = np.repeat(np.arange(rows), words)
    one = _word_sums(data, starts, lengths)
    spaced = append(np.full(len(one), zlib.crc32(b" "), np.uint32), one, lengths)
    two = append(one[:-1], spaced[1:], lengths[1:] + 1)
    three = append(two[:-1], spaced[2:], lengths[2:] + 1)
    pair, triple = text[:-1] == text[1:], text[:-2] == text[2:]
    runs = np.concatenate([one, two[pair], three[triple]])
    owner = np.concatenate([text, text[:-1][pair], text[:-2][triple]])
    order = np.argsort(owner, kind="stable")
    counts = words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0)
    return (runs[order] % np.uint32(buckets)).astype(np.int64), np.r_[0, np.cumsum(counts)], words


def run_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs, where each text's begin among them (and the end), and each text's number of words.

    Texts come in chunks of bounded size (a longer text is a chunk of its own).
    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if edges[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(edges, edges[row] + _CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield _chunk(data[edges[row]:edges[stop]], edges[row:stop + 1] - edges[row], buckets)
        row = stop
