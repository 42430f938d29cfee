"""Hashed word shingles of whole texts, computed on Arrow string buffers.

A text's words are its runs of bytes other than ASCII white space, with A-Z
lower-cased.  Its shingle set holds every run of ``width`` consecutive words;
a shorter text has its whole word sequence as its only shingle, and a text
without words has none.  Shingles are 64-bit hashes.

The work is vectorised over the bytes of many texts at once.  Word hashes come
from prefix sums of a polynomial over the bytes (arithmetic modulo 2**64,
where an odd base has an inverse), so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK_BYTES = 1 << 18
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to ``n``; only the common chunk size is kept."""
    if n <= 2 * _CHUNK_BYTES:
        n = 2 * _CHUNK_BYTES
        if n in _powers:
            return _powers[n]
    made = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (_BASE, _INVERSE))
    if n == 2 * _CHUNK_BYTES:
        _powers[n] = made
    return made


def _chunk_shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts ``data[bounds[i]:bounds[i+1]]``, and where each text's begin."""
    rows = len(bounds) - 1
    none = np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    if not len(data):
        return none
    inside = (data != 32) & ((data < 9) | (data > 13))
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return none
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    ends_of_text = bounds[1:] - 1
    after[ends_of_text[ends_of_text >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)
    made = np.maximum(count - width + 1, np.minimum(count, 1))
    offsets = np.r_[0, np.cumsum(made)].astype(np.int64)
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], made)
    length = np.repeat(np.minimum(count, width), made)
    out = length.astype(np.uint64) * np.uint64(_BASE)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    factor = 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        out += np.where(length > k, padded[at + k], np.uint64(0)) * np.uint64(factor)
    return mix(out), offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in rising order; empty for null texts.

    Texts are taken in chunks of bounded size (a longer text is a chunk of its
    own), so memory does not grow with the batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if edges[-1] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(edges, edges[row] + _CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        hashes, at = _chunk_shingles(data[edges[row]:edges[stop]], edges[row:stop + 1] - edges[row], width)
        for i in range(stop - row):
            mine = np.sort(hashes[at[i]:at[i + 1]])
            yield mine[np.r_[True, mine[1:] != mine[:-1]]] if len(mine) > 1 else mine
        row = stop
