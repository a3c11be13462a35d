"""Hashes of the words of many texts at once, computed on Arrow buffers.

A text column arrives in a task as one buffer of UTF-8 bytes. The hash of a
word is a polynomial in its bytes, read off running sums over the buffer, so a
batch costs a few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes of text handled at a time; a longer single text is handled whole.
BLOCK_BYTES = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        _cache["up"], _cache["down"] = _powers(FACTOR, size), _powers(INVERSE, size)
    return _cache["up"], _cache["down"]


def _hash_block(data: np.ndarray, ends: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts lying end to end in ``data``, and words per text."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    # A word starts where the byte before is a space or belongs to another text.
    before = np.empty(len(data) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[ends] = True
    start = np.flatnonzero(inside & (~before[:-1] | breaks[:-1]))
    after = np.append(inside[1:], False) if len(inside) else inside
    stop = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
    counts = np.diff(np.searchsorted(start, np.concatenate(([0], ends))))
    return hashes, counts


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, words per row) for consecutive blocks of rows.

    Words lie between ASCII white space; ``lower`` hashes A to Z as a to z. A
    null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        upto = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        upto = min(max(upto, row + 1), len(texts))
        ends = offsets[row + 1 : upto + 1] - offsets[row]
        hashes, counts = _hash_block(data[offsets[row] : offsets[upto]], ends, lower)
        yield row, hashes, counts
        row = upto


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by doubling.

    Runs of 1, 2, 4, ... values are hashed from pairs of shorter runs; two
    overlapping runs of the last such length make up any other length.
    """
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    run, out = 1, hashes
    while run * 2 <= length:
        out, run = mix(out[: len(out) - run] * FACTOR + out[run:]), run * 2
    if run < length:
        out = mix(out[: len(hashes) - length + 1] * FACTOR + out[length - run :])
    return out
