"""Word and byte-window hashes of Arrow text batches, computed with NumPy.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so a task's
memory depends on the block (or on one very long text), not on its input.
Hashes are polynomial prefix sums: any stretch of bytes is hashed from two
entries of one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SEED = np.random.default_rng(20240229)
_EXACT = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class PrefixHash:
    """Hashes of any stretch ``data[start:end]``; with ``fold``, A-Z count as a-z.

    Each ``turn`` gives other, independent hashes.
    """

    def __init__(self, data: np.ndarray, fold: bool = False, turn: int = 0):
        codes = np.roll(_EXACT, 31 * turn) if turn else _EXACT
        if fold:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        size = 1 << max(20, int(len(data) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, width: int) -> np.ndarray:
        """Hash of every stretch of ``width`` bytes, by its start."""
        count = max(0, len(self._sums) - width)
        return (self._sums[width:] - self._sums[:count]) * self._down[:count]


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of rows: (first row, end row, bytes, offsets of the rows in the bytes).

    A null text counts as empty. A text longer than ``limit`` is a block of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, places, body = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z folded to a-z, and the number of words before each text.

    Words are runs without space, tab, line feed, vertical tab, form feed and carriage return.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    after_gap = edge[:-1].copy()
    after_gap[1:] |= ~inside[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & after_gap)
    end = np.flatnonzero(inside & before_gap) + 1
    return mixed(PrefixHash(data, fold=True)(start, end)), np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: (text number, hash), sorted by both.

    A text of fewer than ``width`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    size = max(0, len(words) - width + 1)
    hashes = np.zeros(size, np.uint64)
    for k in range(width):
        hashes += words[k : k + size] * _PLACES[k]
    owner = np.repeat(np.arange(len(count)), count)
    whole = owner[:size] == owner[width - 1 :] if size else np.zeros(0, bool)
    texts, values = [owner[:size][whole]], [hashes[whole]]
    for n in range(1, width):
        short = np.flatnonzero(count == n)
        value = np.full(len(short), n, np.uint64)
        for k in range(n):
            value += words[first[short] + k] * _PLACES[width + k]
        texts.append(short)
        values.append(value)
    text, value = np.concatenate(texts), mixed(np.concatenate(values))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def line_hashes(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of at least ``min_chars`` characters between their outer blanks.

    Returns the text number, the line number in the text and a 128-bit hash in
    two parts, of the line without outer blanks and with A-Z folded to a-z.
    """
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    line = np.arange(len(owner)) - np.searchsorted(owner, owner)
    solid = np.flatnonzero(~_SPACE[data])
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    filled = high > low
    owner, line, start, end = owner[filled], line[filled], solid[low[filled]], solid[high[filled] - 1] + 1
    long = chars[end] - chars[start] >= min_chars
    owner, line, start, end = owner[long], line[long], start[long], end[long]
    return owner, line, mixed(PrefixHash(data, fold=True)(start, end)), mixed(PrefixHash(data, fold=True, turn=1)(start, end))
