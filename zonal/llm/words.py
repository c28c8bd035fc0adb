"""Words and word windows of many texts at once, hashed with numpy.

Texts arrive as Arrow string columns, whose bytes lie in one buffer.  Both word
rules used here separate words by ASCII bytes only, so they work on UTF-8 bytes
without decoding.  Word hashes are prefix polynomials modulo 2^64: any word's
hash follows from two entries of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class WordRule(NamedTuple):
    """``inside[b]``: byte b belongs to a word; ``fold[b]``: b with A-Z lower-cased."""

    inside: np.ndarray
    fold: np.ndarray


def word_rule(separators: bytes) -> WordRule:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return WordRule(inside, fold)


SPACED = word_rule(b" \t\n\v\f\r")
ALPHANUMERIC = word_rule(
    bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123))
)


class Words(NamedTuple):
    """The words of a block of texts: text number, byte span and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        step = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers[:n], _inverses[:n]


def text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields the number of the first text, the run's bytes and the offsets of its
    texts (one more than texts).  A null text is empty; one longer than
    ``max_bytes`` makes a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        stop = min(max(stop, first + 1), len(column))
        low, high = offsets[first], offsets[stop]
        yield first, data[low:high], offsets[first : stop + 1] - low
        first = stop


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """The words of a block of texts, in order."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = rule.inside[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[filled] = inside[filled]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((rule.fold[data].astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashes)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        weight = np.uint64(pow(_BASE, i + 2, 1 << 64))
        total += words[i : i + count] * weight
    return mix(total)
