"""Words of whole texts as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are handled in groups of about a quarter of a megabyte, so that numpy works on long
arrays while memory, some hundred times a group's bytes, stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from lanewatch.llm.kept import kept

# Bytes of text that numpy works on at a time, if no text is longer.
GROUP_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

_RNG = np.random.Generator(np.random.PCG64(20240501))
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RNG.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    make = lambda size: (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
    return kept("powers", lambda: make(2 * GROUP_BYTES)) if n <= 2 * GROUP_BYTES else make(n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, one after another.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, which holds all texts with one line
    break between them; ``text_start[i]`` is where text ``i`` begins there.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray
    text_start: np.ndarray


def words_of(texts: list[bytes], lower: bool = False) -> Words:
    """Find and hash the words of ``texts``; ``lower`` folds A-Z first."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    inside = np.empty(len(data) + 1, dtype=np.int8)
    inside[0] = 0
    np.logical_not(_SEPARATOR[data], out=inside[1:].view(bool))
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _power_tables(len(data) + 1)
    total = np.cumsum(_BYTE_CODE[data] * up[: len(data)])
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    code = mix((total[end - 1] - before) * down[start]) | np.uint64(1)
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return Words(data, start, end, code, np.searchsorted(start, text_start), text_start)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and their bounds by text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n, counts = len(words.code), np.diff(words.bounds)
    padded = np.concatenate([words.code, np.zeros(width, dtype=np.uint64)])
    runs = np.maximum(counts - width + 1, np.minimum(counts, 1))
    owner_end = np.repeat(words.bounds[1:], counts)
    value = np.zeros(n, dtype=np.uint64)
    at = np.arange(n)
    for k in range(width):
        part = padded[k : k + n] * _PLACE[k]
        if k:
            part[at + k >= owner_end] = 0
        value += part
    keep = at < np.repeat(words.bounds[:-1] + runs, counts)
    return mix(value[keep]), np.concatenate([[0], np.cumsum(runs)])


def grouped(rows: Iterable[tuple], size_of, limit: int = GROUP_BYTES) -> Iterator[list[tuple]]:
    """Cut a stream of rows into lists of about ``limit`` bytes of text."""
    group: list[tuple] = []
    size = 0
    for row in rows:
        group.append(row)
        size += size_of(row)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
