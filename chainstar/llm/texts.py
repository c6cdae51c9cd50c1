"""Words of a batch of texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. Working on the
UTF-8 buffer of an Arrow column keeps the cost per byte at a few nanoseconds
and needs no Python string per word. Texts are handled in pieces of about a
megabyte (or one text, if it is longer), so memory doesn't depend on the size
of an Arrow batch.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((salt * 0xD1B54A32D192ED03 + _STEP) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def frees_memory(run: Callable) -> Callable:
    """Make a ``mapInArrow`` function give freed memory back to the system when it ends.

    Spark keeps its Python workers for later tasks. Arrow and the C library would hold
    what a task has freed, in every idle worker of an executor.
    """
    @functools.wraps(run)
    def tidy(batches):
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)
    return tidy


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1 << 12)


@dataclass
class Piece:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(self)``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a piece. Text ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut an Arrow string column into pieces of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Piece(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def words(piece: Piece, lower: bool = False) -> Words:
    """Hash every word of a piece; ``lower`` folds A-Z to a-z first."""
    data = _LOWER[piece.data] if lower else piece.data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = piece.offsets[(piece.offsets > 0) & (piece.offsets < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    ends = np.flatnonzero(stops) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(piece) + 1, np.int64))
    lengths = ends - starts
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    letters = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = np.add.reduceat(_BYTE[data[letters]] * powers[place], first)
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, piece.offsets))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, in text order, and each text's bounds in them.

    A text with fewer words, but at least one, gives one hash of its whole
    sequence; a text without words gives none.
    """
    counts = np.diff(w.bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(bounds[-1], np.uint64)
    full = counts >= size
    if len(w.hashes) >= size and full.any():
        span = len(w.hashes) - size + 1
        runs = w.hashes[:span] * _PLACE[0]
        for j in range(1, size):
            runs += w.hashes[j:j + span] * _PLACE[j]
        where = np.arange(made[full].sum()) + np.repeat(
            w.bounds[:-1][full] - (np.cumsum(made[full]) - made[full]), made[full])
        out[np.repeat(full, made)] = runs[where]
    for i in np.flatnonzero((counts > 0) & ~full):
        own = w.hashes[w.bounds[i]:w.bounds[i + 1]]
        out[bounds[i]] = (own * _PLACE[:len(own)]).sum() + np.uint64(len(own))
    return mix(out, size), bounds
