"""Encode texts piece by piece, remembering pieces met before.

Byte-level tokenizers treat what lies between two single spaces on its own, so
a text can be cut there and each distinct piece encoded once. Natural text
repeats its words, which makes this many times faster than encoding it whole,
with the same ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np

UNIT_BYTES = 180
JOINED = 50
_SINGLE_SPACE = re.compile(r"(?<=\S)[ ](?=\S)")


class _SpaceInside(Exception):
    """A part of a text cut at every space has white space at an end."""


class Recent(dict):
    """Results of ``make`` for the keys used lately, twice ``limit`` of them at most."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self._make, self._limit, self._before = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._before = dict(self)
            self.clear()
        value = self._before.get(key)
        if value is None:
            value = self._make(key)
        self[key] = value
        return value

    def forget(self) -> None:
        self.clear()
        self._before = {}


class _Known(dict):
    """Number of each unit; ids of units met since the last ``settle`` are still missing.

    ``held`` counts about the bytes that this takes.
    """

    def __init__(self, before: _Known | None = None):
        super().__init__()
        self.before, self.held = before if before is not None else {}, 0
        self.flat, self.starts, self.sizes, self.new = array("I"), array("q"), array("i"), {}
        if before is not None:
            before.before = {}

    def __missing__(self, unit: str) -> int:
        if not unit or unit[0].isspace() or unit[-1].isspace():
            raise _SpaceInside
        old, number = self.before, len(self)
        self.starts.append(len(self.flat))
        if unit in old:
            start, size = old.starts[old[unit]], old.sizes[old[unit]]
            self.flat.extend(old.flat[start:start + size])
            self.sizes.append(size)
            self.held += UNIT_BYTES + len(unit) + 4 * size
        else:
            self.sizes.append(0)
            self.new[unit] = number
        self[unit] = number
        return number

    def settle(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        """Encode the new units; ``encode_new`` gives their ids in a row, and how many each has."""
        if not self.new:
            return
        ids, sizes = encode_new([" " + u for u in self.new])
        where = np.fromiter(self.new.values(), np.int64, len(self.new))
        np.frombuffer(self.starts, np.int64)[where] = len(self.flat) + np.cumsum(sizes) - sizes
        np.frombuffer(self.sizes, np.int32)[where] = sizes
        self.flat.frombytes(ids.astype(np.uint32).tobytes())
        self.held += UNIT_BYTES * len(sizes) + sum(map(len, self.new)) + 4 * len(ids)
        self.new = {}


class UnitEncoder:
    """Ids of texts, from a function that encodes a list of strings.

    ``special`` maps strings that stand for one id wherever they occur. Once the units
    known take about ``limit`` bytes, those not used for as long are forgotten.
    ``opens`` says of every id whether its token begins with a space. If it is given, new
    units are encoded many to a string, since each call and string has its price.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[Sequence[int]]], special: dict[str, int],
                 limit: int = 200 << 20, opens: np.ndarray | None = None):
        self._encode_all, self._special, self._limit, self._opens = encode_all, special, limit, opens
        self._parts = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.forget()

    def _encode_new(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._opens is not None:
            joined = ["".join(units[i:i + JOINED]) for i in range(0, len(units), JOINED)]
            ids = np.concatenate([np.array(i, np.uint32) for i in self._encode_all(joined)])
            starts = np.flatnonzero(self._opens[ids])
            if len(starts) == len(units):
                return ids, np.diff(starts, append=len(ids))
        found = list(self._encode_all(units))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def forget(self) -> None:
        """Free what is remembered."""
        self._known = _Known()

    def ids(self, text: str) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers."""
        return self.all_ids([text])[0]

    def all_ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; all units that are new in them are encoded in one call."""
        if not any(s in text for text in texts for s in self._special):
            return self._plain(texts)
        cut = [self._parts.split(text) for text in texts]
        plain = iter(self._plain([p for parts in cut for p in parts if p not in self._special]))
        return [np.concatenate([np.array([self._special[p]], np.uint32) if p in self._special else next(plain)
                                for p in parts]) for parts in cut]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        if self._known.held > self._limit:
            self._known = _Known(self._known)
        known = self._known
        # Strings to encode whole: what is before the first space, or all parts of a text
        # that has other white space beside a space.
        whole, codes = [], []
        for text in texts:
            first, *rest = text.split(" ")
            try:
                if first[-1:].isspace():
                    raise _SpaceInside
                code = np.fromiter(map(known.__getitem__, rest), np.int64, len(rest))
                whole.append([first])
            except _SpaceInside:
                first, *rest = _SINGLE_SPACE.split(text)
                code = np.zeros(0, np.int64)
                whole.append([first, *(" " + r for r in rest)])
            codes.append(code)
        known.settle(self._encode_new)
        heads = iter(self._encode_all([part for parts in whole for part in parts]))
        starts, known_sizes, flat = map(np.asarray, (known.starts, known.sizes, known.flat))
        out = []
        for parts, code in zip(whole, codes, strict=True):
            begin, sizes = starts[code], known_sizes[code]
            where = np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            out.append(np.concatenate([*(np.array(next(heads), np.uint32) for _ in parts), flat[where]]))
        return out
