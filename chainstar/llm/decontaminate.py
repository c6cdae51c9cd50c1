"""Find short benchmark items inside long documents.

An item is a set of word shingles, a document a much larger one, so their
similarity says little. Documents are therefore searched in windows whose size
follows that of the items: items fall into size classes, and a class looks at
overlapping windows of about twice its size. The smallest hash values of a
window and of an item then agree often enough for 64 hash functions to find
every item that is there (the chance to miss one is below two in a million).
What they find is decided by exact containment in the whole document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.texts import frees_memory, pieces, shingles, words

SMALLEST = 16
FUNCTIONS = 64
_FACTORS = (np.random.default_rng(99).integers(1, 2**62, FUNCTIONS, dtype=np.uint64)
            * np.uint64(2) + np.uint64(1))
_TABLE = 1 << 16


@dataclass
class SizeClass:
    """Items of one size class: which of them have a value as their smallest hash."""

    stride: int
    filter: np.ndarray = field(default_factory=lambda: np.zeros((FUNCTIONS, _TABLE), bool))
    owners: list[dict[int, list[int]]] = field(default_factory=lambda: [{} for _ in range(FUNCTIONS)])

    def add(self, item: int, own: np.ndarray) -> None:
        for f, value in enumerate((own[None] * _FACTORS[:, None]).min(1)):
            self.filter[f, int(value) & (_TABLE - 1)] = True
            self.owners[f].setdefault(int(value), []).append(item)


class ItemIndex:
    """Searchable shingle sets of a block of items."""

    def __init__(self, texts: list[str | None], size: int, share: float):
        self.size, self.share = size, share
        self.sets: list[np.ndarray] = []
        self.classes: dict[int, SizeClass] = {}
        self.single: dict[int, list[int]] = {}
        for piece in pieces(pa.array(texts, pa.string())):
            found, bounds = shingles(words(piece, lower=True), size)
            self.sets += [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for item, own in enumerate(self.sets):
            if len(own) > SMALLEST // 2:
                stride = SMALLEST
                while stride < len(own):
                    stride *= 2
                self.classes.setdefault(stride, SizeClass(stride)).add(item, own)
            else:
                for value in own.tolist():
                    self.single.setdefault(value, []).append(item)
        self.values = np.array(sorted(self.single), np.uint64)

    def candidates(self, found: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text number and item that share a smallest hash value."""
        out = set()
        if len(self.values) and len(found):
            near = np.minimum(np.searchsorted(self.values, found), len(self.values) - 1)
            for i in np.flatnonzero(self.values[near] == found):
                text = int(np.searchsorted(bounds, i, "right")) - 1
                out.update((text, item) for item in self.single[int(found[i])])
        if not self.classes or not len(found):
            return out
        counts = np.diff(bounds)
        blocks = -(-counts // SMALLEST)
        text = np.repeat(np.arange(len(counts)), blocks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = bounds[:-1][text] + nth * SMALLEST
        least = np.stack([np.minimum.reduceat(found * f, starts) for f in _FACTORS])
        stride = SMALLEST
        while stride <= max(self.classes):
            if stride > SMALLEST:
                first = np.flatnonzero(nth % 2 == 0)
                least = np.minimum.reduceat(least, first, 1)
                text, nth = text[first], nth[first] // 2
            if stride in self.classes:
                self._look_up(self.classes[stride], least, text, out)
            stride *= 2
        return out

    @staticmethod
    def _look_up(items: SizeClass, least: np.ndarray, text: np.ndarray, out: set) -> None:
        window = least.copy()
        same = text[1:] == text[:-1]
        window[:, :-1][:, same] = np.minimum(least[:, :-1], least[:, 1:])[:, same]
        low = (window & np.uint64(_TABLE - 1)).astype(np.int64)
        for f, i in zip(*np.nonzero(np.take_along_axis(items.filter, low, 1)), strict=True):
            for item in items.owners[f].get(int(window[f, i]), ()):
                out.add((int(text[i]), item))

    def matches(self, column: pa.Array):
        """Row number, item and number of shared shingles of every contained item."""
        for piece in pieces(column):
            found, bounds = shingles(words(piece, lower=True), self.size)
            by_text: dict[int, list[int]] = {}
            for text, item in self.candidates(found, bounds):
                by_text.setdefault(text, []).append(item)
            for text, items in sorted(by_text.items()):
                own = np.sort(found[bounds[text]:bounds[text + 1]])
                for item in sorted(items):
                    wanted = self.sets[item]
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    shared = int((own[at] == wanted).sum())
                    if shared >= self.share * len(wanted):
                        yield piece.first + text, item, shared


def _blocks(docs: DataFrame, items: DataFrame, share: float, size: int, block: int):
    """Broadcast the ``(ids, index)`` pairs of each block of about ``block`` items.

    Items of fewer than ``size`` words have an index of their own for each length, so
    that a short item is looked up as a run of just its words.
    """
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // block))
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        if own:
            own.sort(key=lambda r: (str(r[0]), r[1] or ""))
            by_size: dict[int, list] = {}
            for r in own:
                by_size.setdefault(min(len((r[1] or "").encode().split()) or size, size), []).append(r)
            yield docs.sparkSession.sparkContext.broadcast(
                [([r[0] for r in some], ItemIndex([r[1] for r in some], length, share))
                 for length, some in sorted(by_size.items())])


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.8, size: int = 5,
               block: int = 20_000) -> DataFrame:
    """Every document that contains ``share`` or more of an item's shingles.

    ``items`` has ``item_id`` and ``text``. It is searched in blocks of about
    ``block`` items, each small enough to send to every task; ``docs`` is read
    once a block and never shuffled. Returns ``doc_id, item_id, n_shingles,
    n_shared``, one row per row of ``docs`` and contained item. Words are compared
    with A-Z lower-cased. An item of fewer than ``size`` words is found wherever all
    its words follow each other; items and texts without words match nothing.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString()
                       for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, n_shingles long, n_shared long"
    out = docs.sparkSession.createDataFrame([], schema)
    for shared in _blocks(docs, items, share, size, block):
        out = out.union(docs.select("doc_id", "text").mapInArrow(_search(shared), schema))
    return out


def _search(shared):
    @frees_memory
    def run(batches):
        for batch, (names, index) in ((b, i) for b in batches for i in shared.value):
            found = list(index.matches(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([r[0] for r in found], pa.int64())),
                 pa.array([names[r[1]] for r in found], pa.array(names).type),
                 pa.array([len(index.sets[r[1]]) for r in found], pa.int64()),
                 pa.array([r[2] for r in found], pa.int64())],
                ["doc_id", "item_id", "n_shingles", "n_shared"])
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8, size: int = 5,
                      block: int = 20_000) -> DataFrame:
    """``docs`` without the rows in which ``find_items`` finds an item; no row moves."""
    def clean(shared):
        @frees_memory
        def run(batches):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for _, index in shared.value:
                    keep[[r[0] for r in index.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))
        return run

    schema = docs.schema
    for shared in _blocks(docs, items, share, size, block):
        docs = docs.mapInArrow(clean(shared), schema)
    return docs
