"""Product quantisation of vectors with exact, tree-accelerated k-means.

Vectors are cut into equal parts, and each part is replaced by the nearest entry of
a small codebook for its position. To fit the codebooks, each task keeps metric trees
over the parts of a few thousand vectors, built from the middle out: about √n anchors
take over the points nearest to them, are split again below and merged pairwise above.
Every ball caches the sum and count of its points. In each round a ball inherits the
entries that can still be nearest to some point of its parent and strikes out those
that a closer entry beats throughout the ball. Once one is left, the whole ball goes to
it by its cached sum, without a look at its points.

All arithmetic that decides is done in integers, so results don't depend on how the
vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.vectors import is_whole, matrix, scaled_floor, width_of
from chainstar.sources.storage import new_run_dir, write_parquet

SCALE = 4096
BLOCK = 4096
LEAF = 48
_FAR = np.iinfo(np.int64).max
# Rounding of the square roots below stays far under this share.
_SAFE = 1 + 1e-9


@dataclass(frozen=True)
class Shape:
    """How vectors are cut, and how many entries a part position has."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every integer point to every entry."""
    return ((points * points).sum(1)[:, None] - 2 * points @ entries.T
            + (entries * entries).sum(1)[None, :])


def _from(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return (apart * apart).sum(1)


def _anchors(points: np.ndarray, most: int) -> np.ndarray:
    """Owner of each point after placing up to ``most`` anchors.

    Each new anchor is the point farthest from its own one. Points closer to their
    anchor than half the way to the new one can't change hands and aren't looked at.
    """
    pivots, owner, far = [0], np.zeros(len(points), np.int64), _from(points, points[0])
    while len(pivots) < most:
        new = int(far.argmax())
        if not far[new]:
            break
        between = _from(points[pivots], points[new])
        unsure = np.flatnonzero(4 * far > between[owner])
        there = _from(points[unsure], points[new])
        nearer = there < far[unsure]
        owner[unsure[nearer]], far[unsure[nearer]] = len(pivots), there[nearer]
        pivots.append(new)
    return owner


def _merged(balls: list, sums: np.ndarray, counts: np.ndarray, radii: np.ndarray):
    """Join balls pairwise, always the two with the smallest common ball, into one tree."""
    centres = sums / counts[:, None]
    size = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2)) + radii[:, None] + radii[None]
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        a, b = min(a, b), max(a, b)
        balls[a] = (balls[a], balls[b])
        radii[a] = size[a, b] / 2
        sums[a] += sums[b]
        counts[a] += counts[b]
        centres[a] = sums[a] / counts[a]
        size[b], size[:, b] = np.inf, np.inf
        others = np.isfinite(size[a])
        size[a, others] = (np.sqrt(((centres[others] - centres[a]) ** 2).sum(1))
                           + radii[others] + radii[a])
        size[others, a] = size[a, others]
    return balls[0]


def _tree(points: np.ndarray, rows: np.ndarray):
    """Nested pairs of balls over some rows of ``points``; a leaf is an array of rows."""
    if len(rows) <= LEAF:
        return rows
    mine = points[rows]
    owner = _anchors(mine, max(2, int(len(rows) ** 0.5)))
    if not owner.any():
        return rows
    order = np.argsort(owner, kind="stable")
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    groups = np.split(order, starts[1:])
    sums = np.add.reduceat(mine[order], starts).astype(np.float64)
    counts = np.diff(np.append(starts, len(rows))).astype(np.float64)
    radii = np.array([np.sqrt(_from(mine[g], s / c).max())
                      for g, s, c in zip(groups, sums, counts, strict=True)])
    return _merged([_tree(points, rows[g]) for g in groups], sums, counts, radii)


@dataclass
class Forest:
    """The trees of all part positions over the vectors of one block.

    ``points`` holds the parts position by position, each in the order of its tree's
    leaves; ``rows`` the vector each comes from. Ball ``i`` covers the points from
    ``start[i]`` to ``end[i]`` at position ``part[i]`` and has the children ``left[i]``
    and ``right[i]``, or -1. The first balls are the roots.
    """

    points: np.ndarray
    rows: np.ndarray
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    @property
    def centres(self) -> np.ndarray:
        return self.sums // (self.end - self.start)[:, None]


def grow_forest(vectors: np.ndarray, parts: int) -> Forest:
    """Trees over the parts of some integer vectors, one a row."""
    n, width = len(vectors), vectors.shape[1] // parts
    split = np.ascontiguousarray(vectors.reshape(n, parts, width).transpose(1, 0, 2))
    trees = [_tree(p, np.arange(n)) for p in split]
    waiting = [(p, p, tree) for p, tree in enumerate(trees)]
    part, left, right = list(range(parts)), [-1] * parts, [-1] * parts
    inner, leaves = [], []
    while waiting:
        ball, p, tree = waiting.pop()
        if isinstance(tree, tuple):
            left[ball], right[ball] = len(part), len(part) + 1
            inner.append(ball)
            for child in tree:
                waiting.append((len(part), p, child))
                part.append(p)
                left.append(-1)
                right.append(-1)
        else:
            leaves.append((p, ball, tree))
    leaves = _in_tree_order(leaves, left, right, parts)
    rows = np.concatenate([tree for _, _, tree in leaves])
    points = split[np.repeat([p for p, _, _ in leaves], [len(t) for _, _, t in leaves]), rows]
    start, end, at = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64), 0
    for _, ball, tree in leaves:
        start[ball], end[ball], at = at, at + len(tree), at + len(tree)
    for ball in reversed(inner):
        start[ball] = min(start[left[ball]], start[right[ball]])
        end[ball] = max(end[left[ball]], end[right[ball]])
    running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, 0)])
    sums = running[end] - running[start]
    centres = sums // (end - start)[:, None]
    radius = np.array([np.sqrt(_from(points[a:b], c).max()) for a, b, c in zip(start, end, centres, strict=True)])
    return Forest(points, rows, np.array(part), start, end, np.array(left), np.array(right), sums, radius)


def _in_tree_order(leaves: list, left: list[int], right: list[int], parts: int) -> list:
    """Leaves from left to right, so that the points of every ball lie together."""
    by_ball, out = {leaf[1]: leaf for leaf in leaves}, []
    for root in range(parts):
        waiting = [root]
        while waiting:
            ball = waiting.pop()
            if ball in by_ball:
                out.append(by_ball[ball])
            else:
                waiting += [right[ball], left[ball]]
    return out


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions from each start to its end."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)


def owners(forest: Forest, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Assign all points to the nearest entry of ``books[part, entry]``, ties to the first.

    Yields numbers of balls that one entry owns as a whole, or of single points, with
    their entry, and whether they are balls.
    """
    entries, centres = books.shape[1], forest.centres
    balls = np.arange(books.shape[0])
    allowed = np.ones((len(balls), entries), bool)
    while len(balls):
        best = np.zeros(len(balls), np.int64)
        for p in np.unique(forest.part[balls]):
            here = np.flatnonzero(forest.part[balls] == p)
            may = allowed[here]
            away = np.where(may, squared_distances(centres[balls[here]], books[p]), _FAR)
            first = best[here] = away.argmin(1)
            apart = np.sqrt(squared_distances(books[p], books[p]))[first]
            lead = away - away.min(1)[:, None]
            reach = 2 * _SAFE * forest.radius[balls[here]][:, None] * apart
            equal_later = (apart == 0) & (np.arange(entries) > first[:, None])
            allowed[here] = may & ~(lead > reach) & ~equal_later
        whole = (allowed.sum(1) == 1) | (forest.radius[balls] == 0)
        yield balls[whole], best[whole], True
        leaf = ~whole & (forest.left[balls] < 0)
        if leaf.any():
            yield *_nearest(forest, balls[leaf], allowed[leaf], books), False
        split = ~whole & ~leaf
        balls = np.concatenate([forest.left[balls[split]], forest.right[balls[split]]])
        allowed = np.concatenate([allowed[split], allowed[split]])


def _nearest(forest, balls, allowed, books) -> tuple[np.ndarray, np.ndarray]:
    """Points of some leaves and the nearest entry of each that its leaf allows."""
    sizes = forest.end[balls] - forest.start[balls]
    points, part = _spans(forest.start[balls], forest.end[balls]), np.repeat(forest.part[balls], sizes)
    allowed = np.repeat(allowed, sizes, 0)
    best = np.zeros(len(points), np.int64)
    for p in np.unique(part):
        here = part == p
        away = squared_distances(forest.points[points[here]], books[p])
        best[here] = np.where(allowed[here], away, _FAR).argmin(1)
    return points, best


def entry_totals(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the points that each entry owns."""
    sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    per_part = len(forest.rows) // books.shape[0]
    for which, entry, are_balls in owners(forest, books):
        if are_balls:
            part, own = forest.part[which], forest.sums[which]
            many = forest.end[which] - forest.start[which]
        else:
            part, own, many = which // per_part, forest.points[which], 1
        np.add.at(sums, (part, entry), own)
        np.add.at(counts, (part, entry), many)
    return sums, counts


def nearest_entries(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of each vector's parts, and its squared distances summed over the parts."""
    parts, per_part = books.shape[0], len(forest.rows) // books.shape[0]
    codes, errors = np.zeros((per_part, parts), np.uint8), np.zeros(per_part, np.int64)
    for which, entry, are_balls in owners(forest, books):
        if are_balls:
            entry = np.repeat(entry, forest.end[which] - forest.start[which])
            which = _spans(forest.start[which], forest.end[which])
        part, row = which // per_part, forest.rows[which]
        codes[row, part] = entry
        np.add.at(errors, row, _from(forest.points[which], books[part, entry]))
    return codes, errors


_ARRAYS = {"points": "int", "rows": "int", "part": "int", "start": "int", "end": "int",
           "left": "int", "right": "int", "sums": "long", "radius": "double"}
_TYPES = {"int": np.int32, "long": np.int64, "double": np.float64}


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def grow_forests(vectors: DataFrame, shape: Shape) -> DataFrame:
    """One row per block of vectors: their ids and labels, and the arrays of their forest."""
    width = width_of(vectors, "embedding")
    if width % shape.parts:
        raise ValueError(f"vectors of {width} numbers can't be cut into {shape.parts} equal parts")
    limit = int((2.0**60 / max(width, 1)) ** 0.5 / 4)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                forest = grow_forest(scaled_floor(matrix(part.column("embedding"), width), SCALE, limit),
                                     shape.parts)
                arrays = [pa.array(getattr(forest, name).ravel().astype(_TYPES[kind]))
                          for name, kind in _ARRAYS.items()]
                yield pa.RecordBatch.from_arrays(
                    [_one_list(a) for a in (part.column("vec_id"), part.column("label"), *arrays)],
                    ["vec_id", "label", *_ARRAYS])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")} | _ARRAYS
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, ", ".join(f"{name} array<{kind}>" for name, kind in kinds.items()))


def _forests(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, Forest]]:
    """The forests of a batch, with their places in it."""
    for i in range(batch.num_rows):
        own = {name: batch.column(name)[i].values.to_numpy() for name in _ARRAYS}
        for name in ("points", "sums"):
            own[name] = own[name].reshape(-1, width).astype(np.int64)
        yield i, Forest(**own)


def fit_codebooks(forests: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries of ``books[part, entry]`` to the mean of their points, ``rounds`` times.

    Means are rounded down; an entry without points stays. The driver receives only the
    totals of the entries.
    """
    parts, entries, width = books.shape

    def totals(books):
        def run(batches):
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, forest in _forests(batch, width):
                    own = entry_totals(forest, books)
                    sums += own[0]
                    counts += own[1]
            place = np.arange(books.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))],
                ["place", "sum", "count"])
        return forests.select(*_ARRAYS).mapInArrow(run, "place int, sum long, count long")

    for _ in range(rounds):
        moved = books.copy().ravel()
        for row in totals(books).groupBy("place").agg(F.sum("sum"), F.sum("count")).collect():
            if row[2]:
                moved[row[0]] = row[1] // row[2]
        books = moved.reshape(parts, entries, width)
    return books


def encode_forests(forests: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector, ``code`` with two hex digits a part."""
    def run(batches):
        for batch in batches:
            for i, forest in _forests(batch, books.shape[2]):
                codes, errors = nearest_entries(forest, books)
                digits = codes.tobytes().hex()
                step = 2 * books.shape[0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[i].values, batch.column("label")[i].values,
                     pa.array([digits[a:a + step] for a in range(0, len(digits), step)], pa.string()),
                     pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = {name: forests.schema[name].dataType.elementType.simpleString() for name in ("vec_id", "label")}
    return forests.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, shape: Shape = Shape()) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)``, and the codebooks they refer to.

    Components become ``floor(4096 * component)``. Each codebook starts with the parts of
    the smallest ids, repeated ids in the order of their vectors, NULL ids last; with
    fewer vectors than entries it is shorter. Vectors that are NULL or hold NULL, NaN or
    infinity are left out. The codebooks are integers ``[part, entry, position]``. Vectors
    of different lengths, or that can't be cut evenly, are an error.
    """
    if shape.entries > 256:
        raise ValueError("a code has two hex digits a part, so 256 entries at most")
    kept = vectors.select("vec_id", "label", "embedding").where(is_whole("embedding"))
    forests = write_parquet(grow_forests(kept, shape), f"{new_run_dir(vectors.sparkSession, 'vector-codes')}/forests")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(shape.entries).collect()
    start = np.floor(np.array([r["embedding"] for r in first], np.float64) * SCALE).astype(np.int64)
    books = start.reshape(len(first), shape.parts, -1).transpose(1, 0, 2) if first else np.zeros(
        (shape.parts, 0, 0), np.int64)
    books = fit_codebooks(forests, books, shape.rounds if books.size else 0)
    return encode_forests(forests, books), books
