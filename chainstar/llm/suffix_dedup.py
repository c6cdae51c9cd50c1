"""Passages that several documents share, from a sparse suffix array.

Only suffixes that start at positions chosen by content are kept: the smallest
hash of 25 words within every 26 neighbouring positions, about one word in
fourteen. Two documents that share 50 words share such a position inside them.
Suffixes are sorted, and those with equal beginnings stand together. In small groups
each is compared with all others and extended left and right; in larger ones the
50-word windows around the beginnings are hashed, and those that two documents have
count. What covers at least 50 words is a shared passage; overlapping ones are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainstar.llm.texts import Words, mix, pieces, shingles, words

PASSAGE = 50
BEGIN = 25
SPAN = PASSAGE - BEGIN + 1
NEIGHBOURS = 8


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Smallest or largest of every ``size`` neighbouring values."""
    width, out = 1, values
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return out if width == size else pick(out[:len(out) - (size - width)], out[size - width:])


def chosen_positions(runs: np.ndarray) -> np.ndarray:
    """Positions whose value is the smallest of some ``SPAN`` neighbours.

    Within a stretch of equal values every ``SPAN``-th is enough. Texts with fewer
    positions than that can't hold a passage.
    """
    if len(runs) < SPAN:
        return np.zeros(0, np.int64)
    least = _sliding(runs, SPAN, np.minimum)
    padded = np.concatenate([np.zeros(SPAN - 1, np.uint64), least, np.zeros(SPAN - 1, np.uint64)])
    chosen = _sliding(padded, SPAN, np.maximum) == runs
    place = np.arange(len(runs))
    same = np.concatenate([[False], runs[1:] == runs[:-1]])
    first = np.maximum.accumulate(np.where(same, 0, place))
    return np.flatnonzero(chosen & ((place - first) % SPAN == 0))


def suffixes(w: Words, runs: np.ndarray, bounds: np.ndarray, text: int):
    """Keys, positions and the coded words after and before each chosen suffix's beginning."""
    own = runs[bounds[text]:bounds[text + 1]]
    at = chosen_positions(own)
    codes = (mix(w.hashes[w.bounds[text]:w.bounds[text + 1]], 9) >> np.uint64(48)).astype(np.uint16)
    codes[codes == 0] = 1
    padded = np.concatenate([np.zeros(SPAN, np.uint16), codes, np.zeros(SPAN, np.uint16)])
    after = padded[at[:, None] + SPAN + BEGIN + np.arange(SPAN)]
    before = padded[at[:, None] + SPAN - 1 - np.arange(SPAN)]
    return own[at], at, np.concatenate([after, before], 1)


def _suffix_rows(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                w = words(piece)
                runs, bounds = shingles(w, BEGIN)
                found = [suffixes(w, runs, bounds, i) for i in range(len(piece))]
                counts = [len(f[0]) for f in found]
                if sum(counts):
                    around = np.concatenate([f[2] for f in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                         batch.column("doc_id").take(pa.array(piece.first + np.repeat(np.arange(len(piece)), counts))),
                         pa.array(np.concatenate([f[1] for f in found]).astype(np.int32)),
                         pa.FixedSizeBinaryArray.from_buffers(
                             pa.binary(4 * SPAN), len(around), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())],
                        ["key", "doc_id", "at", "around"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, f"key long, doc_id {kind}, at int, around binary")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the rows of two arrays; 0 ends a text."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def _groups(batches):
    """Batches of sorted suffixes, dealt anew so that no key is split between two lists."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if held and (cut or held[-1].column("key")[0].as_py() != key[0]):
            yield [*held, batch.slice(0, cut)]
            held = []
        elif cut:
            yield [batch.slice(0, cut)]
        held.append(batch.slice(cut))
    if held:
        yield held


def _surroundings(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("around")
    if not len(column):
        return np.zeros((0, 2 * SPAN), np.uint16)
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint16)[first // 2:][:len(column) * 2 * SPAN].reshape(-1, 2 * SPAN)


def _beginnings(codes: np.ndarray) -> np.ndarray:
    """Hashes of the first 0 to 25 codes of every row, one row per length; 0 past a text's end."""
    out = np.ones((SPAN, len(codes)), np.uint64)
    for size in range(1, SPAN):
        code = codes[:, size - 1]
        out[size] = np.where((code == 0) | (out[size - 1] == 0), 0, mix(out[size - 1] + code, 11) | np.uint64(1))
    return out


def _shared_windows(key: np.ndarray, doc: np.ndarray, around: np.ndarray):
    """How far the 50-word windows that two documents share reach left and right of each suffix."""
    after, before = _beginnings(around[:, :SPAN]), _beginnings(around[:, SPAN:])
    left, right = np.zeros(len(key), np.int64), np.full(len(key), -1)
    for b in range(SPAN):
        r = SPAN - 1 - b
        rows = np.flatnonzero((before[b] != 0) & (after[r] != 0))
        if not len(rows):
            continue
        window = mix(mix(before[b][rows], 12) + after[r][rows], 13) ^ key[rows].view(np.uint64)
        order = np.argsort(window)
        rows, window = rows[order], window[order]
        first = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        several = np.minimum.reduceat(doc[rows], first) != np.maximum.reduceat(doc[rows], first)
        rows = rows[np.repeat(several, np.diff(np.append(first, len(rows))))]
        left[rows] = np.maximum(left[rows], b)
        right[rows] = np.maximum(right[rows], r)
    return left, right


def _compare(kind: str):
    """Compare sorted suffixes that begin alike; yields covered spans."""
    def run(batches):
        for group in _groups(batches):
            key, at = (np.concatenate([b.column(c).to_numpy() for b in group]) for c in ("key", "at"))
            names = pa.concat_arrays([b.column("doc_id") for b in group])
            doc = names.dictionary_encode().indices.to_numpy()
            around = np.concatenate([_surroundings(b) for b in group])
            n = len(key)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(first, n))
            large = np.repeat(sizes > NEIGHBOURS + 1, sizes)
            left, right = np.zeros(n, np.int64), np.full(n, -1)
            for step in range(1, min(NEIGHBOURS, n - 1) + 1):
                i = np.flatnonzero((key[step:] == key[:-step]) & (doc[step:] != doc[:-step]) & ~large[step:])
                j = i + step
                r = _common(around[i, :SPAN], around[j, :SPAN])
                b = _common(around[i, SPAN:], around[j, SPAN:])
                good = r + b + BEGIN >= PASSAGE
                for rows in (i[good], j[good]):
                    np.maximum.at(right, rows, r[good])
                    np.maximum.at(left, rows, b[good])
            if large.any():
                left[large], right[large] = _shared_windows(key[large], doc[large], around[large])
            rows = np.flatnonzero(right >= 0)
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(rows)), pa.array(at[rows] - left[rows], pa.int64()),
                     pa.array(at[rows] + BEGIN + right[rows], pa.int64())], ["doc_id", "start", "end"])
    return run, f"doc_id {kind}, start long, end long"


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 or more words that another document has too.

    Returns ``doc_id, start, end`` (words, end exclusive), joined where they overlap.
    Words are compared as written. Documents without an id are left out, as are
    repetitions within a document; rows that repeat an id count as one document.
    Words beyond the compared beginning are compared by 16-bit codes, so an end may
    rarely (about once in 65,000) lie a word too far.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = (_suffix_rows(docs).repartition("key").sortWithinPartitions("key", "around")
             .mapInArrow(*_compare(kind)).distinct())
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    return (fresh.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("passage"))
