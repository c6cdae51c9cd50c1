"""Text quality scores from a linear model on Naive Bayes features.

A text becomes a set of n-gram indicators: single words, and runs of one to
three word shapes (letter case, digits, symbols, length, repetition), which
also describe words never seen before. Each indicator is scaled by its class
log-count ratio, and a hinge-loss model is fitted by dual coordinate descent.
A logistic curve, fitted on rows that the model didn't see, turns margins into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.samples import per_class
from chainstar.llm.texts import Piece, frees_memory, mix, pieces, words

BUCKETS = 1 << 18
FOLDS = 5

_KIND = np.full(256, 64, np.uint8)
_KIND[[0x20, 9, 10, 11, 12, 13]] = 0
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 4
_KIND[128:] = 8
_KIND[list(b".,;:?!")] = 16
_KIND[list(b"#*$%&|<>")] = 32


def indicators(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of every text of a piece, and each text's bounds."""
    w = words(piece)
    n = len(w.hashes)
    counts = np.diff(w.bounds)
    text = np.repeat(np.arange(len(piece)), counts)
    size = (np.uint64(7) << np.uint64(32)) + np.log2(counts + 1).astype(np.uint64)
    found, owner = [mix(size, 11)], [np.arange(len(piece))]
    if n:
        has = np.bitwise_or.reduceat(_KIND[piece.data], w.starts).astype(np.uint64)
        first = _KIND[piece.data[w.starts]].astype(np.uint64)
        last = _KIND[piece.data[w.ends - 1]].astype(np.uint64)
        length = np.minimum(np.log2(w.ends - w.starts).astype(np.uint64), np.uint64(6))
        again = np.zeros(n, np.uint64)
        again[1:] = w.hashes[1:] == w.hashes[:-1]
        shape = mix(has | first << np.uint64(8) | last << np.uint64(16)
                    | length << np.uint64(24) | again << np.uint64(28), 12)
        found += [mix(w.hashes, 13), shape]
        owner += [text, text]
        run = shape
        for size in (2, 3):
            if n >= size:
                run = mix(run[:-1] * np.uint64(3) + shape[size - 1:], 20 + size)
                whole = text[size - 1:] == text[:n - size + 1]
                found.append(run[whole])
                owner.append(text[:n - size + 1][whole])
    key = (np.concatenate(owner).astype(np.int64) * BUCKETS
           + (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64))
    key.sort()
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    return key % BUCKETS, np.searchsorted(key, np.arange(len(piece) + 1) * BUCKETS)


@dataclass
class QualityModel:
    """Weight per feature number, its log-count ratio, and the probability curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        def total(values):
            return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])
        norm = np.sqrt(total(self.ratios[found] ** 2)) + 1e-9
        return total(self.weights[found] * self.ratios[found]) / norm + self.bias

    def scores(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(found, bounds) + self.shift,
                                        -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    """Log ratio of each feature's share among good texts to that among bad ones."""
    totals = []
    for side in (good, ~good):
        own = [r for r, g in zip(rows, side, strict=True) if g]
        counts = smooth + np.bincount(np.concatenate(own or [np.zeros(0, np.int64)]),
                                      minlength=BUCKETS)
        totals.append(np.log(counts / (len(own) + 2 * smooth)))
    return totals[0] - totals[1]


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float,
              rounds: int) -> QualityModel:
    """Dual coordinate descent for a hinge-loss linear model on scaled, unit-length rows."""
    sign = np.where(good, 1.0, -1.0)
    share = np.where(good, len(good) / max(1, 2 * good.sum()), len(good) / max(1, 2 * (~good).sum()))
    scaled = []
    for r in rows:
        x = ratios[r]
        scaled.append(x / (np.sqrt(x @ x) + 1e-9))
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], scaled[i], sign[i]
            slack = y * (weights[r] @ x + bias) - 1
            new = min(max(dual[i] - slack / (x @ x + 1), 0.0), cost * share[i])
            if new != dual[i]:
                step = (new - dual[i]) * y
                weights[r] += step * x
                bias += step
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return QualityModel(weights, ratios, bias)


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * at
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0,
             rounds: int = 20) -> QualityModel:
    """Fit on feature rows, and the probability curve on margins from five-fold cross-validation.

    The curve so rests on rows that their model has not seen, however few there are. With
    rows of one class only, or none, every text gets that class's share.
    """
    if not len(rows) or good.all() or not good.any():
        even = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0,
                            float(np.log(even / (1 - even))))
    fold = np.zeros(len(rows), np.int64)
    for side in (good, ~good):
        fold[side] = np.arange(side.sum()) % FOLDS

    def fit(own):
        some = [r for r, o in zip(rows, own, strict=True) if o]
        return fit_hinge(some, good[own], log_count_ratios(some, good[own]), cost, rounds)

    margins = np.zeros(len(rows))
    for unseen in (fold == f for f in np.unique(fold)):
        if unseen.all():
            continue
        kept = [r for r, u in zip(rows, unseen, strict=True) if u]
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in kept])])
        margins[unseen] = fit(~unseen).margins(np.concatenate(kept), bounds)
    model = fit(np.ones(len(rows), bool))
    model.slope, model.shift = fit_curve(margins, good)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit on about ``sample`` labelled documents of each class at most.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL ignored; of
    repeated ids the lowest label counts). Only the sampled ids are sent to the
    documents, which stay where they are.
    """
    marked = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")))
    chosen = per_class(marked, "good", sample)

    @frees_memory
    def run(batches):
        for batch in batches:
            rows = []
            for piece in pieces(batch.column("text")):
                found, bounds = indicators(piece)
                rows += [found[a:b].astype(np.int32).tobytes()
                         for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("good"), pa.array(rows, pa.binary())],
                ["id", "good", "found"])

    kept = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("string").alias("id"), "good", "text")
            .mapInArrow(run, "id string, good int, found binary").collect())
    kept.sort(key=lambda r: (r[0], r[2]))
    return fit_rows([np.frombuffer(r[2], np.int32).astype(np.int64) for r in kept],
                    np.array([r[1] == 1 for r in kept], bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) to every row of ``docs``.

    Empty, blank and NULL texts get the score of a text without words. A column
    of ``docs`` that is already called ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [f for f in docs.schema.fields if f.name.lower() != "score"]
    names = [f.name for f in fields]

    @frees_memory
    def run(batches):
        own = shared.value
        for batch in batches:
            scores = [own.scores(*indicators(piece)) for piece in pieces(batch.column("text"))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)],
                                             [*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*(F.col(f"`{n}`") for n in names)).mapInArrow(run, f"{schema}, score double")
