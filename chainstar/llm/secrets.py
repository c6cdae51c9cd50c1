"""Find credentials in texts by pattern and by a character network.

Fixed patterns find assignments of passwords and tokens, access key ids and
long hexadecimal strings. A convolutional network then looks at every other
string of twelve or more characters, piece by piece, both with the text around it
and alone. It learns from findings labelled by hand or by the patterns, and from the
same credentials drawn anew from other alphabets, so that it knows random strings
and not only the kinds the patterns cover. Strings that no pattern caught count as
harmless only if they don't look like credentials. The threshold is the highest one
that still finds a required share of the credentials held back from training, with
the text around them hidden.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.cnn import SequenceCNN
from chainstar.llm.texts import frees_memory
from chainstar.sources.storage import new_run_dir, write_parquet

KINDS = ("assign", "access", "hex", "model")
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST)
BEFORE, INSIDE, AFTER = 24, 40, 8
MIXED = string.ascii_letters + string.digits
ALPHABETS = (string.digits + "abcdef", string.ascii_lowercase + string.digits,
             string.ascii_uppercase + string.digits, string.ascii_letters, MIXED, MIXED + "+/", MIXED + "-_")
REDRAWN = 1000

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every pattern finding, in order of start and kind."""
    out = [("assign", *m.span()) for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    for kind in ("access", "hex"):
        out += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text)]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Strings of twelve or more characters, without what the ``known`` findings cover."""
    out, known, at = [], sorted((s[1], s[2]) for s in known), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            if known[at][0] - start >= LEAST:
                out.append((start, known[at][0]))
            start = max(start, known[at][1])
            if known[at][1] > end:
                break
            at += 1
        if end - start >= LEAST:
            out.append((start, end))
    return out


def views(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of strings with their surroundings, and the number of each piece's string.

    A piece has up to 40 characters, and the next one starts 20 later, so that they
    cover the whole string. Symbols are 0 for none, 1 for other, then ASCII.
    """
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    counts = 1 + np.maximum(0, -((first + INSIDE - last) // (INSIDE // 2)))
    owner = np.repeat(np.arange(len(spans)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    end = np.minimum(first[owner] + INSIDE + number * (INSIDE // 2), last[owner])
    start = np.where(number > 0, end - INSIDE, first[owner])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.zeros(BEFORE + len(codes) + INSIDE + AFTER, np.uint8)
    padded[BEFORE:BEFORE + len(codes)] = np.where(codes < 128, codes + 2, 1)
    inside = start[:, None] + np.arange(INSIDE)
    return np.concatenate([padded[start[:, None] + np.arange(BEFORE)],
                           np.where(inside < end[:, None], padded[inside + BEFORE], 0),
                           padded[end[:, None] + BEFORE + np.arange(AFTER)]], 1), owner


def hide_around(x: np.ndarray) -> np.ndarray:
    """Views without the text before and after the string."""
    x = x.copy()
    x[:, :BEFORE] = x[:, BEFORE + INSIDE:] = 0
    return x


def redrawn(x: np.ndarray, seed: int) -> np.ndarray:
    """Views with other random strings of 16 to 40 characters in place of the credentials."""
    draw, x = np.random.default_rng(seed), x.copy()
    x[:, BEFORE:BEFORE + INSIDE] = 0
    for row in x:
        letters = np.frombuffer(ALPHABETS[draw.integers(len(ALPHABETS))].encode(), np.uint8) + 2
        size = draw.integers(16, INSIDE + 1)
        row[BEFORE:BEFORE + size] = draw.choice(letters, size)
    return x


def in_capitals(x: np.ndarray) -> np.ndarray:
    """Views with a-z as capitals."""
    return np.where((x >= ord("a") + 2) & (x <= ord("z") + 2), x - 32, x).astype(np.uint8)


def log_odds(network: SequenceCNN, x: np.ndarray) -> np.ndarray:
    """Uncalibrated log odds that a view shows a credential."""
    p = network.probabilities(x).astype(np.float64).clip(1e-12)
    return np.log(p[:, 1]) - np.log(p[:, 0])


@dataclass
class SecretModel:
    """Network, calibration and threshold; without a network only the patterns count."""

    network: SequenceCNN | None
    threshold: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that a view shows a credential.

        The text around it can only raise it: harmless words next to a credential
        don't hide it.
        """
        score = np.maximum(log_odds(self.network, x), log_odds(self.network, hide_around(x)))
        return chance(score, self.slope, self.offset)

    def spans(self, text: str) -> list[Span]:
        """All findings of a text."""
        return self.all_spans([text])[0]

    def all_spans(self, texts: list[str]) -> list[list[Span]]:
        """All findings of each text; the model adds only spans apart from the patterns'."""
        found = [pattern_spans(text) for text in texts]
        if self.network is None:
            return found
        free, seen, owners = [], [], []
        for i, text in enumerate(texts):
            own = candidates(text, found[i])
            if own:
                x, owner = views(text, own)
                seen.append(x)
                owners.append(owner + len(free))
                free += [(i, *c) for c in own]
        if free:
            hit = self.probabilities(np.concatenate(seen)) >= self.threshold
            for n in np.unique(np.concatenate(owners)[hit]):
                i, start, end = free[n]
                found[i].append(("model", start, end))
        return [sorted(f, key=lambda s: (s[1], KINDS.index(s[0]))) for f in found]


def pattern_findings(docs: DataFrame) -> DataFrame:
    """Findings labelled by the patterns: ``view, secret`` of every string in ``docs``.

    ``secret`` is true for the credentials that the patterns find, without the words
    that announce them, and NULL for other strings: the patterns don't know those.
    """
    @frees_memory
    def run(batches):
        for batch in batches:
            seen, secret = [np.zeros((0, BEFORE + INSIDE + AFTER), np.uint8)], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = pattern_spans(text)
                keys = {PATTERNS["assign"].match(text, a, b).span(2) if k == "assign" else (a, b)
                        for k, a, b in base}
                for own, label in ((sorted(k for k in keys if k[1] - k[0] >= LEAST), True),
                                   (candidates(text, base), None)):
                    if own:
                        seen.append(views(text, own)[0])
                        secret += [label] * len(seen[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in np.concatenate(seen)], pa.binary()),
                 pa.array(secret, pa.bool_())], ["view", "secret"])
    return docs.select("text").mapInArrow(run, "view binary, secret boolean")


def chance(score, slope: float, offset: float):
    """Probability for uncalibrated log odds."""
    return 1 / (1 + np.exp(-slope * score - offset))


def calibration(score: np.ndarray, target: np.ndarray, count: np.ndarray,
                weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log odds into probabilities (Platt scaling).

    Each score stands for ``count`` findings, and ``weight`` is that of all of them together.
    """
    total = np.bincount(target, count, minlength=2)
    goal = np.where(target == 1, (total[1] + 1) / (total[1] + 2), 1 / (total[0] + 2))
    x = np.stack([score, np.ones(len(score))], 1)

    def loss(w):
        z = x @ w
        return float(weight @ (np.logaddexp(0, z) - goal * z))

    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ at)))
        slope = x.T @ (weight * (p - goal))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step /= 2
        at = at - step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def view_rows(column) -> np.ndarray:
    """Stored views as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)


def with_redrawn(own: np.ndarray, copies: int) -> np.ndarray:
    """``copies`` of each credential, and as many random strings in their place."""
    own = np.repeat(own, copies, 0)
    return np.concatenate([own, redrawn(own, zlib.crc32(own.tobytes()))])


def lesson(harmless: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views to learn from and their classes: harmless strings, a quarter of them also in
    capitals, and the credentials ``own`` with random strings like them."""
    own = with_redrawn(own, -(-REDRAWN // len(own)))
    seen = np.concatenate([harmless, in_capitals(harmless[::4]), own])
    return seen, np.repeat([0, 1], [len(seen) - len(own), len(own)])


def train_on_all(network: SequenceCNN, rows: DataFrame, spare: np.ndarray) -> SequenceCNN:
    """``network`` trained further on every one of ``rows`` (``view, credential``).

    Each task goes over its own rows, and the resulting weights are averaged by the number
    of rows. ``spare`` credentials serve where a task meets none.
    """
    shared = rows.sparkSession.sparkContext.broadcast((network, spare))

    @frees_memory
    def run(batches):
        start, spare = shared.value
        own, count = start.with_weights(start.weights()), 0
        for batch in batches:
            x, credential = view_rows(batch.column("view")), np.array(batch.column("credential").to_pylist(), bool)
            if len(x):
                seen, kind = lesson(x[~credential], x[credential] if credential.any() else spare)
                seen[1::2] = hide_around(seen[1::2])
                own.go_over(seen, kind)
                count += len(x)
        if count:
            weights = own.weights().astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)),
                                              pa.array(weights * count),
                                              pa.array(np.full(len(weights), count, np.int64))], ["place", "total", "n"])

    parts = rows.select("view", "credential").mapInArrow(run, "place int, total double, n long")
    mean = parts.groupBy("place").agg((F.sum("total") / F.sum("n")).alias("weight")).collect()
    return network.with_weights(np.array([r[1] for r in sorted(mean)])) if mean else network


def score_counts(network: SequenceCNN, rows: DataFrame, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of all ``rows`` without the text around them: score, class and count, by score.

    Scores are rounded down to 1/64, so the list is short however many rows there are.
    Random strings are counted along with the credentials.
    """
    shared = rows.sparkSession.sparkContext.broadcast(network)

    @frees_memory
    def run(batches):
        for batch in batches:
            x, credential = view_rows(batch.column("view")), np.array(batch.column("credential").to_pylist(), bool)
            own = with_redrawn(x[credential], copies)
            score = log_odds(shared.value, hide_around(np.concatenate([x[~credential], own])))
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(score * 64) / 64),
                                              pa.array(np.repeat([0, 1], [len(score) - len(own), len(own)]))],
                                             ["score", "kind"])

    found = (rows.select("view", "credential").mapInArrow(run, "score double, kind long")
             .groupBy("score", "kind").count().collect())
    score, kind, count = np.array(sorted(found), float).reshape(-1, 3).T
    return score, kind.astype(int), count


def least_score(counts: tuple[np.ndarray, np.ndarray, np.ndarray], recall: float) -> float:
    """The highest score that ``recall`` of the counted credentials reach."""
    score, kind, count = counts
    score, count = score[kind == 1], count[kind == 1]
    return float(score[np.searchsorted(np.cumsum(count), (1 - recall) * count.sum(), "right")])


def mark_doubtful(rows: DataFrame, judges: dict[int, tuple[SequenceCNN, float]]) -> DataFrame:
    """Add ``doubtful``: whether an unknown string scores like a credential with its half's judge."""
    shared = rows.sparkSession.sparkContext.broadcast(judges)

    @frees_memory
    def run(batches):
        for batch in batches:
            x, half = view_rows(batch.column("view")), np.array(batch.column("half").to_pylist(), int)
            unknown, doubtful = np.array(batch.column("secret").is_null()), np.zeros(len(x), bool)
            for own, (network, least) in shared.value.items():
                at = np.flatnonzero(unknown & (half == own))
                doubtful[at] = log_odds(network, hide_around(x[at])) >= least
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(doubtful)], [*batch.schema.names, "doubtful"])

    return rows.mapInArrow(run, rows.withColumn("doubtful", F.lit(False)).schema)


def fit_secrets(findings: DataFrame, start: int = 4000, recall: float = 0.98,
                steps: int = 400) -> SecretModel:
    """Fit on all findings; ``secret`` is true, false, or NULL where nobody knows.

    A network gets its first weights from about ``start`` credentials and as many other
    strings; then it is trained on every finding. A quarter of both kinds is held back.
    Unknown strings are first judged by a network that was fitted without them; those
    that score like credentials are left out, the others count as harmless. The threshold
    is the highest that finds ``recall`` of all held-back credentials and of random
    strings like them, with the text around them hidden. During training that text is
    hidden for half of the findings, and harmless strings are also shown in capitals,
    which are rare in most texts. Probabilities are calibrated on everything held back.
    A single credential serves both for training and for the threshold.
    Without any credential, or without any other string, there is nothing to tell
    apart, and only the patterns count.
    """
    spark = findings.sparkSession
    place = F.pmod(F.xxhash64("view"), F.lit(1 << 30))
    base = new_run_dir(spark, "secret-findings")
    known = write_parquet(findings.where("view is not null").groupBy("view").agg(F.max("secret").alias("secret"))
                          .select("view", "secret", F.coalesce("secret", F.lit(False)).alias("credential"),
                                  (place % 4 == 2).alias("held"), (place.bitwiseAND(4) / 4).cast("int").alias("half")),
                          f"{base}/known")
    counted = {(r[0], r[1]): r[2] for r in known.groupBy("credential", "held").count().collect()}
    sizes = {kind: counted.get((kind, True), 0) + counted.get((kind, False), 0) for kind in (True, False)}
    if not sizes[True] or not sizes[False]:
        return SecretModel(None)
    # A kind that is all held back, or not at all, serves for both.
    both = [kind for kind in (True, False) if len({h for k, h in counted if k == kind}) == 1]
    serves = F.col("credential").isin(both) if both else F.lit(False)
    known = known.withColumns({"trains": ~F.col("held") | serves, "checks": F.col("held") | serves})
    share = F.when(F.col("credential"), min(1.0, start / sizes[True])).otherwise(min(1.0, start / sizes[False]))
    first = sorted(known.where(F.col("trains") & (place / float(1 << 30) < share)).collect(), key=lambda r: bytes(r[0]))
    spare = known.where("trains and credential").limit(1).collect() if not any(r.credential for r in first) else []

    def stack(rows):
        return np.frombuffer(b"".join(bytes(r[0]) for r in rows), np.uint8).reshape(-1, BEFORE + INSIDE + AFTER)

    own = stack([*spare, *(r for r in first if r.credential)])

    def fit(rows, use):
        seen, kind = lesson(stack([r for r in first if not r.credential and use(r)]), own)
        network = SequenceCNN(130, 2, (3, 5), 12).fit(np.concatenate([seen, hide_around(seen)]), np.tile(kind, 2), steps)
        return train_on_all(network, rows.where("trains"), own)

    checks = known.where("checks and credential")
    copies = -(-REDRAWN // (sizes[True] if True in both else counted[True, True]))
    judges = {}
    for half in (0, 1):
        rest = known.where(F.col("secret").isNotNull() | (F.col("half") != half))
        if not rest.where("trains and not credential").isEmpty():
            network = fit(rest, lambda r: r.secret is not None or r.half != half)
            judges[half] = network, least_score(score_counts(network, checks, copies), recall)
    judged = write_parquet(mark_doubtful(known, judges), f"{base}/judged")
    clear = judged.where("not doubtful")
    if clear.where("trains and not credential").isEmpty():
        clear = judged
    left_out = {bytes(r[0]) for r in judged.where(F.col("doubtful") & (place / float(1 << 30) < share)).select("view").collect()}
    network = fit(clear, lambda r: clear is judged or bytes(r[0]) not in left_out)
    counts = score, kind, count = score_counts(network, clear.where("checks"), copies)
    weight = np.array([sizes[False], sizes[True]]) / np.maximum(1, np.bincount(kind, count, minlength=2))
    slope, offset = calibration(score, kind, count, count * weight[kind])
    return SecretModel(network, float(chance(least_score(counts, recall), slope, offset)), slope, offset)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, text, findings`` for every row of ``docs``.

    ``findings`` is an array of ``kind, start, end`` in code points, end exclusive,
    ordered by start and kind. NULL texts count as empty and have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @frees_memory
    def run(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
                     for spans in shared.value.all_spans([t or "" for t in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)],
                                             ["doc_id", "text", "findings"])

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_kind}, text string, "
             "findings array<struct<kind:string,start:int,end:int>>")


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """Replace every found span by ``mark``; spans that touch or overlap share one mark."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start > at or not out:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``docs`` with every found credential replaced by ``[SECRET]``; NULL texts stay NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    @frees_memory
    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = shared.value.all_spans([t or "" for t in texts])
            texts = [redact(t, spans) if spans else t for t, spans in zip(texts, found, strict=True)]
            columns = dict(zip(names, batch.columns, strict=True))
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)
