"""Language identification with a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes; the network names the
language of each, and the text gets the language with the highest mean
probability over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.cnn import SequenceCNN
from chainstar.llm.samples import per_class
from chainstar.llm.texts import Piece, pieces

WINDOW = 192
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True


def windows(piece: Piece, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length byte windows of all texts, zero-padded, and the text each belongs to."""
    sizes = np.diff(piece.offsets)
    counts = -(-sizes // width)
    owner = np.repeat(np.arange(len(piece)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = piece.offsets[:-1][owner] + nth * width
    at = begin[:, None] + np.arange(width)
    inside = at < piece.offsets[1:][owner][:, None]
    data = piece.data if len(piece.data) else np.zeros(1, np.uint8)
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0), owner


@dataclass
class LanguageModel:
    languages: list[str]
    network: SequenceCNN | None

    def predict(self, piece: Piece) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability for every text of a piece."""
        mean = np.ones((len(piece), max(1, len(self.languages))))
        if self.network is not None:
            mean[:] = 0
            x, owner = windows(piece)
            if len(owner):
                begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                sums = np.add.reduceat(self.network.probabilities(x), begins, 0)
                mean[owner[begins]] = sums / np.diff(np.append(begins, len(owner)))[:, None]
        plain = np.concatenate([[0], np.cumsum(_LETTER[piece.data])])[piece.offsets]
        names, best = [], mean.argmax(1)
        for i, letters in enumerate(np.diff(plain) > 0):
            if not letters:
                own = piece.data[piece.offsets[i]:piece.offsets[i + 1]].tobytes()
                letters = any(c.isalpha() for c in own.decode("utf-8", "replace"))
            names.append(self.languages[best[i]] if letters and self.languages else UNKNOWN)
        return names, np.clip(np.where([n == UNKNOWN for n in names], 0.0, mean.max(1)), 0, 1)


def fit_language(docs: DataFrame, sample: int = 1500, steps: int = 500) -> LanguageModel:
    """Fit on about ``sample`` documents at most of each non-NULL ``lang``.

    From each chosen document up to eight evenly spaced windows are used.
    With one language only, every text gets it; with none, ``und``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def run(batches):
        for batch in batches:
            lang, data = [], []
            names = batch.column("lang").to_pylist()
            for piece in pieces(batch.column("text")):
                x, owner = windows(piece)
                for i in range(len(piece)):
                    own = np.flatnonzero(owner == i)
                    own = own[np.unique(np.linspace(0, len(own) - 1, 8).astype(int))] if len(own) else own
                    lang += [names[piece.first + i]] * len(own)
                    data += [x[j].tobytes() for j in own]
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(data, pa.binary())],
                                             ["lang", "data"])

    rows = per_class(known, "lang", sample).mapInArrow(run, "lang string, data binary").collect()
    rows.sort()
    languages = sorted({r[0] for r in rows})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    x = np.stack([np.frombuffer(r[1], np.uint8) for r in rows])
    target = np.array([languages.index(r[0]) for r in rows])
    return LanguageModel(languages, SequenceCNN(256, len(languages)).fit(x, target, steps))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    NULL texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for piece in pieces(batch.column("text"), 1 << 18):
                own, score = shared.value.predict(piece)
                names += own
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
