"""Byte-pair encoding in linear time, and decoding.

Greedy merging has one result for every prefix of a word, and its last token is
the only vocabulary entry ending there that can follow the last token of the
rest. So a word is encoded left to right: an automaton lists the tokens that
end at each position, a test on neighbouring tokens picks the right one, and
following the kept tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chainstar.llm.texts import frees_memory
from chainstar.llm.units import Recent, UnitEncoder

WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NEVER = 1 << 60
# What an encoder remembers of late: bytes of units, and numbers of words and of token pairs.
UNIT_MEMORY = 40 << 20
_WORDS = 50_000
_PAIRS = 100_000


def byte_letters() -> list[str]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TokenTexts:
    """Decoder for a byte-level vocabulary."""

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int]):
        back = {c: b for b, c in enumerate(byte_letters())}
        texts = [b""] * (max([*vocabulary.values(), *special.values()], default=0) + 1)
        for token, i in vocabulary.items():
            texts[i] = bytes(back[c] for c in token)
        for token, i in special.items():
            texts[i] = token.encode()
        self.sizes = np.array([len(t) for t in texts])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        ids = np.asarray(ids, np.int64)
        sizes = self.sizes[ids]
        where = np.repeat(self._starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self._bytes[where + np.arange(len(where))].tobytes().decode("utf-8", "replace")


class BytePairCodec(TokenTexts):
    """Encoder and decoder for a byte-level vocabulary with ranked merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 special: dict[str, int]):
        super().__init__(vocabulary, special)
        self._made = [-1] * len(self.sizes)
        self._halves: list[tuple[int, int] | None] = [None] * len(self._made)
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self._halves[whole] is not None or max(self._made[i] for i in pair) >= rank:
                raise ValueError(f"merge {rank} doesn't build a new token from earlier ones")
            self._rank[pair] = self._made[whole] = rank
            self._halves[whole] = pair
        self._ends = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._ends.add_word(token, i)
        self._ends.make_automaton()
        self._letters = {b: ord(c) for b, c in enumerate(byte_letters())}
        self._lengths = self.sizes.tolist()
        self._fits = Recent(lambda pair: self._follows(*divmod(pair, len(self._made))), _PAIRS)
        self._words = Recent(self.encode_word, _WORDS)
        self._units = UnitEncoder(lambda parts: map(self._encode_part, parts), special, UNIT_MEMORY)

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens again.

        While each grows from its bytes, the pieces at the border change with
        the rank of their next merge. A merge across the border comes first if
        its rank is lower; of equal merges the leftmost comes first.
        """
        a, a_until, lefts = left, _NEVER, []
        while True:
            lefts.append((a, a_until))
            if self._halves[a] is None:
                break
            a, a_until = self._halves[a][1], self._made[a]
        b, b_until, rights = right, _NEVER, []
        while True:
            rights.append((b, b_until))
            if self._halves[b] is None:
                break
            b, b_until = self._halves[b][0], self._made[b]
        while lefts and rights:
            (a, a_until), (b, b_until) = lefts[-1], rights[-1]
            across = self._rank.get((a, b), _NEVER)
            if across < a_until and across <= b_until:
                return False
            (lefts if a_until <= b_until else rights).pop()
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word of the split pattern."""
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._letters)
        fits, lengths, span = self._fits, self._lengths, len(self._made)
        last = [-1] * len(text)
        for end, token in self._ends.iter(text):
            if last[end] < 0:
                start = end - lengths[token]
                if start >= 0 and not fits[last[start] * span + token]:
                    continue
                last[end] = token
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= lengths[last[end]]
        return tuple(out[::-1])

    def _encode_part(self, part: str) -> list[int]:
        words, ids = self._words, []
        for word in WORD.findall(part):
            ids += words[word] if len(word) < 16 else self.encode_word(word)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of special tokens become their ids."""
        return self._units.ids(text)

    def forget(self) -> None:
        """Free what was remembered of the texts encoded so far."""
        for memory in (self._fits, self._words, self._units):
            memory.forget()


def _special(described: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in described.get("added_tokens", [])}


@lru_cache(maxsize=1)
def codec_from_json(content: str) -> BytePairCodec:
    """Codec for the content of a tokenizer's JSON file."""
    described = json.loads(content)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
    return BytePairCodec(described["model"]["vocab"], merges, _special(described))


@lru_cache(maxsize=1)
def texts_from_json(content: str) -> TokenTexts:
    """Decoder alone for the content of a tokenizer's JSON file."""
    described = json.loads(content)
    return TokenTexts(described["model"]["vocab"], _special(described))


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` (array of token ids) for every row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on the
    driver. Empty and NULL texts give an empty array.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer))

    @frees_memory
    def run(batches):
        codec = codec_from_json(shared.value)
        try:
            yield from encoded(batches, codec)
        finally:
            codec.forget()

    def encoded(batches, codec):
        for batch in batches:
            for part in _small(batch, "text"):
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
                    ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded(doc_id, ids)``; NULL ids give ''."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_file(tokenizer))

    @frees_memory
    def run(batches):
        codec = texts_from_json(shared.value)
        for batch in batches:
            texts = [codec.decode(i.values.to_numpy() if i.is_valid else [])
                     for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, text string")


def _small(batch: pa.RecordBatch, column: str, limit: int = 8 << 20):
    """Slices of a batch with about ``limit`` bytes of text each."""
    sizes = np.array([len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)])
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
