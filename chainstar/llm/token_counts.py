"""Count the pieces that greedy longest-match tokenization gives, without making them.

All pieces of a vocabulary form a trie. When no edge fits the next letter, a
failure link leads to the node for what is left after the pieces that are then
certain, and their number is stored with the link. Each letter is looked at
once, so a word costs time in proportion to its length however long its pieces.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from chainstar.llm.bpe import byte_letters, read_file

WORD_START = "Ġ"
_REMEMBERED = 600_000


class PieceCounter:
    """Longest-match automaton over a vocabulary that holds every single letter."""

    def __init__(self, vocabulary: list[str]):
        self._edges: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for letter in piece:
                below = self._edges[node].get(letter)
                if below is None:
                    below = self._edges[node][letter] = len(self._edges)
                    self._edges.append({})
                    whole.append(False)
                node = below
            whole[node] = True
        self._fail, self._popped = [0] * len(whole), [0] * len(whole)
        level = [(0, letter, node) for letter, node in self._edges[0].items()]
        while level:
            for parent, letter, node in level:
                if whole[node]:
                    self._popped[node] = 1
                else:
                    at, popped = self._fail[parent], self._popped[parent]
                    while letter not in self._edges[at]:
                        if not at:
                            raise ValueError(f"the vocabulary has no piece for {letter!r}")
                        popped += self._popped[at]
                        at = self._fail[at]
                    self._fail[node], self._popped[node] = self._edges[at][letter], popped
            level = [(node, letter, below) for _, _, node in level
                     for letter, below in self._edges[node].items()]
        self._letters = {b: ord(c) for b, c in enumerate(byte_letters())}
        self._known: dict[str, int] = {}

    def pieces(self, letters: str) -> int:
        """Number of pieces of a string of vocabulary letters."""
        edges, node, count = self._edges, 0, 0
        for letter in letters:
            while letter not in edges[node]:
                if not node:
                    raise ValueError(f"the vocabulary has no piece for {letter!r}")
                count += self._popped[node]
                node = self._fail[node]
            node = edges[node][letter]
        while node:
            count += self._popped[node]
            node = self._fail[node]
        return count

    def count(self, text: str) -> tuple[int, int]:
        """Words of a text and pieces of all of them."""
        known, total = self._known, 0
        if len(known) > _REMEMBERED:
            known.clear()
        words = text.split()
        for word in words:
            n = known.get(word)
            if n is None:
                plain = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._letters)
                n = known[word] = self.pieces(WORD_START + plain)
            total += n
        return len(words), total


@lru_cache(maxsize=2)
def counter_from_json(content: str) -> PieceCounter:
    """Counter for the vocabulary in the content of a byte-level tokenizer's JSON file."""
    return PieceCounter(list(json.loads(content)["model"]["vocab"]))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``; NULL and blank texts have 0.

    Words are split at white space. The vocabulary at path ``tokenizer`` marks pieces
    that start a word; a word is cut into the longest pieces from left to right.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer))

    def run(batches):
        counter = counter_from_json(shared.value)
        for batch in batches:
            found = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")
