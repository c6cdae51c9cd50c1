"""Clean texts line by line, then reject those that lose too much.

Every line with a word is judged on its own: it must read as prose (end in a
sentence mark or be short, without symbols or marks after most words), not as a
menu, and hold no phrase of page furniture, and it must not repeat an earlier
line. Failing lines are removed; a document that loses more than a share of its
words goes as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainstar.llm.texts import pieces, shingles, words

BLANK = " \t\n\v\f\r"
SENTENCE_ENDS = tuple(".!?:;…。！？\"'”’»)")
MENU_MARKS = re.compile(r"(?:^|\s)[|>»›•·/](?=\s|$)")
NOISY_WORD = re.compile(r"[#*$%&<>|~^]{2,}(?=[\s.,]|$)|[!?]{2,}(?=\s|$)")
FURNITURE = re.compile(
    r"cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript|"
    r"click here|sign up for|subscribe to|log in to|lorem ipsum|skip to content|share this", re.I)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, of what a text may lose, and of the whole-text rules."""

    heading_words: int = 12
    menu_share: float = 0.2
    noisy_share: float = 0.3
    most_lost: float = 0.4
    fewest_words: int = 50
    most_repeated: int = 50

    def failed(self, line: str) -> str | None:
        """Name of the first rule that a line breaks."""
        n = len(line.split())
        if len(MENU_MARKS.findall(line)) > self.menu_share * n:
            return "menu"
        if len(NOISY_WORD.findall(line)) > self.noisy_share * n:
            return "marks"
        if n > self.heading_words and not line.rstrip().endswith(SENTENCE_ENDS):
            # The last line of a cut-off text has whole sentences before its open end.
            if not re.search(r"[.!?]\s", line):
                return "ending"
        if n <= 3 * self.heading_words and FURNITURE.search(line):
            return "furniture"
        return None


def clean_text(text: str, rules: LineRules) -> tuple[str, int, int]:
    """Text without failing lines, words removed, and lines equal to an earlier one."""
    kept, seen, lost, repeated = [], set(), 0, 0
    for line in text.split("\n"):
        if not line.strip(BLANK):
            kept.append(line)
            continue
        again = line in seen
        repeated += again
        seen.add(line)
        if again or rules.failed(line):
            lost += len(line.split())
        else:
            kept.append(line)
    return "\n".join(kept), lost, repeated


def repeated_words(runs: np.ndarray, n_words: int) -> int:
    """Words that lie in a three-word window which the text has more than once."""
    if n_words < 4:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(n_words, bool)
    for j in range(3):
        covered[j:j + len(again)] |= again
    return int(covered.sum())


def apply_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts, verdict and cleaned text of every row of ``docs``.

    Returns ``doc_id, n_words, word_chars`` (code points in words), ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines, n_repeat_words, base_failed`` (too few
    words, or too many repeated), ``n_lost`` (words in removed lines), ``kept`` and
    ``text``. NULL and empty texts have no words and fail.
    """
    def run(batches):
        for batch in batches:
            out = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                   "n_repeat_words", "base_failed", "n_lost", "kept", "text")}
            for piece in pieces(batch.column("text")):
                w = words(piece)
                runs, bounds = shingles(w, 3)
                letters = (piece.data & 0xC0) != 0x80
                letters[np.isin(piece.data, [32, 9, 10, 11, 12, 13])] = False
                chars = np.diff(np.concatenate([[0], np.cumsum(letters)])[piece.offsets])
                symbols = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[piece.data])])[piece.offsets])
                for i, n in enumerate(np.diff(w.bounds).tolist()):
                    text = piece.data[piece.offsets[i]:piece.offsets[i + 1]].tobytes().decode()
                    cleaned, lost, repeated = clean_text(text, rules)
                    again = repeated_words(runs[bounds[i]:bounds[i + 1]], n)
                    failed = n < rules.fewest_words or 100 * again > rules.most_repeated * n
                    for k, v in (("n_words", n), ("n_dup_lines", repeated), ("n_repeat_words", again),
                                 ("base_failed", failed), ("n_lost", lost), ("text", cleaned),
                                 ("kept", not failed and lost <= rules.most_lost * n)):
                        out[k].append(v)
                out["word_chars"] += chars.tolist()
                out["n_symbols"] += symbols.tolist()
            kinds = {"base_failed": pa.bool_(), "kept": pa.bool_(), "text": pa.string()}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items())],
                ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, n_lost long, kept boolean, text string")
