"""The corpus jobs as a whole against plain Python and the tokenizers library, on small tables."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainstar.llm import queries
from chainstar.llm.decontaminate import drop_contaminated, find_items
from chainstar.llm.quality_classifier import fit_rows

SCHEMA = "doc_id long, text string, row string, ids string, kind string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    """Prose in several scripts with repeated lines and invented credentials."""
    draw = random.Random(12)
    words = ["Straße", "the", "and", "naïve", "日本語", "emoji😀", "can't", "x1", "#", "<b>", "end.", " ", "İ"]
    texts = [None, "", " \n\t", "word", "same line here\nsame line here\n\nsame line here", "  two  spaces <|endoftext|> x "]
    for n in (10, 49, 50, 51, 300, 4000):
        line = [draw.choice(words) + str(draw.randint(0, 9)) for _ in range(n)]
        texts += [" ".join(line), "\n".join(" ".join(line[i:i + 7]) for i in range(0, n, 7))]
    texts += ["a b c d " * 40, "password = hunter22x; API_KEY:'aB3/+_.=-9' Token=abc",
              "AKIA" + "Q7" * 9 + " and deadbeef" * 3 + " " + "0a1b2c" * 7 + " secret secret=\"zz99zz99\""]
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i * 3, t, "r", "i", "k") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.no_truncation()
    made.no_padding()
    return made


def test_token_digests_equal_the_library(spark, folder, tokenizer):
    path, texts = folder
    wanted = set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        wanted.add((doc_id, len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in queries.byte_pair_digests(spark, path).collect()} == wanted


def test_token_files_equal_the_library(spark, folder, tokenizer):
    path, texts = folder
    wanted, start = set(), 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        wanted.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = queries.token_file_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert {tuple(r) for r in found.collect()} == wanted


def test_line_counts_equal_plain_python(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in queries.line_quality(spark, path).collect()}
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {g for g, n in Counter(grams).items() if n > 1}
        repeated = {i + j for i, g in enumerate(grams) if g in twice for j in range(3)}
        own = found[doc_id]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words, own.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (failed and own.kept)


def test_credential_patterns_equal_plain_python(spark, folder):
    path, texts = folder
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    seen = Counter()
    for r in queries.secret_findings(spark, path).collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, keep) in enumerate(kinds)
                 for m in pattern.finditer(texts[r.doc_id]) if keep(m)]
        counts = Counter(s[1] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[i] for i in range(3))
        assert r.base_sha256 == sha(",".join(s[2] for s in sorted(spans)))
        assert {s[2] for s in spans} <= set(r.spans.split(","))
        seen += counts
    assert all(seen[i] for i in range(3))


def test_items_of_any_length_are_found_inside_texts(spark):
    """Items of one to eight words, each hidden in one text or left out."""
    draw = random.Random(2)

    def prose(n):
        return ["".join(draw.choice("bcdfgh") for _ in range(7)) for _ in range(n)]

    items = {n: prose(n) for n in range(1, 9)}
    docs = [(n, " ".join([*prose(30), *items[n], *prose(30)]), "", "", "") for n in range(1, 9)]
    docs += [(100 + n, " ".join([*prose(20), *items[n][:-1], "other", *prose(20)]), "", "", "") for n in range(1, 6)]
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    bench = spark.createDataFrame([(n, " ".join(w).upper()) for n, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table, bench).collect()} == {(n, n) for n in range(1, 9)}
    assert {r.doc_id for r in drop_contaminated(table, bench).collect()} == {100 + n for n in range(1, 6)}


@pytest.mark.parametrize("n", [6, 49, 50, 51, 200])
def test_scores_of_unseen_rows_are_probabilities_at_any_sample_size(n):
    """Rows of features 0 to 99 that lean to even numbers if good: unseen ones are told apart,
    and few training rows don't make the curve overconfident."""
    draw = np.random.default_rng(n)

    def sample(size):
        good = np.arange(size) % 2 == 0
        return [np.unique(2 * draw.integers(0, 50, 12) + (draw.random(12) < (0.3 if g else 0.7))) for g in good], good

    rows, good = sample(n)
    model = fit_rows(rows, good)
    unseen, truth = sample(1000)
    margins = model.margins(np.concatenate(unseen), np.concatenate([[0], np.cumsum([len(r) for r in unseen])]))
    score = 1 / (1 + np.exp(-(model.slope * margins + model.shift)))
    loss = -np.log(np.where(truth, score, 1 - score)).mean()
    assert loss < (0.75 if n < 49 else 0.69)
    if n >= 200:
        assert ((score > 0.5) == truth).mean() > 0.8


def test_pipeline_stages_take_tables_with_other_columns(spark):
    """Only ``doc_id`` and ``text`` are needed, and any further column comes through."""
    docs = spark.createDataFrame([(1, "one two three four five six", "mine", "a", "b"),
                                  (2, "one two three four five six", "yours", "a", "b"),
                                  (3, "password = hunter22x", "ours", "a", "b")], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert {(r.doc_id, r.row) for r in kept.collect()} == {(1, "mine"), (3, "ours")}
    hidden = corpus_pipeline.hide_secrets(spark, docs, "")
    assert hidden.columns == docs.columns
    assert "hunter22x" not in " ".join(r.text for r in hidden.collect())
