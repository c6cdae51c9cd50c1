"""Vector codes, whitening and SimHash groups against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from chainstar.llm.queries import simhash_near_duplicates, vector_codes, whitened_vectors
from chainstar.llm.simhash import fingerprint, fingerprint_links, simhash_groups
from chainstar.llm.vector_codes import (
    Shape,
    compress_vectors,
    entry_totals,
    grow_forest,
    squared_distances,
)
from chainstar.llm.whitening import leading_directions, whitened_embeddings

VECTORS = "vec_id long, embedding array<float>, label int, code string, x int"
DOCS = "doc_id long, text string, fingerprint int, node string"


def vector_rows(n=300, width=16, seed=5):
    """Random vectors with copies, repeated and NULL ids, NULL labels and broken vectors."""
    draw = np.random.default_rng(seed)
    values = (draw.standard_normal((n, width)) * np.linspace(2, 0.3, width)).astype(np.float32)
    values[40:140] = values[40]
    rows = [(i, v.tolist(), i % 3 if i % 7 else None, "a", 1) for i, v in enumerate(values)]
    rows += [(3, values[9].tolist(), 1, None, None), (None, values[8].tolist(), 1, None, None)]
    bad = [None, [float("nan")] * width, [1.0] * (width - 1) + [None], [float("-inf")] + [0.0] * (width - 1)]
    return rows, [(1000 + i, v, 1, "b", 2) for i, v in enumerate(bad)]


def store(spark, rows, schema, path, name):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_vector_codes_equal_brute_force(spark, tmp_path):
    good, bad = vector_rows()
    found = vector_codes(spark, store(spark, good + bad, VECTORS, tmp_path, "embeddings")).collect()
    x = {(r[0], tuple(r[1])): [int(np.floor(4096 * float(c))) for c in r[1]] for r in good}
    keys = sorted(x, key=lambda k: (k[0] is None, k[0] or 0, k[1]))
    cut = np.array([x[k] for k in keys]).reshape(len(keys), 8, 2)
    books = cut[:16].transpose(1, 0, 2).copy()

    def nearest():
        return np.array([[min(range(16), key=lambda e, v=v, p=p: (((v - books[p, e]) ** 2).sum(), e))
                          for p, v in enumerate(row)] for row in cut])

    for _ in range(6):
        own = nearest()
        for p in range(8):
            for e in range(16):
                mine = cut[own[:, p] == e, p]
                if len(mine):
                    books[p, e] = [sum(c) // len(mine) for c in mine.T.tolist()]
    own = nearest()
    errors = [sum(int(((v - books[p, o[p]]) ** 2).sum()) for p, v in enumerate(row))
              for row, o in zip(cut, own, strict=True)]
    labels = {(r[0], tuple(r[1])): r[2] for r in good}
    per_label = {}
    for k, e in zip(keys, errors, strict=True):
        per_label[labels[k]] = per_label.get(labels[k], 0) + e
    wanted = [(k[0], "".join(f"{c:02x}" for c in o), e, per_label[labels[k]])
              for k, o, e in zip(keys, own, errors, strict=True)]
    assert sorted(map(repr, wanted)) == sorted(repr(tuple(r)[:4]) for r in found)
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel().tolist()).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found} == {digest}


@pytest.mark.parametrize("kind", ["copies", "clusters", "ties"])
def test_balls_own_points_as_a_scan_would(kind):
    draw = np.random.default_rng(1)
    vectors = {"copies": np.repeat(draw.integers(-9, 9, (3, 8)), 400, 0),
               "clusters": draw.integers(-5000, 5000, (6, 8))[draw.integers(0, 6, 1500)]
               + draw.integers(-40, 40, (1500, 8)),
               "ties": draw.integers(-1, 2, (900, 8))}[kind]
    books = vectors[:12].reshape(12, 2, 4).transpose(1, 0, 2)
    sums, counts = entry_totals(grow_forest(vectors, 2), books)
    for p in range(2):
        part = vectors.reshape(-1, 2, 4)[:, p]
        own = squared_distances(part, books[p]).argmin(1)
        assert counts[p].tolist() == np.bincount(own, minlength=12).tolist()
        assert all((part[own == e].sum(0) == sums[p, e]).all() for e in range(12))


def test_whitening_equals_a_dense_solution(spark, tmp_path):
    good, bad = vector_rows(width=48)
    found = whitened_vectors(spark, store(spark, good + bad, VECTORS, tmp_path, "embeddings")).collect()
    x = np.floor(np.array([r[1] for r in good], np.float64) * 64)
    n, centred = len(x), x - x.mean(0)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1][:32], turned[:, ::-1][:, :32]
    white = centred @ turned / np.sqrt(values)
    ids = [r[0] for r in good]
    once = {i: row for row, i in enumerate(ids) if ids.count(i) == 1}
    total = x.astype(int).sum(0)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total, strict=True)) for row in x]
    assert len(found) == 32 * n and {r.n for r in found} == {n}
    signs = {}
    for r in found:
        if r.vec_id in once:
            row = once[r.vec_id]
            assert r.deviation == deviation[row]
            assert r.explained == pytest.approx(values[r.component - 1] / (centred**2).sum() * n, rel=1e-9)
            expected = white[row, r.component - 1]
            sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
            assert r.whitened == pytest.approx(sign * expected, abs=1e-7)
    assert {r.identity_error for r in found}.pop() < 1e-9


@pytest.mark.parametrize("spectrum", [np.linspace(10, 9, 60), np.r_[[500, 400], np.full(58, 3.0)],
                                      np.r_[np.full(30, 2.0), np.zeros(30)]])
def test_directions_are_certified_on_flat_and_repeated_spectra(spectrum):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((60, 60)))[0]
    matrix = turned * spectrum @ turned.T
    values, found = leading_directions(lambda q: matrix @ q, 60, 12)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:12], rel=1e-10)
    assert np.abs(matrix @ found - found * values).max() < 1e-10 * spectrum.max()
    assert np.abs(found.T @ found - np.eye(12)).max() < 1e-12


def test_vector_operators_take_empty_equal_and_few_rows(spark):
    same = [(i, [1.0] * 16, None, "a", 1) for i in range(5)]
    for rows, codes, white in (([], 0, 0), ([(1, None, 1, "a", 1)], 0, 0), (same, 5, 0),
                               (same + [(9, [0.0] * 16, 2, None, 1)], 6, 6)):
        vectors = spark.createDataFrame(rows, VECTORS)
        coded, books = compress_vectors(vectors, Shape(parts=4))
        assert coded.count() == codes and books.shape[1] == codes
        assert whitened_embeddings(vectors).count() == white
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 8, 1, "a", 1), (2, [1.0], 1, "a", 1)], VECTORS))


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, tmp_path):
    draw = random.Random(4)
    base = [draw.choice(["Red", "blue", "İx", "straße", " ", "tree", "x"]) + str(draw.randint(0, 40))
            for _ in range(900)]
    near = [[*base[:i], "new", *base[i + 1:]] for i in range(0, 900, 12)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Two\twords", " ".join(base), *map(" ".join, near),
             *(" ".join(draw.choices(base, k=30)) for _ in range(60))]
    rows = [(i, t, 1, "n") for i, t in enumerate(texts)] + [(5, "repeated id here", 1, "n"), (None, "one", 1, "n")]
    found = simhash_near_duplicates(spark, store(spark, rows, DOCS, tmp_path, "documents")).collect()
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None) for g in group}
    wanted = [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert len(set(group)) < len(set(prints))


def test_close_fingerprints_connect_in_dense_groups(spark):
    """Fingerprints around one centre, so that index lists are long, and single ones."""
    draw = random.Random(8)
    centre, prints = draw.getrandbits(64), set()
    for _ in range(400):
        value = centre
        for _ in range(draw.randint(0, 5)):
            value ^= 1 << draw.randint(0, 63)
        prints |= {value, draw.getrandbits(64)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()

    def groups(pairs):
        group = {p: p for p in signed}
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {p: low if g == high else g for p, g in group.items()}
        return group

    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i]
             if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert len(close) > 200 and groups(close) == groups(links)


def test_fingerprint_does_not_depend_on_slices():
    long_text = " ".join(f"w{i % 977}" for i in range(400_000)) + "  " + "y" * 2_000_000 + " end"
    assert fingerprint(long_text.encode()) == slow_fingerprint(long_text)


def test_simhash_takes_empty_tables(spark):
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []
