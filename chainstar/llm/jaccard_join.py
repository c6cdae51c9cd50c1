"""Exact set-similarity join of texts on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. Similar sets have similar sizes, so pairs fall into tiles of
neighbouring size bands. Within a tile the hash space is cut into equal parts:
sets that differ in at most ``d`` shingles agree on at least one of any
``d + 1`` parts, so only texts that share a whole part can link, and none that
link are missed. A part holds a few shingles, hence a passage that many texts
share does not bring them together, as a single frequent shingle would.

Each text is compared with one that comes first in most of the parts it shares,
then each two groups that this gives through the pair that shares most.
Texts still apart from others of a part then meet a few of these, drawn by hash.
Parity bitmaps of 512 and 2048 bits bound the overlap from above; pairs that pass
are decided by intersecting their sorted shingle arrays. Only texts that this
leaves apart from others of their part are compared with those too, so a large
group of near copies costs one comparison per text, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.llm.graph import components
from chainstar.llm.texts import frees_memory, mix, pieces, shingles, words
from chainstar.sources.storage import new_run_dir, remove_own_dir, write_parquet

LANES = 32
BATCH_BYTES = 4 << 20
_ROWS = 200_000
_MAX_LEVEL = 40
_DRAWN = 4
_BITMAP = [f"s{i}" for i in range(LANES)]
_FOLDED = [f"f{i}" for i in range(LANES // 4)]
# Keys of 48 bits take less room in a shuffle; two that meet by chance are told apart later.
_KEY_BITS = np.uint64(2**64 - 2**16)


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; texts link from ``percent`` per cent on."""

    words: int = 5
    percent: int = 80

    def differing(self, a: int, b: int) -> int:
        """Most shingles that linked sets of ``a`` and ``b`` shingles don't share."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def largest(self, a: int) -> int:
        """Size of the largest set that a set of ``a`` shingles can link with."""
        return a * 100 // self.percent

    def bands(self, most: int = 1 << 40) -> np.ndarray:
        """First sizes of the bands: linked sets lie in one band or in neighbours."""
        edges = [1]
        while edges[-1] < most:
            edges.append(max(edges[-1] * 3 // 2, self.largest(edges[-1]) + 1))
        return np.array(edges)


def text_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for piece in pieces(column):
        found, bounds = shingles(words(piece, lower=True), size)
        for i in range(len(piece)):
            own = np.sort(found[bounds[i]:bounds[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield piece.first + i, own


def set_id(own: np.ndarray) -> int:
    """One id for equal sets, as a signed 64-bit number; 0 for the empty set."""
    if not len(own):
        return 0
    value = mix(mix(own, 3).sum(keepdims=True) + np.uint64(len(own)), 4)
    return int(value.view(np.int64)[0]) or 1


def parity(own: np.ndarray, lanes: int = LANES) -> np.ndarray:
    """A bitmap of 64 bits a lane; each shingle flips one bit, so differing bits never
    exceed differing shingles."""
    bits = np.bincount((own >> np.uint64(24)).astype(np.int64) & (64 * lanes - 1), minlength=64 * lanes) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def packed(own: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, which still tell the shingles of two texts apart.

    The hashes are sorted, so their first 8 bits are kept as one bit a hash: the
    bits set in a map of the places ``first bits + position``.
    """
    values = own >> np.uint64(24)
    places = np.zeros(len(own) + 256, bool)
    places[(values >> np.uint64(32)).astype(np.int64) + np.arange(len(own))] = True
    return values.astype("<u4").tobytes() + np.packbits(places).tobytes()


def unpacked(data: memoryview) -> np.ndarray:
    n = (8 * len(data) - 256) // 33
    places = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=4 * n)))
    values = np.frombuffer(data, "<u4", n).astype(np.uint64)
    return (((places - np.arange(n)).astype(np.uint64) << np.uint64(32)) | values) << np.uint64(24)


def part_keys(own: np.ndarray, like: Similarity, bands: np.ndarray) -> np.ndarray:
    """Keys of which linked, unequal sets have at least one in common."""
    n = len(own)
    band = int(np.searchsorted(bands, n, "right")) - 1
    out = []
    for tile in (band, band - 1):
        if tile < 0:
            continue
        top = int(bands[tile + 1]) - 1
        if tile < band and like.largest(top) < n:
            continue
        partner = like.largest(n) if tile == band else top
        apart = like.differing(n, partner)
        if apart:
            out.append(_tile_keys(own, tile, apart, like.differing(top, like.largest(top)), top))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _tile_keys(own, tile, apart, most_apart, top):
    """Keys of the first parts of a tile.

    Empty parts say nothing, so ``spare`` further parts make up for them. A set
    with more empty parts than that also gives keys of another cut of the hash
    space, and so on. Of two linked sets, both give the keys of every cut up to
    the first that is enough for one of them, and there they meet.
    """
    spare = int(np.ceil(1.5 * most_apart * np.exp(-0.8 * top / (most_apart + 1))))
    parts = most_apart + 1 + spare
    use = apart + 1 + spare
    out = []
    for level in range(_MAX_LEVEL):
        values = own if not level else np.sort(mix(own, 100 + level))
        part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(values, 5), starts)
        part = part[starts].astype(np.int64)
        last = level == _MAX_LEVEL - 1
        kept = part < use
        part, sums = part[kept], sums[kept]
        missing = use - len(part)
        if last and missing:
            empty = np.setdiff1d(np.arange(use), part)
            part = np.concatenate([part, empty])
            sums = np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        out.append(mix(sums + mix(part.astype(np.uint64), 1000 + tile * _MAX_LEVEL + level), 6))
        if missing <= spare:
            break
    return np.concatenate(out)


def _sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id, row, n, node`` and packed shingles of every text.

    ``row`` numbers the rows. Of equal sets met by one task only the first keeps
    its ``hashes``; they are NULL in the others.
    """
    @frees_memory
    def run(batches):
        seen = set()
        for batch in batches:
            first, held, found = 0, 0, []
            for _, own in text_sets(batch.column("text"), like.words):
                node = set_id(own)
                new = bool(node) and node not in seen
                seen.add(node)
                found.append((len(own), node, packed(own) if new else None))
                held += len(own) if new else 0
                if len(found) == 500 or held >= _ROWS:
                    yield rows(batch.slice(first, len(found)), found)
                    first, held, found = first + len(found), 0, []
            if found:
                yield rows(batch.slice(first, len(found)), found)

    def rows(batch, found):
        n, node, hashes = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(n, pa.int64()),
             pa.array(node, pa.int64()), pa.array(hashes, pa.binary())],
            ["doc_id", "row", "n", "node", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, f"doc_id {kind}, row long, n long, node long, hashes binary")


def _bitmaps(sets: DataFrame) -> DataFrame:
    """``row, node, n`` and the bitmap of all stored shingle sets."""
    @frees_memory
    def run(batches):
        for batch in batches:
            bits = [parity(unpacked(memoryview(own.as_buffer()))) for own in batch.column("hashes")]
            lanes = np.array(bits, np.int64).reshape(-1, LANES)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "node", "n")),
                 *(pa.array(lanes[:, i]) for i in range(LANES))], ["row", "node", "n", *_BITMAP])
    return (sets.where("hashes is not null").select("row", "node", "n", "hashes")
            .mapInArrow(run, "row long, node long, n long, " + ", ".join(f"{c} long" for c in _BITMAP)))


def _keys(sets: DataFrame, like: Similarity) -> DataFrame:
    """``key, node`` rows of all stored shingle sets."""
    @frees_memory
    def run(batches):
        bands, keys, nodes, held = like.bands(), [], [], 0

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array((np.concatenate(keys) & _KEY_BITS).view(np.int64)),
                 pa.array(np.repeat(np.array(nodes, np.int64), [len(k) for k in keys]))],
                ["key", "node"])

        for batch in batches:
            for node, own in zip(batch.column("node").to_pylist(), batch.column("hashes"), strict=True):
                keys.append(part_keys(unpacked(memoryview(own.as_buffer())), like, bands))
                nodes.append(node)
                held += len(keys[-1])
                if held >= _ROWS:
                    yield flush()
                    keys, nodes, held = [], [], 0
        if keys:
            yield flush()
    return sets.where("hashes is not null").select("node", "hashes").mapInArrow(run, "key long, node long")


def _shared_parts(keys: DataFrame) -> DataFrame:
    """``key, first, node``: texts that share a part with ``first``, the smallest id there."""
    @frees_memory
    def run(batches):
        last_key = last_first = last_node = None
        for batch in batches:
            key, node = (batch.column(i).to_numpy() for i in range(2))
            if not len(key):
                continue
            new = np.concatenate([[last_key is None or key[0] != last_key], key[1:] != key[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            first = np.where(at >= 0, node[at], 0 if last_first is None else last_first)
            same = np.concatenate([[node[0] == last_node], node[1:] == node[:-1]])
            out = ~new & (first != node) & ~same
            last_key, last_first, last_node = key[-1], first[-1], node[-1]
            if out.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[out]), pa.array(first[out]), pa.array(node[out])],
                    ["key", "first", "node"])
    return (keys.repartition("key").sortWithinPartitions("key", "node")
            .mapInArrow(run, "key long, first long, node long"))


def _may_link(like: Similarity, lanes: list[str]):
    """Size and bitmap bound on rows with columns of ``a_`` and ``b_`` texts."""
    return (_differing_bits(lanes) * (100 + like.percent)
            <= (F.col("a_n") + F.col("b_n")) * (100 - like.percent))


def _differing_bits(lanes: list[str]):
    return sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in lanes), F.lit(0))


def _named(texts: DataFrame, side: str, columns: list[str]) -> DataFrame:
    return texts.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns))


def _folded(texts: DataFrame) -> DataFrame:
    """``node, n`` and the bitmap folded to a quarter of its width, where the bound holds too."""
    def fold(i):
        out = F.col(_BITMAP[i])
        for j in range(i + len(_FOLDED), LANES, len(_FOLDED)):
            out = out.bitwiseXOR(F.col(_BITMAP[j]))
        return out.alias(_FOLDED[i])
    return texts.select("node", "n", *(fold(i) for i in range(len(_FOLDED))))


def _close(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """Those of ``pairs(a, b)`` that pass the bounds, with their rows and differing bits."""
    columns = ["row", "n", *_BITMAP]
    return (pairs.join(_named(texts, "a", columns), "a").join(_named(texts, "b", columns), "b")
            .where(_may_link(like, _BITMAP))
            .select("a", "b", "a_row", "b_row", _differing_bits(_BITMAP).alias("bits")))


def _linked(close: DataFrame, sets: DataFrame, like: Similarity, path: str) -> DataFrame:
    """``a, b`` of the stored pairs whose shingle sets reach the threshold.

    Only the sets of these pairs move. Those of the ``a`` side are stored first,
    so that Spark can split the join at a text that very many are compared with.
    """
    @frees_memory
    def decide(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (unpacked(memoryview(v.as_buffer())) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= like.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    stored = sets.where("hashes is not null")
    heads = write_parquet(
        stored.select(F.col("row").alias("a_row"), F.col("hashes").alias("x"))
        .join(close.select("a_row").distinct(), "a_row", "left_semi"), f"{path}-heads")
    others = close.join(stored.select(F.col("row").alias("b_row"), F.col("hashes").alias("y")), "b_row")
    found = write_parquet(others.join(heads, "a_row").select("a", "b", "x", "y")
                          .mapInArrow(decide, "a long, b long"), path)
    remove_own_dir(sets.sparkSession, f"{path}-heads")
    return found


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers little at a time: shingle sets of long texts take much room."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def similar_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Group documents whose texts link, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the
    text's shingle set) and ``component_id`` (smallest ``doc_id`` of its group).
    Words are compared with A-Z lower-cased. A text shorter than a shingle is one
    shingle; a text without words has none and is a group of its own, as has a
    NULL text. Repeated rows share a group. NULL ids never name a group of others.
    """
    with _small_batches(docs.sparkSession):
        return _grouped(docs, like)


def _grouped(docs: DataFrame, like: Similarity) -> DataFrame:
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")
    sets = write_parquet(_sets(docs, like), f"{folder}/sets")
    texts = write_parquet(
        sets.where("node <> 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.when(F.col("hashes").isNotNull(), F.col("row"))).alias("row")), f"{folder}/texts")
    parts = write_parquet(_shared_parts(_keys(sets, like)), f"{folder}/parts")
    shared = write_parquet(parts.groupBy("first", "node").count(), f"{folder}/shared")
    nodes = shared.select(F.explode(F.array("first", "node")).alias("node")).distinct()
    rows = texts.join(nodes, "node", "left_semi").select("row")
    marks = write_parquet(_bitmaps(sets).join(rows, "row", "left_semi"),
                          f"{folder}/marks")

    def link(pairs, name):
        close = write_parquet(_close(pairs, marks, like), f"{folder}/{name}-close")
        found = _linked(close, sets, like, f"{folder}/{name}")
        remove_own_dir(spark, f"{folder}/{name}-close")
        return found

    nearest = (shared.groupBy("node").agg(F.max_by("first", F.struct("count", "first")).alias("first"))
               .select(F.col("first").alias("a"), F.col("node").alias("b")))
    links = link(nearest, "nearest")
    roots = write_parquet(components(links), f"{folder}/roots")
    links = links.union(link(_bridges(shared, roots), "bridges"))
    roots = write_parquet(components(links), f"{folder}/joined-roots")
    close = write_parquet(_close(_leaders(parts, shared, roots), marks, like), f"{folder}/leaders-close")
    best = write_parquet(_closest(close, roots), f"{folder}/closest-close")
    remove_own_dir(spark, f"{folder}/leaders-close")
    if not best.isEmpty():
        links = links.union(_linked(best, sets, like, f"{folder}/closest"))
        roots = write_parquet(components(links), f"{folder}/closest-roots")
    more = _across_roots(parts, shared, roots, marks, like, f"{folder}/apart")
    if more is not None:
        links = links.union(link(more, "rest"))
        roots = write_parquet(components(links), f"{folder}/all-roots")
    group = (texts.join(roots, "node", "left")
             .select("node", "doc_id", F.coalesce("root", "node").alias("root")))
    least = group.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = group.join(least, "root").select("node", "component_id")
    alone = sets.where("node = 0").select("doc_id", F.col("n").alias("n_shingles"),
                                          F.col("doc_id").alias("component_id"))
    return (sets.where("node <> 0").join(named, "node")
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(alone))


def _root(roots: DataFrame, side: str) -> DataFrame:
    return roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Texts that aren't in the group of the first text of a part they share."""
    return (shared.join(_root(roots, "first"), "first", "left").join(_root(roots, "node"), "node", "left")
            .withColumns({f"{c}_root": F.coalesce(f"{c}_root", c) for c in ("first", "node")})
            .where("first_root <> node_root"))


def _bridges(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """For every two groups that share parts, the pair that shares most."""
    best = F.max_by(F.struct("first", "node"), F.struct("count", "first", "node")).alias("best")
    return (_apart(shared, roots)
            .groupBy(F.least("first_root", "node_root").alias("low"),
                     F.greatest("first_root", "node_root").alias("high")).agg(best)
            .select(F.col("best.first").alias("a"), F.col("best.node").alias("b")))


def _still_apart(close: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of texts in different groups, with ``a_root`` and ``b_root``."""
    return (close.join(_root(roots, "a"), "a", "left").join(_root(roots, "b"), "b", "left")
            .withColumns({f"{c}_root": F.coalesce(f"{c}_root", c) for c in ("a", "b")})
            .where("a_root <> b_root"))


def _closest(close: DataFrame, roots: DataFrame) -> DataFrame:
    """For every two groups, the pair whose bitmaps differ least."""
    return (_still_apart(close, roots)
            .groupBy(F.least("a_root", "b_root").alias("low"), F.greatest("a_root", "b_root").alias("high"))
            .agg(F.min(F.struct("bits", "a", "b", "a_row", "b_row")).alias("best"))
            .select(*(F.col(f"best.{c}") for c in close.columns)))


def _leaders(parts: DataFrame, shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of each text that is apart from others of a part with a few of these.

    The few are drawn by hash, so among those of all its parts a text most likely
    meets one that it links with, and few texts are left for the full comparison.
    """
    left = (parts.join(_apart(shared, roots).select("first", "node"), ["first", "node"])
            .select("key", F.col("node").alias("a")))
    drawn = [F.max_by("node", F.xxhash64("node", F.lit(i))) for i in range(_DRAWN)]
    right = (parts.join(left.select("key").distinct(), "key", "left_semi").groupBy("key")
             .agg(F.array_distinct(F.array(*drawn)).alias("b")).select("key", F.explode("b").alias("b")))
    return (left.join(right, "key").where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _across_roots(parts: DataFrame, shared: DataFrame, roots: DataFrame, texts: DataFrame,
                  like: Similarity, path: str) -> DataFrame | None:
    """Pairs that share a part, lie in different groups so far and pass the bounds.

    Only texts that are not in the group of their part's first text are paired,
    each with the others of the part. None if there are no such texts.
    """
    apart = write_parquet(_apart(shared, roots).select("first", "node"), path)
    if apart.isEmpty():
        return None
    left = parts.join(apart, ["first", "node"]).select("key", F.col("node").alias("a"))
    keys = left.select("key").distinct()
    mates = parts.join(keys, "key", "left_semi")
    right = mates.select("key", F.col("node").alias("b")).union(
        mates.select("key", F.col("first").alias("b")).distinct())
    columns = ["n", *_FOLDED]
    texts = _folded(texts)
    left = left.join(_named(texts, "a", columns), "a").join(_root(roots, "a"), "a", "left")
    right = right.join(_named(texts, "b", columns), "b").join(_root(roots, "b"), "b", "left")
    here = ((left["key"] == right["key"]) & (F.col("a") != F.col("b")) & _may_link(like, _FOLDED)
            & (F.coalesce("a_root", "a") != F.coalesce("b_root", "b")))
    return left.join(right, here).select(F.least("a", "b").alias("a"),
                                         F.greatest("a", "b").alias("b")).distinct()
