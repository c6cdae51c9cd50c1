"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

Fingerprints of 64 bits that differ in at most two bits agree on at least six of
their eight bytes. The index therefore lists every fingerprint under each choice of
six byte positions with the bytes found there: two fingerprints meet exactly when
they share at least six positional bytes, so meeting is the count filter. Tallying
shared bytes one by one would pair all texts with a frequent byte; a list of the
index holds 65,536 different fingerprints at most, as only two bytes are open.

Within a list, every fingerprint looks up the few values of the two open bytes that
differ from its own in one or two bits. This verifies links exactly, takes time in
proportion to the list, and never makes all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainstar.llm.graph import components
from chainstar.sources.storage import new_run_dir, write_parquet

SHINGLE = 3
SEED = 42
OPEN_BYTES = list(combinations(range(8), 2))
_SLICE = 1 << 20
_SPACE = regex.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a text in slices of about a megabyte; each slice starts
    with the last words of the one before, so no shingle is cut."""
    at, kept = 0, []
    while at < len(text):
        gap = _SPACE.search(text, min(at + _SLICE, len(text)))
        end = gap.start() if gap else len(text)
        found = kept + text[at:end].lower().split()
        yield found
        at, kept = end, found[max(0, len(found) - SHINGLE + 1):]


def fingerprint(text: bytes) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words."""
    ones, total, short = np.zeros(64, np.int64), 0, []
    for found in _word_runs(text):
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED)
                  for s in zip(*(found[i:] for i in range(SHINGLE)), strict=False)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(0, dtype=np.int64)
            total += len(hashes)
        short = found
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(short), SEED) if short else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row; the 64 bits are kept as a signed long."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"")
                              for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _open_mask(first: int, second: int) -> int:
    """The bits of two byte positions, as a signed long."""
    return int(np.array([(0xFF << 8 * first) | (0xFF << 8 * second)], np.uint64).view(np.int64)[0])


def _changes() -> list[np.ndarray]:
    """For each list kind, the changes of one or two bits to look up there.

    Changes of both open bytes are looked up in their own list, those of one byte
    only in the list that it shares with the next byte, so each link is found once.
    """
    bits = [1 << i for i in range(8)]
    within = bits + [a | b for a, b in combinations(bits, 2)]
    out = []
    for low, high in OPEN_BYTES:
        both = [a | (b << 8) for a in bits for b in bits]
        if high == low + 1:
            both += within
        if (low, high) == (0, 7):
            both += [w << 8 for w in within]
        out.append(np.array(both, np.int64))
    return out


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node reachable from each of ``size`` nodes over the links ``a, b``."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _list_links(kind: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together what is linked in each of some whole lists.

    Rows are sorted by list; ``kind`` is the place of the list's open bytes in
    ``OPEN_BYTES``.
    """
    low, high = np.array(OPEN_BYTES).T[:, kind]
    value = prints.view(np.uint64)
    first, second = ((value >> (8 * p).astype(np.uint64)) & np.uint64(0xFF) for p in (low, high))
    rest = value ^ (first << (8 * low).astype(np.uint64)) ^ (second << (8 * high).astype(np.uint64))
    new = np.concatenate([[True], (rest[1:] != rest[:-1]) | (kind[1:] != kind[:-1])])
    code = (np.cumsum(new) << 16) | (first | (second << np.uint64(8))).astype(np.int64)
    group = np.cumsum(new) - 1
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    several = several[np.argsort(code[several])]
    code, kind = code[several], kind[several]
    a, b = [], []
    for k in np.unique(kind):
        mine = np.flatnonzero(kind == k)
        own = code[mine]
        for change in _CHANGES[k]:
            other = own ^ change
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            hit = np.flatnonzero((own[at] == other) & (own < other))
            a.append(mine[hit])
            b.append(mine[at[hit]])
    if not a:
        return prints[:0], prints[:0]
    root = _roots(np.concatenate(a), np.concatenate(b), len(several))
    tied = np.flatnonzero(root != np.arange(len(root)))
    return prints[several[tied]], prints[several[root[tied]]]


_CHANGES = _changes()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within two bits of each other.

    ``prints`` has one column ``fingerprint`` without repetitions. Not every pair is
    returned, but pairs that are within two bits are connected, directly or by way
    of others, and no others are.
    """
    masks = F.array(*(F.lit(_open_mask(*p)) for p in OPEN_BYTES))
    fixed = F.col("fingerprint").bitwiseAND(F.bitwise_not(F.get(masks, F.col("kind"))))
    lists = (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(OPEN_BYTES) - 1))).alias("kind"))
             .repartition("kind", fixed).withColumn("fixed", fixed)
             .sortWithinPartitions("kind", "fixed"))

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([batch.column(i).to_numpy() for i in range(3)])
            kind, fixed, prints = (np.concatenate(c) for c in zip(*held, strict=True))
            last = np.flatnonzero((kind != kind[-1]) | (fixed != fixed[-1]))
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield links(kind[:whole], prints[:whole])
            held = [[kind[whole:], fixed[whole:], prints[whole:]]]
        if held:
            yield links(held[0][0], held[0][2])

    def links(kind, prints):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _list_links(kind, prints)], ["a", "b"])

    return lists.select("kind", "fixed", "fingerprint").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a signed long)
    and ``component_id``, the smallest ``doc_id`` of the group. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; repeated shingles
    count each time. A text with fewer than three words is one shingle. NULL texts and
    texts without words have fingerprint 0 and are grouped like any other. A NULL id
    never names a group that has another.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    rows = write_parquet(fingerprints(docs), f"{folder}/fingerprints")
    texts = write_parquet(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), f"{folder}/texts")
    roots = components(write_parquet(fingerprint_links(texts.select("fingerprint")), f"{folder}/links"))
    group = (texts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    least = group.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = write_parquet(group.join(least, "root").select("fingerprint", "component_id"), f"{folder}/named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
