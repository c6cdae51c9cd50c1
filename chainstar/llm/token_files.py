"""Token ids in compressed binary files that can be read one document at a time.

A file is a series of zstandard frames: a skippable one with the file's place in
the order and its document ids, one per document with its token ids as
little-endian unsigned 32-bit integers, and a last skippable one with the
compressed size, size and checksum of every frame (the public seekable format).
A reader finds a document's frame in that table and decompresses nothing else.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainstar.llm.bpe import byte_letters, read_file
from chainstar.llm.units import UnitEncoder

HEAD, TABLE = 0x184D2A50, 0x184D2A5E
LAST = b"\xb1\xea\x92\x8f"
FILE_IDS = 1 << 22


@lru_cache(maxsize=2)
def library_encoder(content: str) -> UnitEncoder:
    """Encoder that has the tokenizers library encode each distinct unit."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    special = {t["content"]: t["id"] for t in json.loads(content).get("added_tokens", [])}
    opens = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    space = byte_letters()[ord(" ")]
    opens[[i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.startswith(space)]] = True
    return UnitEncoder(lambda parts: [
        e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], special, opens=opens)


def pack(names: list[int | None], ids: list[np.ndarray], place: tuple[int, int]) -> bytes:
    """Content of a file; ``place`` orders files. Ids of documents are 64-bit integers or None."""
    known = np.array([n is not None for n in names], np.uint8)
    head = struct.pack("<QQ", *place) + known.tobytes() + np.array([n or 0 for n in names], "<i8").tobytes()
    press = zstandard.ZstdCompressor(level=3, write_checksum=True)
    frames = [struct.pack("<II", HEAD, len(head)) + head]
    table = [struct.pack("<III", len(frames[0]), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
    for own in ids:
        raw = own.astype("<u4").tobytes()
        frames.append(press.compress(raw))
        table.append(struct.pack("<III", len(frames[-1]), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
    size = 12 * len(table) + 9
    return b"".join([*frames, struct.pack("<II", TABLE, size), *table, struct.pack("<IB", len(table), 0x80), LAST])


class TokenFile:
    """Documents of one file's content, each decompressed when asked for."""

    def __init__(self, content: bytes | memoryview):
        self._content = memoryview(content)
        count, flags = struct.unpack("<IB", self._content[-9:-4])
        if bytes(self._content[-4:]) != LAST or flags != 0x80:
            raise ValueError("not a token file")
        table = np.frombuffer(self._content[-9 - 12 * count:-9], "<u4").reshape(-1, 3)
        self._ends = np.cumsum(table[:, 0].astype(np.int64))
        self._sizes, self._sums = table[1:, 1].astype(np.int64), table[1:, 2]
        self.place = struct.unpack("<QQ", self._content[8:24])
        known = np.frombuffer(self._content[24:24 + count - 1], np.uint8)
        names = np.frombuffer(self._content[24 + count - 1:self._ends[0]], "<i8")
        self.names = [n if k else None for n, k in zip(names.tolist(), known, strict=True)]
        self.starts = np.cumsum(self._sizes // 4) - self._sizes // 4
        self.size = int(self._sizes.sum()) // 4

    def ids(self, i: int) -> np.ndarray:
        """Token ids of document number ``i`` of the file; fails if they are damaged."""
        frame = self._content[self._ends[i]:self._ends[i + 1]]
        raw = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self._sizes[i]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self._sums[i]:
            raise ValueError(f"document {self.names[i]} is damaged")
        return np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Write the ids of all texts, each followed by ``end``, to new files under ``path``.

    Documents are in ascending order of their integer ``doc_id``, NULL first, within
    and across files. A file holds about ``FILE_IDS`` ids, or one longer document.
    Each file's content is one row of a text output whose line end is the format's
    closing bytes, so Spark commits files as it does any table's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer))

    def documents(batches):
        encoder = library_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield from zip(part.column("doc_id").to_pylist(), encoder.all_ids(texts), strict=True)

    def run(batches):
        part, names, ids, held, number = TaskContext.get().partitionId(), [], [], 0, 0

        def flush():
            content = pack(names, ids, (part, number))[:-len(LAST)]
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["value"])

        for name, own in documents(batches):
            own = np.append(own, np.uint32(end))
            if names and held + len(own) > FILE_IDS:
                yield flush()
                names, ids, held, number = [], [], 0, number + 1
            names.append(name)
            ids.append(own)
            held += len(own)
        if names:
            yield flush()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", LAST.decode("latin-1")).text(path))


def documents_in(content: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    file = TokenFile(content)
    for i, name in enumerate(file.names):
        yield name, int(file.starts[i]), file.ids(i)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as stored). Damaged files fail the read.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_buffer()
                place = TokenFile(content).place
                rows = [(n, s, len(i), zlib.crc32(i.tobytes())) for n, s, i in documents_in(content)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([p] * len(rows), pa.int64()) for p in place),
                     *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                    ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])

    def measure(batches):
        for batch in batches:
            found = [TokenFile(content.as_buffer()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*((*f.place, f.size) for f in found), strict=True)],
                ["part", "number", "size"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    rows = files.mapInArrow(
        run, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long")
    sizes = files.mapInArrow(measure, "part long, number long, size long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(offsets, ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
