"""Jobs that apply one operator each to the ``documents`` table of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.llm.bpe import decode_texts, encode_texts
from chainstar.llm.decontaminate import find_items
from chainstar.llm.jaccard_join import similar_groups
from chainstar.llm.language_id import fit_language, identify_language
from chainstar.llm.quality_classifier import fit_quality, score_quality
from chainstar.llm.quality_rules import apply_rules
from chainstar.llm.samples import held_out
from chainstar.llm.secrets import find_secrets, fit_secrets, pattern_findings
from chainstar.llm.simhash import simhash_groups
from chainstar.llm.suffix_dedup import shared_passages
from chainstar.llm.token_counts import count_tokens
from chainstar.llm.token_files import read_token_files, write_token_files
from chainstar.llm.vector_codes import compress_vectors
from chainstar.llm.whitening import whitened_embeddings
from chainstar.sources.storage import new_run_dir, write_parquet

GOOD_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_groups(table(spark, folder, "documents"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them."""
    encoded = encode_texts(table(spark, folder, "documents"), byte_tokenizer())
    return decode_texts(encoded, byte_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, and which."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    return identify_language(docs, fit_language(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per pattern and all spans."""
    docs = table(spark, folder, "documents")
    found = find_secrets(docs, fit_secrets(pattern_findings(docs)))

    def count(kind):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("findings", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it survives line-by-line cleaning."""
    return apply_rules(table(spark, folder, "documents")).drop("text")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), byte_tokenizer())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return shared_passages(table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back and list their documents."""
    path = new_run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), byte_tokenizer(), path)
    return read_token_files(spark, path)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, their errors, and the errors summed over each label."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    coded = write_parquet(coded, f"{new_run_dir(spark, 'vector-codes')}/codes")
    per_label = write_parquet(
        coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
        f"{new_run_dir(spark, 'vector-codes')}/labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, scaled to unit variance."""
    return whitened_embeddings(table(spark, folder, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of documents with close fingerprints."""
    return simhash_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
