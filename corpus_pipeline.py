"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact, tokenize.

``STAGES`` lists the steps. Each takes the documents that the one before kept and
returns them in the same form, except the last, which returns token ids. ``run``
applies them all and writes what each returns to the shared folder, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainstar.llm.bpe import encode_texts
from chainstar.llm.decontaminate import drop_contaminated
from chainstar.llm.jaccard_join import similar_groups
from chainstar.llm.quality_classifier import fit_quality, score_quality
from chainstar.llm.queries import GOOD_FROM, byte_tokenizer, table
from chainstar.llm.samples import held_out
from chainstar.llm.secrets import fit_secrets, pattern_findings, redact_secrets
from chainstar.sources.storage import new_run_dir, write_parquet


ROW = "_pipeline_row"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by a number of their own, so NULL and repeated ids don't
    matter. A document without an id stays only if no copy has one. Of texts
    without words, only repeated rows become one.
    """
    rows = write_parquet(docs.withColumn(ROW, F.monotonically_increasing_id()),
                         new_run_dir(spark, "numbered-documents"))
    groups = similar_groups(rows.select(F.col(ROW).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = (rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id")
            .agg(first.alias("first")).select(f"first.{ROW}"))
    return rows.join(kept, ROW, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts, and correct their length in ``n_chars`` if there is one."""
    clean = redact_secrets(docs, fit_secrets(pattern_findings(docs)))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, byte_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    at = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, folder), f"{at}/{number}")
    return docs
