"""Preparing a corpus of documents for training: five stages, each over all that the one before has kept.

``run(spark, root)`` reads ``root/documents.parquet``, takes it through
``STAGES`` and returns what the last stage gives, the packed sequences. Each
stage's result is written to the shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import line_dedup, near_texts, packing, quality_rules, secret_scan
from stratum.llm.texts import with_length
from stratum.session import job_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules, fitted to the labels of this corpus."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_rules.keep_good_documents(docs, quality_rules.fit_quality(docs, labels))


def without_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep lines that many documents share in one of them only, and drop documents of which nothing is left."""
    kept = line_dedup.drop_common_lines(docs, keep_first=True)
    return with_length(kept, docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_texts.keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets; all documents stay."""
    return with_length(secret_scan.mask_secrets(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of the documents into sequences."""
    return packing.pack_with_file(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_common_lines),
    ("near-duplicate texts", without_near_duplicates),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
