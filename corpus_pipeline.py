"""Corpus preparation: from raw documents to token ids.

Each stage reads what the one before wrote to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.llm import bpe, decontaminate, language, secrets, simhash
from curbline.llm.texts import read
from curbline.storage import run_folder


def known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_known_languages(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(documents)


def benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(documents, read(spark, folder, "benchmark"))


def secret_values(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact_secrets(documents)


def token_ids(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encode the texts."""
    return bpe.encode_documents(documents)


STAGES = [
    ("known_languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("secret_values", secret_values),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name)
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
