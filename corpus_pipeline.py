"""A training-corpus pipeline: from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that its
predecessor kept and returns a DataFrame, which is written as Parquet and read
again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import decontaminate, packing, quality, secret_spans, simhash
from wattgrid.llm.common import staged, table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.kept_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.grouped(docs).where("first").select("row.*")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, data_dir, "benchmark"))


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` of the text as it then is."""
    masked = secret_spans.without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", clean_of_benchmarks),
    ("secret_masking", secrets_masked),
    ("sequence_packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
