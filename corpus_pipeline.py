"""Corpus pipeline: from raw documents to a training mix, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caretrail.llm.benchmark import drop_leaks
from caretrail.llm.lines import drop_spread_lines
from caretrail.llm.mixing import mix_documents
from caretrail.llm.simhash import drop_near_duplicates
from caretrail.llm.toxicity import drop_toxic
from caretrail.sources.storage import new_run_dir


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without lines that many sources share."""
    return drop_spread_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, once per copy, in training order."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read back."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
