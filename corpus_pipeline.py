"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Results are written as Parquet
between stages, so a stage that fails can be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import row_key, stored, table
from statmart.llm.decontamination import decontaminated
from statmart.llm.fertility import fertility_rules
from statmart.llm.near_duplicates import near_duplicate_groups
from statmart.llm.packing import packed_sequences
from statmart.llm.repeated_spans import without_repeated_spans
from statmart.llm.tokens import vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and tokeniser fertility."""
    return fertility_rules(docs, vocabulary()).where("quality.kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("key").alias("_key"))
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def repeated_spans(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; emptied ones go."""
    left = without_repeated_spans(docs).where("removed_chars is null or removed_chars = 0 or text <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontaminated(docs, table(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens go in the training sequences."""
    return packed_sequences(docs, vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated spans", repeated_spans),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the last one's result."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
