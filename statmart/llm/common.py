"""Helpers that the text operators share: words, row identity and stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.session import scratch_dir

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: ASCII white space, the only separator of words.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
ASCII_LOWER = str.maketrans(UPPER, LOWER)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``, which may be any path Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that results do not depend on a locale."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """array<string> of the words of a text; empty for NULL or blank texts."""
    inner = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(inner != "", F.split(inner, SPACE_PATTERN)).otherwise(F.array().cast("array<string>"))


def row_key(doc_id: Column, text: Column) -> Column:
    """Identity of a row that also tells apart different texts filed under one id.

    Rows repeated with the same id and text share a key and are treated alike.
    """
    return F.xxhash64(doc_id, text)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
