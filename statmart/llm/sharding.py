"""Shards of bounded size by extendible hashing.

Every row has an address of hash bits, and a directory maps address prefixes to shards. Only
a shard that is over its byte limit is split on one more bit, so growing data moves rows of
the full shards only. The last bits of the address differ between rows of the same content,
so that even rows repeated very often can be split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.common import row_key, stored, table

ADDRESS_BITS, CONTENT_BITS = 62, 40

#: Bits that one pass over the rows looks ahead at most.
BITS_AT_ONCE = 16


def prefix(address: Column, bits: int | Column) -> Column:
    return F.call_function("shiftright", address, F.lit(ADDRESS_BITS) - bits)


def directory(rows: DataFrame, depth: int, ahead: int, max_bytes: int) -> DataFrame:
    """(cell, bits, fits) of each prefix with ``depth + ahead`` bits among ``rows``: the number
    of bits of the smallest split that keeps its shard within the limit."""
    cells = rows.groupBy(prefix(F.col("address"), depth + ahead).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    bits = F.lit(None).cast("int")
    for back in range(ahead + 1):
        shard = Window.partitionBy(F.shiftright("cell", back))
        fits = (F.sum("n_bytes").over(shard) <= max_bytes) | (F.sum("n").over(shard) == 1)
        bits = F.when(fits, depth + ahead - back).otherwise(bits)
    return cells.withColumn("bits", bits).select("cell", "bits")


def sharded(docs: DataFrame, key: Column, size: Column, max_bytes: int) -> DataFrame:
    """``docs`` with columns n_bytes, shard and bits, which replace any of these names.

    ``key`` is a long that hashes a row's content and ``size`` its bytes (NULL: none).
    ``shard`` is the prefix of its rows' addresses as a string of ``bits`` binary digits. No
    shard holds more than ``max_bytes``, unless it is a single larger row. An empty table has
    no shards. To write them, partition the result's files by ``shard``.
    """
    salt_bits = ADDRESS_BITS - CONTENT_BITS
    salt = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - salt_bits)
    address = F.shiftleft(F.shiftrightunsigned(key, 64 - CONTENT_BITS), salt_bits).bitwiseOR(salt)
    content = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_bytes", "shard", "bits")]
    rows = stored(docs.select(F.struct(*content).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
                              address.alias("address")), "addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth, ahead, done = 0, min(BITS_AT_ONCE, 3 + math.ceil(math.log2(1 + total / max_bytes))), []
    while True:
        cells = stored(directory(rows, depth, ahead, max_bytes), "directory")
        depth += ahead
        found = rows.withColumn("cell", prefix(F.col("address"), depth)).join(cells, "cell").drop("cell")
        last = depth == ADDRESS_BITS
        done.append(found.where("bits is not null") if not last else found.withColumn(
            "bits", F.coalesce("bits", F.lit(depth))))
        if last or not cells.where("bits is null").take(1):
            break
        rows = stored(found.where("bits is null").drop("bits"), "oversized")
        ahead = min(8, ADDRESS_BITS - depth)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    digits = F.lpad(F.bin(prefix(F.col("address"), F.col("bits"))), F.col("bits"), F.lit("0"))
    return out.select("row.*", "n_bytes", digits.alias("shard"), "bits")


def document_shards(spark: SparkSession, root: str, max_bytes: int = 64 * 2**20) -> DataFrame:
    """The shard of each row of the ``documents`` table, by the bytes of its text."""
    docs = table(spark, root, "documents").select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), F.octet_length("text").alias("size"))
    return sharded(docs, F.col("key"), F.col("size"), max_bytes).select("doc_id", "n_bytes", "shard", "bits")
