"""Documents that contain items of a benchmark.

For each item, windows of its size slide over the documents. A window that shares no
shingle with the item cannot be similar to it, so only windows on which at least one shared
shingle falls into place are fingerprinted. Fingerprints within the radius differ in few bits of
at least one block. Both sides list their blocks with some bits changed, so that a join on equal
blocks finds all of them and few others. Whoever passes is compared exactly on shingles
weighted by how often they occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import ascii_lower, row_key, stored, table, words

#: Fingerprints of 64 bits are cut into 4 blocks. Two that differ in up to 15 bits differ in up
#: to 3 bits of at least one block.
BLOCKS, RADIUS = 4, 15
BLOCK_BITS, CHANGED_BITS = 64 // BLOCKS, RADIUS // BLOCKS

#: How many of these bits the windows' side changes; the items' side changes the others.
WINDOW_CHANGES = 1

#: Shingles of the benchmark that are sent to every executor at a time (about 50 MB). The
#: documents are read once for each such part of the benchmark.
BROADCAST_SHINGLES = 1_000_000


def word_hashes(text: Column) -> Column:
    return F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w))


def shingles(hashes: Column, width: Column | int) -> Column:
    """array<long> of the hashed runs of ``width`` words; empty for shorter texts."""
    width = F.lit(width) if isinstance(width, int) else width
    last = F.size(hashes) - width
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(hashes, i, width)))).otherwise(
        F.array().cast("array<long>"))


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit follows the majority of the words' hashes."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.when(
            h.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), b)) != 0, 1).otherwise(0))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(
            F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda f, b: f.bitwiseOR(bit(b)))


def blocks(print_: Column) -> Column:
    """array<struct<block, bits>> of a fingerprint."""
    return F.array(*[F.struct(
        F.lit(i).alias("block"),
        F.shiftrightunsigned(print_, i * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1).alias("bits")) for i in range(BLOCKS)])


def changed_blocks(print_: Column, bits: int) -> Column:
    """The blocks of a fingerprint, and each of them with up to ``bits`` bits changed."""
    changes = F.lit([x for x in range(2**BLOCK_BITS) if x.bit_count() <= bits]).cast("array<long>")
    return F.flatten(F.transform(blocks(print_), lambda b: F.transform(
        changes, lambda x: F.struct(b["block"].alias("block"), b["bits"].bitwiseXOR(x).alias("bits")))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared share of two lists of shingles, each counted as often as both lists have it."""
    def times(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def item_windows(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(key, doc_id, start, n, width, window) of the places where a shared shingle would put an
    item of n words; ``window`` holds the hashes of the words there.

    Hashes and shingles are computed before the rows multiply. A shingle's row then only refers
    to the text's words, and copies the window if it meets an item. Both are exploded from a
    list of one: as plain columns they would be computed again wherever they are used.
    """
    seeds = F.broadcast(items.select("width", "n", F.posexplode("item_shingles").alias("place", "shingle")).distinct())
    hashed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
                         F.explode(F.array(word_hashes(F.col("text")))).alias("words"))
    widths = {width, *(r[0] for r in items.select("width").distinct().collect())}  # at most ``width`` values
    found = reduce(DataFrame.union, [
        hashed.select("*", F.explode(F.array(shingles(F.col("words"), w))).alias("shingles")).select(
            "doc_id", "key", "words", F.lit(w).alias("width"), F.posexplode("shingles").alias("at", "shingle"))
        .join(seeds, ["width", "shingle"]).select(
            "key", "doc_id", F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - F.col("n"))).alias("start"),
            "n", "width", "words") for w in sorted(widths)])
    return found.select("key", "doc_id", "start", "n", "width", F.slice("words", F.col("start") + 1, F.col("n")).alias("window"))


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(key, doc_id, item_id, similarity, first_word, n_words) of every benchmark item found
    in a document, at its best place; ``docs`` has doc_id and text, ``items`` item_id and text.

    Items shorter than ``width`` words are matched as a whole. NULL, empty and blank texts
    match nothing. Repeated items and documents each get a row for each pair of ids.
    """
    items = items.select("item_id", word_hashes(F.col("text")).alias("item")).where("size(item) > 0").distinct()
    items = items.withColumn("n", F.size("item")).withColumn("width", F.least("n", F.lit(width)))
    items = stored(items.withColumn("item_shingles", shingles(F.col("item"), F.col("width")))
                   .withColumn("item_print", fingerprint(F.col("item")))
                   .withColumn("item_key", F.xxhash64("item_id", "item")), "items")
    parts = 1 + (items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0) // BROADCAST_SHINGLES
    part = F.pmod(F.xxhash64("item"), F.lit(parts))
    prints = reduce(DataFrame.union, [item_windows(docs, items.where(part == i), width) for i in range(parts)])
    prints = stored(prints.distinct().withColumn("print", fingerprint(F.col("window"))), "fingerprints")
    index = items.select("item_key", "n", "item_print", F.inline(changed_blocks(F.col("item_print"), CHANGED_BITS - WINDOW_CHANGES)))
    near = prints.select("key", "start", "n", "width", "print", F.inline(
        changed_blocks(F.col("print"), WINDOW_CHANGES))).join(index, ["n", "block", "bits"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(
        "key", "start", "n", "width", "item_key").distinct()
    near = near.join(prints.drop("print"), ["key", "start", "n", "width"]).join(
        items.select("item_key", "item_id", "item_shingles"), "item_key")
    scored = near.withColumn("similarity", weighted_similarity(
        F.col("item_shingles"), shingles(F.col("window"), F.col("width"))))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n"))
    found = scored.where(F.col("similarity") >= similarity).groupBy("key", "doc_id", "item_id").agg(best.alias("best"))
    return found.select("key", "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"),
                        F.col("best.n").alias("n_words"))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    found = contaminated(docs.select("doc_id", "text"), items).select(F.col("key").alias("_found")).distinct()
    return docs.join(found, row_key(docs["doc_id"], docs["text"]) == found["_found"], "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("key")
