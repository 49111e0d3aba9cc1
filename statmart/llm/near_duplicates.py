"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each random permutation of all shingles gives
two nearly independent samples of a set, its least and its greatest element, so half the
permutations of plain min-hashing give the same number of samples. Sets that agree on any
band of samples are candidates; every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import ascii_lower, row_key, stored, table, words
from statmart.llm.components import connected_components

PERMUTATIONS, BANDS, SAMPLES_PER_BAND = 64, 25, 5

#: Sets that share a band are first compared with one of them, which links most of them. Up to so
#: many are then all compared with each other, where they are still apart. Larger groups are compared
#: with a few more of their sets first, then those still apart with all the others.
SMALL_GROUP = 16
OTHER_HUBS = 4

#: Shingles that a task holds of either side while it compares the sets of a large group. Each set
#: counts as so many more, which bounds the number of short ones.
TILE, SET_COST = 4_000_000, 4_000

MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if shorter."""
    h = word_hashes.view(np.uint64)
    width = min(width, len(h))
    runs = np.full(len(h) - width + 1 if width else 0, width, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ h[i:len(h) - width + 1 + i]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of least and greatest elements."""
    rng = np.random.default_rng(20_240_607)
    factor = rng.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)[:, None]
    low = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    for at in range(0, len(shingles), 8192):
        x = (shingles[at:at + 8192] >> np.uint64(32)).astype(np.uint32) * factor + shift
        np.minimum(low, x.min(axis=1), out=low)
        np.maximum(high, x.max(axis=1), out=high)
    samples = np.concatenate([low, high])[:BANDS * SAMPLES_PER_BAND].reshape(BANDS, -1).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.T:
        key = (key ^ column) * MIX
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """Names a set; equal sets have equal ids."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketcher(width: int, of: Callable[[np.ndarray], np.ndarray], name: str) -> Callable:
    """For batches of (doc_id, key, hashes of the words): the set's id and size, and ``of(set)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                hashes = part.column(2)
                ends, flat = hashes.offsets.to_numpy(), hashes.values.to_numpy()
                sets = [shingle_set(flat[a:b], width) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                values = [of(s) if len(s) else np.empty(0, dtype=np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                        pa.array(np.concatenate(values), pa.int64())),
                ], names=["doc_id", "key", "set_id", "n_shingles", name])

    return run


def sketches(docs: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    hashes = F.transform(words(ascii_lower(F.col("text"))), lambda w: F.xxhash64(w))
    key = row_key(F.col("doc_id"), F.col("text"))
    return docs.select("doc_id", key.alias("key"), hashes.alias("words")).mapInArrow(
        sketcher(width, of, name), f"doc_id long, key long, set_id long, n_shingles long, {name} array<long>")


def pair(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def band_groups(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that share a band, from (set_id, bands): small groups (key, n, set_id, hub), and large
    ones (hub, others, set_id), which are one if they have the same hubs.

    A large group's hub is its most central set, whose bands are shared by most sets: in a family
    of edited copies it is closest to the original, which most of the rest link to.
    """
    keys = bands.select("set_id", F.explode("bands").alias("key"))
    groups = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("hub")).where("n > 1")
    shared = stored(keys.join(groups, "key"), "shared-bands")
    large = shared.where(F.col("n") > SMALL_GROUP).drop("hub")
    weight = shared.groupBy("set_id").agg(F.sum("n").alias("weight"))
    central = F.max(F.struct("weight", "set_id"))["set_id"]
    others = [F.max(F.struct(F.xxhash64("set_id", F.lit(i)), "set_id"))["set_id"] for i in range(OTHER_HUBS)]
    hubs = large.join(weight, "set_id").groupBy("key").agg(central.alias("hub"), F.array(*others).alias("others"))
    placed = large.join(hubs, "key").select("hub", "others", "set_id").distinct()
    return shared.where(F.col("n") <= SMALL_GROUP), stored(placed, "large-groups")


def pairs_apart(small: DataFrame, large: DataFrame, named: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be similar and are in different components of ``named``."""
    def placed(rows: DataFrame, of: str = "set_id", name: str = "component") -> DataFrame:
        found = rows.join(named.select(F.col("set_id").alias(of), F.col("component").alias(name)), of, "left")
        return found.withColumn(name, F.coalesce(name, of))

    # A group of two was compared whole.
    rows = placed(small.where("n > 2").select("key", "set_id"))
    near = rows.alias("x").join(rows.alias("y"), "key").where("x.set_id < y.set_id and x.component <> y.component")
    far = placed(placed(large.select("set_id", F.explode(F.array_distinct("others")).alias("other")).distinct()), "other", "to")
    return near.select(*pair("x.set_id", "y.set_id")).union(
        far.where("component <> to").select(*pair("set_id", "other"))).distinct()


def link_finder(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For two tables of (set_id, component, shingles): links between sets of different
    components, at least one from each right set to each left component it is similar to."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = [], []
        ids, parts = right["set_id"].to_numpy(), right["component"].to_numpy()
        others = [s.values.to_numpy() for s in right["shingles"]]
        for at in range(0, left.num_rows, 256):
            some = left.slice(at, 256)
            sets = [s.values.to_numpy() for s in some["shingles"]]
            sizes, component, names = np.array([len(s) for s in sets]), some["component"].to_numpy(), some["set_id"].to_numpy()
            known, row = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros((len(known), len(sets)), dtype=np.uint8)
            held[row, np.repeat(np.arange(len(sets)), sizes)] = 1
            for name, part, other in zip(ids, parts, others, strict=True):
                place = np.minimum(np.searchsorted(known, other), len(known) - 1)
                shared = held[place[known[place] == other]].sum(axis=0, dtype=np.int64)
                near = np.flatnonzero((100 * shared >= percent * (sizes + len(other) - shared)) & (component != part))
                if len(near):
                    first = near[np.unique(component[near], return_index=True)[1]]
                    a.extend(names[first])
                    b.extend([name] * len(first))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def missing_links(groups: DataFrame, named: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components ``named`` (set_id, component) within large groups.

    Two sets of different components are not both in the group's largest one, so only the
    sets outside of it are compared with all. Both sides are cut into tiles, so that a group
    of any size is spread over tasks.
    """
    members = groups.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    each = members.groupBy("hub", "component").agg(F.count("*").alias("n"))
    main = each.groupBy("hub").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    members = members.join(main.where("parts > 1"), "hub").join(sets, "set_id")
    members = stored(members.withColumn("apart", F.col("component") != F.col("main")).drop("main", "parts"), "members")
    size = F.size("shingles").cast("long") + SET_COST
    tiles = members.groupBy("hub").agg(
        F.ceil(F.sum(F.when(F.col("apart"), size)) / TILE).cast("int").alias("n_left"),
        F.ceil(F.sum(size) / TILE).cast("int").alias("n_right"))
    tiled = members.join(tiles, "hub")
    columns = ("hub", "left", "right", "set_id", "component", "shingles")

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("set_id"), F.col(f"n_{own}")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1))).select(
            *[F.col(c).alias(c) for c in columns]).groupBy("hub", "left", "right")

    return side(tiled.where("apart"), "left", "right").cogroup(side(tiled, "right", "left")).applyInArrow(
        link_finder(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(key, doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Texts are linked when their shingle sets overlap by at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id among all texts that links connect, and only
    that document is kept. Equal texts count once in the comparison, however many copies
    there are. A text without words has no shingles and no links. A row without a doc_id is
    compared too, takes its group's smallest doc_id, and is kept only where that is NULL
    as well. Repeated rows get a row each.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(sketches(docs, width, band_keys, "bands"), "bands")
    of_sets = sketched.where("set_id is not null")
    distinct = of_sets.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    distinct = stored(distinct, "distinct-sets")
    small, large = band_groups(distinct)
    sets = full_sets(docs, distinct, small.select("set_id").union(large.select("set_id")).distinct(), width)
    first = small.select("set_id", "hub").union(large.select("set_id", "hub")).where("set_id <> hub")
    named = components(similar(first.select(*pair("set_id", "hub")).distinct(), distinct, sets, percent))
    named = joined_components(named, similar(pairs_apart(small, large, named), distinct, sets, percent))
    groups = large.select("hub", "set_id").distinct()
    named = joined_components(named, missing_links(groups, named, sets, percent))
    grouped = distinct.select("set_id", "doc_id").join(named, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    firsts = grouped.join(least, "component").select("set_id", "component_id")
    alone = sketched.where("set_id is null").withColumn("component_id", F.col("doc_id"))
    found = of_sets.join(firsts, "set_id").select(*alone.columns).union(alone)
    return found.select("key", "doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def full_sets(docs: DataFrame, distinct: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of the ``needed`` sets. They are built anew, from one document of
    each, so that no table of all documents' shingles is ever stored."""
    chosen = distinct.join(needed, "set_id").select("doc_id").distinct()
    texts = docs.where("doc_id is not null").join(chosen, "doc_id").union(docs.where("doc_id is null"))
    sets = sketches(texts, width, lambda s: s.view(np.int64), "shingles").join(needed, "set_id")
    return stored(sets.groupBy("set_id").agg(F.first("shingles").alias("shingles")), "sets")


def similar(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; ``sizes`` has each set's n."""
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    both = stored(pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")), "pairs")
    for side in ("a", "b"):
        both = both.join(sets.withColumnsRenamed({"set_id": side, "shingles": f"set_{side}"}), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(set_id, component) of every set with a link."""
    return connected_components(links).withColumnRenamed("node", "set_id")


def joined_components(named: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links (a, b) between them."""
    links = stored(links, "more-links")
    if links.isEmpty():
        return named
    return components(named.select(F.col("set_id").alias("a"), F.col("component").alias("b")).union(links))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the ``documents`` table, on four-word shingles."""
    docs = table(spark, root, "documents")
    return near_duplicate_groups(docs, width=4).drop("key")
