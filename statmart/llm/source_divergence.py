"""How far the vocabulary of each source lies from its peers and from its language.

Sources are the rows of a sparse matrix of term counts. The index by term lists for each term
the sources that use it. A source's row is multiplied with it as in Gustavson's sparse product:
its terms are scattered through their lists into one dense sum for each peer, so that no pair of
list entries is ever written. Terms that one side or both lack have a share above zero too; the
sums start from what those would give, and each shared term corrects them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.common import stored, table
from statmart.llm.terms import term_counts

#: List entries of the term index that one task holds.
BLOCK_ENTRIES = 1 << 17

RESULT = "lang string, source string, part string, item string, value long"


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / size), exact for sizes below 9 * 10^15.

    Long division by three digits at a time keeps every step within 64 bits.
    """
    rest, found = count + 2, np.zeros(np.broadcast(count, size).shape, dtype=np.int64)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // size
        rest = rest % size
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q)) of two shares."""
    return (p - q) * (p - q) // (p + q)


def gathered(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all lists with the given starts and lengths, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def peer_sums(term: np.ndarray, peer: np.ndarray, p: np.ndarray, absent: np.ndarray, n_terms: int) -> np.ndarray:
    """For each source (row) and each peer: the divergence summed over the block's terms.

    The entries (term, peer, share p) are sorted by term; ``absent`` holds each source's share
    of a term it lacks. Sums stay below 2^53, so that they are exact as doubles.
    """
    n = len(absent)
    lists = np.searchsorted(term, np.arange(n_terms + 1))
    by_source = np.argsort(peer, kind="stable")
    rows = np.searchsorted(peer[by_source], np.arange(n + 1))
    # A source has few different shares. Its terms count once for each share.
    level, times = np.unique(peer << 31 | p, return_counts=True)
    owner, level = level >> 31, level & (1 << 31) - 1
    sums = np.zeros((n, n), dtype=np.int64)
    for g in range(n):
        zero = divergence(absent[g], absent)
        theirs = times * (divergence(absent[g], level) - zero[owner])
        total = n_terms * zero + np.bincount(owner, theirs, n).astype(np.int64)
        for own, repeats in zip(level[owner == g], times[owner == g], strict=True):
            total += repeats * (divergence(own, absent) - zero)
        mine = by_source[rows[g]:rows[g + 1]]
        length = lists[term[mine] + 1] - lists[term[mine]]
        shared = gathered(lists[term[mine]], length)
        own, other, at = np.repeat(p[mine], length), p[shared], peer[shared]
        both = divergence(own, other) - divergence(absent[g], other) - divergence(own, absent[at]) + zero[at]
        sums[g] = total + np.bincount(at, both, n).astype(np.int64)
    return sums


def block_comparer(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of a language's term index and all of its sources: each source's sums for
    its peers, and its ``top`` terms that are more frequent than in the language."""

    def run(index: pa.Table, groups: pa.Table) -> pa.Table:
        index, groups = index.sort_by("term"), groups.sort_by("source")
        names = groups["source"].combine_chunks()
        size = np.maximum(groups["n"].to_numpy() + 2 * groups["terms"].to_numpy(), 1)
        absent = shares(np.zeros(len(size), dtype=np.int64), size)
        lists = pa.concat_arrays(index["sources"].chunks) if index.num_rows else pa.array([], index.schema.field("sources").type)
        entries = lists.flatten()
        term = np.repeat(np.arange(index.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        peer = pc.index_in(entries.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
        p = shares(entries.field("n").to_numpy(zero_copy_only=False), size[peer])
        sums = peer_sums(term, peer, p, absent, index.num_rows)
        left, right = np.nonzero(~np.eye(len(size), dtype=bool))

        whole = groups["lang_n"][0].as_py() + 2 * groups["terms"][0].as_py()
        q = shares(index["n"].to_numpy(), np.int64(max(whole, 1)))[term]
        more = np.flatnonzero(p > q)
        value = divergence(p[more], q[more])
        order = np.lexsort((term[more], -value, peer[more]))
        source = peer[more][order]
        order = order[np.arange(len(order)) - np.searchsorted(source, source) < top]
        more, value = more[order], value[order]
        return pa.table({
            "lang": pa.repeat(groups["lang"][0], len(left) + len(more)),
            "source": names.take(pa.array(np.concatenate([left, peer[more]]))),
            "part": pa.array(["pair"] * len(left) + ["term"] * len(more), pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(right)), pa.concat_arrays([
                pa.array([], pa.string()), *index["term"].take(pa.array(term[more])).chunks])]),
            "value": np.concatenate([sums[left, right], value])})

    return run


def source_divergence(docs: DataFrame, min_texts: int = 10, top: int = 10,
                      block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source in every language of ``docs``
    (text, lang, source).

    Part ``pair`` lists all other sources of the language, the most different ones first; part
    ``term`` the ``top`` terms by which a source exceeds its language. Only terms in at least
    ``min_texts`` texts of a language count. A share is 1 + floor(10^9 * (count + 2) / (all
    + 2 * terms)), a value the sum of floor((p - q)^2 / (p + q)); all of it is exact. Equal
    values rank by the UTF-8 bytes of the item.

    NULLs in any column count as empty strings, and repeated rows count each. Sources without
    terms are compared too. An empty table gives no rows; other columns are ignored.

    The index is spread over tasks in blocks of terms. Each holds about ``block_entries``
    entries and one number for each pair of the language's sources, as the result does.
    """
    docs = docs.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    index = stored(
        term_counts(docs, ["lang", "source"]).groupBy("lang", "term").agg(
            F.sum("texts").alias("texts"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("texts") >= min_texts), "term-index")
    entries = index.select("lang", F.explode("sources").alias("entry"))
    sizes = entries.groupBy("lang", "entry.source").agg(F.sum("entry.n").alias("n"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    blocks = 1 + (index.agg(F.sum(F.size("sources"))).first()[0] or 0) // block_entries
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(
        langs, "lang", "left").fillna(0, ["n", "terms", "lang_n"])
    each = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<int>")))
    placed = index.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    parts = placed.groupBy("lang", "block").cogroup(each.groupBy("lang", "block")).applyInArrow(
        block_comparer(top), RESULT)
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return source_divergence(table(spark, root, "documents"))
