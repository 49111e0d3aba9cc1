"""Removal of passages that repeat across documents, by sliding sentence spans.

Every run of several consecutive sentences is hashed. A run found in more than one document
belongs to the one with the smallest doc_id; elsewhere the sentences it covers are removed.
Runs slide by one sentence, so a shared passage is covered whole wherever it starts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import row_key, stored, table

#: White space after a full stop, or a line break, ends a sentence.
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])\s*|\n\s*"

FACTOR = 0x9E3779B97F4A7C15
#: Where a long sentence is cut.
CLAUSE_END = r"(?<=[,;:])\s+|(?<=[，、；：])\s*"

LAST_ID = 2**63 - 1


def sentences(text: str, end: re.Pattern, clause_end: re.Pattern, long_sentence: int) -> tuple[np.ndarray, list[str]]:
    """Offsets at which sentences start, and the text's length; the normalised sentences.

    Long sentences count as several, cut after commas, so that a change in one part of them
    does not hide that the rest is shared.
    """
    def parts(pattern: re.Pattern, start: int, stop: int) -> Iterator[tuple[int, int]]:
        for m in pattern.finditer(text, start, stop):
            yield start, m.start()
            start = m.end()
        yield start, stop

    found = []
    for start, stop in parts(end, 0, len(text)):
        for b, c in parts(clause_end, start, stop) if stop - start > long_sentence else [(start, stop)]:
            if said := " ".join(text[b:c].lower().split()):
                found.append((b, said))
    return np.array([*(b for b, _ in found), len(text)], dtype=np.int64), [s for _, s in found]


def runs(lengths: np.ndarray, min_chars: int, long_sentence: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last sentence of each run.

    From each sentence onward, and up to each sentence, the shortest run counts that has at
    least two sentences and ``min_chars`` characters; so does a very long sentence alone.
    """
    n, upto = len(lengths), np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(n)
    stop = np.maximum(np.searchsorted(upto, upto[:-1] + min_chars), at + 2)
    start = np.minimum(np.searchsorted(upto, upto[1:] - min_chars, side="right") - 1, at - 1)
    alone = at[lengths >= long_sentence]
    first = np.concatenate([at[stop <= n], start[start >= 0], alone])
    past = np.concatenate([stop[stop <= n], at[start >= 0] + 1, alone + 1])
    code = np.unique(first * (n + 1) + past)
    return code // (n + 1), code % (n + 1)


def run_hashes(hashes: np.ndarray, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """A hash of the sentences in each run, the same wherever in a text the run lies."""
    factor, inverse = np.uint64(FACTOR), np.uint64(pow(FACTOR, -1, 2**64))
    power = np.multiply.accumulate(np.full(len(hashes) + 1, factor))
    back = np.multiply.accumulate(np.full(len(hashes) + 1, inverse))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)])
    found = (upto[past] - upto[first]) * back[first] + (past - first).astype(np.uint64)
    return (found ^ (found >> np.uint64(31))).view(np.int64)


def span_finder(min_chars: int, long_sentence: int) -> Callable:
    """For batches of (doc_id, key, text): one row for each run of sentences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        end, clause_end = re.compile(SENTENCE_END), re.compile(CLAUSE_END)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = []
                for row, text in enumerate(part.column(2).to_pylist()):
                    starts, said = sentences(text, end, clause_end, long_sentence)
                    first, past = runs(np.array([len(s) for s in said], dtype=np.int64), min_chars, long_sentence)
                    if len(first):
                        h = run_hashes(np.array([xxh3_64_intdigest(s) for s in said], dtype=np.uint64), first, past)
                        again = np.ones(len(h), dtype=bool)
                        again[np.unique(h, return_index=True)[1]] = False
                        found.append((np.full(len(h), row), h, again, starts[first], starts[past]))
                if found:
                    row, h, again, start, stop = map(np.concatenate, zip(*found, strict=True))
                    row = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(row), part.column(1).take(row), *map(pa.array, (h, again)),
                         pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                        names=["doc_id", "key", "hash", "again", "start", "stop"])

    return run


def remainder(text: str, ranges: list[dict]) -> str:
    """The text outside of the given ranges of characters."""
    kept, at = [], 0
    for r in sorted(ranges, key=lambda r: (r["start"], r["stop"])):
        if r["start"] > at:
            kept.append(text[at:r["start"]])
        at = max(at, r["stop"])
    return "".join([*kept, text[at:]]).strip()


def without_repeated_spans(docs: DataFrame, min_chars: int = 60, long_sentence: int = 120) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a column ``removed_chars``.

    All rows and all other columns are kept; a text that only repeats others becomes empty.
    A passage repeated within one text stays where it comes first. Rows that share a doc_id
    count as one document and keep what they share; rows without a doc_id come last. NULL
    and empty texts stay as they are.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    order = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(LAST_ID))
    spans = stored(keyed.where("text <> ''").select(order.alias("doc_id"), "key", "text").mapInArrow(
        span_finder(min_chars, long_sentence),
        "doc_id long, key long, hash long, again boolean, start int, stop int"), "spans")
    owners = stored(spans.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                    .where("owner < last").select("hash", "owner"), "owners")
    elsewhere = spans.join(owners, "hash").where("doc_id > owner")
    covered = elsewhere.select("key", "start", "stop").union(spans.where("again").select("key", "start", "stop"))
    ranges = F.collect_list(F.struct("start", "stop"))
    cuts = stored(covered.distinct().groupBy("key").agg(ranges.alias("cuts")), "cuts")

    @F.arrow_udf("string")
    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(text.to_pylist(), ranges.to_pylist(), strict=True)
        return pa.array([None if r is None else remainder(t, r) for t, r in pairs], pa.string())

    rest = cut.asNondeterministic()(F.when(F.col("cuts").isNotNull(), F.col("text")), F.col("cuts"))
    left = keyed.join(cuts, "key", "left").select("row", "text", rest.alias("rest"))
    text = F.coalesce("rest", "text")
    return left.select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns],
        (F.length("text") - F.length(text)).alias("removed_chars"))


def document_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without passages that repeat earlier documents."""
    return without_repeated_spans(table(spark, root, "documents").select("doc_id", "text"))
