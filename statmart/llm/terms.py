"""Terms of texts, counted within each task before any row is shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.common import ASCII_LOWER

#: A task passes its counts on once it holds so many of them.
HELD_TERMS = 400_000

#: UTF-8 bytes: ASCII letters become lower case, other ASCII characters become spaces.
TERM_BYTES = bytes(
    b if b > 127 else ord(chr(b).translate(ASCII_LOWER)) if chr(b).isalpha() else 32 for b in range(256))


def term_counter(names: list[str], held_terms: int) -> Callable:
    """For batches of group columns and a text in bytes: counts of each group's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for group, (times, texts) in held.items():
                columns = [pa.array([g] * len(times), pa.string()) for g in group]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(times.keys(), pa.binary()), pa.array(times.values(), pa.int64()),
                     pa.array([texts[t] for t in times], pa.int64())], names=[*names, "term", "n", "texts"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                *groups, texts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                keys = zip(*groups, strict=True) if groups else [()] * len(texts)
                for group, text in zip(keys, texts, strict=True):
                    terms = text.translate(TERM_BYTES).split()
                    held[group][0].update(terms)
                    held[group][1].update(set(terms))
                if sum(len(times) for times, _ in held.values()) > held_terms:
                    yield from counted()
                    held.clear()
        yield from counted()

    return run


def term_counts(docs: DataFrame, by: list[str], held_terms: int = HELD_TERMS) -> DataFrame:
    """(*by, term, n, texts): how often each term occurs in ``text``, and in how many rows.

    A term is a run of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
    The ``by`` columns are strings; NULLs in them and in ``text`` count as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in by]
    counted = docs.select(*columns, text).mapInArrow(
        term_counter(by, held_terms), ", ".join([*(f"{c} string" for c in by), "term binary", "n long", "texts long"]))
    return counted.withColumn("term", F.col("term").cast("string")).groupBy(*by, "term").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts"))
