"""Packing of documents into training sequences of several permitted lengths.

Pieces go, longest first, to the open sequence that they fill best. When none has room, a
new one is opened in the length that costs least for each token it is going to hold, judged
by the pieces still waiting. At the end each sequence shrinks to the shortest permitted
length that holds its contents. Every task packs its own share of the documents, so nothing
is shuffled and only a bounded number of pieces is held in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import types as T

from statmart.llm.common import table
from statmart.llm.tokens import encoder, vocabulary

LENGTHS = (1024, 2048, 4096, 8192)

#: Pieces that are packed together; more fill sequences a little better.
PIECES_AT_ONCE = 50_000

SCHEMA = ("doc_id long, piece int, first_token long, n_tokens long, "
          "sequence_id long, sequence_length int, sequence_offset int")


def training_cost(length: int) -> float:
    """Relative cost of a sequence: linear layers plus attention, equal at 32k tokens."""
    return length * (1 + length / 32_768)


def best_fit(sizes: list[int], lengths: tuple[int, ...], cost: Callable[[int], float]) -> list[tuple[int, list[int]]]:
    """(length, indexes into ``sizes``) of each sequence. No size may exceed the longest.

    Sets of sizes are kept as the bits of an integer, so that the closest one is found at once.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in range(len(sizes) - 1, -1, -1):
        waiting[sizes[i]].append(i)
    left = sum(1 << size for size in waiting)
    open_: dict[int, list[int]] = defaultdict(list)  # by free tokens
    room, held, most = 0, [], []  # bits of ``open_``; contents and length of each sequence

    def filled(length: int) -> int:
        """Tokens that a new sequence would hold if the longest fitting pieces joined it."""
        free, taken = length, defaultdict(int)
        candidates = left
        while candidates := candidates & ((2 << free) - 1):
            size = candidates.bit_length() - 1
            n = min(free // size, len(waiting[size]) - taken[size])
            free -= n * size
            taken[size] += n
            candidates ^= 1 << size
        return length - free

    while left:
        size = left.bit_length() - 1
        fits = room >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            k = open_[free].pop()
            if not open_[free]:
                room ^= 1 << free
        else:
            free = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / filled(x), x))
            k = len(held)
            held.append([])
            most.append(free)
        held[k].append(waiting[size].pop())
        if not waiting[size]:
            left ^= 1 << size
        if free > size:
            open_[free - size].append(k)
            room |= 1 << (free - size)
    return [(min(x for x in lengths if x >= sum(sizes[i] for i in items)), items) for items in held]


def packer(vocab: bytes, lengths: tuple[int, ...], at_once: int, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocab)
        next_id = TaskContext.get().partitionId() << 40
        longest, pieces = max(lengths), []

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            rows = [(*p, None, None, None) for p in pieces if not p[3]]
            full = [p for p in pieces if p[3]]
            for length, items in best_fit([p[3] for p in full], lengths, training_cost):
                offset = 0
                for i in items:
                    rows.append((*full[i], next_id, length, offset))
                    offset += full[i][3]
                next_id += 1
            pieces.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    n = len(encode(text)) if text else 0
                    for i, first in enumerate(range(0, n or 1, longest)):
                        pieces.append((doc_id, i, first, min(longest, n - first)))
                        if len(pieces) >= at_once:
                            yield packed()
        if pieces:
            yield packed()

    return run


def packed_sequences(docs: DataFrame, vocab: bytes, lengths: tuple[int, ...] = LENGTHS,
                     at_once: int = PIECES_AT_ONCE) -> DataFrame:
    """Where each token of ``docs`` (doc_id, text) goes: a row for each piece of a document.

    ``first_token`` and ``n_tokens`` say which of the document's tokens the piece has,
    ``sequence_offset`` where it starts in its sequence. Documents longer than the longest
    permitted length are cut into pieces of that length and a rest. A NULL or empty text has
    one row with no tokens and no sequence. Repeated rows are packed once each.
    """
    schema = T.StructType.fromDDL(SCHEMA)
    pack = packer(vocab, tuple(sorted(lengths)), at_once, to_arrow_schema(schema))
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return packed_sequences(table(spark, root, "documents"), vocabulary())
