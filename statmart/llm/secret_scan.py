"""Secrets in texts: known spellings, and strings near sensitive words that do not compress.

A password or key is new text. A name such as ``token_expiration_seconds`` repeats words that
stand in every program. Each candidate is therefore compressed with zstandard behind the text
around it, with frequent words and identifiers as dictionary. What it adds to the compressed
size tells how new it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from statmart.llm.common import ASCII_LOWER, table
from statmart.llm.terms import term_counts

#: Known spellings: the pattern, the group whose length counts, and its least length.
KNOWN = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs are never matched, which finds the same spans much faster.
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
NOVEL = "novel"

#: Words that announce a secret later in the same line.
SENSITIVE = (r"(?ai:pass(?:word|wd|phrase|code)|\bpwd\b|secret|token|credential|bearer|authorization|private|signature"
             r"|(?:api|access|auth|account|encryption|signing|shared)[ _-]?key)")
SHORTEST = 12
CANDIDATE = rf"[A-Za-z0-9+/_=~!$%^*-]{{{SHORTEST},}}"

#: Characters between a sensitive word and a candidate, and of the text compressed around it.
REACH, AROUND = 60, 300

#: A candidate is reported from this many compressed bytes for 100 characters.
MIN_BYTES = 85

#: Words that programs and their settings are made of.
CODE_WORDS = (
    "access account action address admin api app application args array async auth authentication authorization aws "
    "backend backup base64 bearer boolean bucket cache callback certificate change changeme class client cloud code "
    "command config configuration connect connection const container content context control cookie count create "
    "credential credentials current customer data database date debug default define delete description dict directory "
    "domain dummy email enable encoding encryption endpoint enter environment error event example expiration expires "
    "export false field file filter folder format function generate get google group handler hash header here host id "
    "image import index info init input insert instance interface internal item json key label language length list "
    "local localhost location lock log login logger manager map max message method migration min missing mock model "
    "module name network none null number oauth2 object option order output page parameter password path permission "
    "placeholder policy port prefix private process production profile project property provider proxy public python "
    "query queue random read redirect reference refresh region register remote remove replace request required reset "
    "resource response result return role route sample schema scope script search seconds secret secrets security "
    "select self server service session setting settings setup signature signing source staging start state static "
    "status storage store string style submit system table target task template test text thread time timeout "
    "timestamp title token transaction true type undefined unique update upload url user username users util validate "
    "value variable vendor version view void window worker write xxxxxxxx your")

SPANS = "array<struct<kind: string, start: int, stop: int, new_bytes: int>>"


def frequent_words(docs: DataFrame, n_words: int, rarest: int = 2_000) -> list[str]:
    """The ``n_words`` words of four letters and more that stand in the most texts.

    Words in fewer than one of ``rarest`` texts are left out before sorting, so that few reach
    the driver however large the table is.
    """
    n = docs.count()
    words = term_counts(docs, []).where("length(term) between 4 and 20").where(F.col("texts") * rarest >= n)
    return [r["term"] for r in words.orderBy(F.desc("texts"), "term").limit(n_words).collect()]


def known_spans(text: str, patterns: dict) -> list[tuple[int, int, int]]:
    """(start, order of the kind, stop) of the known spellings, leftmost first, none overlapping
    another of its kind."""
    return [(m.start(), order, m.end()) for order, (pattern, group, least) in enumerate(patterns.values())
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def novelty_meter(words: list[str]) -> Callable[[str, int, int], int]:
    """A function that gives the compressed bytes which a part of a text adds to its surroundings.

    Case is ignored, so that names match however they are written.
    """
    import zstandard

    frequent_last = " ".join([*reversed(words), CODE_WORDS]).encode()
    known = zstandard.ZstdCompressionDict(frequent_last, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False).compress

    def new_bytes(text: str, start: int, stop: int) -> int:
        around = f"{text[max(0, start - AROUND):start]} {text[stop:stop + AROUND]} ".translate(ASCII_LOWER).encode()
        return len(compress(around + text[start:stop].translate(ASCII_LOWER).encode())) - len(compress(around))

    return new_bytes


def scanner(words: list[str], min_bytes: int) -> Callable[[str], list[tuple]]:
    """The function that lists the secrets of a text as (kind, start, stop, new bytes)."""
    patterns = {kind: (re.compile(p), group, least) for kind, (p, group, least) in KNOWN.items()}
    sensitive, candidate = re.compile(SENSITIVE), re.compile(CANDIDATE)
    kinds, new_bytes = [*KNOWN, NOVEL], novelty_meter(words)

    def scan(text: str) -> list[tuple]:
        found = known_spans(text, patterns)
        starts = sorted(start for start, _, _ in found)
        stops = list(accumulate((stop for _, _, stop in sorted(found)), max))
        seen = 0
        for word in sensitive.finditer(text):
            line_end = text.find("\n", word.end(), word.end() + REACH)
            last = word.end() + REACH if line_end < 0 else line_end
            while m := candidate.search(text, max(seen, word.end()), last + SHORTEST - 1):
                start, stop = candidate.match(text, m.start()).span()
                seen, before = stop, bisect_left(starts, stop)
                known = before > 0 and stops[before - 1] > start
                if not known and 100 * new_bytes(text, start, stop) >= min_bytes * (stop - start):
                    found.append((start, len(KNOWN), stop))
        return [(kinds[kind], start, stop, new_bytes(text, start, stop)) for start, kind, stop in sorted(found)]

    return scan


def with_secrets(docs: DataFrame, words: list[str], min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` (text and any other columns) with a column ``secrets``: the kind, first and
    past-the-last character, and compressed size of each secret, in the order of the text.

    ``words`` are frequent words of the texts. Known spellings are always listed. Kind ``novel``
    adds strings of 12 characters and more behind a sensitive word in the same line that add at
    least ``min_bytes`` compressed bytes for each 100 characters. A NULL or empty text has no
    secrets; repeated rows are scanned each; a column named ``secrets`` is replaced.
    """
    fields = T.StructType.fromDDL(f"secrets {SPANS}")["secrets"].dataType
    arrow = to_arrow_type(fields)

    @F.arrow_udf(fields)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = scanner(words, min_bytes)
        names = [f.name for f in fields.elementType]
        for texts in batches:
            yield pa.array([[dict(zip(names, s, strict=True)) for s in scan(t.as_py() or "")] for t in texts], arrow)

    return docs.withColumn("secrets", found.asNondeterministic()("text"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def digests(scanned: DataFrame) -> DataFrame:
    """(doc_id, a count for each kind, base_sha256, spans): the spans of each row with
    ``secrets``, and a digest of those with known spellings."""
    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    known = F.filter("secrets", lambda s: s["kind"] != NOVEL)
    return scanned.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in [*KNOWN, NOVEL]],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, root: str, n_words: int = 8192) -> DataFrame:
    """Secrets in the ``documents`` table."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return digests(with_secrets(docs, frequent_words(docs, n_words)))
