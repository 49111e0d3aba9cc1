"""Quality rules on tokeniser fertility.

A vocabulary learned from ordinary text splits ordinary text into few, long and varied
pieces. Markup, encodings, random strings and looped text show as short pieces, many raw
bytes, or an odd spread of pieces. Each language (or script, where the language is not
known) has its own bands, since a vocabulary serves some languages better than others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from statmart.llm.common import WORD_PATTERN, table
from statmart.llm.tokens import encoder, token_bytes, vocabulary

SYMBOLS = "#*$%&|<>"
#: An odd 64-bit factor that keeps word order in a window's hash.
MIX = np.uint64(0x9E3779B97F4A7C15)

SPACES = " \t\n\v\f\r"


class Band(NamedTuple):
    """Accepted range of each measure."""

    chars_per_token: tuple[float, float]
    max_byte_share: float
    min_entropy: float  # bits a token, as a share of the most that the text's length allows


#: By language code, then by script, then for anything else. The lower ends sit below what
#: plain prose reaches even when it is full of rare words.
BANDS = {
    "en": Band((1.85, 8.0), 0.05, 0.35),
    "de": Band((1.90, 8.0), 0.08, 0.35),
    "fr": Band((1.70, 8.0), 0.08, 0.35),
    "es": Band((1.75, 8.0), 0.08, 0.35),
    "latin": Band((1.50, 8.0), 0.15, 0.30),
    "other": Band((0.25, 8.0), 0.95, 0.25),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, token_entropy double, band string")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a 3-word window found at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = (h[:-2] * MIX + h[1:-1]) * MIX + h[2:]
    _, at, n = np.unique(windows, return_inverse=True, return_counts=True)
    twice, covered = n[at] > 1, np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def partial_character(token: bytes) -> bool:
    """Whether a token is only a part of a character, as rare characters fall apart into."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def measurer(vocab: bytes, languages: frozenset[str]) -> Callable[[str | None, str | None], tuple]:
    """The function that gives the ``MEASURES`` of a text and its language."""
    word, latin = re.compile(WORD_PATTERN), re.compile("[A-Za-z\u00c0-\u024f]")
    encode, ranks = encoder(vocab), token_bytes(vocab)
    partial = np.zeros(max(ranks.values()) + 1, dtype=bool)
    partial[[i for token, i in ranks.items() if partial_character(token)]] = True

    def measure(text: str | None, lang: str | None) -> tuple:
        words = word.findall(text or "")
        if not words:
            return (*[0] * 6, 0.0, 0.0, 0.0, "other")
        chars = len(text) - sum(map(text.count, SPACES))
        tokens = np.array(encode(text), dtype=np.int64)
        each = np.bincount(tokens)
        each = each[each > 0]
        size = len(tokens)
        entropy = float(np.log2(size) - each @ np.log2(each) / size)
        band = lang if lang in languages else "latin" if 2 * len(latin.findall(text)) > chars else "other"
        return (len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words),
                size, chars / size, float(partial[tokens].mean()), entropy, band)

    return measure


def fertility_rules(docs: DataFrame, vocab: bytes, bands: dict[str, Band] = BANDS,
                    min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` (text, lang and any other columns) with a struct column ``quality``.

    It holds the ``MEASURES`` and two verdicts: ``base_failed`` marks texts that are too short
    or mostly repeat themselves; ``kept`` also needs every fertility measure within the band
    of the text's language. A NULL, empty or blank text has no words and is not kept; a NULL
    language is judged by script. Repeated rows are judged each. A column named ``quality``
    is replaced.
    """
    languages = frozenset(bands) - {"latin", "other"}
    fields = T.StructType.fromDDL(MEASURES)
    arrow = to_arrow_type(fields)

    @F.arrow_udf(fields)
    def measured(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        measure = measurer(vocab, languages)
        for texts, langs in batches:
            rows = [measure(t.as_py(), x.as_py()) for t, x in zip(texts, langs, strict=True)]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], fields=list(arrow))

    q = {f: F.col(f"_measured.{f}") for f in fields.names}
    share = q["token_entropy"] / F.log2(F.greatest(q["n_tokens"], F.lit(2)))
    inside = F.lit(False)
    for name, b in bands.items():
        inside |= ((q["band"] == name) & q["chars_per_token"].between(*b.chars_per_token)
                   & (q["byte_share"] <= b.max_byte_share) & (share >= b.min_entropy))
    failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"])
    judged = docs.withColumn("_measured", measured.asNondeterministic()("text", "lang"))
    verdict = F.struct("_measured.*", failed.alias("base_failed"), (~failed & inside).alias("kept"))
    return judged.withColumn("quality", verdict).drop("_measured")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over the ``documents`` table."""
    return fertility_rules(table(spark, root, "documents"), vocabulary()).select("doc_id", "quality.*")
