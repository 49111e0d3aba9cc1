"""Chat examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are context, and only
the reply itself is under the loss mask. Control strings inside of texts are escaped, so that
a text can neither end its turn nor pose as another role, and reading back restores it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: The template's own marks, and marks of common chat templates that a tokeniser may know.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>")

#: A control string's first character, if the rest follows after any number of backslashes.
_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROL}))) + "])"
_REST = r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in CONTROL) + "))"


def escaped(text: Column) -> Column:
    """One more backslash after the first character of every control string."""
    return F.regexp_replace(text, _FIRST + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\" + _REST, "$1")


def prefix_examples(rows: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars, last) from rows of conv_id, turn, role, text.

    ``loss_start`` and ``loss_chars`` delimit the trainable characters of ``text``. Turns that
    follow the last reply form one more example without any, so that nothing is lost. Turns
    are ordered by number, then role and text; repeated rows are repeated turns. A NULL role
    or text counts as empty. Rows without a conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(
        F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    ends = F.filter(F.transform("turns", lambda t, i: F.struct(
        (i + 1).alias("n"), (t["role"] == "assistant").alias("reply"), F.length(escaped(t["text"])).alias("chars"))),
        lambda e: e["reply"] | (e["n"] == F.size("turns")))
    examples = whole.select("conv_id", F.size("turns").alias("n_turns"), marked.alias("marked"),
                            F.posexplode(ends).alias("example", "end"))
    text = F.array_join(F.slice("marked", 1, F.col("end.n")), "")
    loss = F.when(F.col("end.reply"), F.col("end.chars")).otherwise(0)
    made = examples.select("conv_id", "example", text.alias("text"), loss.alias("loss_chars"),
                           (F.col("end.n") == F.col("n_turns")).alias("last"))
    start = F.length("text") - len(END) - F.col("loss_chars")
    return made.select("conv_id", "example", "text", start.alias("loss_start"), "loss_chars", "last")


def example_digests(rows: DataFrame) -> DataFrame:
    """What the examples of each conversation say when they are read back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after
    each), loss_chars and loss_sha256 (all text under the loss masks), formatted_chars (of all
    examples) and n_examples.
    """
    loss = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = prefix_examples(rows).select(
        "conv_id", "example", F.length("text").alias("chars"), loss.alias("loss"),
        F.when(F.col("last"), F.col("text")).alias("whole"))
    found = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_examples"))
    parts = F.filter(F.split("whole", re.escape(END)), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.split(F.substring(p, F.lit(len(TURN) + 1), F.length(p)), re.escape(TEXT)))
    said = F.transform(turns, lambda t: F.concat(unescaped(t[0]), F.lit("\n"), unescaped(t[1]), F.lit("\n")))
    trained = F.array_join(F.col("losses.loss"), "")
    return found.select(
        "conv_id", F.size(parts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
