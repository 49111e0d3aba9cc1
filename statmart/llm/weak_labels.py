"""Quality classifier from weak labels.

Simple heuristics vote on each text, or abstain. Expectation-maximisation estimates how often
each heuristic is right from how they agree over all texts, and turns votes into a probability.
These probabilities train a linear model on hashed words, which also judges texts on which
few heuristics speak. One such model finds junk, another one abuse. Word lists of abuse exist for few
languages; where some texts are labelled by hand, one more heuristic learns from them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import row_key, stored, table, words

#: Texts that train a model at most, and about how many distinct words of each, chosen by a hash.
TRAINING_TEXTS, TRAINING_WORDS = 10_000, 4_000

#: Features are hashed words, and the votes themselves in buckets of their own.
WORD_BUCKETS, VOTE_BUCKETS = 2**16, 64
PASSES, RATE, DECAY = 12, 0.5, 1e-5

#: Words in fewer training texts say nothing that holds for other texts.
MIN_TEXTS = 10

PUNCTUATION = r"[!-/:-@\[-`{-~]+"

#: One word five times in a row.
REPEATED = r"(?:^|\s)(\S{1,30})(?:\s+\1){4}(?:\s|$)"

#: Abusive words: for people, and of contempt.
NAMES = ("idiot idiots moron morons loser losers scum clown clowns trash imbecile imbeciles dumbass jackass "
         "retard").split()
CONTEMPT = "stupid pathetic worthless disgusting despicable braindead vile repulsive subhuman".split()


#: Hand-labelled texts that are read at most, and word stems that are learnt from them at most.
#: A stem must stand out in so many abusive texts, and in so large a share of its texts.
LABELLED_TEXTS, LEARNT_STEMS, STEM_LETTERS, STEM_TEXTS, STEM_SHARE = 50_000, 2_000, 5, 4, 0.7


class Task(NamedTuple):
    """What to find, and heuristics that vote true (it is there), false, or NULL."""

    name: str
    votes: list[Column]


def share(pattern: str, text: Column) -> Column:
    """Share of a text's characters that match a pattern of one character."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+", "")) / F.greatest(F.length(text), F.lit(1))


def insistent_stems(said: Column) -> Column:
    """Distinct first letters that at least two words of a text share."""
    longer = F.filter(said, lambda w: F.length(w) > STEM_LETTERS)
    stems = F.sort_array(F.transform(longer, lambda w: F.left(w, F.lit(STEM_LETTERS))))
    neighbours = F.arrays_zip(stems.alias("a"), F.slice(stems, 2, 1 << 30).alias("b"))
    return F.array_distinct(F.filter(neighbours, lambda p: p["a"] == p["b"])["a"])


def distinct_hits(said: Column, chosen: list[str]) -> Column:
    """Number of the chosen words that are said."""
    return F.size(F.array_distinct(F.filter(said, lambda w: w.isin(*chosen))))


def bare_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the lower-case ``words`` of their ``text``, without punctuation, and the ``stems``."""
    text = F.coalesce("text", F.lit(""))
    # Exploding a list of one keeps the optimiser from splitting the text again for each use.
    bare = words(F.regexp_replace(F.lower(text), PUNCTUATION, ""))
    said = docs.withColumn("text", text).select("*", F.explode(F.array(bare)).alias("words"))
    return said.withColumn("stems", insistent_stems(F.col("words")))


def learnt_stems(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Stems that mark abusive texts among those labelled by hand (doc_id, toxic)."""
    part = min(1.0, LABELLED_TEXTS / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.where("toxic is not null").where(place < int(part * 1_000_000)).select("doc_id", "toxic")
    # About LABELLED_TEXTS rows at most, so that only the labelled texts are split into words.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stems = bare_words(labelled).select("toxic", F.explode("stems").alias("stem"))
    counts = stems.groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count("*").alias("n"))
    marked = counts.where((F.col("bad") >= STEM_TEXTS) & (F.col("bad") >= STEM_SHARE * F.col("n")))
    return [r["stem"] for r in marked.orderBy(F.desc("bad"), "stem").limit(LEARNT_STEMS).collect()]


def tasks(learnt: list[str]) -> tuple[Task, Task]:
    text, said = F.col("text"), F.col("words")  # words without punctuation
    n = F.size(said)
    varied = F.size(F.array_distinct(said)) / F.greatest(F.lit(1), F.least(n, F.lit(400)))
    letters = share(r"\p{L}", text)
    capitals = share(r"\p{Lu}", text) / F.greatest(letters, F.lit(1e-6))
    symbols = share(r"#*$%&|<>{}\[\]=_~^", text)
    found = [distinct_hits(said, x) for x in (NAMES, CONTEMPT)]
    junk = [
        F.when(n < 10, True).when(n >= 30, False),
        F.when(symbols > 0.03, True).when(symbols < 0.002, False),
        F.when(capitals > 0.4, True).when(capitals < 0.15, False),
        F.when((n >= 30) & (varied < 0.25), True).when(varied >= 0.4, False),
        text.rlike(REPEATED),
        F.when(letters < 0.65, True).when(letters > 0.75, False),
    ]
    abuse = [found[0] > 0, found[1] > 0, found[0] + found[1] > 1]
    if learnt:
        marked = distinct_hits(F.col("stems"), learnt)
        abuse += [marked > 0, found[0] + found[1] + 2 * marked > 1]
    return Task("junk", junk), Task("abuse", abuse)


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of votes (1, 0, or -1 for none) means true.

    For either truth, every heuristic has its own rates of each vote, so one that misses
    much but never errs counts for what it says only.
    """
    if not len(votes):
        return np.empty(0)
    p = np.clip(((votes == 1).sum(1) + 0.2) / ((votes >= 0).sum(1) + 1.0), 0.01, 0.99)
    for _ in range(rounds):
        log_odds = np.log((p @ counts + 1) / ((1 - p) @ counts + 1)) * np.ones(len(votes))
        for vote in votes.T:
            for v in (-1, 0, 1):
                at = vote == v
                yes, no = (p * counts)[at].sum(), ((1 - p) * counts)[at].sum()
                log_odds[at] += np.log((yes + 1) / (p @ counts + 3)) - np.log((no + 1) / ((1 - p) @ counts + 3))
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return p


def linear_model(features: list[np.ndarray], truth: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the buckets and a bias, by logistic regression on soft labels."""
    n = WORD_BUCKETS + VOTE_BUCKETS
    weights, past, bias = np.zeros(n), np.full(n, 1e-3), 0.0
    if features:
        common = np.bincount(np.concatenate(features), minlength=n) >= MIN_TEXTS
        features = [f[common[f]] for f in features]
    rng = np.random.default_rng(7)
    for step in range(PASSES):
        for i in rng.permutation(len(features)):
            at = features[i]
            error = truth[i] - 1 / (1 + np.exp(-np.clip(weights[at].sum() + bias, -30, 30)))
            g = error - DECAY * weights[at]
            past[at] += g * g
            weights[at] += RATE * g / np.sqrt(past[at])
            bias += 0.02 / (1 + step) * error
    return weights, bias


def judged(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(doc_id, junk, abuse, kept) of every row of ``docs`` (doc_id, text): two probabilities,
    and whether both are below one half. ``labels`` (doc_id, toxic 0 or 1) are optional.

    A NULL, empty or blank text has no words and is not kept. Repeated rows get a row each.
    """
    said = bare_words(docs.select("doc_id", "text"))
    hashed = F.array_distinct(F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("int")))
    kinds = tasks(learnt_stems(docs, labels) if labels is not None else [])
    votes = [F.array(*[F.coalesce(v.cast("int"), F.lit(-1)) for v in t.votes]).alias(t.name) for t in kinds]
    marks = F.transform(F.concat("junk", "abuse"), lambda v, i: v + 1 + 3 * i + WORD_BUCKETS)
    voted = said.select("doc_id", (F.size("words") > 0).alias("any"), hashed.alias("words"),
                        row_key(F.col("doc_id"), F.col("text")).alias("key"), *votes)
    voted = stored(voted, "votes").withColumn("buckets", F.concat("words", marks))
    patterns = voted.groupBy(*[t.name for t in kinds]).agg(F.count("*").alias("n")).toArrow()  # at most 3 ** heuristics
    total = sum(patterns["n"].to_pylist())
    part = min(1.0, TRAINING_TEXTS / max(1, total))
    place = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2.0**53
    some = F.filter("words", lambda w: F.pmod(F.xxhash64(w, "key"), F.size("words")) < TRAINING_WORDS)
    sample = voted.where(place < part).select(F.concat(some, marks).alias("buckets"), "junk", "abuse").limit(TRAINING_TEXTS).toArrow()
    features = [np.array(b, dtype=np.int64) for b in sample["buckets"].to_pylist()]
    models = []
    for t in kinds:
        votes = np.array(patterns[t.name].to_pylist()).reshape(-1, len(t.votes))
        counts = np.array(patterns["n"].to_pylist(), dtype=float)
        p = dict(zip(map(tuple, votes), posteriors(votes, counts), strict=True))
        models.append(linear_model(features, np.array([p[tuple(v)] for v in sample[t.name].to_pylist()])))

    @F.arrow_udf("struct<junk: double, abuse: double>")
    def probabilities(buckets: pa.Array) -> pa.Array:
        ends, flat = buckets.offsets.to_numpy(), buckets.values.to_numpy()
        text = np.repeat(np.arange(len(buckets)), np.diff(ends))
        odds = [np.bincount(text, w[flat[ends[0]:ends[-1]]], len(buckets)) + bias for w, bias in models]
        p = [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for x in odds]
        return pa.StructArray.from_arrays(p, ["junk", "abuse"])

    found = voted.select("doc_id", "any", probabilities("buckets").alias("p"))
    kept = F.col("any") & (F.col("p.junk") < 0.5) & (F.col("p.abuse") < 0.5)
    return found.select("doc_id", "p.junk", "p.abuse", kept.alias("kept"))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the ``documents`` table."""
    return judged(table(spark, root, "documents"), table(spark, root, "labels"))
