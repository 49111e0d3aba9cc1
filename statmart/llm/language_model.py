"""Log-probability of texts under a log-bilinear neural language model.

The model predicts each word from the vectors of the words before it. It is trained by noise-
contrastive estimation, so training needs no sum over the vocabulary. To be normalised at little
cost, a word's probability is that of its class times that within the class. Rare words stand
for their ending: each ending has vectors of its own, and its words split its probability by
their counts. Every task trains on its own texts and Spark averages the parameters, over all
training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import ascii_lower, stored, table, words

#: Words with at least this share of the training tokens have vectors of their own, which
#: bounds their number by 1 / share. The same holds for words whose counts every task knows;
#: the counts of rarer ones are joined.
OUTPUT_SHARE, KNOWN_SHARE = 1 / 100_000, 1 / 1_000_000

#: A word's identity holds its ending, hashed, in the lowest bits.
ENDINGS, ENDING_LETTERS = 256, 2

CONTEXT, SIZE, NOISE, BATCH, RATE = 4, 16, 32, 2048, 0.05

#: Parameters are averaged after each of so many parts of the training texts, in pieces.
ROUNDS, PIECE = 3, 4096


def word_id(word: Column) -> Column:
    """Names a word in 64 bits, the lowest of which depend on its last letters only."""
    ending = F.right(F.rtrim(word, F.lit(".,;:!?)'\"")), F.lit(ENDING_LETTERS))
    return F.xxhash64(word).bitwiseAND(F.lit(-ENDINGS)).bitwiseOR(F.xxhash64(ending).bitwiseAND(F.lit(ENDINGS - 1)))


class Counts(NamedTuple):
    """Training counts of the frequent words, sorted by hash, and totals of all.

    An output is a frequent word, an ending, or the end of a text; the most frequent come first.
    """

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # whether the word is an output itself
    output: np.ndarray  # the word's output, or that of its ending
    endings: np.ndarray  # the output of each ending
    end: int
    noise: np.ndarray  # share of each output
    rest: np.ndarray  # smoothed tokens of each ending's words, with one for unseen words
    texts: int
    tokens: int
    distinct: int


class Model(NamedTuple):
    """Output and class vectors hold a bias in their last place."""

    inputs: np.ndarray  # a vector for each output and one for the start of a text
    places: np.ndarray  # weights of each place before the word
    outputs: np.ndarray
    classes: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self])

    def filled(self, flat: np.ndarray) -> Model:
        ends = np.cumsum([p.size for p in self])[:-1]
        return Model(*(x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, ends), self, strict=True)))

    def contexts(self, before: np.ndarray) -> np.ndarray:
        """What the words before each token predict, with a one for the bias."""
        found = np.ones((len(before), SIZE + 1), dtype=np.float32)
        np.einsum("tcs,cs->ts", self.inputs[before], self.places, out=found[:, :SIZE])
        return found


def class_width(outputs: int) -> int:
    """Outputs in a class: as many as there are classes."""
    return int(np.ceil(np.sqrt(outputs)))


def class_shares(noise: np.ndarray) -> np.ndarray:
    return np.add.reduceat(noise, np.arange(0, len(noise), class_width(len(noise))))


def first_model(noise: np.ndarray) -> Model:
    rng, n = np.random.default_rng(7), len(noise)

    def vectors(share: np.ndarray) -> np.ndarray:
        return np.column_stack([rng.normal(0, 0.1, (len(share), SIZE)), np.log(share)]).astype(np.float32)

    return Model(rng.normal(0, 0.1, (n + 1, SIZE)).astype(np.float32),
                 np.full((CONTEXT, SIZE), 1 / CONTEXT, dtype=np.float32), vectors(noise), vectors(class_shares(noise)))


def looked_up(hashes: np.ndarray, known: Counts) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among the known words, and whether it is one."""
    if not len(known.hashes):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(known.hashes, hashes), len(known.hashes) - 1)
    return at, known.hashes[at] == hashes


def examples(hashes: pa.ListArray, known: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of each text, with an end after its words: the outputs of the tokens
    before it, its own output, and the index of its text."""
    lengths = np.diff(hashes.offsets.to_numpy())
    at, found = looked_up(hashes.flatten().to_numpy(), known)
    output = known.endings[hashes.flatten().to_numpy() & (ENDINGS - 1)]
    output[found] = known.output[at[found]]
    step = lengths + 1 + CONTEXT
    start = np.cumsum(step) - step
    line = np.full(int(step.sum()), len(known.noise), dtype=np.int64)  # the start of a text
    text = np.repeat(np.arange(len(lengths)), lengths)
    line[np.arange(len(output)) + (text + 1) * CONTEXT + text] = output
    line[start + CONTEXT + lengths] = known.end
    target = np.flatnonzero(line < len(known.noise))
    before = line[target[:, None] - np.arange(1, CONTEXT + 1)]
    return before, line[target], np.repeat(np.arange(len(lengths)), lengths + 1)


def step(p: np.ndarray, past: np.ndarray, rows: np.ndarray, gradients: np.ndarray) -> None:
    """Move the given rows of ``p``, each by the sum of its gradients, scaled by its past ones."""
    order = np.argsort(rows)
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    g, rows = np.add.reduceat(gradients[order], first), rows[first]
    past[rows] += g * g
    p[rows] += RATE * g / np.sqrt(past[rows] + 1e-6)


class Noise:
    """Draws outputs by their share."""

    def __init__(self, share: np.ndarray) -> None:
        self.log, self.upto = np.log(NOISE * share).astype(np.float32), np.cumsum(share)[:-1]

    def contrast(self, context: np.ndarray, word: np.ndarray, outputs: np.ndarray, past: np.ndarray,
                 rng: np.random.Generator) -> np.ndarray:
        """Teach ``outputs`` to tell each context's word from noise; the gradients of the contexts."""
        false = np.searchsorted(self.upto, rng.random(NOISE), side="right")
        of_word, of_false = outputs[word], outputs[false]
        right = 1 / (1 + np.exp(np.einsum("ts,ts->t", context, of_word) - self.log[word]))
        wrong = -1 / (1 + np.exp(self.log[false] - context @ of_false.T))
        on_context = right[:, None] * of_word + wrong @ of_false
        step(outputs, past, np.concatenate([word, false]), np.concatenate([right[:, None] * context, wrong.T @ context]))
        return on_context[:, :SIZE]


def train(model: Model, before: np.ndarray, target: np.ndarray, noise: tuple[Noise, Noise], past: Model,
          rng: np.random.Generator) -> None:
    """One pass over the examples in small batches, changing ``model`` and ``past`` in place.
    ``noise`` is that of the outputs and that of the classes."""
    width = class_width(len(model.outputs))
    for at in range(0, len(target), BATCH):
        words_before, word = before[at:at + BATCH], target[at:at + BATCH]
        context = model.contexts(words_before)
        on_context = noise[0].contrast(context, word, model.outputs, past.outputs, rng)
        on_context += noise[1].contrast(context, word // width, model.classes, past.classes, rng)
        on_places = np.einsum("ts,tcs->cs", on_context, model.inputs[words_before])
        on_inputs = on_context[:, None, :] * model.places
        step(model.inputs, past.inputs, words_before.ravel(), on_inputs.reshape(-1, SIZE))
        step(model.places, past.places, np.arange(CONTEXT), on_places)


def log_softmax(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of each row's chosen share; overwrites the scores."""
    scores -= scores.max(axis=1, keepdims=True)
    found = scores[np.arange(len(chosen)), chosen]
    return found - np.log(np.exp(scores, out=scores).sum(axis=1))


def log_probabilities(model: Model, before: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Normalised natural log-probability of each target: of its class, then within the class."""
    width, found = class_width(len(model.outputs)), np.empty(len(target))
    for at in range(0, len(target), 65_536):
        word, part = target[at:at + 65_536], found[at:at + 65_536]
        order = np.argsort(word)
        word, context = word[order], model.contexts(before[at:at + 65_536][order])
        of, within = np.divmod(word, width)
        log_p = np.empty(len(word))
        for a in range(0, len(word), 4096):
            log_p[a:a + 4096] = log_softmax(context[a:a + 4096] @ model.classes.T, of[a:a + 4096])
        ends = np.flatnonzero(np.diff(of, append=-1)) + 1
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            members = model.outputs[of[a] * width:(of[a] + 1) * width]
            log_p[a:b] += log_softmax(context[a:b] @ members.T, within[a:b])
        part[order] = log_p
    return found


def count_words(training: DataFrame) -> tuple[DataFrame, Counts]:
    """Stored counts (hash, c) of all words of the training texts, and what every task needs."""
    each = training.select(F.explode("words").alias("hash"))
    counts = stored(each.groupBy("hash").agg(F.count("*").alias("c")), "counts")
    texts = training.count()
    by_ending = counts.groupBy(F.col("hash").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending")).agg(
        F.sum("c").alias("c"), F.count("*").alias("distinct")).toArrow()
    total, distinct = np.zeros((2, ENDINGS))
    total[by_ending["ending"].to_numpy()] = by_ending["c"].to_numpy()
    distinct[by_ending["ending"].to_numpy()] = by_ending["distinct"].to_numpy()
    tokens = int(total.sum()) + texts
    frequent = counts.where(F.col("c") >= KNOWN_SHARE * tokens).orderBy("hash").toArrow()
    hashes, c = frequent["hash"].to_numpy(), frequent["c"].to_numpy()
    own, ending = c >= OUTPUT_SHARE * tokens, hashes & (ENDINGS - 1)
    total -= np.bincount(ending[own], c[own], ENDINGS)
    share = np.concatenate([total, [texts], c[own]]) + 0.5
    order = np.argsort(-share, kind="stable")
    place = np.argsort(order)
    output = place[ending]
    output[own] = place[ENDINGS + 1:]
    rest = total + 0.5 * (distinct - np.bincount(ending[own], minlength=ENDINGS) + 1)
    return counts, Counts(hashes, c, own, output, place[:ENDINGS], int(place[ENDINGS]), share[order] / share.sum(), rest,
                          texts, tokens, int(distinct.sum()) + (texts > 0))


def averaged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of a piece of the parameters, weighted by the tokens that each task has seen."""
    n, total = 0.0, 0.0
    for batch in batches:
        for weight, p in zip(batch["n"].to_numpy(), batch["p"], strict=True):
            n, total = n + weight, total + weight * p.values.to_numpy().astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([(total / n).astype(np.float32)])],
                                     names=["piece", "p"])


def trained_model(training: DataFrame, known: Counts) -> Model:
    """The average of what each task learns, once for each round."""
    model = first_model(known.noise)
    for part in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            own, n = Model(*(p.copy() for p in model)), 0
            past, rng = Model(*(np.full_like(p, 0.1) for p in own)), np.random.default_rng(7)
            noise = Noise(known.noise), Noise(class_shares(known.noise))
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    before, target, _ = examples(batch.column(0).slice(at, 200), known)
                    train(own, before, target, noise, past, rng)
                    n += len(target)
            if n:
                flat = own.flat()
                pieces = [flat[at:at + PIECE] for at in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([float(n)] * len(pieces)), pa.array(pieces)],
                    names=["piece", "n", "p"])

        texts = training.where(F.pmod("fold", F.lit(ROUNDS)) == part).select("words")
        learnt = texts.mapInArrow(learn, "piece int, n double, p array<float>")
        mean = learnt.groupBy("piece").applyInArrow(averaged, "piece int, p array<float>").toArrow().sort_by("piece")
        if mean.num_rows:
            model = model.filled(mean["p"].combine_chunks().flatten().to_numpy())
    return model


def scored(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of
    ``docs`` (doc_id, text).

    Both scores are log10 probabilities of the whole text with its end: ``base_score`` by
    smoothed word counts, ``score`` by the model. A fifth of the documents, chosen by a
    checksum of doc_id, is held out of all counts and training. A NULL or empty text is only
    an end; a NULL doc_id counts as an empty one. Repeated rows count and score each.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    texts = stored(docs.select(
        "doc_id", (fold % 5 == 1).alias("held_out"), F.xxhash64("doc_id").alias("fold"),
        F.transform(words(ascii_lower(F.col("text"))), word_id).alias("words")), "hashed-words")
    training = texts.where("not held_out")
    counts, known = count_words(training)
    model = trained_model(training, known)
    base = known.tokens + 0.5 * (known.distinct + 1)
    log_rest = np.log10(known.rest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_count = np.log10(known.counts + 0.5)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                hashes, n = part.column(3), part.num_rows
                before, target, text = examples(hashes, known)
                log_p = np.bincount(text, log_probabilities(model, before, target), n) / np.log(10)
                flat, lengths = hashes.flatten().to_numpy(), np.diff(hashes.offsets.to_numpy())
                of = np.repeat(np.arange(n), lengths)
                place, found = looked_up(flat, known)
                rare = np.bincount(of[~found], minlength=n)
                log_c, shared = np.zeros(len(flat)), ~found
                log_c[found], shared[found] = log_count[place[found]], ~known.own[place[found]]
                within = (log_c - log_rest[flat & (ENDINGS - 1)])[shared]
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:3], pa.array(lengths + 1, pa.int64()), pa.array(lengths - rare, pa.int64()),
                    pa.array(np.bincount(of, log_c, n) + np.log10(known.texts + 0.5) - (lengths + 1) * np.log10(base)),
                    pa.array(log_p + np.bincount(of[shared], within, n)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *rare]), pa.int32()), pa.array(flat[~found]))],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "words")
    partly = stored(numbered.mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
               "score double, rare array<long>"), "scores")
    rare = partly.select("row", F.explode("rare").alias("hash")).join(counts, "hash", "left")
    added = rare.groupBy("row").agg(
        F.count("c").alias("more"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("log_count"))
    log_count = F.coalesce("log_count", F.lit(0.0))
    return partly.drop("rare").join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + F.lit(int(known.texts > 0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + log_count).alias("base_score"), (F.col("score") + log_count).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table."""
    return scored(table(spark, root, "documents"))
