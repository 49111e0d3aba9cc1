"""Each operator on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.llm import (
    chat,
    decontamination,
    fertility,
    language_model,
    main_text,
    near_duplicates,
    packing,
    repeated_spans,
    sharding,
    tokens,
    weak_labels,
)
from statmart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Made-up sentences of random words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def table(spark, texts, **more):
    """A documents table with the given (doc_id, text), with a NULL, an empty and a blank text."""
    rows = [*texts, (901, None), (902, ""), (903, " \n\t "), (None, "one text without an id")]
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCS)


def test_components_name_the_smallest_node(spark):
    chain = [(i + 1, i) for i in range(20)] + [(30, 31), (31, 30), (31, 31), (None, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# ------------------------------------------------------------------ chat examples

def test_examples_read_back_whatever_the_texts_say(spark):
    rng = random.Random(3)
    marks = [*chat.CONTROL, "\\", "<", "[", "a", "\n", "é", "<\\|end|>"]
    talks = {i: [("user" if j % 2 == 0 else "assistant", "".join(rng.choices(marks, k=6))) for j in range(i)] for i in range(1, 7)}
    talks[8] = [("odd\n<|text|>", None), (None, "x"), ("assistant", "")]
    rows = [(c, t, r, x) for c, talk in talks.items() for t, (r, x) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("marked", F.lit(1))
    found = {r.conv_id: r for r in chat.example_digests(df).collect()}
    for c, talk in talks.items():
        whole = "".join(f"{r or ''}\n{x or ''}\n" for r, x in talk)
        loss = "".join(x or "" for r, x in talk if r == "assistant")
        assert (found[c].n_turns, found[c].turns_sha256) == (len(talk), hashlib.sha256(whole.encode()).hexdigest())
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    examples = chat.prefix_examples(df.where("conv_id = 5")).collect()
    assert [e.loss_chars > 0 for e in examples] == [True, True, False]
    assert all(b.text.startswith(a.text) for a, b in itertools.pairwise(examples))
    assert chat.prefix_examples(df.where("conv_id < 0")).count() == 0


# ------------------------------------------------------------------ quality rules

def test_fertility_rules_keep_prose_and_refuse_noise(spark):
    clean = ("Every spring the river rises above the old stone bridge, and the people of the village carry their "
             "tables and chairs upstairs. Nobody complains, because the water leaves behind a layer of dark soil in "
             "which beans, onions and pumpkins grow better than anywhere else in the valley. When summer comes, "
             "visitors from the city buy these vegetables at a small market near the church.")
    noise = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(80))
    df = table(spark, [(1, clean), (2, noise), (3, "word " * 100), (1, clean)])
    found = fertility.fertility_rules(df, tokens.vocabulary())
    assert found.columns == [*df.columns, "quality"]
    kept = [(r.doc_id, r.quality.kept) for r in found.where("doc_id < 900").orderBy("doc_id").collect()]
    assert kept == [(1, True), (1, True), (2, False), (3, False)]
    assert not any(r.quality.kept for r in found.where("doc_id > 900").collect())
    assert fertility.fertility_rules(df.limit(0), tokens.vocabulary()).count() == 0


def test_repeated_words_and_lines():
    assert fertility.repeated_words("a b c x a b c".split()) == 6
    assert fertility.repeated_words("a a a a".split()) == 4 and fertility.repeated_words("a b c".split()) == 0
    assert fertility.repeated_lines("x\n\nx\n \ny\nx") == 2


def test_very_long_runs_are_encoded():
    encode = tokens.encoder(tokens.vocabulary())
    assert len(encode(" " * 100_000 + "a")) > 0 and len(encode("a" * 100_000)) > 0


# ------------------------------------------------------------------ near-duplicates

def linked(texts):
    """The smallest id that links lead to from each text, by comparing all pairs."""
    def shingles(text):
        w = text.lower().split()
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))

    sets, leader = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while leader != before:
        before = dict(leader)
        for a, b in links:
            leader[a] = leader[b] = min(leader[a], leader[b])
    return leader


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for family in range(12):
        words = prose(family, 60 + 20 * family).split()
        for copy in range(6):
            own = list(words)
            for _ in range(copy):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append((family * 10 + copy, " ".join(own)))
    texts += [(500, texts[0][1].upper()), (501, "two words"), (502, "two  words"), (503, "two")]

    found = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None and r.doc_id < 900} == linked(texts)
    assert {r.doc_id: (r.n_shingles, r.kept) for r in found if (r.doc_id or 0) > 900} == dict.fromkeys((901, 902, 903), (0, True))
    assert near_duplicates.near_duplicate_groups(table(spark, []).limit(0)).count() == 0


def test_large_families_lose_no_link(spark):
    # Copies of one text with more and more changes: the last ones are close only to each other.
    rng, texts, original = random.Random(8), [], prose(70, 400).split()
    for copy in range(300):
        own = list(original)
        for at in rng.sample(range(400), rng.randint(2, 16)):
            own[at] = f"new{rng.randrange(10**6)}"
        texts.append((copy, " ".join(own)))
        if copy % 10 == 0:
            own[rng.randrange(400)] = "again"
            texts.append((300 + copy, " ".join(own)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == linked(texts)


# ------------------------------------------------------------------ repeated spans

def test_shared_passages_stay_in_the_first_document_only(spark):
    passage = prose(77, 70)
    texts = [(1, f"{prose(1, 90)} {passage} {prose(2, 50)}"), (2, f"{prose(3, 80)}\n{passage}\n{prose(4, 40)}"),
             (3, prose(5, 120)), (4, passage), (5, f"{passage} {prose(6, 30)} {passage}")]
    df = table(spark, texts)
    found = repeated_spans.without_repeated_spans(df)
    assert found.columns == [*df.columns, "removed_chars"] and found.count() == df.count()
    left = {r.doc_id: r.text for r in found.collect()}
    middle = passage[len(passage) // 4: 3 * len(passage) // 4]
    assert [middle in left[i] for i in (1, 2, 4, 5)] == [True, False, False, False]
    assert left[1] == texts[0][1] and left[3] == texts[2][1] and left[4] == ""
    assert left[901] is None and left[902] == "" and left[2].startswith(prose(3, 60)[:200])
    assert repeated_spans.without_repeated_spans(df.limit(0)).count() == 0


# ------------------------------------------------------------------ benchmark items

def test_benchmark_items_are_found_where_they_stand(spark):
    item, short, edited = prose(50, 40), "just three words", prose(51, 90).split()
    nearly = list(edited)
    nearly[45] = "changed"
    docs = table(spark, [(1, f"{prose(1, 60)} {item.upper()} {prose(2, 60)}"), (2, prose(3, 200)), (3, item),
                         (4, f"so {short} here"), (5, " ".join([*prose(6, 30).split(), *nearly])),
                         (6, " ".join(item.split()[:20]))]).withColumn("item_id", F.lit(9))
    items = spark.createDataFrame([(7, item), (8, short), (9, " ".join(edited)), (10, None), (11, ""), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (3, 7), (4, 8), (5, 9)}
    assert found[1, 7].first_word == 60 and found[1, 7].similarity == 1.0 and 0.8 <= found[5, 9].similarity < 1
    left = decontamination.decontaminated(docs, items)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 6, 901, 902, 903, None}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), items).count() == 0


def leaks(texts, items):
    """Each item's best places in each text, by comparing it with every window of its size."""
    def runs(words, width):
        return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))

    found = {}
    for (doc, text), (item, said) in itertools.product(texts, items):
        words, want = text.lower().split(), said.lower().split()
        width, n = min(5, len(want)), len(want)
        target = runs(want, width)
        for start in range(max(1, len(words) - n + 1)):
            here = runs(words[start:start + n], width)
            shared = (here & target).total()
            similarity = shared / max(1, here.total() + target.total() - shared)
            best, places = found.get((doc, item), (0.8, set()))
            if similarity >= best:
                found[doc, item] = (similarity, {start} | (places if similarity == best else set()))
    return found


def test_leaks_match_brute_force(spark, monkeypatch):
    rng = random.Random(12)
    items = [(i, prose(800 + i, rng.choice([3, 8, 25, 40, 60]))) for i in range(40)]
    texts = [(i, prose(900 + i, 150)) for i in range(40)]
    for i in range(80):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.choice([0, -1, rng.randrange(len(words))])] = f"new{rng.randrange(100)}"
        around = prose(1000 + i, 60).split()
        texts.append((100 + i, " ".join([*around[:i % 50], *words, *around[i % 50:]])))
    texts.append((None, f"{items[0][1]} and more"))
    docs, listed = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = leaks(texts, items)
    for at_once in (10**6, 300):  # the second reads the documents several times
        monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", at_once)
        found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, listed).collect()}
        assert {k: r.similarity for k, r in found.items()} == {k: best for k, (best, _) in want.items()} and len(want) > 40
        assert all(r.first_word in want[k][1] for k, r in found.items())


def test_few_unrelated_fingerprints_are_compared():
    rng = random.Random(13)
    masks = [x for x in range(2**decontamination.BLOCK_BITS) if x.bit_count() <= decontamination.CHANGED_BITS]
    assert decontamination.BLOCKS * len(masks) / 2**decontamination.BLOCK_BITS < 0.05
    for _ in range(2000):  # any 15 changed bits leave a block with at most 3 of them
        changed = sum(1 << b for b in rng.sample(range(64), decontamination.RADIUS))
        assert min((changed >> 16 * i & 0xFFFF).bit_count() for i in range(4)) <= decontamination.CHANGED_BITS


# ------------------------------------------------------------------ packing

def test_best_fit_places_every_piece_once():
    rng = random.Random(1)
    sizes = [rng.choice([rng.randint(1, 64), rng.randint(1, 1000), 1000]) for _ in range(3000)]
    lengths = (128, 256, 1000)
    packed = packing.best_fit(sizes, lengths, packing.training_cost)
    assert sorted(i for _, items in packed for i in items) == list(range(len(sizes)))
    for length, items in packed:
        held = sum(sizes[i] for i in items)
        assert held <= length and length == min(x for x in lengths if x >= held)
    assert sum(sizes) > 0.97 * sum(length for length, _ in packed)


def test_packing_covers_every_token(spark):
    df = table(spark, [(i, prose(i, 5 + 40 * i)) for i in range(30)])
    vocab = tokens.vocabulary()
    encode = tokens.encoder(vocab)
    rows = packing.packed_sequences(df, vocab, lengths=(64, 256), at_once=20).collect()
    pieces, used = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.first_token, r.n_tokens))
        if r.n_tokens:
            used[r.sequence_id].append((r.sequence_offset, r.n_tokens, r.sequence_length))
    for r in df.collect():
        at = 0
        for first, n in sorted(pieces[r.doc_id]):
            assert first == at
            at += n
        assert at == len(encode(r.text or ""))
    for spans in used.values():
        ends = [0, *(a + n for a, n, _ in sorted(spans))]
        assert [a for a, _, _ in sorted(spans)] == ends[:-1] and ends[-1] <= spans[0][2]


# ------------------------------------------------------------------ shards

@pytest.mark.parametrize("limit", [50, 400, 10**9])
def test_shards_stay_within_their_limit(spark, limit):
    rows = [(i, 10 + i % 7) for i in range(600)] + [(5, 10)] * 300 + [(1000, 5000), (1001, None)]
    df = spark.createDataFrame(rows, "id long, size long").withColumn("shard", F.lit("old"))
    found = sharding.sharded(df, F.xxhash64("id"), F.col("size"), limit)
    assert found.count() == len(rows) and sorted(found.columns) == ["bits", "id", "n_bytes", "shard", "size"]
    shards = defaultdict(list)
    for r in found.collect():
        shards[r.shard].append(r.n_bytes)
    assert all(sum(b) <= limit or len(b) == 1 for b in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in itertools.pairwise(names))
    assert sharding.sharded(df.limit(0), F.xxhash64("id"), F.col("size"), limit).count() == 0


# ------------------------------------------------------------------ language model

def test_scores_are_normalised_and_beat_word_counts(spark):
    # Two made-up languages: what a text is made of shows in the words before.
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices([f"{'ab'[i % 2]}{k}" for k in range(12)], k=60))) for i in range(400)]
    rows = language_model.scored(table(spark, texts)).collect()
    assert len(rows) == 404
    held = [r for r in rows if r.held_out and (r.doc_id or 901) < 900]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held) + len(held)
    assert {r.doc_id: r.n_tokens for r in rows if (r.doc_id or 0) > 900} == dict.fromkeys((901, 902, 903), 1)
    assert language_model.scored(table(spark, []).limit(0)).count() == 0


def test_network_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    noise = np.sort(rng.dirichlet(np.ones(11)))[::-1]
    model = language_model.first_model(noise)
    model = model.filled(model.flat() + rng.normal(0, 1, len(model.flat())))
    before = np.tile(np.array([[0, 1, 10, 11]]), (11, 1))
    assert np.exp(language_model.log_probabilities(model, before, np.arange(11))).sum() == pytest.approx(1, abs=1e-5)


# ------------------------------------------------------------------ classifier

def test_estimated_accuracies_outvote_a_careless_heuristic():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.5])
    votes = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    p = weak_labels.posteriors(patterns, counts)[at.ravel()]
    assert ((p > 0.5) == truth).mean() > 0.93


def test_classifier_finds_junk_and_abuse(spark):
    # Made-up texts; the abusive ones hold common insults.
    insults = ["you idiot", "stupid and pathetic", "what a worthless moron", "disgusting scum"]
    texts = [(i, prose(i, 80)) for i in range(200)]
    texts += [(200 + i, f"{prose(300 + i, 50)} {insults[i % 4]} {insults[(i + 1) % 4]} {prose(400 + i, 20)}") for i in range(40)]
    texts += [(300 + i, " ".join(f"{w}### $$$" for w in prose(500 + i, 60).split())) for i in range(40)]
    found = {r.doc_id: r.kept for r in weak_labels.judged(table(spark, texts)).collect()}
    assert np.mean([found[i] for i in range(200)]) > 0.97
    assert np.mean([found[i] for i in range(200, 240)]) < 0.05 and np.mean([found[i] for i in range(300, 340)]) < 0.05
    assert not any(found[i] for i in (901, 902, 903))
    assert weak_labels.judged(table(spark, []).limit(0)).count() == 0


# ------------------------------------------------------------------ web pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site"><h1>Site</h1></header><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">We use cookies</div>
<div class="post p{n}"><header><h1>Title &amp; more</h1></header><p>First   <b>line<br>of</b> text&#33;<p>Second one here, long enough.
<aside>Side</aside><form><input value="x"><label>Name</label></form><ul><li>One<li>Two</ul>
<div class="ad">Buy</div><section id="comments"><p>A very long reader comment that says nothing at all, again and again.</p></section></div>
<div class="sidebar"><p>Popular</p></div><footer>Contact</footer></body></html>"""


def test_main_text_of_made_up_pages(spark):
    want = "Title & more\nFirst line of text!\nSecond one here, long enough.\nOne\nTwo"
    rows = [(i, f"http://h.example/{i}", PAGE.replace("{n}", str(i)), "old") for i in range(5)]
    rows += [(10, "http://h.example/x", None, ""), (11, None, PAGE, ""), (12, "no url", "<p>Plain", ""), (13, "http://o.example", "", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.main_text(df).collect()}
    assert found == {**dict.fromkeys(range(5), want), 10: "", 11: want, 12: "Plain", 13: ""}
    assert main_text.main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["article", "main", "div class='blog-post'"])
def test_titles_and_sections_beside_the_longest_container_stay(tag):
    # A made-up page: the body is nested, and two sections stand beside it.
    lines = ["Title", "A lead.", "The longest part of the text. " * 9, "First section.", "Second section."]
    title, lead, body, first, second = (line.strip() for line in lines)
    page = (f"<body><p>Outside</p><{tag}><h1>{title}</h1><p>{lead}</p><div class='body'><p>{body}</p></div>"
            f"<section><p>{first}</p></section><div><a href='/'>More pages</a></div><div class='share'>Share</div>"
            f"<section><p>{second}</p></section></{tag.split()[0]}></body>")
    blocks = main_text.page_blocks(page)
    path, _ = main_text.best_container(blocks)
    assert path.endswith("div.body")
    assert main_text.text_within(blocks, path).split("\n") == [title, lead, body, first, second]


BODY = "<p>" + "The long text of a made-up page. " * 9 + "</p>"


@pytest.mark.parametrize(("page", "want"), [
    (f"<body><article><![foo[bar]]><![ x <h1>T</h1>{BODY}</article></body>", ["T"]),
    (f"<body><form action='/'><div class='nav'>Menu</div><div><h1>T</h1>{BODY}</div></form></body>", ["T"]),
    (f"<body><div class='page with-sidebar'><div class='sidebar'>Side</div><div>{BODY}</div></div></body>", []),
    (f"<body><article>{BODY}<section class='social-history'><p>Past.</p></section>"
     "<div class='social-links'>Follow</div></article></body>", ["Past."]),
    (f"<body><article><h1><a href='/'>A linked title</a></h1><div>{BODY}</div></article></body>", ["A linked title"]),
    (f"<body><div><div><h1>T</h1><p>A lead.</p><div>{BODY}</div></div><div class='extra'>Other</div></div></body>", ["T", "A lead."]),
    (f"<body><main><article><h1>T</h1>{BODY}</article><div><p>Teaser one</p><p>Teaser two</p></div></main></body>", ["T"]),
])
def test_ordinary_pages_lose_no_text(page, want):
    blocks = main_text.page_blocks(page)
    found = main_text.text_within(blocks, main_text.best_container(blocks)[0]).split("\n")
    assert sorted(found) == sorted([*want, " ".join(BODY[3:-4].split())])


def test_deeply_nested_pages_stay_small():
    tracemalloc.start()
    blocks = main_text.page_blocks("<div>x" * 50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == 50_000 and peak < 50_000_000
