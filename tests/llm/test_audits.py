"""Source divergence, clusters and secrets on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from statmart.llm import centroid_clusters, secret_scan, source_divergence

# ------------------------------------------------------------------ source divergence


def compared(rows, min_texts, top):
    """The audit as defined, one term at a time, in Python's own integers."""
    texts, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [tuple(x or "" for x in r) for r in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in texts[lang].items() if n >= min_texts)
        share = {}
        for g in [*sources, None]:
            size = sum(counts[lang, g][t] for t in kept) + 2 * len(kept)
            share[g] = {t: 1 + 10**9 * (counts[lang, g][t] + 2) // size for t in kept}
        for g in sources:
            def apart(other, t, g=g):
                p, q = share[g][t], share[other][t]
                return (p - q) ** 2 // (p + q)

            pairs = [(-sum(apart(o, t) for t in kept), o.encode(), o) for o in sources if o != g]
            terms = [(-apart(None, t), t.encode(), t) for t in kept if counts[lang, g][t] and share[g][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, g, part, item, -v, i + 1) for i, (v, _, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("block_entries", [7, 1 << 20])
def test_divergence_matches_the_definition(spark, block_entries):
    rng, rows = random.Random(1), []
    for lang in ("en", "de", None):
        names = [f"{a}{b}" for a in "abcdefÄzéß漢" for b in "xyZ"]
        for i in range(90):
            source = rng.choice(["s1", "s1", "s1", "s2", "é", "z", None])
            words = rng.choices(names[: 8 + 3 * len(source or "")], k=rng.randint(0, 30))
            rows.append((rng.choice([" ", ", ", "\n1"]).join(words), lang, source))
    rows += [(None, "en", "silent"), ("rare words", "fr", "alone"), ("", "fr", "other"), ("x", "es", "one"), rows[0]]
    # Other columns may have any name.
    df = spark.createDataFrame([(*r, 1, "t", "b") for r in rows], "text string, lang string, source string, n int, term string, block string")
    found = source_divergence.source_divergence(df, min_texts=6, top=4, block_entries=block_entries)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = found.collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == compared(rows, 6, 4)
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    count, size = np.array([0, 1, 10**12, 8 * 10**15]), np.array([7, 10**15, 10**15 + 3, 8 * 10**15 + 2])
    assert source_divergence.shares(count, size).tolist() == [
        1 + 10**9 * (int(c) + 2) // int(s) for c, s in zip(count, size, strict=True)]


# ------------------------------------------------------------------ clusters

def grouped(rows, k, rounds):
    """(cluster, squared distance) of each vector by comparing it with all centroids each time."""
    vectors = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for at in range(rounds + 1):
        placed = {}
        for i, v in vectors.items():
            apart = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            placed[i] = min((d, j) for j, d in enumerate(apart))
        for j in range(len(centroids)) if at < rounds else ():
            own = [vectors[i] for i, (_, c) in placed.items() if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {i: (c, d) for i, (d, c) in placed.items()}, centroids


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_match_full_comparison(spark, k):
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 0.4, (5, 8))
    rows = [(i, (centers[i % 5] + rng.normal(0, 0.25, 8)).astype(np.float32).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(100)]
    odd = [(900, None), (901, []), (902, [0.0] * 7), (903, [None] + [0.0] * 7), (904, [float("nan")] + [0.0] * 7),
           (905, [float("-inf")] + [0.0] * 7), (906, [0.0] * 9)]
    df = spark.createDataFrame([(i, v, 3) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    found = centroid_clusters.clustered(df, k=k, size=8).collect()
    want, centroids = grouped(rows, k, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want and len(found) == len(want)
    inertia = Counter()
    for c, d in want.values():
        inertia[c] += d
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    assert sum(r.scans for r in found) < 3 * len(found)  # of 4 rounds


def test_clusters_of_few_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [2.0, -1e30])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.distance, r.cluster_inertia) for r in centroid_clusters.clustered(df, size=2).collect()}
    assert found == {1: (0, 0), 2: (0, 0), None: (0, 0)}
    assert centroid_clusters.clustered(df.limit(0), size=2).count() == 0


# ------------------------------------------------------------------ secrets
# All credentials below are random or made up for the test.

def plain_spans(text):
    """Known spellings exactly as defined."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(s for _, _, s in sorted(found))


def test_known_spellings_are_found_as_defined(spark):
    rng = random.Random(4)
    parts = ["token", "Secret", "PASSWORD", "api_key", "apikey", "ſecret", "toKen", " = ", ":", '"', "'", "  ", "=", "AKIA", "AKIA" * 5,
             "0123456789abcdef", "deadbeef", "ABCDEF123456", "x.y/z+w", "é", "𝒳", "\n", "short", "ABCDEFGHIJKLMN"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 25))) for i in range(1500)}
    texts |= {5000: "", 5001: 'token: api_key: "abcdefghijklmnop"', 5002: "secret " * 20_000}
    df = spark.createDataFrame([*texts.items(), (9000, None)], "doc_id long, text string").selectExpr("*", "1 as secrets")
    found = secret_scan.with_secrets(df, secret_scan.frequent_words(df, 100))
    assert sorted(found.columns) == ["doc_id", "secrets", "text"]
    for r in secret_scan.digests(found).collect():
        known = plain_spans(texts.get(r.doc_id, ""))
        assert r.base_sha256 == hashlib.sha256(known.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if "novel" not in s) == known
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(known.count(k) for k in ("assign", "access", "hex"))
    assert secret_scan.with_secrets(df.limit(0), []).count() == 0


def test_random_strings_behind_sensitive_words_are_found():
    rng = random.Random(6)
    words = "every spring the river rises above bridge people village carry their tables chairs upstairs market church".split()
    scan = secret_scan.scanner(words, secret_scan.MIN_BYTES)

    def found(said, value):
        text = f"{' '.join(rng.choices(words, k=60))}. {said} {value} {' '.join(rng.choices(words, k=60))}."
        at = text.index(value)
        return ("novel", at, at + len(value)) in {s[:3] for s in scan(text)}

    randoms = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))) for _ in range(200)]
    names = ["user_account_settings", "database-connection-pool", "TokenRefreshHandler", "reset_password_form",
             "getDefaultConfiguration", "villagemarketchurch", "session-handler-service", "PasswordResetRequest"]
    assert np.mean([found("The private key is", v) for v in randoms]) > 0.9
    assert np.mean([found("The private key is", v) for v in names * 10]) < 0.1
    assert not any(found("The river is", v) for v in randoms)
