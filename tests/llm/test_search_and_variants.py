"""Ranked search, SimHash groups and spelling variants against brute force; all texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakeworks.llm import lexical_search, simhash, spelling
from tests.llm.conftest import sentence


def grouped(nodes, links):
    """The smallest node that each is connected with."""
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def majority(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, texts, no_docs):
    marks = {i: majority(text) for i, text in texts.items()}
    near = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 3]
    group = grouped(marks, near)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {i: (marks[i], group[i]) for i in marks}
    assert simhash.simhash_groups(no_docs).count() == 0


def test_near_fingerprints_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)  # so that most buckets are divided again
    rng = np.random.default_rng(5)
    values = {0, 1 << 63}
    for start in (0, 0xFFFF0000FFFF0000, int(rng.integers(2**62))):
        for _ in range(60):
            bits = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
            values.add(start ^ sum(1 << bit for bit in bits))
    values = sorted(values)
    links = [(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3]
    rows = [(v - 2**64 if v >> 63 else v, i) for i, v in enumerate(values)]
    found = simhash._near_links(spark.createDataFrame(rows, "fingerprint long, first long")).collect()
    assert set(map(tuple, found)) and grouped(range(len(values)), found) == grouped(range(len(values)), links)


def letters_apart(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("group_words", [500_000, 40])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "CHUNK_WORDS", 30)
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abÉé÷"), rng.integers(3, 8))) for _ in range(500)] + ["b" * 40, "b" * 41]
    texts = [" ".join(words[i::7]) + "-ABABABĀababa1" for i in range(7) for _ in range(rng.integers(2, 9))]
    texts += [None, "", "x" * 300, "x" * 300, "x" * 300]
    counts = Counter(w.replace("A", "a").replace("B", "b") for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if letters_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    root = lambda w: root(form[w]) if w in form else w
    docs = spark.createDataFrame([(t, "made up") for t in texts], "text string, word string").repartition(3)
    got = {tuple(row) for row in spelling.spelling_variants(docs).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 10 and spelling.spelling_variants(docs.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(texts, query, k):
    """Every document scored for a query, from the definition."""
    terms = {i: TERM.findall(text.lower()) for i, text in texts.items()}
    terms = {i: found for i, found in terms.items() if found}
    count, total = len(terms), sum(map(len, terms.values()))
    scores = []
    for i, found in terms.items():
        length = 50 + 50 * len(found) * count // total
        score = 0
        for term in set(TERM.findall(query.lower())):
            holding = sum(term in other for other in terms.values())
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding + 1)))
            score += weight * (10**9 * found.count(term) // (1000 * found.count(term) + 20 * length))
        if score:
            scores.append((-score, i))
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]


def test_ranked_search_matches_full_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(lexical_search, "PRIMING_DOCUMENTS", 40)
    rng = np.random.default_rng(9)
    vocabulary = [a + b for a, b in product(["ab", "É", "x1", "日"], "0cdefgh")]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=chances / chances.sum()))
    texts = {i: text(int(rng.integers(1, 40))) for i in range(300)}
    texts |= {i: texts[i - 300] for i in range(300, 320)} | {400: "", 401: " ,.-", 402: sentence(3, 20_000)}
    items = {f"q{i}": text(6) for i in range(6)} | {"long": text(500), "none": "?!", "unknown": "zzz"}
    rows = [(i, t, 1) for i, t in texts.items()] + [(500, None, 1), (None, texts[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long").repartition(3)
    asked = spark.createDataFrame([*items.items(), ("null", None)], "item_id string, text string")
    got = lexical_search.ranked_search(docs, asked, k=10).collect()
    expected = {(item, *row) for item, query in items.items() for row in ranking(texts, query, 10)}
    assert {tuple(row) for row in got} == expected and len(got) == len(expected)
    assert lexical_search.ranked_search(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked_search(docs, asked.limit(0)).count() == 0
