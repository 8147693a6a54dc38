"""Ranked search against scoring every document for every query. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tally.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def plainly_ranked(docs, queries, best=20):
    """(query, rank, document, score), by the scoring rule as it is stated."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for q, text in queries:
        scores = []
        for d, c in counts:
            level = 100 - 25 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * level)) for w in terms(text) if c[w])
            if score:
                scores.append((-score, d is not None, d or 0, d))
        out += [(q, i + 1, d, -s) for i, (s, _, _, d) in enumerate(sorted(scores)[:best])]
    return out


def corpus(seed, n):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(150)] + ["É", "é", "naïve", "數據", "a'b", "A", "x_y", "\xa0", "𝒳9"]
    texts = [" ".join(r.choice(words[: r.choice([5, 40, len(words)])]) for _ in range(r.choice([1, 5, 60]))) for _ in range(n)]
    return texts + r.choices(texts, k=n // 3)


def as_set(rows):
    return sorted(map(tuple, rows), key=str)


def test_ranking_equals_scoring_every_document(spark):
    docs = [(i * 7 % 1009, t) for i, t in enumerate(corpus(1, 300))] + [(None, "w1 w2"), (5000, None), (5001, ""), (5002, "!?"), (3, "w1 w2"), (3, "w1 w2")]
    queries = list(enumerate(corpus(2, 30))) + [(100, None), (101, ""), (102, "unknown"), (None, "w1 W2 w2"), (103, "w7 " * 500)]
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, Score int").repartition(3)
    got = search.rank(df, spark.createDataFrame(queries, "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert as_set(got.collect()) == as_set(plainly_ranked(docs, queries))


def test_queries_in_several_passes_and_other_names(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_CHARS", 400)
    docs = [(f"d{i:03}", t) for i, t in enumerate(corpus(3, 80))]
    queries = [(i // 2, t) for i, t in enumerate(corpus(4, 12))]
    got = search.rank(spark.createDataFrame(docs, "name string, body string"), spark.createDataFrame(queries, "q int, ask string"), 3, "name", "body", "q", "ask")
    assert as_set(got.collect()) == as_set(plainly_ranked(docs, queries, 3))


def test_no_documents_or_queries(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    ask = some.withColumnRenamed("doc_id", "item_id")
    assert search.rank(none, ask).collect() == []
    assert search.rank(some, ask.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in search.rank(some, ask).collect()] == [r[:3] for r in plainly_ranked([(1, "a b")], [(1, "a b")])]


@pytest.mark.parametrize("many", [5, 1000])
def test_blocks_lose_no_document(monkeypatch, many):
    """Small blocks and few numbers at a time, with documents apart and without."""
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "POSTINGS", 10)
    monkeypatch.setattr(search, "MANY_WORDS", many)
    r = np.random.default_rng(5)
    docs = [np.sort(r.choice(40, r.integers(1, 12), replace=False)) for _ in range(400)]
    first, words = np.append(0, np.cumsum([len(d) for d in docs])), np.concatenate(docs)
    impacts, rarity = r.integers(1, 1_000_000, len(words)), r.integers(0, 9000, 40)
    blocks = search.Blocks(first, words, impacts, rarity)
    skipped = 0
    for _ in range(200):
        query = r.choice(40, r.integers(1, 8), replace=False)
        weights = rarity[query] * r.integers(1, 3, len(query))
        by_word = np.zeros(40, np.int64)
        by_word[query] = weights
        scores = np.add.reduceat(by_word[words] * impacts, first[:-1])
        want = np.sort(scores[scores > 0])[::-1][:5]
        found, got = blocks.search(query, weights, 1, 5)
        assert (scores[found] == got).all()
        assert (np.sort(got)[::-1][:5] == want).all()
        least = want[-1] if len(want) == 5 else 1
        assert set(np.flatnonzero(scores >= least)) == set(found)
        skipped += len(docs) - len(found)
    assert skipped
