"""Misspelt words against comparing all pairs. Words are made up for the test."""

import random

from tally.operators.spelling import misspelt_words
from tally.plans import mappers


def one_error_apart(a, b):
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(counts):
    known = {w: n for w, n in counts.items() if w.isalpha()}
    out = set()
    for w, n in known.items():
        meant = [(-m, v.encode(), v) for v, m in known.items() if m >= 10 * n and one_error_apart(w, v)]
        if len(w) >= 4 and meant:
            m, _, v = min(meant)
            out.add((w, n, v, -m))
    return out


def test_equals_comparing_all_pairs(spark):
    r = random.Random(8)
    for letters in ("ab", "abcdeé", "xy𝒳數"):
        counts = {"".join(r.choice(letters) for _ in range(r.randint(1, 7))): r.choice([1, 1, 2, 9, 10, 20, 100, 100, 5000]) for _ in range(700)}
        got = misspelt_words(spark.createDataFrame(list(counts.items()), "word string, count long").repartition(3))
        assert {tuple(x) for x in got.collect()} == all_pairs(counts)


def test_typing_errors(spark):
    counts = {"their": 1000, "thier": 1, "ther": 100, "there": 1000, "theirs": 100, "thei": 1, "the1r": 1, "cat": 900, "cats": 2, "cta": 1, "a": 50, "": 3}
    got = misspelt_words(spark.createDataFrame(list(counts.items()), "word string, count long"))
    assert {r["word"]: r["suggestion"] for r in got.collect()} == {"thier": "their", "ther": "their", "theirs": "their", "thei": "their", "cats": "cat"}


def test_very_long_words_and_none(spark):
    long = "".join(random.Random(1).choice("abcdef") for _ in range(300_000))
    rows = [(long, 10), (long[:1000] + long[1001:], 1), (long[:-2] + long[-1] + long[-2], 1), (long[5:], 1)]
    got = misspelt_words(spark.createDataFrame(rows, "word string, count long"))
    assert {r["word"] for r in got.collect()} == {rows[1][0], rows[2][0]}
    assert misspelt_words(spark.createDataFrame([], "word string, count long")).collect() == []


def test_over_the_corpus(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    counts = {r["word"]: r["count"] for r in mappers.plain_word_totals(spark, tables).collect()}
    got = {tuple(x) for x in mappers.probable_misspellings(spark, tables).collect()}
    frequent = {w: n for w, n in counts.items() if n >= 10 and w.isalpha()}
    assert got and all(one_error_apart(w, s) and m >= 10 * n and frequent[s] == m for w, n, s, m in got)
    for w in random.Random(3).sample(sorted(counts), 3000):
        if len(w) >= 4 and w.isalpha():
            meant = [(-m, v.encode(), v) for v, m in frequent.items() if m >= 10 * counts[w] and one_error_apart(w, v)]
            assert [x[2] for x in sorted(meant)[:1]] == [s for v, _, s, _ in got if v == w], w
