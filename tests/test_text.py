"""Word counts and word statistics on small hand-made inputs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.operators import text as ops

LINES = ["a b a", "", "  b\tc  ", "A a, a"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "doc_id long, line string")


def as_dict(df, key="word"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def test_word_stats_golden(spark):
    got = as_dict(ops.word_stats(lines_df(spark, LINES)))
    assert got == {
        "A": (1, 1, 1, 1.0, 0.0),
        "a": (2, 3, 5, 1.5, 0.25),
        "a,": (1, 1, 1, 1.0, 0.0),
        "b": (2, 2, 2, 1.0, 0.0),
        "c": (1, 1, 1, 1.0, 0.0),
    }
    counts = as_dict(ops.word_count(lines_df(spark, LINES)))
    assert counts == {"A": (1,), "a": (3,), "a,": (1,), "b": (2,), "c": (1,)}


def test_separators(spark):
    # Vertical tab and no-break space belong to words; form feed separates.
    got = as_dict(ops.word_count(lines_df(spark, ["c\u000bd e\ff", "x　y\r\nz", None])))
    assert got == {"c\u000bd e": (1,), "f": (1,), "x　y": (1,), "z": (1,)}


def test_identical_lines_are_separate_documents(spark):
    got = as_dict(ops.word_stats(lines_df(spark, ["x x", "x x"])))
    assert got == {"x": (2, 4, 8, 2.0, 0.0)}


def test_sum_of_squares_does_not_wrap(spark):
    got = as_dict(ops.word_stats(lines_df(spark, [" ".join(["x"] * 46341)])))
    assert got["x"][2] == 2147488281


def test_term_frequencies_match_counter(spark):
    rnd = random.Random(5)
    vocab = ["a", "b", "ab", "é", "é", "Z", "z,", "😀", " "]
    lines = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 40))) for _ in range(60)]
    lines += ["", "   ", "\t\f"]
    got = sorted(ops.term_frequencies(lines_df(spark, lines), "line", "doc_id").collect())
    want = sorted(
        (i, w, n) for i, s in enumerate(lines) for w, n in Counter(re.split(r"[ \t\n\r\f]+", s)).items() if w
    )
    assert [tuple(r) for r in got] == want


def test_corpus_counters(spark):
    got = dict(ops.corpus_counters(lines_df(spark, LINES)).collect())
    assert got == {"input_documents": 4, "output_words": 7, "input_words": 5}


def test_hello_rows_and_pairs(spark):
    df = lines_df(spark, LINES + ["p\u000bq"])
    assert ops.emit_per_token(df).count() == 10
    assert ops.emit_per_token(df).distinct().collect()[0]["line"] == "Hello"
    pairs = ops.token_pairs(df).groupBy("word").agg(F.sum("one").alias("n"))
    assert as_dict(pairs)["a"] == (3,)


def test_merge_of_any_split_equals_one_run(spark):
    rnd = random.Random(11)
    lines = [" ".join(rnd.choice("abcde") for _ in range(rnd.randint(0, 12))) for _ in range(80)]
    df = lines_df(spark, lines)
    whole = as_dict(ops.word_stats(df))
    parts = [ops.word_stats(df.filter(F.col("doc_id") % 3 == k)) for k in range(3)]
    assert as_dict(ops.merge_word_stats(*parts)) == whole


def test_top_words_and_hapax(spark):
    df = lines_df(spark, ["b b a", "c a b", "d"])
    top = [tuple(r) for r in ops.top_words(df, n=2).collect()]
    assert top == [(1, "b", 3), (2, "a", 2)]
    hapax = sorted(tuple(r) for r in ops.hapax_words(df).collect())
    assert hapax == [("c", 1), ("d", 2)]


def test_tfidf(spark):
    import math

    df = lines_df(spark, ["a b", "a", ""])
    got = {(r.doc_id, r.word): r.score for r in ops.tfidf(df).collect()}
    assert got[(0, "a")] == pytest.approx(1 * math.log(3 / 2))
    assert got[(0, "b")] == pytest.approx(math.log(3))


def test_repeated_lines_ignore_blank(spark):
    df = lines_df(spark, ["x y", "x y", "", "", " ", "x  y"])
    got = [tuple(r) for r in ops.repeated_lines(df).collect()]
    assert got == [("x y", 2, 0)]


def test_line_token_counts(spark):
    got = sorted(tuple(r) for r in ops.line_token_counts(lines_df(spark, LINES)).collect())
    assert got == [(0, 3, 2), (1, 0, 0), (2, 2, 2), (3, 3, 3)]


def test_word_stats_plan_has_one_shuffle_and_no_python(spark):
    df = lines_df(spark, LINES)
    plan = ops.word_stats(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_user_line_mapper(spark):
    from tally.operators.mapper import map_lines

    def pairs(line):
        for w in (line or "").split():
            yield (w, 1)

    got = map_lines(lines_df(spark, LINES + [None]), "line", pairs, "word string, one long")
    counts = {r.word: r.n for r in got.groupBy("word").agg(F.sum("one").alias("n")).collect()}
    assert counts == {"A": 1, "a": 3, "a,": 1, "b": 2, "c": 1}


def test_decode_entities_columns(spark):
    from tally.operators.mapper import decode_entities

    # Made-up values with entities and padding.
    df = spark.createDataFrame([(" a &amp;lt; &eacute;\t", None)], "t string, u string")
    (r,) = decode_entities(df, ["t", "u"]).collect()
    assert (r.t, r.u) == ("a &lt; é", None)


def test_counters_on_empty_and_null_rows(spark):
    got = dict(ops.corpus_counters(lines_df(spark, ["", None, " \t"])).collect())
    assert got == {"input_documents": 3, "output_words": 0, "input_words": 0}


def test_hot_keys_stay_whole(spark):
    from tally.operators import activity as act
    from tally.operators import weblog as log_ops
    from tally.sources.weblog import parse_weblog

    # Made-up rows in which one word, one user and one address hold a third of everything.
    lines = [("hot " if i % 3 == 0 else "") + f"w{i % 50}" for i in range(3000)]
    df = lines_df(spark, lines)
    counts = as_dict(ops.word_count(df))
    assert counts["hot"] == (1000,) and sum(v[0] for v in counts.values()) == 4000
    stats = as_dict(ops.word_stats(df))
    assert stats["hot"][:3] == (1000, 1000, 1000)
    import datetime as dt

    rows = [("u0" if i % 3 == 0 else f"u{i % 97}", dt.datetime(2020, 1, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    acts = {r.user_id: r["count"] for r in act.min_max_count(spark.createDataFrame(rows, "user_id string, ts timestamp_ntz")).collect()}
    assert acts["u0"] == 1000 + sum(1 for i in range(3000) if i % 3 and i % 97 == 0) and sum(acts.values()) == 3000
    log = spark.createDataFrame([(f"{i}\t/u\td\t{i % 7}\t" + ("10.0.0.1" if i % 3 == 0 else f"10.0.1.{i % 200}"),) for i in range(3000)], "line string")
    hits = {r.ip: r.hits for r in log_ops.hit_counts(parse_weblog(log), time=None).collect()}
    assert hits["10.0.0.1"] == 1000 and sum(hits.values()) == 3000


def test_counters_from_stats_agree(spark):
    df = lines_df(spark, LINES)
    got = dict(ops.counters_from_stats(ops.word_stats(df), df).collect())
    assert got == dict(ops.corpus_counters(df).collect())
