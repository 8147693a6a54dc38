"""The corpus counted by a line mapper of the user's own."""

from collections import Counter

from tally.plans import mappers
from tally.sources.text import read_lines


def test_plain_words():
    # Made-up pieces in odd forms.
    line = "“Word's”, STRASSE straße été ÉTÉ 🎉 -- (x)\u000by a b 42%"
    words = [w for w, _ in mappers.plain_words(line)]
    assert words == ["word's", "strasse", "strasse", "été", "été", "x", "y", "a b", "42"]
    assert list(mappers.plain_words(None)) == []


def test_any_mapper_runs(spark, out_dir):
    df = spark.createDataFrame([("a bb",), ("",), (None,), ("a a ccc",)], "line string")
    mappers.mapped_totals_job(df, lambda s: [(w, len(w)) for w in (s or "").split()], f"{out_dir}/out")
    assert sorted(r["line"] for r in read_lines(spark, f"{out_dir}/out").collect()) == ["a\t3", "bb\t2", "ccc\t3"]


def test_corpus_totals(spark, data_dir):
    lines = [r["line"] for r in spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet").select("line").collect()]
    want = Counter(w for line in lines for w, _ in mappers.plain_words(line.upper() if line.isascii() else line))
    assert dict(map(tuple, mappers.plain_word_totals(spark, f"{data_dir}/sf0.001").collect())) == want
