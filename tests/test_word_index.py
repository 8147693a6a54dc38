"""The word index against looking through the texts."""

import random

from tally.operators.word_index import find_phrase, find_words, placed_words, read_index, write_index
from tally.plans import mappers


def test_words_and_phrases(spark, out_dir):
    r = random.Random(2)
    docs = [(i, " ".join(r.choices(["a", "b", "c", "Été"], k=r.randrange(12)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "-- !"), (203, "a " * 5000 + "rare a b")]
    write_index(placed_words(spark.createDataFrame(docs, "doc_id long, line string").repartition(5), mappers.plain_words), f"{out_dir}/index")
    index = read_index(spark, f"{out_dir}/index")
    words = {k: [w for w, _ in mappers.plain_words(t)] for k, t in docs}

    for phrase in (["a"], ["a", "b"], ["a", "a"], ["a", "b", "a"], ["été", "c"], ["rare", "a", "b"], ["b", "none"]):
        n = len(phrase)
        want = {k: [i + 1 for i in range(len(w)) if w[i : i + n] == phrase] for k, w in words.items()}
        assert {x["doc_id"]: x["starts"] for x in find_phrase(index, phrase).collect()} == {k: v for k, v in want.items() if v}

    rare = find_words(index, ["rare"])
    assert [tuple(x) for x in rare.collect()] == [("rare", 203, [5001])]
    # A lookup opens the word's own folder only.
    assert "PartitionFilters: [isnotnull(slice" in rare._jdf.queryExecution().toString()


def test_index_of_tables(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet").select("doc_id", "line").collect()
    want = {}
    for doc, line in lines:
        for place, (word, _) in enumerate(mappers.plain_words(line), 1):
            want.setdefault((word, doc), []).append(place)
    got = mappers.search_index(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == len(want) and {(x["word"], x["doc_id"]): x["positions"] for x in got} == want


def test_empty_corpus(spark, out_dir):
    write_index(placed_words(spark.createDataFrame([], "doc_id long, line string"), mappers.plain_words), f"{out_dir}/index")
    assert find_phrase(read_index(spark, f"{out_dir}/index"), ["a"]).count() == 0
