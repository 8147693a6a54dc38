"""The five stages in a row, on documents made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_each_stage_decides_on_what_was_kept(spark, out_dir):
    r = random.Random(9)
    word = lambda: "".join(r.choice("abcdefghijklm") for _ in range(r.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item, copied = prose(40), prose(300)
    rows = [(i, prose(120), "xx") for i in range(20)]
    rows += [(100, copied, "xx"), (101, copied, "xx"), (102, f"{copied}\n", None)]
    rows += [(200, f"{prose(60)} {item} {prose(60)}", "xx"), (300, None, "xx"), (301, "12 34", "xx")]
    rows += [(400, f'{prose(50)} password = "hunter2hunter2" {prose(50)}', None)]
    docs = spark.createDataFrame([(*x, "src", len(x[1] or "")) for x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out_dir}/t/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/t/benchmark.parquet")

    kept = [*range(20), 100, 200, 400]
    wanted = [[*range(20), 100, 101, 102, 200, 400], kept, [k for k in kept if k != 200], [k for k in kept if k != 200]]
    now = spark.read.parquet(f"{out_dir}/t/documents.parquet")
    for (name, stage), ids in zip(corpus_pipeline.STAGES, wanted):
        stage(spark, now, f"{out_dir}/t").write.parquet(f"{out_dir}/{name}")
        now = spark.read.parquet(f"{out_dir}/{name}")
        assert now.columns == docs.columns
        assert sorted(x["doc_id"] for x in now.collect()) == ids, name
    cleaned = {x["doc_id"]: x for x in now.collect()}
    assert "hunter2" not in cleaned[400]["text"] and cleaned[400]["lang"] == "xx"
    assert cleaned[400]["n_chars"] == len(cleaned[400]["text"]) and cleaned[3]["text"] == rows[3][1]

    packed = corpus_pipeline.run(spark, f"{out_dir}/t").collect()
    assert {x["doc_id"] for x in packed} == set(wanted[-1])
    assert texts_of(packed) == sorted(x["text"] for x in cleaned.values())


def texts_of(pieces):
    """The documents read back from the packed sequences."""
    sequences = {}
    for x in sorted(pieces, key=lambda x: (x["sequence_id"], x["offset"])):
        ids = sequences.setdefault(x["sequence_id"], [])
        assert len(ids) == x["offset"] and x["length"] <= 1024
        ids += np.frombuffer(x["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = []
    for x in sorted(pieces, key=lambda x: (x["doc_id"] is None, x["doc_id"], x["piece"])):
        ids = sequences[x["sequence_id"]][x["offset"] : x["offset"] + x["length"]]
        documents = [*documents, []] if x["piece"] == 0 else documents
        documents[-1] += ids
    assert all(ids[-1] == 2 for ids in documents)
    return sorted(tokenizer.decode(ids[:-1], skip_special_tokens=False) for ids in documents)


def test_rows_without_an_id_or_with_a_repeated_one(spark, out_dir):
    r = random.Random(3)
    prose = lambda n: " ".join("".join(r.choice("abcdefghijklm") for _ in range(r.randint(2, 8))) for _ in range(n))
    item, copied, clean = prose(40), prose(200), [prose(80) for _ in range(4)]
    dirty = f"{prose(30)} {item}"
    rows = [(None, dirty), (None, clean[0]), (5, dirty + " x"), (5, clean[1]), (6, copied), (6, copied), (None, copied), (7, clean[2]), (7, clean[3])]
    docs = spark.createDataFrame([(*x, "xx", "src", len(x[1])) for x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, out_dir).collect()
    assert sorted(str(x["doc_id"]) for x in packed) == ["5", "6", "7", "7", "None"]
    assert sum(x["length"] for x in packed) == sum(len(x["ids"]) // 4 for x in packed)


def test_rows_are_told_apart_in_any_table(spark, out_dir):
    docs = spark.createDataFrame([(1, "a")] * 50, "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{out_dir}/docs")
    for table in (docs, spark.read.parquet(f"{out_dir}/docs"), spark.read.parquet(f"{out_dir}/docs").filter("doc_id = 1")):
        assert corpus_pipeline.numbered(table).select("_row").distinct().count() == 50


def test_no_documents(spark, out_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, out_dir).collect() == []
