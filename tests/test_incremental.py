"""Streams, restarts, batch folds and upserts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tally.operators import text as ops
from tally.plans import incremental


def as_dict(df, key="word"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_restartable_word_count(spark, out_dir):
    src, state = f"{out_dir}/src", f"{out_dir}/state"
    write_text(f"{src}/a.txt", ["a b", "a"])
    write_text(f"{src}/empty.txt", [])
    got = as_dict(incremental.restartable_word_count(spark, src, state))
    assert got == {"a": (2,), "b": (1,)}
    write_text(f"{src}/b [1] %41.txt", ["b c"])
    got = as_dict(incremental.restartable_word_count(spark, src, state))
    assert got == {"a": (2,), "b": (2,), "c": (1,)}
    assert as_dict(incremental.restartable_word_count(spark, src, state)) == got
    taken = sorted(r.path.rsplit("/", 1)[1] for r in incremental.taken_paths(spark, state).collect())
    assert taken == ["a.txt", "b [1] %41.txt"]


def test_word_count_stopped_between_batches_or_within_one(spark, out_dir):
    src, state = f"{out_dir}/src", f"{out_dir}/state"
    for i in range(12):
        write_text(f"{src}/{i}.txt", ["w", f"w{i}"])
    part = as_dict(incremental.restartable_word_count(spark, src, state, files_per_batch=3, batches=1))
    assert part["w"] == (3,) and incremental.taken_paths(spark, state).count() == 3
    # What a batch leaves behind that stopped while it wrote: rows, but no mark of success.
    spark.createDataFrame([("w", 100, None)], "word string, count long, path string").write.parquet(f"{state}/batch-stopped")
    os.remove(f"{state}/batch-stopped/_SUCCESS")
    got = as_dict(incremental.restartable_word_count(spark, src, state, files_per_batch=3))
    assert got == {"w": (12,)} | {f"w{i}": (1,) for i in range(12)}


def test_fold_merge_equals_single_run(spark, out_dir):
    rows = [(i, f"corpus/batch-{i % 3:04d}/part-0.txt", "a b " * (i % 4) + "c") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, path string, line string")
    folded = incremental.fold_word_stats(df, f"{out_dir}/fold")
    assert as_dict(folded) == as_dict(ops.word_stats(df))
    assert sorted(n for n in os.listdir(f"{out_dir}/fold") if n.startswith("after=")) == ["after=0", "after=1", "after=2"]


def files_of(table):
    return {f"{folder}/{n}" for folder, _, names in os.walk(table) for n in names if n.endswith(".parquet")}


def test_upserts(spark, out_dir):
    a = spark.createDataFrame([("a b a",)], "line string")
    b = spark.createDataFrame([("a c",)], "line string")
    table = f"{out_dir}/stats"
    incremental.upsert_word_stats(spark, table, ops.word_stats(a))
    got = as_dict(incremental.upsert_word_stats(spark, table, ops.word_stats(b)))
    assert got == as_dict(ops.word_stats(a.unionByName(b)))


def test_upserts_rewrite_only_buckets_with_keys_of_the_batch(spark, out_dir):
    table = f"{out_dir}/stats"
    many = spark.range(1000).select(F.concat(F.lit("w"), "id").alias("line"))
    incremental.upsert_word_stats(spark, table, ops.word_stats(many))
    before = files_of(table)
    got = incremental.upsert_word_stats(spark, table, ops.word_stats(many.filter("line = 'w7'")))
    assert len(before) > 32
    assert len({os.path.dirname(f) for f in before ^ files_of(table)}) == 1
    counts = {r["word"]: r["total_count"] for r in got.collect()}
    assert len(counts) == 1000 and counts.pop("w7") == 2 and set(counts.values()) == {1}


def test_catalog_upsert_respects_modification_time(spark, out_dir):
    png = bytearray.fromhex("89504E470D0A1A0A0000000D494844520000000300000002")
    gif = bytearray.fromhex("47494638396105000400")
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    schema = "path string, modification_time timestamp, length long, content binary"
    table = f"{out_dir}/cat"
    incremental.upsert_catalog(spark, table, spark.createDataFrame([("p", t1, 24, png), ("q", t0, 24, png)], schema))
    got = incremental.upsert_catalog(
        spark, table, spark.createDataFrame([("p", t0, 10, gif), ("q", t1, 10, gif), ("r", t0, 10, gif)], schema)
    )
    rows = {r.path: r.format for r in got.collect()}
    assert rows == {"p": "PNG", "q": "GIF", "r": "GIF"}
