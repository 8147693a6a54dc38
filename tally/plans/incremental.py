"""Incremental jobs: batch-by-batch statistics, in-place upserts and a word count
that records which input files it has taken.

Upserts keep their tables in buckets of the key (:mod:`tally.sinks.parts`). The merged
rows of the buckets that hold keys of the batch are written to the shared folder first
and then take their place, so that a failed merge leaves the table unchanged.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import activity as act
from tally.operators import blobs
from tally.operators import text as text_ops
from tally.plans.tables import text_lines
from tally.plans.workspace import scratch, stored
from tally.sinks import fs
from tally.sinks.parts import read_parts, replace_parts

#: Parts of a table that upserts go to. A table keeps the number it was made with.
BUCKETS = 64


def _folder(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def fold_word_stats(lines: DataFrame, table: str, text: str = "line", path: str = "path") -> DataFrame:
    """Word statistics built batch by batch, a batch being the rows of one folder of
    ``path`` in ascending name order. Each batch's statistics are merged into the
    running table, which is written after every batch to a folder of its own below
    ``table``, ``after=0`` and so on. Returns the last one.

    Every batch's statistics are computed in one pass over the input (one
    shuffle by batch and word) and written partitioned by batch next to the
    table; each fold step then reads only its batch's partition. Only the list
    of batch names reaches the driver. As all words are written after each batch, the cost
    grows with batches times words: choose upserts where that matters.
    """
    spark = lines.sparkSession
    per_batch_dir = f"{table.rstrip('/')}/_batch_stats-{uuid.uuid4().hex[:12]}"
    per_batch = text_ops.word_stats(lines.withColumn("batch", _folder(path)), text, by=["batch"])
    # Rebalanced, so that each batch gets few files of a good size.
    per_batch.hint("rebalance", F.col("batch")).write.partitionBy("batch").parquet(per_batch_dir)
    # Read with the written schema so batch names stay strings, whatever they look like.
    by_batch = spark.read.schema(per_batch.schema).parquet(per_batch_dir)
    running = by_batch.drop("batch").limit(0)
    for i, (name,) in enumerate(sorted(by_batch.select("batch").distinct().collect())):
        batch = by_batch.filter(F.col("batch") == name).drop("batch")
        after = f"{table.rstrip('/')}/after={i}"
        (text_ops.merge_word_stats(running, batch) if i else batch).write.parquet(after)
        running = spark.read.parquet(after)
    return running


def fold_merge_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fold_word_stats`` over the text corpus, its running table kept under the
    shared folder."""
    return fold_word_stats(text_lines(spark, tables_dir), scratch(spark, "stats-fold"))


def upsert(spark: SparkSession, table: str, batch: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` into a stored table with ``merge(stored rows, batch)``, which must
    treat every ``key`` by itself. Only buckets that hold a key of the batch are read and
    written. Returns the new table; a first batch makes it."""

    def in_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))

    batch, old = stored(in_buckets(batch), "upsert"), read_parts(spark, table)
    if old is not None:
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]  # at most BUCKETS
        merged = merge(old.filter(F.col("bucket").isin(touched)).drop("bucket"), batch.drop("bucket"))
        batch = stored(in_buckets(merged), "upsert")
    replace_parts(batch, table, ["bucket"])
    now = read_parts(spark, table)
    return (batch if now is None else now).drop("bucket")


def upsert_word_stats(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch's word statistics into a stored table: sums added for known
    words, new words inserted, the rest kept; mean and variance recomputed."""
    return upsert(spark, table, batch, "word", text_ops.merge_word_stats)


def upsert_activity(spark: SparkSession, table: str, batch: DataFrame, key: str = "user_id") -> DataFrame:
    """Merge per-key activity: earlier min, later max, summed counts."""
    return upsert(spark, table, batch, key, lambda old, new: act.merge_min_max_count(old, new, key=key))


def upsert_catalog(spark: SparkSession, table: str, listing: DataFrame) -> DataFrame:
    """Apply a file listing to an image catalogue keyed by path: new paths are
    inserted; a known path is replaced only when its listed modification time
    is later than the stored one. Header values follow the image catalogue."""
    fields = ("modification_time", "format", "width", "height")

    def latest(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.withColumn("_stored", F.lit(1)).unionByName(new.withColumn("_stored", F.lit(0)))
        # Latest time wins; on equal times the stored row stays.
        best = both.groupBy("path").agg(F.max_by(F.struct(*fields), F.struct("modification_time", "_stored")).alias("r"))
        return best.select("path", "r.*")

    return upsert(spark, table, blobs.image_catalog(listing, keep=["modification_time"]).select("path", *fields), "path", latest)


def restartable_word_count(
    spark: SparkSession, input_dir: str, state_dir: str, files_per_batch: int = 10_000, batches: int | None = None
) -> DataFrame:
    """Word count over the text files of ``input_dir``, taken ``files_per_batch`` at a
    time in order of their paths, that can stop at any point and resume. Returns the
    counts over all files taken so far.

    A batch writes its counts and the files it took as one table. Only complete tables
    count, so a file is recorded exactly if its words are, and a batch that was
    interrupted is taken again. Files that arrive later are taken by the next call, as
    are empty files once they hold something.
    ``batches`` ends the call after so many.
    """
    root = state_dir.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(input_dir).select("path")
    done = _committed(spark, root)
    waiting = stored(files if done is None else files.join(done.filter("path is not null"), "path", "left_anti"), "waiting-files")
    last = ""
    for _ in count() if batches is None else range(batches):
        chosen = [r["path"] for r in waiting.filter(F.col("path") > last).orderBy("path").limit(files_per_batch).collect()]
        if not chosen:
            break
        last = chosen[-1]
        counts = text_ops.word_count(spark.read.text([re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in chosen]), "value")
        taken = waiting.filter(F.col("path").between(chosen[0], last))
        counts.unionByName(taken, allowMissingColumns=True).write.parquet(f"{root}/batch-{uuid.uuid4().hex}")
    return total_counts(spark, state_dir)


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    """``word, count, path`` of all complete batches: either a word's count or a file taken."""
    names = [n for n in fs.list_names(spark, root) if n.startswith("batch-") and fs.exists(spark, f"{root}/{n}/_SUCCESS")]
    return spark.read.schema("word string, count long, path string").parquet(*[f"{root}/{n}" for n in names]) if names else None


def total_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts over every batch a restartable word count has committed."""
    done = _committed(spark, state_dir.rstrip("/"))
    if done is None:
        return spark.createDataFrame([], "word string, count long")
    return done.filter("word is not null").groupBy("word").agg(F.sum("count").alias("count"))


def taken_paths(spark: SparkSession, state_dir: str) -> DataFrame:
    """The input files whose words a restartable word count has committed."""
    done = _committed(spark, state_dir.rstrip("/"))
    return spark.createDataFrame([], "path string") if done is None else done.filter("path is not null").select("path")
