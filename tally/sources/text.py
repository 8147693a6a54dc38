"""Text lines and key/value lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.paths import path_list


def read_lines(spark: SparkSession, paths: str | Iterable[str], with_path: bool = False) -> DataFrame:
    """One row per line of the given text files, blank lines included.

    Line terminators are LF, CR LF and CR (Spark's text source). A path listed
    twice is read twice, which matters when several input lists overlap. Invalid UTF-8 is repaired with
    the replacement character rather than failing the job.
    """
    df = spark.read.text(path_list(paths)).select(F.make_valid_utf8("value").alias("line"))
    if with_path:
        df = df.withColumn("path", F.col("_metadata.file_path"))
    return df


def split_key_value(df: DataFrame, line: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Split each line at its first tab into ``key`` and ``value``.

    Later tabs stay in the value; a line without a tab gives the whole line as
    key and '' as value; nothing is trimmed.
    """
    parts = F.split(F.col(line), "\t", 2)
    return df.select(
        *keep,
        F.get(parts, 0).alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
    )


def read_key_values(spark: SparkSession, paths) -> DataFrame:
    """Key/value text input: ``key<TAB>value`` lines."""
    return split_key_value(read_lines(spark, paths))
