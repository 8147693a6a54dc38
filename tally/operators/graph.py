"""Connected groups of words that share a line.

The word graph is never spelled out as word pairs (a line of n distinct words would
give n^2 of them). Linking each word of a line to the line's smallest one connects
the same words with n - 1 links. Words are numbered in their order, so that the
components are found on longs and the smallest number is the smallest word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.tokens import tokens
from tally.operators.components import connected_components
from tally.plans.workspace import scratch


def word_components(df: DataFrame, text: str = "line") -> DataFrame:
    """``word, component``: the smallest word (UTF-8 byte order) reachable from each
    word through shared lines."""
    spark, work = df.sparkSession, scratch(df.sparkSession, "word-components")
    lines = df.select(F.array_distinct(tokens(text)).alias("words")).select("words", F.array_min("words").alias("first"))
    lines.select(F.explode("words").alias("word"), "first").distinct().write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    ordered = links.select("word").distinct().orderBy("word")
    ordered.select("word", F.monotonically_increasing_id().alias("id")).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")

    numbered = links.filter("word <> first").join(words.toDF("word", "a"), "word").join(words.toDF("first", "b"), "first")
    found = connected_components(numbered.select("a", "b"))
    labelled = words.join(found.toDF("id", "component"), "id", "left").select("word", F.coalesce("component", "id").alias("id"))
    return labelled.join(words.withColumnRenamed("word", "component"), "id").select("word", "component")
