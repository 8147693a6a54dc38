"""Running a user's own line mapper over the corpus."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.shipping import ship_by_value
from tally.operators.mapper import map_lines
from tally.operators.spelling import misspelt_words
from tally.operators.word_index import placed_words, read_index, write_index
from tally.plans.tables import text_lines
from tally.plans.workspace import scratch
from tally.sinks.text import write_tsv
from tally.sources.text import read_key_values

ship_by_value(__name__)


def plain_words(line: str | None) -> Iterator[tuple[str, int]]:
    """``(word, 1)`` for each word of a line, regardless of its case, outer punctuation
    and Unicode form. Pieces without a letter or number give nothing."""
    for piece in re.split("[ \t\n\r\f\v]+", line or ""):
        word = unicodedata.normalize("NFC", unicodedata.normalize("NFD", piece).casefold())
        kinds = [unicodedata.category(c)[0] for c in word]
        first = next((i for i, k in enumerate(kinds) if k in "LN"), None)
        if first is not None:
            last = max(i for i, k in enumerate(kinds) if k in "LMN")
            yield word[first : last + 1], 1


def mapped_totals_job(lines: DataFrame, mapper: Callable[[str | None], Iterable[tuple[str, int]]], output: str, line: str = "line") -> None:
    """Write ``word<TAB>count`` lines: the sum of the values that ``mapper`` gives for
    each word, over all lines. It may give none, one or many pairs for a line."""
    pairs = map_lines(lines, line, mapper, "word string, value long")
    write_tsv(pairs.groupBy("word").agg(F.sum("value").alias("count")), output)


def plain_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus counted with ``plain_words``, read back from the job's output."""
    output = scratch(spark, "mapped-totals")
    mapped_totals_job(text_lines(spark, tables_dir), plain_words, output)
    return read_key_values(spark, output).select(F.col("key").alias("word"), F.col("value").cast("long").alias("count"))


def probable_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words of the corpus one typing error away from a much more frequent one. Words are
    those of ``plain_words``."""
    pairs = map_lines(text_lines(spark, tables_dir), "line", plain_words, "word string, value long")
    return misspelt_words(pairs.groupBy("word").agg(F.sum("value").alias("count")))


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each word of the corpus stands in each document, read from a stored index that
    ``find_words`` and ``find_phrase`` can search. Words are those of ``plain_words``."""
    path = scratch(spark, "search-index")
    write_index(placed_words(text_lines(spark, tables_dir), plain_words), path)
    return read_index(spark, path).drop("slice")
