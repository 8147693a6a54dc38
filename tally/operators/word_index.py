"""An index of where each word stands, for finding words and phrases without reading the texts.

The index is a Parquet table in slices by word, each sorted by word: looking a word up opens one
slice, and there only the row groups whose range of words covers it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Folders of an index. Part of its format: readers find a word's folder by the same number.
SLICES = 64


def placed_words(docs: DataFrame, mapper: Callable[[str | None], Iterable[Sequence]], key: str = "doc_id", text: str = "line") -> DataFrame:
    """``word, doc_id, positions``: the places of each word among the words of its text, from 1 on.

    ``mapper`` gives the words of a text in order, each as the first item of a tuple. Keys must
    be whole numbers, each for one text; texts without words give no rows.
    """
    kinds = {"word": pa.string(), "doc_id": pa.int64(), "positions": pa.list_(pa.int64())}

    def table(rows):
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    def run(batches):
        for batch in batches:
            rows: list[tuple] = []
            for doc, line in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                places: dict[str, list[int]] = {}
                for place, pair in enumerate(mapper(line), 1):
                    places.setdefault(pair[0], []).append(place)
                rows += [(word, doc, at) for word, at in places.items()]
                if len(rows) > 50_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "word string, doc_id long, positions array<long>")


def slice_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLICES)).cast("int")


def write_index(placed: DataFrame, path: str) -> None:
    """Write the rows of ``placed_words`` as an index to the new folder ``path``. Slices that a
    frequent word makes large are written by several tasks, small ones together by one."""
    sliced = placed.withColumn("slice", slice_of(F.col("word"))).hint("rebalance", "slice")
    sliced.sortWithinPartitions("slice", "word", "doc_id").write.partitionBy("slice").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``word, doc_id, positions, slice``: an index as ``write_index`` wrote it."""
    return spark.read.schema("word string, doc_id long, positions array<long>, slice int").parquet(path)


def find_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """``word, doc_id, positions`` of the given words, from an index as ``read_index`` gives it."""
    wanted = [F.lit(w) for w in dict.fromkeys(words)]
    return index.filter(F.col("slice").isin([slice_of(w) for w in wanted]) & F.col("word").isin(wanted)).select("word", "doc_id", "positions")


def find_phrase(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """``doc_id, starts``: the documents in which the words stand one straight after another, and
    the places of the first. Each document brings together at most one row for each word given."""
    if not words:
        raise ValueError("a phrase needs at least one word")
    offsets = {w: [i for i, other in enumerate(words) if other == w] for w in words}
    by_word = F.create_map(*[x for w, places in offsets.items() for x in (F.lit(w), F.array(*map(F.lit, places)))])
    parts = find_words(index, words).select("doc_id", "positions", F.explode(by_word[F.col("word")]).alias("offset"))
    starts = parts.select("doc_id", F.transform("positions", lambda p: p - F.col("offset")).alias("starts"))
    together = starts.groupBy("doc_id").agg(F.collect_list("starts").alias("all")).filter(F.size("all") == len(words))
    common = F.aggregate("all", F.col("all")[0], F.array_intersect)
    return together.select("doc_id", F.array_sort(common).alias("starts")).filter(F.size("starts") > 0)
