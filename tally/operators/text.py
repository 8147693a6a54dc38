"""Word counts and word statistics over text.

A document is one row (one line). Words follow :mod:`tally.functions.tokens`.
Identical rows are separate documents, so nothing here groups by the text.

Plans: counting words is an ``explode`` and one hash aggregation whose partial
(map-side) step collapses frequent words before the only shuffle. Per-document
term frequencies are counted inside each row (sort, then run lengths), so word
statistics also need just one shuffle, keyed by word, of partially aggregated
rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.stats import STATS_COLUMNS, with_mean_variance
from tally.functions.tokens import ascii_tokens, run_starts, runs, sorted_tokens, tokens
from tally.plans.workspace import scratch, stored


def _keep(keep: Iterable[str] | str | None) -> list[str]:
    if keep is None:
        return []
    if isinstance(keep, str):
        return [keep]
    return list(keep)


def tokenize(df: DataFrame, text: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``."""
    return df.select(*_keep(keep), F.explode(tokens(text)).alias("word"))


def token_pairs(df: DataFrame, text: str = "line") -> DataFrame:
    """``(word, 1)`` for every word occurrence, as a line mapper emits them."""
    return tokenize(df, text).select("word", F.lit(1).cast("long").alias("one"))


def emit_per_token(df: DataFrame, text: str = "line", value: str = "Hello") -> DataFrame:
    """One constant ``line`` per word, where vertical tab also separates words."""
    return df.select(F.explode(ascii_tokens(text)).alias("_w")).select(F.lit(value).alias("line"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``word, count``: occurrences of each word over all rows, as a 64-bit count."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequency_rows(df: DataFrame, text: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """``keep`` columns, ``word`` and ``tf`` for every distinct word of every row.

    Counted inside each row, with no shuffle. The staging projections keep the
    sorted words and their run starts as stored columns for the lambdas to read.
    """
    keep = _keep(keep)
    staged = df.select(*keep, sorted_tokens(text).alias("_toks"))
    staged = staged.select(*keep, "_toks", run_starts("_toks").alias("_starts"))
    return staged.select(*keep, F.inline(runs("_toks", "_starts")))


def term_frequencies(df: DataFrame, text: str = "line", doc_id: str | None = "doc_id") -> DataFrame:
    """``doc_id, word, tf`` for every word occurring in a document. Without a
    ``doc_id`` column each row gets a generated id first, in its own projection
    so all words of a row share it."""
    if doc_id is None:
        df = df.withColumn("doc_id", F.monotonically_increasing_id())
        doc_id = "doc_id"
    return term_frequency_rows(df, text, keep=[doc_id])


def word_stats_from_tf(tf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    sums = tf.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.sum("tf").alias("total_count"),
        F.sum(F.col("tf") * F.col("tf")).alias("sum_squares"),
    )
    return with_mean_variance(sums, keys=[*by, "word"])


def word_stats(df: DataFrame, text: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Per word (and per ``by`` group): documents containing it, total occurrences,
    sum of squared per-document counts, mean and population variance of the
    per-document counts over the documents that contain it."""
    by = list(by)
    return word_stats_from_tf(term_frequency_rows(df, text, keep=by), by)


def merge_word_stats(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge statistics tables: add the three sums per word and recompute mean and
    variance (stored means and variances are ignored). Equals one run over all
    documents when no document is in two inputs. Merging in any grouping gives
    the same rows."""
    by = list(by)
    cols = [*by, "word", "doc_count", "total_count", "sum_squares"]
    unioned = reduce(DataFrame.unionByName, [d.select(*cols) for d in dfs])
    sums = unioned.groupBy(*by, "word").agg(
        F.sum("doc_count").alias("doc_count"),
        F.sum("total_count").alias("total_count"),
        F.sum("sum_squares").alias("sum_squares"),
    )
    return with_mean_variance(sums, keys=[*by, "word"])


def corpus_counters(df: DataFrame, text: str = "line") -> DataFrame:
    """The statistics job's three counters as ``name, value`` rows.

    'input_documents' counts rows, blank ones included; 'output_words' counts
    distinct (document, word) pairs; 'input_words' counts distinct words.

    One scan and one shuffle: every row contributes its distinct words plus one
    null marker, so grouping by word yields each word's document count and, in
    the null group, the number of rows.
    """
    marked = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(F.coalesce(tokens(text), F.array())))
    per_word = df.select(F.explode(marked).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    is_word = F.col("word").isNotNull()
    totals = per_word.agg(
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("long").alias("input_documents"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("long").alias("output_words"),
        F.count(F.when(is_word, F.lit(1))).cast("long").alias("input_words"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("name"), F.col(name).alias("value"))
                    for name in ("input_documents", "output_words", "input_words")
                ]
            )
        )
    )


def counters_from_stats(stats: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """The same counters from an existing word-statistics table: 'output_words' is
    the sum of doc_count and 'input_words' the number of words; with ``docs``
    (the documents the statistics came from), 'input_documents' counts its rows.
    Useful for merged statistics, whose documents are no longer at hand."""
    totals = stats.agg(
        F.coalesce(F.sum("doc_count"), F.lit(0)).cast("long").alias("output_words"),
        F.count(F.lit(1)).alias("input_words"),
    )
    rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("output_words").alias("name"), F.col("output_words").alias("value")),
                F.struct(F.lit("input_words").alias("name"), F.col("input_words").alias("value")),
            )
        )
    )
    if docs is None:
        return rows
    n_docs = docs.agg(F.count(F.lit(1)).alias("value")).select(F.lit("input_documents").alias("name"), "value")
    return n_docs.unionByName(rows)


def line_token_counts(df: DataFrame, text: str = "line", doc_id: str = "doc_id") -> DataFrame:
    """Per row: ``tokens`` (occurrences, 0 for blank rows) and ``distinct_words``."""
    staged = df.select(doc_id, F.coalesce(tokens(text), F.array()).alias("_t"))
    return staged.select(
        doc_id,
        F.size("_t").cast("long").alias("tokens"),
        F.size(F.array_distinct("_t")).cast("long").alias("distinct_words"),
    )


def hapax_words(df: DataFrame, text: str = "line", doc_id: str = "doc_id") -> DataFrame:
    """Words occurring exactly once in the whole corpus, with their document."""
    return (
        tokenize(df, text, keep=[doc_id])
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(doc_id).alias(doc_id))
        .filter(F.col("_n") == 1)
        .select("word", doc_id)
    )


def top_words(df: DataFrame, text: str = "line", n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``rank`` from 1, ``word``, ``count``; ties are
    broken by word in UTF-8 byte order. Spark keeps a top-n per task and merges
    them, so no full sort happens."""
    counts = word_count(df, text)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def tfidf(df: DataFrame, text: str = "line", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, word, tf, df, score`` with score = tf * ln(N / df), N the number of
    rows (blank ones included) and df the number of rows containing the word.

    The document frequencies, one row per word, are written to the shared folder
    first. Adaptive execution can split the rows of a very frequent word over
    several tasks only when the other side of the join is a stored table, not an
    aggregation. N is a scalar subquery, so nothing is collected to the driver.
    """
    n_docs = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    tf = term_frequencies(df, text, doc_id)
    # Document frequencies need only each row's distinct words, not their counts.
    dfreq = (
        df.select(F.explode(F.array_distinct(tokens(text))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    path = scratch(df.sparkSession, "document-frequencies")
    dfreq.write.parquet(path)
    dfreq = df.sparkSession.read.parquet(path)
    return tf.join(dfreq, "word").select(
        doc_id,
        "word",
        "tf",
        "df",
        (F.col("tf").cast("double") * F.log(n_docs / F.col("df").cast("double"))).alias("score"),
    )


def collocations(df: DataFrame, text: str = "line") -> DataFrame:
    """``first_word, second_word, pair_count, first_count, second_count, pmi`` for all
    pairs of neighbouring words of a row. ``first_count`` and ``second_count`` are the
    pairs with that first or second word, and ``pmi`` (pointwise mutual information) is
    how much likelier the pair is than if words stood together by chance, as a natural
    logarithm: 0 for chance, above it for words that belong together.

    Pair and word counts are stored before they are joined, so that adaptive execution
    can split the pairs of a very frequent word over several tasks.
    """
    words = df.select(tokens(text).alias("_t"))
    beside = F.transform("_t", lambda w, i: F.struct(w.alias("first_word"), F.get(F.col("_t"), i + 1).alias("second_word")))
    each = words.select(F.inline(beside)).filter("second_word is not null")
    pairs = stored(each.groupBy("first_word", "second_word").agg(F.count("*").alias("pair_count")), "word-pairs")
    firsts = stored(pairs.groupBy("first_word").agg(F.sum("pair_count").alias("first_count")), "first-words")
    seconds = stored(pairs.groupBy("second_word").agg(F.sum("pair_count").alias("second_count")), "second-words")
    total = firsts.agg(F.sum("first_count").cast("double")).scalar()
    by_chance = F.col("first_count").cast("double") * F.col("second_count")
    return pairs.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "pair_count", "first_count", "second_count",
        F.log(F.col("pair_count") * total / by_chance).alias("pmi"),
    )


def repeated_lines(df: DataFrame, text: str = "line", doc_id: str = "doc_id") -> DataFrame:
    """Line texts occurring in two or more rows (exact comparison), ignoring lines
    without a word: ``line, copies, first_doc_id``."""
    has_word = F.col(text).rlike(r"[^ \t\n\r\f]")
    return (
        df.filter(has_word)
        .groupBy(F.col(text).alias("line"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(doc_id).alias("first_doc_id"))
        .filter(F.col("copies") >= 2)
    )


__all__ = [
    "STATS_COLUMNS",
    "tokenize",
    "token_pairs",
    "emit_per_token",
    "word_count",
    "term_frequency_rows",
    "term_frequencies",
    "word_stats",
    "word_stats_from_tf",
    "merge_word_stats",
    "corpus_counters",
    "counters_from_stats",
    "line_token_counts",
    "hapax_words",
    "top_words",
    "tfidf",
    "collocations",
    "repeated_lines",
]
