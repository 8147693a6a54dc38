"""Table-level queries over saved word-statistics files (``stat_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import quality
from tally.operators import text as text_ops
from tally.plans.tables import stat_files
from tally.sources.text import split_key_value
from tally.sources.wordstats import parse_word_stats

# DuckDB statements stating the same results over the ``stat_files`` table.
KEY_VALUE_SQL = r"""
SELECT path,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM stat_files
"""

TYPED_STATS_SQL = f"""
WITH kv AS ({KEY_VALUE_SQL}),
f AS (SELECT path, key AS word,
             regexp_extract_all(replace(value, ',', ''), '[^ \\t\\n\\r\\f]+') AS t FROM kv)
SELECT path, word,
  CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS doc_count,
  CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS total_count,
  CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS sum_squares,
  CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(t[4] AS DOUBLE) END AS mean,
  CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(t[5] AS DOUBLE) END AS variance
FROM f
"""

PARSED_STATS_SQL = f"""
SELECT * FROM ({TYPED_STATS_SQL})
WHERE doc_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
  AND mean IS NOT NULL AND variance IS NOT NULL
"""

STATS_ISSUES_SQL = f"""
WITH j AS (
  SELECT *, (doc_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
             AND mean IS NOT NULL AND variance IS NOT NULL) AS parsed,
         total_count::DOUBLE / doc_count::DOUBLE AS m,
         sum_squares::DOUBLE / doc_count::DOUBLE
           - (total_count::DOUBLE / doc_count::DOUBLE) * (total_count::DOUBLE / doc_count::DOUBLE) AS v
  FROM ({TYPED_STATS_SQL}))
SELECT DISTINCT path, word, issue FROM (
  SELECT path, word, 'unparseable' AS issue FROM j WHERE NOT parsed
  UNION ALL
  SELECT path, word, 'bad_sums' FROM j
  WHERE parsed AND NOT (1 <= doc_count AND doc_count <= total_count AND total_count <= sum_squares)
  UNION ALL
  SELECT path, word, 'stale_mean' FROM j WHERE parsed AND doc_count <> 0 AND abs(mean - m) > 1e-9 * abs(m)
  UNION ALL
  SELECT path, word, 'stale_variance' FROM j
  WHERE parsed AND doc_count <> 0 AND abs(variance - v) > 1e-9 * greatest(1.0, v))
"""

MERGED_STATS_SQL = f"""
WITH s AS (SELECT word, sum(doc_count)::BIGINT AS d, sum(total_count)::BIGINT AS t, sum(sum_squares)::BIGINT AS q
           FROM ({PARSED_STATS_SQL}) GROUP BY word)
SELECT word, d AS doc_count, t AS total_count, q AS sum_squares,
       t::DOUBLE / d::DOUBLE AS mean,
       q::DOUBLE / d::DOUBLE - (t::DOUBLE / d::DOUBLE) * (t::DOUBLE / d::DOUBLE) AS variance
FROM s
"""

USAGE_SHIFT_SQL = f"""
WITH p AS (SELECT regexp_replace(path, '/[^/]*$', '') AS run, word, doc_count::HUGEINT AS n, total_count::HUGEINT AS t, sum_squares::HUGEINT AS s
           FROM ({PARSED_STATS_SQL.replace(KEY_VALUE_SQL, KEY_VALUE_SQL.replace("FROM stat_files", "FROM (SELECT DISTINCT path, line FROM stat_files)"))})),
r AS (SELECT word, run, sum(n)::HUGEINT AS n, sum(t)::HUGEINT AS t, sum(s)::HUGEINT AS s
      FROM p WHERE n >= 1 AND n * s >= t * t GROUP BY word, run),
o AS (SELECT *, (sum(n) OVER w - n)::HUGEINT AS n2, (sum(t) OVER w - t)::HUGEINT AS t2, (sum(s) OVER w - s)::HUGEINT AS s2
      FROM r WINDOW w AS (PARTITION BY word))
SELECT word, run, t::DOUBLE / n::DOUBLE AS mean, t2::DOUBLE / n2::DOUBLE AS other_mean,
       (t::DOUBLE / n::DOUBLE - t2::DOUBLE / n2::DOUBLE)
         / nullif(sqrt((n * s - t * t)::DOUBLE / n::DOUBLE ^ 3 + (n2 * s2 - t2 * t2)::DOUBLE / n2::DOUBLE ^ 3), 0) AS shift
FROM o WHERE n2 > 0
"""


def key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved line split at its first tab into key and value."""
    return split_key_value(stat_files(spark, tables_dir), keep=["path"])


def parsed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every parseable saved statistics line."""
    return parse_word_stats(stat_files(spark, tables_dir), keep=["path"])


def stats_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable lines, impossible sums and stale means or variances."""
    return quality.saved_stats_issues(stat_files(spark, tables_dir))


def merged_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved statistics merged into one table per word."""
    return text_ops.merge_word_stats(parse_word_stats(stat_files(spark, tables_dir)))


def word_usage_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each saved run's use of a word differs from that of all other runs. A run is a
    folder of files; lines that were copied in twice count once."""
    lines = stat_files(spark, tables_dir).select("path", "line").distinct()
    runs = parse_word_stats(lines, keep=["path"]).withColumn("run", F.regexp_replace("path", "/[^/]*$", ""))
    return quality.usage_shift(runs)
