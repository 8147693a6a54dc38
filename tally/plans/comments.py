"""Table-level queries over XML comment dumps (``comment_dump``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import activity as act
from tally.operators import text as text_ops
from tally.plans.tables import comment_dump
from tally.plans.workspace import stored
from tally.sources.xmlrows import parse_xml_rows

_KEY = ["path", "line_no"]
_DATE_NAMES = ["UserId", "CreationDate"]

# DuckDB statements for the queries that read only UserId, CreationDate and Id.
# Those values are trimmed here but not entity-decoded, which matches the Spark
# queries as long as the three attributes hold no '&' (the test checks that).
_ATTR = """'([^\\s="<]+)="([^"]*)"'"""

COMMENT_FIELDS_SQL = f"""
WITH p AS (
  SELECT path, line_no,
         regexp_extract_all(line, {_ATTR}, 1) AS n,
         regexp_extract_all(line, {_ATTR}, 2) AS v
  FROM comment_dump),
e AS (
  SELECT path, line_no, n, v,
         [CASE WHEN i = len(v) AND v[i] = '' THEN NULL
               ELSE regexp_replace(v[i], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END
          FOR i IN range(1, len(v) + 1)] AS c
  FROM p),
l AS (
  SELECT path, line_no,
         len(n) AS n_attrs,
         len(n) + 1 - list_position(list_reverse(n), 'UserId') AS ui,
         len(n) + 1 - list_position(list_reverse(n), 'CreationDate') AS di,
         len(n) + 1 - list_position(list_reverse(n), 'Id') AS ii,
         c
  FROM e)
SELECT path, line_no, n_attrs, c[ii] AS id, c[ui] AS user_id, c[di] AS creation_date FROM l
"""

LENIENT_TIMES_SQL = f"""
WITH f AS (SELECT *, regexp_extract(creation_date,
             '^(\\d{{1,4}})-(\\d{{1,4}})-(\\d{{1,4}})T(\\d{{1,4}}):(\\d{{1,4}}):(\\d{{1,4}})\\.(\\d{{1,9}})([^0-9]|$)',
             ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'rest']) AS g
           FROM ({COMMENT_FIELDS_SQL}) WHERE user_id IS NOT NULL AND creation_date IS NOT NULL)
SELECT path, line_no, id, user_id,
       (make_timestamp(g.y::BIGINT, 1, 1, 0, 0, 0) + to_months((g.mo::BIGINT - 1)::INTEGER)
         + to_milliseconds((g.d::BIGINT - 1) * 86400000 + g.h::BIGINT * 3600000 + g.mi::BIGINT * 60000
                           + g.s::BIGINT * 1000 + g.f::BIGINT)) AS ts
FROM f WHERE g.y <> ''
"""

COMMENT_ACTIVITY_SQL = f"""
SELECT user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*)::BIGINT AS count
FROM ({LENIENT_TIMES_SQL}) GROUP BY user_id
"""

COMMENT_ACTIVITY_BY_SITE_SQL = f"""
SELECT path, user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*)::BIGINT AS count
FROM ({LENIENT_TIMES_SQL}) GROUP BY path, user_id
"""

COMMENT_TIMESTAMP_LENIENT_SQL = f"SELECT path, line_no, user_id, ts FROM ({LENIENT_TIMES_SQL})"

STRICT_TIMES_SQL = f"""
SELECT path, line_no, id, user_id,
       CASE WHEN regexp_full_match(creation_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,3}}')
                 AND substr(creation_date, 12, 2) < '24'
            THEN TRY_CAST(replace(creation_date, 'T', ' ') AS TIMESTAMP) END AS ts
FROM ({COMMENT_FIELDS_SQL}) WHERE user_id IS NOT NULL AND creation_date IS NOT NULL
"""

COMMENT_TIMESTAMP_STRICT_SQL = f"SELECT path, line_no, user_id, ts FROM ({STRICT_TIMES_SQL}) WHERE ts IS NOT NULL"

COMMENT_ACTIVITY_STRICT_SQL = f"""
SELECT user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(*)::BIGINT AS count
FROM ({STRICT_TIMES_SQL}) WHERE ts IS NOT NULL GROUP BY user_id
"""

COMMENT_PARSE_REJECTS_SQL = f"""
WITH f AS ({COMMENT_FIELDS_SQL}),
k AS (SELECT path, line_no FROM ({LENIENT_TIMES_SQL}))
SELECT d.path, d.line_no, d.line,
       CASE WHEN f.n_attrs = 0 THEN 'no_attributes'
            WHEN f.user_id IS NULL THEN 'no_user'
            WHEN f.creation_date IS NULL THEN 'no_date'
            ELSE 'bad_date' END AS reason
FROM comment_dump d JOIN f USING (path, line_no)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.path = d.path AND k.line_no = d.line_no)
"""

FIELD_VALIDATION_SQL = f"""
SELECT path, line_no, user_id,
       coalesce(length(id) > 0, false) AS id_non_empty,
       coalesce(regexp_full_match(id, '[0-9]+'), false) AS id_digits,
       coalesce(length(user_id) > 0, false) AS user_id_non_empty,
       coalesce(regexp_full_match(user_id, '[0-9]+'), false) AS user_id_digits
FROM ({COMMENT_FIELDS_SQL}) WHERE n_attrs > 0
"""

USER_ACTIVITY_DEDUP_SQL = f"""
SELECT user_id, min(ts) AS min_ts, max(ts) AS max_ts, count(DISTINCT id)::BIGINT AS count
FROM ({LENIENT_TIMES_SQL}) WHERE id IS NOT NULL GROUP BY user_id
"""

FIRST_SECOND_COMMENT_SQL = f"""
WITH r AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS rn
           FROM ({LENIENT_TIMES_SQL}))
SELECT user_id,
       max(CASE WHEN rn = 1 THEN ts END) AS first_ts,
       max(CASE WHEN rn = 2 THEN ts END) AS second_ts,
       epoch(max(CASE WHEN rn = 2 THEN ts END)) - epoch(max(CASE WHEN rn = 1 THEN ts END)) AS gap_seconds
FROM r GROUP BY user_id
"""

COMMENT_DAILY_COUNTS_SQL = f"""
SELECT ts::DATE AS day, count(*)::BIGINT AS comments, count(DISTINCT user_id)::BIGINT AS users
FROM ({LENIENT_TIMES_SQL}) GROUP BY ts::DATE
"""


def attribute_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line as its attribute map."""
    return parse_xml_rows(comment_dump(spark, tables_dir), keep=_KEY)


def comment_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment attributes as columns; rows lacking a user or a date dropped."""
    return act.select_attributes(
        attribute_maps(spark, tables_dir), act.COMMENT_FIELDS, required=["UserId", "CreationDate"], keep=_KEY
    )


def _dated(spark: SparkSession, tables_dir: str, lenient: bool = True, with_id: bool = False) -> DataFrame:
    names = ["UserId", "CreationDate", "Id"] if with_id else _DATE_NAMES
    parsed = parse_xml_rows(comment_dump(spark, tables_dir), keep=_KEY, only=names)
    fields = {n: act.COMMENT_FIELDS[n] for n in names}
    rows = act.select_attributes(parsed, fields, required=["UserId", "CreationDate"], keep=_KEY)
    return act.parse_timestamps(rows, "creation_date", "ts", lenient=lenient)


def lenient_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows with their creation time read by the lenient rules."""
    return _dated(spark, tables_dir).select(*_KEY, "user_id", "ts")


def strict_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows with their creation time read by the strict rules."""
    return _dated(spark, tables_dir, lenient=False).select(*_KEY, "user_id", "ts")


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time, last time and count of comments per user."""
    return act.min_max_count(_dated(spark, tables_dir), "user_id", "ts")


def user_activity_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time, last time and count per (dump file, user)."""
    return act.min_max_count(_dated(spark, tables_dir), ["path", "user_id"], "ts")


def user_activity_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity with strict date reading."""
    return act.min_max_count(_dated(spark, tables_dir, lenient=False), "user_id", "ts")


def user_activity_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity counting each comment Id once."""
    return act.distinct_id_activity(_dated(spark, tables_dir, with_id=True), "user_id", "ts", "id")


def comments_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and distinct commenters per calendar day."""
    return act.daily_counts(_dated(spark, tables_dir), "user_id", "ts")


def skipped_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every dump line the activity job skips, with the reason, written to
    the shared folder as a table of its own."""
    raw = comment_dump(spark, tables_dir)
    parsed = parse_xml_rows(raw, keep=[*_KEY, "line"], only=_DATE_NAMES, with_count=True)
    judged = act.reject_reasons(parsed, attr_count="attr_count")
    return stored(judged.filter(F.col("reason").isNotNull()).select(*_KEY, "line", "reason"), "comment-rejects")


def decoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment text, trimmed and entity-decoded once."""
    parsed = parse_xml_rows(comment_dump(spark, tables_dir), keep=_KEY, only=["Text"])
    return parsed.select(*_KEY, F.col("attrs")["Text"].alias("text")).filter(F.col("text").isNotNull())


def id_and_user_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty and all-digit flags for Id and UserId of every row with an attribute."""
    parsed = parse_xml_rows(comment_dump(spark, tables_dir), keep=_KEY)
    rows = parsed.filter(F.size("attrs") > 0).select(
        *_KEY, F.col("attrs")["Id"].alias("id"), F.col("attrs")["UserId"].alias("user_id")
    )
    checked = act.validate_fields(rows, non_empty_cols=["id", "user_id"], digits_cols=["id", "user_id"])
    return checked.select(
        *_KEY, "user_id", "id_non_empty", "id_digits", "user_id_non_empty", "user_id_digits"
    )


def comment_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the decoded comment texts."""
    return text_ops.word_count(decoded_texts(spark, tables_dir), "text")


def comment_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics with each decoded comment text as one document."""
    return text_ops.word_stats(decoded_texts(spark, tables_dir), "text")


def comment_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words of the decoded comment texts."""
    return text_ops.top_words(decoded_texts(spark, tables_dir), "text", 100)


def first_comment_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and second comment time and the seconds between them."""
    return act.first_two_times(_dated(spark, tables_dir), "user_id", "ts")
