"""Table-level queries over web logs (``access_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import visits
from tally.operators import weblog as ops
from tally.operators.importance import page_importance
from tally.operators.paths import common_paths, placed_requests
from tally.operators.urls import url_templates
from tally.plans.tables import access_log
from tally.plans.workspace import stored
from tally.sources.weblog import parse_weblog, rejected_lines

# DuckDB statements stating the same results over the ``access_log`` table.
VALID_REQUESTS_SQL = r"""
WITH b AS (SELECT path, line_no, line, host, regexp_replace(line, '\r$', '') AS body FROM access_log),
     s AS (SELECT *, string_split(rtrim(body, chr(9)), chr(9)) AS f FROM b),
     v AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS req_no
           FROM s)
SELECT path, line_no, req_no, f[2] AS url, f[3] AS req_date, f[4] AS req_time, f[5] AS ip
FROM v WHERE body <> '' AND len(f) >= 5 AND req_no IS NOT NULL
"""

JUDGED_LINES_SQL = r"""
WITH b AS (SELECT path, line_no, line, host, regexp_replace(line, '\r$', '') AS body FROM access_log),
     s AS (SELECT *, string_split(rtrim(body, chr(9)), chr(9)) AS f FROM b),
     v AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS req_no
           FROM s)
SELECT path, line_no, line, host,
       CASE WHEN body = '' THEN 'empty'
            WHEN len(f) < 5 THEN 'too_few_fields'
            WHEN req_no IS NULL THEN 'bad_req_no'
            ELSE 'ok' END AS reason
FROM v
"""

BAD_LINES_SQL = f"SELECT path, line_no, line, reason FROM ({JUDGED_LINES_SQL}) WHERE reason <> 'ok'"

VALIDATION_REPORT_SQL = f"SELECT host, reason, count(*)::BIGINT AS lines FROM ({JUDGED_LINES_SQL}) GROUP BY host, reason"

IP_TIME_HITS_SQL = f"SELECT ip, req_time, count(*)::BIGINT AS hits FROM ({VALID_REQUESTS_SQL}) GROUP BY ip, req_time"

WEBLOG_HITS_SQL = f"SELECT ip, hits FROM ({IP_TIME_HITS_SQL})"

IP_HIT_TOTALS_SQL = f"SELECT ip, count(*)::BIGINT AS hits FROM ({VALID_REQUESTS_SQL}) GROUP BY ip"

IP_DATE_HITS_SQL = f"SELECT ip, req_date, count(*)::BIGINT AS hits FROM ({VALID_REQUESTS_SQL}) GROUP BY ip, req_date"

URL_HIT_COUNTS_SQL = f"SELECT url, count(*)::BIGINT AS hits FROM ({VALID_REQUESTS_SQL}) GROUP BY url"

TOP_IPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY hits DESC, encode(ip) ASC))::INTEGER AS rank, ip, hits
FROM ({IP_HIT_TOTALS_SQL}) ORDER BY hits DESC, encode(ip) ASC LIMIT 20
"""

HOURLY_HITS_SQL = f"""
WITH v AS ({VALID_REQUESTS_SQL.replace("SELECT path, line_no, req_no", "SELECT path, line_no, host, req_no")})
SELECT host, CASE WHEN regexp_full_match(req_time, '[0-9]{{2}}:.*') THEN substr(req_time, 1, 2) END AS hour,
       count(*)::BIGINT AS hits
FROM v GROUP BY ALL
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT path, line, count(*)::BIGINT AS copies, min(line_no) AS first_line_no
FROM access_log WHERE line <> '' GROUP BY path, line HAVING count(*) >= 2
"""


CLIENT_VISITS_SQL = f"""
WITH r AS (SELECT ip, ts FROM ({VALID_REQUESTS_SQL}) v, LATERAL (
             SELECT try_strptime(req_date || ' ' || req_time, '%Y-%m-%d %H:%M:%S') AS ts)
           WHERE ts IS NOT NULL AND length(req_date) = 10 AND length(req_time) = 8),
m AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE, true)::INT AS new FROM r),
n AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM m)
SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS requests FROM n GROUP BY ip, visit
"""

PAGE_MOVES_SQL = f"""
WITH r AS (SELECT v.path, a.line, url, ip, v.line_no, try_strptime(req_date || ' ' || req_time, '%Y-%m-%d %H:%M:%S') AS ts
           FROM (SELECT *, row_number() OVER (PARTITION BY path, line_no) AS k FROM ({VALID_REQUESTS_SQL})) v
           JOIN (SELECT path, line_no, any_value(line) AS line FROM access_log GROUP BY ALL) a USING (path, line_no)
           WHERE length(req_date) = 10 AND length(req_time) = 8),
o AS (SELECT path, line, url, ip, ts, min(line_no) AS line_no FROM r WHERE ts IS NOT NULL GROUP BY ALL),
m AS (SELECT url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS then_ts FROM o
      WINDOW w AS (PARTITION BY ip ORDER BY ts, path, line_no))
SELECT url AS from_url, to_url, count(*)::BIGINT AS moves FROM m WHERE then_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL
"""

MISSING_REQUESTS_SQL = f"""
WITH n AS (SELECT DISTINCT path, req_no::BIGINT AS n FROM ({VALID_REQUESTS_SQL})),
g AS (SELECT *, lead(n) OVER (PARTITION BY path ORDER BY n) AS next FROM n)
SELECT path, n + 1 AS first_missing, next - 1 AS last_missing, next - n - 1 AS missing FROM g WHERE next > n + 1
"""

#: The requests that page moves are made of, each delivered once.
REQUESTS_SQL = PAGE_MOVES_SQL.split("m AS (")[0].rstrip().rstrip(",")

REQUEST_BURSTS_SQL = f"""
{REQUESTS_SQL},
b AS (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n FROM o)
SELECT ip, max(n)::BIGINT AS burst_requests, min_by(ts, (-n, ts)) AS burst_start, count(*)::BIGINT AS requests FROM b GROUP BY ip
"""

# Counts the visits open at each moment at which a visit or day starts.
PEAK_VISITS_SQL = f"""
WITH v AS ({CLIENT_VISITS_SQL}),
d AS (SELECT DISTINCT unnest(range(start_ts::DATE, end_ts::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day FROM v),
t AS (SELECT day, day::TIMESTAMP AS ts FROM d UNION SELECT start_ts::DATE, start_ts FROM v),
c AS (SELECT day, ts, count(*) AS n FROM t JOIN v ON ts BETWEEN start_ts AND end_ts GROUP BY ALL)
SELECT day, max(n)::BIGINT AS peak_visits, min_by(ts, (-n, ts)) AS peak_ts FROM c GROUP BY day
"""

# Five-minute windows over the lines from their file's day or the day before.
WINDOW_COUNTS_SQL = f"""
WITH r AS (SELECT path, try_strptime(req_date || ' ' || req_time, '%Y-%m-%d %H:%M:%S') AS ts FROM ({VALID_REQUESTS_SQL})
           WHERE length(req_date) = 10 AND length(req_time) = 8)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*)::BIGINT AS requests FROM r
WHERE date_diff('day', ts::DATE, try_cast(regexp_extract(path, 'access-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)) IN (0, 1)
GROUP BY ALL
"""


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_weblog(access_log(spark, tables_dir), keep=["path", "line_no"], on_error="drop")


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of every valid log line."""
    return _valid(spark, tables_dir)


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: invalid log lines with the first reason that applies, written to the
    shared folder as a table of its own."""
    return stored(rejected_lines(access_log(spark, tables_dir), keep=["path", "line_no"]), "weblog-rejects")


def host_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected line counts per host and reason."""
    return ops.validation_report(access_log(spark, tables_dir))


def hits_per_ip_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (address, time of day), time kept."""
    return ops.hit_counts(_valid(spark, tables_dir), keep_time=True)


def hits_per_ip_time_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (address, time) counts, each address in one partition, in time order."""
    return ops.clustered_hits(_valid(spark, tables_dir))


def hits_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests per address."""
    return ops.hit_counts(_valid(spark, tables_dir), time=None)


def hits_per_ip_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (address, day)."""
    return ops.hits_by(_valid(spark, tables_dir), "ip", "req_date")


def hits_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL."""
    return ops.hits_by(_valid(spark, tables_dir), "url")


def busiest_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty addresses with most requests."""
    return ops.top_by_hits(_valid(spark, tables_dir), "ip", 20)


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once within the same file."""
    return ops.duplicate_lines(access_log(spark, tables_dir))


def hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per host and hour of day (the first two digits of the time;
    null when the time does not start with them)."""
    req = parse_weblog(access_log(spark, tables_dir), keep=["host"], on_error="drop")
    hour = F.when(F.col("req_time").rlike(r"\A[0-9]{2}:"), F.substring("req_time", 1, 2))
    return ops.hits_by(req.withColumn("hour", hour), "host", "hour")


def sessions_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client address, parted by pauses of over 30 minutes."""
    return visits.client_visits(visits.timed_requests(_valid(spark, tables_dir)))


def _timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.timed_requests(parse_weblog(access_log(spark, tables_dir), keep=["path", "line_no", "line"], on_error="drop"))


def moves_between_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors went from one page straight to another."""
    return visits.page_moves(_timed_lines(spark, tables_dir))


def pages_by_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of their time that visitors who wander for ever would spend on each page."""
    requests = _timed_lines(spark, tables_dir)
    return page_importance(requests, visits.page_moves(requests))


def shared_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click paths of three or more pages that several visits have in common."""
    return common_paths(placed_requests(_timed_lines(spark, tables_dir)))


def bursts_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests of each client address within any 60 seconds."""
    return visits.request_bursts(visits.delivered_once(_timed_lines(spark, tables_dir)))


def peaks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visits that were open at the same time on each day, and when."""
    return visits.peak_visits(sessions_per_client(spark, tables_dir))


def lost_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of request numbers that no readable line of a file carries."""
    return visits.missing_numbers(_valid(spark, tables_dir))


def requests_per_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL path once the ids in it are replaced by placeholders."""
    return url_templates(_valid(spark, tables_dir))
