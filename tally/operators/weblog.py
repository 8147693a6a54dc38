"""Web-log aggregations and quality reports.

Hit counts are hash aggregations whose partial step runs before the shuffle, so
a hot client address (one may make a tenth of all requests) reaches its reducer
as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.layout import cluster_sorted
from tally.sources.weblog import judge_lines


def hits_by(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., hits``: number of rows per distinct key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))


def hit_counts(df: DataFrame, ip: str = "ip", time: str | None = "req_time", keep_time: bool = False) -> DataFrame:
    """Requests per (address, time of day); the date is not part of the key.

    Without ``keep_time`` the time is left out of the result, so an address
    appears once per distinct time of day. With
    ``time=None`` the counts are per address.
    """
    if time is None:
        return hits_by(df, ip)
    counts = hits_by(df, ip, time)
    return counts if keep_time else counts.select(ip, "hits")


def clustered_hits(df: DataFrame, ip: str = "ip", time: str = "req_time") -> DataFrame:
    """Per (address, time) counts laid out with each address's rows in one
    partition, ordered by address and time. The counts are aggregated (with
    map-side partial sums) before the rows are clustered, so a hot address costs
    one row per distinct time in the second shuffle, not one per request."""
    return cluster_sorted(hit_counts(df, ip, time, keep_time=True), ip, [time])


def top_by_hits(df: DataFrame, key: str, n: int) -> DataFrame:
    """``rank, key, hits`` of the ``n`` keys with most rows (ties by key bytes)."""
    counts = hits_by(df, key)
    top = counts.orderBy(F.col("hits").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("hits").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "hits")


def validation_report(df: DataFrame, line: str = "line", host: str = "host") -> DataFrame:
    """``host, reason, lines``: valid ('ok') and rejected lines per host and reason."""
    return judge_lines(df, line).groupBy(host, "reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(df: DataFrame, path: str = "path", line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Lines delivered more than once within one file (empty lines ignored):
    ``path, line, copies, first_line_no``."""
    return (
        df.filter(F.col(line) != "")
        .groupBy(path, line)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(line_no).alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )
