"""Tab-separated web logs: ``req_no<TAB>url<TAB>date<TAB>time<TAB>ip``.

A line is judged as follows: one trailing CR is removed,
the line is split at every tab and trailing empty fields are dropped. It is
valid when at least five fields remain and the first is an optional sign and
ASCII digits that fit a signed 32-bit integer (no spaces, no decimal point).
Fields after the fifth are ignored; url, date, time and ip are kept exactly as
written (date and time are never parsed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.text import read_lines

LOG_FIELDS = ["req_no", "url", "req_date", "req_time", "ip"]

# Reject reasons, in the order they are tested.
REASON_EMPTY = "empty"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_REQ_NO = "bad_req_no"
REASON_OK = "ok"

# Request number: an optional sign and ASCII digits, nothing else.
REQ_NO_PATTERN = r"\A[+-]?[0-9]+\z"


def judge_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line), ``req_no`` and ``reason`` ('ok' or why the
    line is rejected) to every row. Filtering on ``reason`` then gives the valid
    rows or the quarantine.

    The three values come out of one generator step, so each line is split and
    checked once. Written as plain projections, the optimizer would inline the
    checks into every filter and column that uses them and evaluate them
    several times per line (and, below a repartition, in the scan task).
    """
    body = F.regexp_replace(F.col(line), r"\r\z", "")
    fields = F.split(F.regexp_replace(body, r"\t+\z", ""), "\t")
    staged = df.withColumn("_body", body).withColumn("_fields", fields)
    first = F.get(F.col("_fields"), 0)
    req_no = F.when(first.rlike(REQ_NO_PATTERN), first.try_cast("int"))
    reason = (
        F.when(F.col("_body") == "", F.lit(REASON_EMPTY))
        .when(F.size("_fields") < 5, F.lit(REASON_TOO_FEW_FIELDS))
        .when(req_no.isNull(), F.lit(REASON_BAD_REQ_NO))
        .otherwise(F.lit(REASON_OK))
    )
    judged = F.array(F.struct(req_no.alias("req_no"), reason.alias("reason")))
    cols = [c for c in staged.columns if c != "_body"]
    return staged.select(*cols, F.inline(judged))


def _typed(judged: DataFrame, keep: Iterable[str]) -> DataFrame:
    f = F.col("_fields")
    return judged.select(
        *keep,
        F.col("req_no"),
        F.get(f, 1).alias("url"),
        F.get(f, 2).alias("req_date"),
        F.get(f, 3).alias("req_time"),
        F.get(f, 4).alias("ip"),
    )


def parse_weblog(
    df: DataFrame, line: str = "line", keep: Iterable[str] = (), on_error: str = "drop"
) -> DataFrame:
    """Typed request rows from a DataFrame of raw log lines.

    ``on_error='drop'`` leaves invalid lines out; ``on_error='fail'`` fails the
    job on the first invalid line. The check sits in a filter, so it runs even
    when later steps use none of the typed columns.
    """
    judged = judge_lines(df, line)
    ok = F.col("reason") == REASON_OK
    if on_error == "drop":
        judged = judged.filter(ok)
    elif on_error == "fail":
        judged = judged.filter(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid log line ("), F.col("reason"), F.lit("): "), F.col(line)))
            )
        )
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return _typed(judged, keep)


def rejected_lines(df: DataFrame, line: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """The invalid lines, unchanged, with the first reason that applies."""
    judged = judge_lines(df, line)
    return judged.filter(F.col("reason") != REASON_OK).select(*keep, F.col(line), "reason")


def read_weblog(spark: SparkSession, paths, on_error: str = "fail") -> DataFrame:
    """Load log files as typed request rows; fails on a bad line by default."""
    return parse_weblog(read_lines(spark, paths), on_error=on_error)
