"""Web-log parsing and hit counts; saved word-statistics parsing and merging."""

import pytest
from pyspark.errors import PySparkException
from tally.operators import weblog as log_ops
from tally.sources.text import split_key_value
from tally.sources.weblog import parse_weblog, rejected_lines, read_weblog

# Made-up log lines for the test (addresses from the documentation range).
LOG = [
    "1\t/a\t2024-01-01\t10:00:00\t192.0.2.1",
    "2\t/b\t2024-01-02\t10:00:00\t192.0.2.1",
    "3\t/a\t2024-01-01\t11:00:00\t192.0.2.1",
    "4\t/a\t2024-01-01\t10:00:00\t192.0.2.2\textra",
]
BAD = [
    "x\t/a\t2024-01-01\t10:00:00\t192.0.2.1",
    "5\t/a\t2024-01-01",
    "6\t/a\t2024-01-01\t10:00:00\t",
    "",
    "\r",
    " 7 \t/a\td\tt\tip",
    "2147483648\t/a\td\tt\tip",
]


def log_df(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def test_hits_golden(spark):
    req = parse_weblog(log_df(spark, LOG + BAD), on_error="drop")
    got = sorted(tuple(r) for r in log_ops.hit_counts(req).collect())
    assert got == [("192.0.2.1", 1), ("192.0.2.1", 2), ("192.0.2.2", 1)]
    totals = sorted(tuple(r) for r in log_ops.hit_counts(req, time=None).collect())
    assert totals == [("192.0.2.1", 3), ("192.0.2.2", 1)]


def test_signed_and_crlf_lines_are_valid(spark):
    req = parse_weblog(log_df(spark, ["+12\t/u\td\tt\tip\r", "-3\t/u\td\tt\t ip "]), on_error="drop")
    assert sorted((r.req_no, r.ip) for r in req.collect()) == [(-3, " ip "), (12, "ip")]


def test_reject_reasons(spark):
    got = [r.reason for r in rejected_lines(log_df(spark, BAD), keep=["line_no"]).orderBy("line_no").collect()]
    assert got == ["bad_req_no", "too_few_fields", "too_few_fields", "empty", "empty", "bad_req_no", "bad_req_no"]


def test_fail_mode_raises(spark, out_dir):
    path = f"{out_dir}/log.tsv"
    with open(path, "w") as f:
        f.write("\n".join(LOG + BAD[:1]) + "\n")
    with pytest.raises(PySparkException):
        log_ops.hit_counts(read_weblog(spark, path)).collect()
    assert log_ops.hit_counts(read_weblog(spark, path, on_error="drop")).count() == 3


def test_clustered_layout(spark):
    req = parse_weblog(log_df(spark, LOG * 3), on_error="drop")
    laid = log_ops.clustered_hits(req)
    parts = laid.rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        keys = [(r.ip, r.req_time) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert seen.setdefault(r.ip, i) == i


def test_key_value_split(spark):
    df = spark.createDataFrame([("a\tb\tc",), ("notab",), ("",)], "line string")
    got = [tuple(r) for r in split_key_value(df).collect()]
    assert got == [("a", "b\tc"), ("notab", ""), ("", "")]


# Made-up saved statistics lines, some deliberately malformed, for the test.
SAVED_A = ["a\t1, 2, 4, 2.0, 0.0", "b\t1, 1, 1, 1.0, 0.0"]
SAVED_B = ["A\t1, 1, 1, 1.0, 0.0", "a\t1, 1, 1, 1.0, 0.0", "a,\t1, 1, 1, 1.0, 0.0", "b\t1, 1, 1, 1.0, 0.0",
           "c\t1, 1, 1, 9.9, 9.9"]
MALFORMED = ["", "d\tn/a, 1, 1, 1.0, 0.0", "e 1, 1, 1, 1.0, 0.0", "f\t1,1,1,1.0,0.0", "g\t1, 2, 3, 1.0E7, -1.0E-9, x"]
