"""XML comment rows, entity decoding, dates and per-user activity."""

import datetime as dt

from pyspark.sql import functions as F

from tally.operators import activity as act
from tally.sources.xmlrows import parse_xml_rows

# A made-up comment dump for the test.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    '  <row Id="1" Text="a &amp; b" CreationDate="2010-07-30T07:29:33.343" UserId="9" />',
    '  <row Id="2" Text="caf&eacute; &amp;lt;" CreationDate="2011-01-02T03:04:05.006" UserId=" 9 "/>',
    '  <row Id="3" CreationDate="2010-02-30T00:00:00.5" UserId="10" />',
    '  <row Id="4" CreationDate="2010-08-01T00:00:00.000" />',
    '  <row Id="5" CreationDate="2010-08-01T00:00:00" UserId="10" />',
    '  <row Id="6" UserId="1" CreationDate="2012-05-06T07:08:09.010Z" UserId="10" />',
    '  <row Id="7" CreationDate="2010-08-01T00:00:00.000" UserId="" />',
    '  <row Id="8" UserId="" CreationDate="2010-08-01T00:00:00.000" />',
    "</comments>",
]


def dump_df(spark, lines=DUMP):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no long, line string")


def test_attribute_maps(spark):
    rows = {r.line_no: r.attrs for r in parse_xml_rows(dump_df(spark), keep=["line_no"]).collect()}
    assert rows[1] == {"version": "1.0", "encoding": "utf-8"}
    assert rows[2] == {}
    assert rows[3]["Text"] == "a & b"
    assert rows[4]["Text"] == "café &lt;"
    assert rows[4]["UserId"] == "9"
    assert rows[8]["UserId"] == "10"
    assert rows[9]["UserId"] is None and "UserId" in rows[9]
    assert rows[10]["UserId"] == ""
    assert rows[11] == {}


def test_entities_left_as_written(spark):
    # Made-up attribute values exercising the decoder.
    df = dump_df(spark, ['<row Text="&apos;x&bogus;&#x1F600;&#xA;&amp; & &#65;" />'])
    (r,) = parse_xml_rows(df).collect()
    assert r.attrs["Text"] == "&apos;x&bogus;&#x1F600;\n& & A"


def test_single_quotes_and_unfinished_pairs_are_ignored(spark):
    df = dump_df(spark, ["<row Id='1' UserId=\"5\" Text=\"abc", "\t<row UserId=\"\x01 7\x02\" />"])
    got = [r.attrs for r in parse_xml_rows(df).collect()]
    assert got[0] == {"UserId": "5"}
    assert got[1] == {"UserId": "7"}


def test_lenient_and_strict_dates(spark):
    vals = [
        "2010-02-30T00:00:00.5",
        "2010-01-01T00:00:00.123456",
        "2010-01-01T00:00:00.5",
        "2010-01-01T00:00:00",
        "2010-13-01T25:00:00.000",
        "2011-04-31T01:02:03.004Z",
        "2011-04-30T23:59:60.000",
        "",
        "x2010-01-01T00:00:00.000",
    ]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    lenient = {r.d: r.ts for r in act.parse_timestamps(df, "d", lenient=True).collect()}
    assert lenient == {
        "2010-02-30T00:00:00.5": dt.datetime(2010, 3, 2, 0, 0, 0, 5000),
        "2010-01-01T00:00:00.123456": dt.datetime(2010, 1, 1, 0, 2, 3, 456000),
        "2010-01-01T00:00:00.5": dt.datetime(2010, 1, 1, 0, 0, 0, 5000),
        "2010-13-01T25:00:00.000": dt.datetime(2011, 1, 2, 1, 0, 0),
        "2011-04-31T01:02:03.004Z": dt.datetime(2011, 5, 1, 1, 2, 3, 4000),
        "2011-04-30T23:59:60.000": dt.datetime(2011, 5, 1, 0, 0, 0),
    }
    strict = {r.d: r.ts for r in act.parse_timestamps(df, "d", lenient=False).collect()}
    assert strict == {"2010-01-01T00:00:00.5": dt.datetime(2010, 1, 1, 0, 0, 0, 500000)}


def test_reject_reasons(spark):
    parsed = parse_xml_rows(dump_df(spark), keep=["line_no"])
    got = {r.line_no: r.reason for r in act.reject_reasons(parsed).collect()}
    assert got[1] == "no_user" and got[2] == "no_attributes" and got[11] == "no_attributes"
    assert got[6] == "no_user" and got[7] == "bad_date" and got[9] == "no_user"
    assert got[3] is None and got[10] is None


def test_field_checks(spark):
    vals = [None, "", "12", "007", "99999999999999999999", " ", "-1", "1.0", "12\n", "١"]
    df = act.validate_fields(
        spark.createDataFrame([(v,) for v in vals], "v string"), non_empty_cols=["v"], digits_cols=["v"]
    )
    got = [(r.v, r.v_non_empty, r.v_digits) for r in df.collect()]
    assert got == [
        (None, False, False),
        ("", False, False),
        ("12", True, True),
        ("007", True, True),
        ("99999999999999999999", True, True),
        (" ", True, False),
        ("-1", True, False),
        ("1.0", True, False),
        ("12\n", True, False),
        ("١", True, False),
    ]


def test_distinct_ids_and_daily_counts(spark):
    rows = [("u", "1", dt.datetime(2020, 1, 1, 5)), ("u", "1", dt.datetime(2020, 1, 2)), ("v", None, dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "user_id string, id string, ts timestamp_ntz")
    (r,) = act.distinct_id_activity(df).collect()
    assert (r.user_id, r["count"]) == ("u", 1)
    daily = sorted(tuple(x) for x in act.daily_counts(df).collect())
    assert daily == [(dt.date(2020, 1, 1), 2, 2), (dt.date(2020, 1, 2), 1, 1)]
    assert df.filter(F.col("id").isNull()).count() == 1


def test_reject_reasons_with_partial_parse(spark):
    from tally.plans.comments import _DATE_NAMES

    lines = ['<row Id="1" Text="x" />', "<comments>", '<row UserId="2" />']
    parsed = parse_xml_rows(dump_df(spark, lines), keep=["line_no"], only=_DATE_NAMES, with_count=True)
    got = {r.line_no: r.reason for r in act.reject_reasons(parsed, attr_count="attr_count").collect()}
    assert got == {1: "no_user", 2: "no_attributes", 3: "no_date"}


def test_first_two_times(spark):
    t = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)]
    rows = [("a", t[1]), ("a", t[0]), ("a", t[2]), ("b", t[0]), ("b", t[0]), ("c", t[2])]
    df = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz")
    got = {r.user_id: (r.first_ts, r.second_ts, r.gap_seconds) for r in act.first_two_times(df).collect()}
    assert got == {"a": (t[0], t[1], 86400.0), "b": (t[0], t[0], 0.0), "c": (t[2], None, None)}
