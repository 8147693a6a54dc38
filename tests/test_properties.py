"""Property tests over generated lines, and plan shapes."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators import text as ops
from tally.operators import weblog as log_ops
from tally.sources.weblog import parse_weblog

ALPHABET = st.sampled_from(list("ab,é́ \t\f\r\u000b 　") + ["😀", "Z"])
LINES = st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def words(line):
    return [w for w in re.split(r"[ \t\n\r\f]+", line) if w]


@SETTINGS
@given(LINES)
def test_word_stats_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "doc_id long, line string")
    got = {r.word: (r.doc_count, r.total_count, r.sum_squares) for r in ops.word_stats(df).collect()}
    want = {}
    for line in lines:
        for w, n in Counter(words(line)).items():
            d, t, q = want.get(w, (0, 0, 0))
            want[w] = (d + 1, t + n, q + n * n)
    assert got == want
    counts = {r.word: r["count"] for r in ops.word_count(df).collect()}
    assert counts == {w: t for w, (_, t, _) in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 5), st.sampled_from(["1.1.1.1", "2.2.2.2", " 3 "]),
                          st.sampled_from(["10:00", "11:00"]), st.booleans()), max_size=30))
def test_hits_add_up_to_valid_lines(spark, reqs):
    lines = [f"{n}\t/u\t2024-01-01\t{t}\t{ip}" + ("\textra" if extra else "") for n, ip, t, extra in reqs]
    df = spark.createDataFrame([(s,) for s in lines] or [("",)], "line string")
    valid = parse_weblog(df, on_error="drop")
    total = sum(r.hits for r in log_ops.hit_counts(valid).collect())
    assert total == len(reqs)


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_plan_shapes(spark):
    lines = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, line string")
    assert exchanges(ops.word_count(lines)) == 1
    assert exchanges(ops.word_stats(lines)) == 1
    assert exchanges(ops.term_frequencies(lines)) == 0
    logs = spark.createDataFrame([("1\t/a\td\tt\tip",)], "line string")
    assert exchanges(log_ops.hit_counts(parse_weblog(logs), keep_time=True)) == 1
    assert exchanges(log_ops.clustered_hits(parse_weblog(logs))) == 2
    plan = ops.word_stats(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "partial_sum" in plan


NAME = st.sampled_from(["Id", "UserId", "Text", "a", "b-c"])
VALUE = st.text(st.sampled_from(list("xy 1\t\u0001é<>=")), max_size=6)
PAIRS = st.lists(st.tuples(NAME, VALUE, st.sampled_from(['"', "'"])), max_size=6)
JAVA_SPACE = " \t\n\x0b\f\r"


def expected_attrs(line):
    found = list(re.finditer(r'([^' + JAVA_SPACE + r'="<]+)="([^"]*)"', line))
    out = {}
    for i, m in enumerate(found):
        raw = m.group(2)
        if i == len(found) - 1 and raw == "":
            out[m.group(1)] = None
        else:
            out[m.group(1)] = raw.strip("".join(chr(c) for c in range(0x21)))
    return out


@SETTINGS
@given(st.lists(PAIRS, min_size=1, max_size=8))
def test_xml_attributes_match_python(spark, rows):
    from tally.sources.xmlrows import parse_xml_rows

    # Made-up rows; values hold no '&', so no entity decoding is involved.
    lines = ["<row " + " ".join(f"{n}={q}{v}{q}" for n, v, q in pairs) + " />" for pairs in rows]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {r.line_no: r.attrs for r in parse_xml_rows(df, keep=["line_no"]).collect()}
    assert got == {i: expected_attrs(s) for i, s in enumerate(lines)}


FIELD = st.sampled_from(["", "7", "+12", "-3", " 7 ", "7.0", "x", "2147483647", "2147483648", "-2147483648",
                         "0x1F", "/a?b=1", "2024-01-01", "10:00:00", "10.0.0.1", " 10.0.0.2 "])
LOG_LINE = st.tuples(st.lists(FIELD, max_size=7), st.booleans(), st.booleans())


def expected_judgement(line):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "empty", None
    fields = body.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 5:
        return "too_few_fields", None
    first = fields[0]
    ok = re.fullmatch(r"[+-]?[0-9]+", first) is not None and -(2**31) <= int(first) < 2**31
    if not ok:
        return "bad_req_no", None
    return "ok", (int(first), *fields[1:5])


@SETTINGS
@given(st.lists(LOG_LINE, min_size=1, max_size=30))
def test_weblog_judging_matches_python(spark, specs):
    from tally.sources.weblog import judge_lines

    # Made-up log lines, many deliberately malformed.
    lines = ["\t".join(f) + ("\t" if trailing_tab else "") + ("\r" if cr else "") for f, trailing_tab, cr in specs]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    judged = parse_weblog(df, keep=["line_no"], on_error="drop").collect()
    got_valid = {r.line_no: (r.req_no, r.url, r.req_date, r.req_time, r.ip) for r in judged}
    reasons = {r.line_no: r.reason for r in judge_lines(df).select("line_no", "reason").collect()}
    for i, s in enumerate(lines):
        reason, row = expected_judgement(s)
        assert reasons[i] == reason, (s, reasons[i])
        assert got_valid.get(i) == row, s


STAMP_PARTS = st.tuples(
    st.integers(1000, 3000), st.integers(0, 40), st.integers(0, 60), st.integers(0, 50),
    st.integers(0, 99), st.integers(0, 99), st.text(st.sampled_from("0123456789"), min_size=1, max_size=9),
    st.sampled_from(["", "Z", "+01:00", "0"]),
)


def lenient_python(y, mo, d, h, mi, s, frac):
    import datetime as dt

    year, month = y + (mo - 1) // 12, (mo - 1) % 12 + 1
    return dt.datetime(year, month, 1) + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s,
                                                        milliseconds=int(frac))


STRICT_TEXT = st.tuples(
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.text(st.sampled_from("0123456789"), min_size=0, max_size=4), st.sampled_from(["", "Z"]),
)


def strict_python(text):
    import datetime as dt

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{1,3})", text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(m.group(7).ljust(3, "0")) * 1000)
    except ValueError:
        return None


JPEG_SPEC = st.tuples(
    st.lists(st.tuples(st.sampled_from([0xE0, 0xE1, 0xDB, 0xC4, 0xFE]), st.integers(0, 12)), max_size=80),
    st.sampled_from([0xC0, 0xC1, 0xC2, None]),
    st.integers(0, 65535), st.integers(0, 65535), st.integers(0, 6),
)


def jpeg_bytes(segments, frame, h, w, cut):
    out = bytearray(b"\xff\xd8")
    for marker, length in segments:
        out += bytes([0xFF, marker]) + length.to_bytes(2, "big") + b"\x00" * max(0, length - 2)
    if frame is not None:
        out += bytes([0xFF, frame, 0x00, 0x11, 0x08]) + h.to_bytes(2, "big") + w.to_bytes(2, "big") + b"\x03"
    return bytes(out[: len(out) - cut]) if cut else bytes(out)
