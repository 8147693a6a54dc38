"""Common click paths against listing every part of every visit."""

import datetime as dt
import random
from collections import Counter

from tally.operators.paths import common_paths, placed_requests

START = dt.datetime(2024, 5, 1, 22, 0)


def listed(visits):
    """Paths of three or more pages in two or more visits, none within an equally frequent longer one."""
    parts = Counter()
    for pages in visits:
        parts.update({tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 3, len(pages) + 1)})
    common = {p: n for p, n in parts.items() if n >= 2}
    covered = {q for p, n in common.items() for q in (p[1:], p[:-1]) if common.get(q) == n}
    return {p: n for p, n in common.items() if p not in covered}


def rows_of(visits):
    rows = []
    for i, (ip, start, pages) in enumerate(visits):
        for j, page in enumerate(pages):
            at = START + dt.timedelta(hours=start, minutes=20 * j)
            rows += [("f", len(rows), f"{ip} {i} {j}", page, ip, at)] * (1 + j % 2)  # some lines are delivered twice
    return rows


def test_equals_listing_all_parts(spark):
    r = random.Random(4)
    common = [r.choice("abc") for _ in range(14)]
    visits = [(f"ip{i % 5}", 12 * (i // 5), [r.choice("abcd") for _ in range(r.randint(1, 9))]) for i in range(40)]
    visits += [("bot", 0, common + ["x"]), ("bot", 24, ["y"] + common), ("loop", 0, ["a"] * 9), ("loop", 24, ["a"] * 7)]
    df = spark.createDataFrame(rows_of(visits), "path string, line_no long, line string, url string, ip string, ts timestamp_ntz")
    got = common_paths(placed_requests(df.repartition(4))).collect()
    assert {tuple(x["pages"]): x["visits"] for x in got} == listed([p for _, _, p in visits])
    assert len(got) == len({tuple(x["pages"]) for x in got})
    assert common_paths(placed_requests(df.limit(0))).count() == common_paths(placed_requests(df.limit(1))).count() == 0
