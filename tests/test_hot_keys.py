"""Plans for tables in which one key holds half of all rows."""

import contextlib
import datetime as dt

import pytest

from tally.operators.activity import first_two_times
from tally.operators.text import tfidf

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def eager_split(spark):
    old = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        with contextlib.suppress(Exception):
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_tfidf_splits_a_word_in_every_document(spark, eager_split):
    df = spark.range(6000).selectExpr("id as doc_id", "concat('hot w', id) as line").repartition(8)
    assert "skew=true" in final_plan(tfidf(df))


def test_first_two_times_drop_the_rest_before_the_shuffle(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("hot" if i % 2 else f"u{i}", start + dt.timedelta(seconds=i // 3)) for i in range(300)]
    got = first_two_times(spark.createDataFrame(rows, "user_id string, ts timestamp_ntz"))
    plan = final_plan(got)
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange")
    hot = next(r for r in got.collect() if r["user_id"] == "hot")
    assert (hot["first_ts"], hot["second_ts"], hot["gap_seconds"]) == (start, start + dt.timedelta(seconds=1), 1.0)
