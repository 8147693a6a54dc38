"""Readers and layout helpers on small files the test writes."""

import datetime as dt
import os
from tally.operators.layout import sort_by_key, union_inputs


def write(path, data, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(data)


def test_layout_helpers(spark):
    a = spark.createDataFrame([("b",), ("a",)], "k string")
    b = spark.createDataFrame([("é",), ("a",)], "k string")
    both = union_inputs(a, b)
    assert [r.k for r in sort_by_key(both, "k").collect()] == ["a", "a", "b", "é"]
    assert [r.k for r in sort_by_key(both, "k", single_file=True).collect()] == ["a", "a", "b", "é"]
