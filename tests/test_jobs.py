"""File-to-file jobs: output bytes, order within files, save modes and failures."""

import glob
import json
import os

import pytest
from pyspark.errors import PySparkException


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def read_parts(folder, pattern="part-*"):
    out = []
    for p in sorted(glob.glob(f"{folder}/{pattern}")):
        with open(p, encoding="utf-8") as f:
            out.append(f.read().splitlines())
    return out


def test_avro_fails_on_overflow(spark, out_dir):
    from pyspark.sql import functions as F

    from tally.sinks.pairs import write_avro_pairs

    df = spark.range(1).select(F.lit("w").alias("key"), F.lit(2_147_483_648).alias("value"))
    with pytest.raises(PySparkException):
        write_avro_pairs(df, f"{out_dir}/avro")
