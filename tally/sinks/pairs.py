"""(key, value) pair output as one Avro or JSON-lines file, sorted by key."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's Avro file format, addressed by class name so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro's standard pair record: a string key and an int value that sorting ignores.
PAIR_SCHEMA = {
    "type": "record",
    "name": "Pair",
    "namespace": "org.apache.avro.mapred",
    "fields": [
        {"name": "key", "type": "string"},
        {"name": "value", "type": "int", "order": "ignore"},
    ],
}

INT_MAX = 2_147_483_647


def _single_sorted_file(df: DataFrame, key: str) -> DataFrame:
    # The aggregation before stays parallel; only the final, already reduced
    # rows meet in one task, which sorts them and writes the single file.
    return df.repartition(1).sortWithinPartitions(key)


def int_value(c: str = "value"):
    """The value as a 32-bit int; the job fails instead of wrapping on overflow."""
    col = F.col(c)
    return F.when(col > INT_MAX, F.raise_error(F.concat(F.lit("value above 32-bit range: "), col.cast("string")))).otherwise(
        col.cast("int")
    )


def write_avro_pairs(df: DataFrame, path: str, key: str = "key", value: str = "value", mode: str = "overwrite") -> None:
    """One Avro file of Pair records in key order, replacing earlier output."""
    pairs = df.select(F.col(key).alias("key"), int_value(value).alias("value"))
    (
        _single_sorted_file(pairs, "key")
        .write.format(AVRO_FORMAT)
        .option("avroSchema", json.dumps(PAIR_SCHEMA))
        .mode(mode)
        .save(path)
    )


def read_avro_pairs(spark, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_json_pairs(df: DataFrame, path: str, key: str = "key", value: str = "value", mode: str = "overwrite") -> None:
    """One JSON-lines file of {"key": ..., "value": ...} objects in key order."""
    pairs = df.select(F.col(key).alias("key"), F.col(value).cast("long").alias("value"))
    _single_sorted_file(pairs, "key").write.mode(mode).json(path)
