"""Loading the input tables of the table-level queries.

A tables folder holds one Parquet file or folder per table, named after it:
``text_lines``, ``stat_files``, ``comment_dump``, ``access_log`` and
``image_files``. Only the columns a query selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, path, line_no, line``: one document per row."""
    return load(spark, tables_dir, "text_lines")


def stat_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line``: lines of saved word-statistics outputs."""
    return load(spark, tables_dir, "stat_files")


def comment_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, line``: lines of XML comment dumps."""
    return load(spark, tables_dir, "comment_dump")


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, line, host``: lines of tab-separated web logs."""
    return load(spark, tables_dir, "access_log")


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, modification_time, length, content``: a binary-file listing."""
    return load(spark, tables_dir, "image_files")
