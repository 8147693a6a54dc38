"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists each stage's name and function. A function takes the session, the
documents that the stage before has kept and the folder of tables, and returns the
documents for the next; the last one returns the packed sequences. ``run`` writes
each stage's result to the shared folder and goes on from there.

Stages decide by row: documents without an id, and several under one id, are each kept or
dropped on their own account.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import decontaminate, language, packing, secrets, simhash
from tally.plans.workspace import scratch, stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without a letter), and fill in
    the language where it is missing."""
    marked = language.add_language(docs, language.fit(docs.filter(~language.held_out())))
    kept = marked.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a 64-bit hash of each row's file and place in it, which stays the same
    however often the table is read. A table that isn't read from files is stored first."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row")
    try:
        return docs.select("*", place)
    except AnalysisException:
        return stored(docs, "documents").select("*", place)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, key="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows = numbered(docs)
    found = decontaminate.find_passages(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key="_row")
    return rows.join(found.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' token ids in sequences of 1024: a row for each piece, with its ids."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, work = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
