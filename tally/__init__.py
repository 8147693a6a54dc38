"""tally: Spark-native jobs for text corpora, comment dumps, web logs and binary files.

The package is a set of plain functions from DataFrame to DataFrame, plus the
file-to-file jobs built from them:

* ``tally.functions`` - column expressions (tokenizer, XML attributes, entity
  decoding, lenient and strict timestamps, field checks, image headers).
* ``tally.sources`` - readers that turn raw files or raw line tables into typed rows.
* ``tally.sinks`` - writers for tab-separated text, JSON and Avro pairs and blobs.
* ``tally.operators`` - the aggregations and reports (word counts, word
  statistics, per-user activity, log hits, image catalogues, sketches, graphs).
* ``tally.plans`` - end-to-end jobs with input and output paths, and table-level
  queries that read a folder of Parquet tables.
* ``tally.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
