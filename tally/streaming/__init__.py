"""Structured Streaming versions of the jobs.

Sources are file streams (new files of a folder, or a table's Parquet files).
Aggregations store each micro-batch's changed keys and are read back as the
latest row per key; row-wise results are appended through Spark's exactly-once
file sink. Every query keeps its progress
and aggregation state in a checkpoint, so a stopped query restarts without
losing or double-counting rows. No watermark is set: late and out-of-order rows
always count, and the state holds one row per key (word, user, address and
time), which is what the results themselves hold.
"""
