"""End-to-end jobs (input paths to output paths) and table-level queries that read
a folder of Parquet tables and return a DataFrame."""
