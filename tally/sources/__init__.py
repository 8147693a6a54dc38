"""Readers. Each reader has two halves: a ``read_*`` function that loads raw files
and a ``parse_*`` function that turns a DataFrame of raw lines into typed rows,
so the same parsing runs on files, on tables of lines and on streams."""
