"""User-supplied line mappers and column clean-up helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.shipping import ship_by_value
from tally.functions.xml import clean_value

ship_by_value(__name__)


def map_lines(
    df: DataFrame,
    col: str,
    fn: Callable[[str], Iterable[Sequence]],
    schema: str | T.StructType,
) -> DataFrame:
    """Apply a user's Python mapper that yields zero or more rows per line, in the
    style of a streaming script mapper.

    ``fn`` receives each line (None for a null) and yields tuples matching
    ``schema``. Lines travel to Python in Arrow batches, one batch per task at a
    time, so no line is held longer than its batch. Prefer built-in operators
    when they can express the mapping; this is the escape hatch for logic they
    cannot.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in out_schema.fields]

    def run(batches):
        for pdf in batches:
            rows = [tuple(r) for line in pdf[col] for r in fn(None if pd.isna(line) else line)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.select(col).mapInPandas(run, out_schema)


def decode_entities(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Clean text columns across a table: trim U+0000 to U+0020 from both ends,
    then decode HTML entities once."""
    out = df
    for c in cols:
        out = out.withColumn(c, clean_value(F.col(c)))
    return out
