"""Adding a Python function's results to a table without touching its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_of(batch: pa.RecordBatch, at_once: int = 256) -> Iterator[tuple]:
    """A batch's rows as tuples, of which few exist as Python objects at a time."""
    for i in range(0, batch.num_rows, at_once):
        part = batch.slice(i, at_once)
        yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


def with_results(df: DataFrame, results: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct column ``results``; columns of
    ``df`` that have one of these names (in any case) are replaced."""
    taken = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in taken]
    held = "_results"
    while held.lower() in {c.lower() for c in df.columns}:
        held += "_"
    return df.select("*", results.alias(held)).select(
        *[F.col(f"`{c}`") for c in kept], *[F.col(f"{held}.{n}").alias(n) for n in names]
    )


def add_by_text(df: DataFrame, text: str, make: Callable[[], Callable], schema: str) -> DataFrame:
    """``df`` with the columns of ``schema``, computed from each text alone.

    ``make`` runs once in each task and returns the function that takes a text
    (null as an empty one) to its tuple of results.
    """
    fields = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def results(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = make()
        for texts in batches:
            rows = [one("" if t is None or t != t else t) for t in texts]
            yield pd.DataFrame(rows, columns=fields)

    # Marked as varying so that a filter on a result doesn't compute it twice.
    return with_results(df, results.asNondeterministic()(F.col(f"`{text}`")), fields)
