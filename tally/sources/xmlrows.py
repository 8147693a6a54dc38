"""XML-row dumps: one ``<row name="value" ... />`` element per line.

See :mod:`tally.functions.xml` for the attribute rules. Parsing never fails: a
malformed line yields the complete pairs it has, and a line without any pair
(the XML declaration, the root tags, blank lines) yields an empty map.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.xml import attribute_names, attribute_values, clean_value
from tally.sources.text import read_lines


def parse_xml_rows(
    df: DataFrame,
    line: str = "line",
    keep: Iterable[str] = (),
    only: Iterable[str] | None = None,
    with_count: bool = False,
) -> DataFrame:
    """``keep`` columns plus ``attrs``, the attribute map of each line.

    Built in three projections so each array is computed once per row: the
    names and raw values, then the cleaned values, then the map that keeps each
    name's last value. With ``only``, the map holds just those names and other
    values are never decoded (the rule for an empty last value still looks at
    the whole line). ``with_count`` adds ``attr_count``, the number of complete
    pairs on the line, whatever ``only`` keeps.
    """
    keep = list(keep)
    wanted = list(only) if only is not None else None
    raw = df.select(
        *keep,
        attribute_names(line).alias("_names"),
        attribute_values(line).alias("_raw"),
    )
    cleaned = raw.select(
        *keep,
        "_names",
        F.reverse("_names").alias("_rnames"),
        F.transform(
            "_raw",
            lambda v, i: F.when((i == F.size("_raw") - 1) & (v == ""), F.lit(None).cast("string"))
            .when(
                F.lit(True) if wanted is None else F.get(F.col("_names"), i).isin(*wanted),
                clean_value(v),
            )
            .otherwise(F.lit(None).cast("string")),
        ).alias("_values"),
    )
    # A name's last occurrence is at index size - position(reversed, name).
    last_only = F.filter(
        F.arrays_zip(F.col("_names").alias("k"), F.col("_values").alias("v")),
        lambda e, i: i == F.size("_names") - F.array_position("_rnames", e["k"]),
    )
    attrs = F.map_from_entries(last_only)
    if wanted is not None:
        attrs = F.map_filter(attrs, lambda k, v: k.isin(*wanted))
    extra = [F.size("_names").alias("attr_count")] if with_count else []
    return cleaned.select(*keep, attrs.alias("attrs"), *extra)


def read_xml_rows(spark: SparkSession, paths) -> DataFrame:
    """Load dump files as one attribute map per line."""
    return parse_xml_rows(read_lines(spark, paths))
