"""Per-user activity from comment dumps: field selection, date parsing, first /
last / count summaries, daily counts and quarantine reasons.

Summaries are hash aggregations with map-side partial results (min, max and
count merge associatively), so a user who writes a tenth of all comments
reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.checks import all_digits, non_empty
from tally.functions.timestamps import lenient_fields, lenient_from_fields, strict_timestamp

# Attribute names of a comment row and the columns they become.
COMMENT_FIELDS = {
    "Id": "id",
    "PostId": "post_id",
    "UserId": "user_id",
    "CreationDate": "creation_date",
    "Text": "text",
}

# Quarantine reasons, in the order they are tested.
REASON_NO_ATTRIBUTES = "no_attributes"
REASON_NO_USER = "no_user"
REASON_NO_DATE = "no_date"
REASON_BAD_DATE = "bad_date"


def select_attributes(
    df: DataFrame,
    names: dict[str, str] | Sequence[str],
    required: Iterable[str] = (),
    keep: Iterable[str] = (),
    attrs: str = "attrs",
) -> DataFrame:
    """Project map keys into columns (null where absent) and drop rows lacking a
    required one. ``''`` is present; only null (missing) counts as lacking."""
    mapping = dict(names) if isinstance(names, dict) else {n: n for n in names}
    # A generator step keeps the optimizer from copying the parse into the filters above it.
    row = F.struct(*[F.col(attrs)[k].alias(v) for k, v in mapping.items()])
    out = df.select(*keep, F.inline(F.array(row)))
    req = [mapping.get(r, r) for r in required]
    return out.dropna(subset=req) if req else out


def parse_timestamps(df: DataFrame, col: str, out: str = "ts", lenient: bool = True) -> DataFrame:
    """Add ``out``, the parsed time of ``col``, and drop rows whose value does not
    parse. See :mod:`tally.functions.timestamps` for the two rule sets."""
    if lenient:
        staged = df.select("*", F.inline(F.array(F.struct(lenient_fields(col).alias("_ts_fields")))))
        parsed = staged.withColumn(out, lenient_from_fields(F.col("_ts_fields"))).drop("_ts_fields")
    else:
        parsed = df.withColumn(out, strict_timestamp(col))
    return parsed.filter(F.col(out).isNotNull())


def min_max_count(df: DataFrame, key: str | Sequence[str] = "user_id", ts: str = "ts") -> DataFrame:
    """First time, last time and row count per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"), F.count(F.lit(1)).alias("count")
    )


def merge_min_max_count(*dfs: DataFrame, key: str | Sequence[str] = "user_id") -> DataFrame:
    """Merge activity summaries: earliest min, latest max, summed counts."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [*keys, "min_ts", "max_ts", "count"]
    u = dfs[0].select(*cols)
    for d in dfs[1:]:
        u = u.unionByName(d.select(*cols))
    return u.groupBy(*keys).agg(
        F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"), F.sum("count").cast("long").alias("count")
    )


def distinct_id_activity(df: DataFrame, key: str = "user_id", ts: str = "ts", item: str = "id") -> DataFrame:
    """First and last time per key and the number of distinct ``item`` values, so
    an item exported more than once counts once. Rows without an item are left
    out."""
    return (
        df.filter(F.col(item).isNotNull())
        .groupBy(key)
        .agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"), F.count_distinct(item).alias("count"))
    )


def daily_counts(df: DataFrame, key: str = "user_id", ts: str = "ts") -> DataFrame:
    """Per calendar day of ``ts``: rows and distinct keys."""
    return df.groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct(key).alias("users")
    )


def reject_reasons(df: DataFrame, attrs: str = "attrs", attr_count: str | None = None) -> DataFrame:
    """Add ``reason``: why a parsed row would be skipped by the activity job, or
    null when it is kept. ``attr_count`` names a column with the number of
    pairs on the line when ``attrs`` holds only some of them."""
    a = F.col(attrs)
    n_pairs = F.size(a) if attr_count is None else F.col(attr_count)
    user = a["UserId"]
    date = a["CreationDate"]
    staged = df.withColumn("_ts_fields", lenient_fields(date))
    return staged.withColumn(
        "reason",
        F.when(n_pairs == 0, F.lit(REASON_NO_ATTRIBUTES))
        .when(user.isNull(), F.lit(REASON_NO_USER))
        .when(date.isNull(), F.lit(REASON_NO_DATE))
        .when(F.col("_ts_fields").isNull(), F.lit(REASON_BAD_DATE)),
    ).drop("_ts_fields")


def validate_fields(
    df: DataFrame, non_empty_cols: Iterable[str] = (), digits_cols: Iterable[str] = ()
) -> DataFrame:
    """Input plus one flag per rule: ``<col>_non_empty`` and ``<col>_digits``."""
    out = df
    for c in non_empty_cols:
        out = out.withColumn(f"{c}_non_empty", non_empty(c))
    for c in digits_cols:
        out = out.withColumn(f"{c}_digits", all_digits(c))
    return out


def first_two_times(df: DataFrame, key: str = "user_id", ts: str = "ts") -> DataFrame:
    """Per key: ``first_ts``, ``second_ts`` (the second-earliest time, equal to the
    first when two rows share it; null with a single row) and ``gap_seconds``.

    Rows are ranked by time per key and only the first two matter, so Spark drops the
    rest in each task before the shuffle: a key with a third of all rows sends at
    most two of them per task.
    """
    by_time = Window.partitionBy(key).orderBy(ts)
    early = df.select(key, ts).withColumn("_nth", F.row_number().over(by_time)).filter(F.col("_nth") <= 2)
    out = early.groupBy(key).agg(F.min(ts).alias("first_ts"), F.max(F.when(F.col("_nth") == 2, F.col(ts))).alias("second_ts"))
    gap = F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("second_ts")) / F.lit(1_000_000.0)
    return out.withColumn("gap_seconds", gap)
