"""Click paths that several visits have in common.

Paths grow page by page: two common paths of one length that overlap in all but their ends make a
candidate of the next, and only those that enough visits hold grow further. An occurrence is a
place in a client's requests, so that joining them meets one row for each, however long a
visit is or however often a page was asked for. Each length's tables are written to the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.visits import apart, delivered_once
from tally.plans.workspace import scratch, stored

#: Shorter paths say no more than the moves between pages.
LEAST_PAGES = 3
#: Visits that a path must occur in.
LEAST_VISITS = 2


def placed_requests(requests: DataFrame) -> DataFrame:
    """``ip, visit, place, url``: each client's requests (rows with ``path, line_no, line, url, ip, ts``) numbered in
    order, and the number of the visit that each belongs to. Works day by day first, as a
    client may make a large share of all requests."""
    in_day = Window.partitionBy("ip", "day").orderBy("ts", "path", "line_no")
    rows = delivered_once(requests).withColumn("day", F.to_date("ts"))
    rows = rows.select("ip", "day", "url", "ts", "path", "line_no", F.row_number().over(in_day).alias("nth"), F.lag("ts").over(in_day).alias("before"))
    pause = F.when(F.col("before").isNotNull(), apart("before", "ts").cast("long")).otherwise(0)
    rows = rows.withColumn("later", F.sum(pause).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    days = rows.groupBy("ip", "day").agg(F.count("*").alias("n"), F.max("later").alias("more"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_day = Window.partitionBy("ip").orderBy("day")
    days = days.withColumn("last_before", F.lag("last").over(by_day)).withColumn("new", apart("last_before", "first").cast("long"))
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("ip", "day", (F.sum("n").over(upto) - F.col("n")).alias("places"), (F.sum(F.col("new") + F.col("more")).over(upto) - F.col("more")).alias("visits"))
    return rows.join(days, ["ip", "day"]).select("ip", (F.col("visits") + F.col("later")).alias("visit"), (F.col("places") + F.col("nth")).alias("place"), "url")


def common_paths(placed: DataFrame) -> DataFrame:
    """``pages, visits``: lists of at least three URLs that at least two visits request one straight after
    another, with the number of those visits. Paths within a longer one that just as many visits
    hold are left out. ``placed`` has the columns of ``placed_requests``."""
    spark, found = placed.sparkSession, scratch(placed.sparkSession, "click-paths")

    def frequent(occurrences: DataFrame, *keys: str) -> DataFrame:
        visits = occurrences.select(*keys, "ip", "visit").distinct().groupBy(*keys).agg(F.count("*").alias("visits"))
        return visits.filter(F.col("visits") >= LEAST_VISITS)

    def numbered(paths: DataFrame) -> DataFrame:
        return stored(paths.withColumn("id", F.monotonically_increasing_id()), "paths")

    placed = stored(placed, "placed-requests")
    paths = numbered(frequent(placed, "url").withColumn("pages", F.array("url")))
    here = stored(placed.join(paths.select("url", "id"), "url").select("ip", "visit", "place", "id"), "places")
    length = 1
    while not paths.isEmpty():
        behind = here.select("ip", "visit", (F.col("place") - 1).alias("place"), F.col("id").alias("b"))
        pairs = stored(here.withColumnRenamed("id", "a").join(behind, ["ip", "visit", "place"]), "pairs")
        first = paths.select(F.col("id").alias("a"), F.slice("pages", 1, 1).alias("_first"))
        rest = paths.select(F.col("id").alias("b"), F.col("pages").alias("_rest"))
        longer = frequent(pairs, "a", "b").join(first, "a").join(rest, "b")
        longer = numbered(longer.select("a", "b", "visits", F.concat("_first", "_rest").alias("pages")))
        if length >= LEAST_PAGES:
            within = longer.select(F.explode(F.array("a", "b")).alias("id"), "visits")
            paths.join(within, ["id", "visits"], "left_anti").select("pages", "visits").write.mode("append").parquet(found)
        here = stored(pairs.join(longer.select("a", "b", "id"), ["a", "b"]).select("ip", "visit", "place", "id"), "places")
        paths, length = longer, length + 1
    return spark.read.schema("pages array<string>, visits long").parquet(found) if length > LEAST_PAGES else spark.createDataFrame([], "pages array<string>, visits long")
