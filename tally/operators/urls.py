"""URL templates: which parts of URL paths are ids, and the requests of each pattern.

Paths are read as a tree and merged from the root down. Where many different parts of one form
follow the same beginning ("/item/17", "/item/4711"), they are ids: they become one
placeholder, and what follows them is looked at together. So "/user/anna/posts/5" and
"/user/ben/posts/8" can meet once the names are replaced. Parts that hardly vary stay as they
are, and so do versions such as "v2".

Only different paths with their counts are worked on, never single requests, and a branch with
one path left is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.plans.workspace import scratch, stored

#: So many different parts with digits in the same places are ids.
LEAST_IDS = 5
#: So many different parts without digits are names, as of users or articles.
LEAST_NAMES = 1000

#: A UUID, or a run of letters and digits with at least one digit, but no version or percent-encoded byte.
ID = (
    r"(?<![0-9A-Za-z%])(?!v[0-9]{1,2}(?![0-9A-Za-z]))(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[A-Za-z]*+[0-9][0-9A-Za-z]*+)(?![0-9A-Za-z])"
)


def form_of(part: Column) -> Column:
    """The part with its ids replaced; without any, all up to the first dot is a name."""
    ids = F.regexp_replace(part, ID, "{id}")
    return F.when(ids != part, ids).when(part != "", F.regexp_replace(part, r"\A[^.]+", "{name}")).otherwise(part)


def url_templates(requests: DataFrame, least_ids: int = LEAST_IDS, least_names: int = LEAST_NAMES) -> DataFrame:
    """``template, paths, requests``: the URL paths of ``requests`` (column ``url``) with ``{id}``
    and ``{name}`` for the parts that vary, how many different paths each stands for, and their
    requests. Queries and fragments are no part of a path; null URLs are left out."""
    spark, done = requests.sparkSession, scratch(requests.sparkSession, "url-templates")
    path = F.regexp_extract("url", r"\A[^?#]*", 0)
    counts = requests.filter("url is not null").groupBy(path.alias("path")).agg(F.count("*").alias("requests"))
    open_paths = counts.select(F.lit("").alias("template"), F.split("path", "/").alias("rest"), F.lit(1).cast("long").alias("paths"), "requests")
    first = True
    while True:
        open_paths = stored(open_paths, "url-paths")
        if open_paths.isEmpty():
            break
        here = open_paths.withColumn("part", F.col("rest")[0]).withColumn("form", form_of(F.col("part")))
        parts = here.select("template", "form", "part").distinct()
        enough = F.when(F.col("form").contains("{id}"), least_ids).otherwise(least_names)
        merged = parts.groupBy("template", "form").agg(F.count("*").alias("different"))
        merged = stored(merged.select("template", "form", (F.col("different") >= enough).alias("varies")), "url-forms")

        part = F.when(F.col("varies"), F.col("form")).otherwise(F.col("part"))
        template = part if first else F.concat_ws("/", "template", part)
        longer = here.join(merged, ["template", "form"])
        longer = longer.select(template.alias("template"), F.expr("slice(rest, 2, size(rest))").alias("rest"), "paths", "requests")
        longer = stored(longer.groupBy("template", "rest").agg(F.sum("paths").alias("paths"), F.sum("requests").alias("requests")), "url-branches")

        single = longer.groupBy("template").agg(F.count("*").alias("n")).filter("n = 1").select("template", F.lit(True).alias("single"))
        marked = longer.join(single, "template", "left").withColumn("done", F.coalesce("single", F.lit(False)) | (F.size("rest") == 0))
        whole = F.concat_ws("/", F.array("template"), "rest").alias("template")
        marked.filter("done").select(whole, "paths", "requests").write.mode("append").parquet(done)
        open_paths = marked.filter("not done").select("template", "rest", "paths", "requests")
        first = False
    found = spark.read.schema("template string, paths long, requests long").parquet(done) if not first else spark.createDataFrame([], "template string, paths long, requests long")
    return found.groupBy("template").agg(F.sum("paths").alias("paths"), F.sum("requests").alias("requests"))
