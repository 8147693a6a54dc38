"""How much of their time endless visitors would spend on each page.

A visitor follows one of the moves that lead from a page with probability ``FOLLOWED``, and
otherwise, or where none does, starts anew on any page. The share of steps that end on a
page is found by following the visits that start anew: at first each page has the same
weight, in every round ``FOLLOWED`` of it moves on, and a page's importance is all the weight
that it ever had. Visitors at a dead end start anew like any others, so they change no
page's share of the total.

If the weight moving through every page becomes ``low`` to ``high`` times as much in one round, it
does so in all later rounds too, as moves only add weights up. So what is still to come lies between
two geometric series, and few rounds are needed where visitors soon mix.

Rounds are written to the shared folder. Weights are added up before each shuffle, so a
page that many others lead to costs no more than others, and joins read stored tables, whose
large partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.plans.workspace import stored

#: The probability that a visitor follows a move.
FOLLOWED = 0.85
#: Rounds end once no page's weight grows by more than this share of it. As growth shrinks by
#: ``FOLLOWED`` a round, less than six times as much is still to come.
SETTLED = 1e-4
#: They also end once what is still to come is known to this share of every page's weight.
KNOWN = 4e-4


def page_importance(pages: DataFrame, moves: DataFrame) -> DataFrame:
    """``url, importance`` of each distinct ``url`` of ``pages``, by ``from_url, to_url, moves``, one row for
    each pair of pages. Importance adds up to 1 and is exact to about a thousandth of each value."""
    numbered = stored(pages.select("url").distinct().withColumn("page", F.monotonically_increasing_id()), "pages")
    ids = {end: numbered.select(F.col("url").alias(f"{end}_url"), F.col("page").alias(end)) for end in ("from", "to")}
    counted = stored(moves.join(ids["from"], "from_url").join(ids["to"], "to_url").select("from", "to", "moves"), "moves")
    leaving = counted.groupBy("from").agg(F.sum("moves").alias("all"))
    shares = stored(counted.join(leaving, "from").select("from", "to", (FOLLOWED * F.col("moves") / F.col("all")).alias("share")), "shares")

    weights = stored(numbered.select("page", F.lit(None).cast("double").alias("before"), F.lit(1.0).alias("moving"), F.lit(1.0).alias("total")), "weights")
    while (to_come := still_to_come(weights)) is None:
        arriving = shares.join(weights, F.col("from") == F.col("page")).groupBy("to").agg(F.sum(F.col("moving") * F.col("share")).alias("arrived"))
        now = F.coalesce("arrived", F.lit(0.0))
        after = weights.join(arriving, F.col("page") == F.col("to"), "left")
        weights = stored(after.select("page", F.col("moving").alias("before"), now.alias("moving"), (F.col("total") + now).alias("total")), "weights")
    weights = weights.select("page", (F.col("total") + to_come * F.col("moving")).alias("total"))
    everything = weights.agg(F.sum("total")).head()[0]
    return numbered.join(weights, "page").select("url", (F.col("total") / F.lit(everything)).alias("importance"))


def still_to_come(weights: DataFrame) -> float | None:
    """How many times the weight now ``moving`` each page will still get, or None if that
    isn't known well enough yet."""
    ratio = F.when(F.col("before") > 0, F.col("moving") / F.col("before")).when(F.col("moving") > 0, float("inf"))
    low, high, growth = weights.agg(F.min(ratio), F.max(ratio), F.max(F.col("moving") / F.col("total"))).head()
    if high is not None and high < 1:
        least, most = low / (1 - low), high / (1 - high)
        if (most - least) / 2 * growth <= KNOWN:
            return (least + most) / 2
    return 0.0 if growth is None or growth <= SETTLED else None
