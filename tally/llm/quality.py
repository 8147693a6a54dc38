"""Telling ordinary documents from odd ones by robust statistics.

Every document gives four values: the length of its words, and its shares of symbols,
of repeated wording and of repeated lines. What is ordinary differs between languages and
sources, so each pair of them has its own centre and covariance. Junk must not widen
these, so they are taken from the three quarters of the documents that lie closest
together: the minimum covariance determinant. It is found by concentration steps, each of
which takes the documents nearest to the last estimate for the next one, as long as the
determinant falls. A document is rejected if its Mahalanobis distance is one that ordinary
documents hardly ever reach.

All runs as DataFrame operations. The texts are read once. The steps work on the values, kept as
whole thousandths so that sums are exact, and add them up by distance before each shuffle,
so that a source with a large share of all documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.workspace import stored

#: A document fails outright with fewer words, or more percent of them in repeated wording.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: The values of a document: logarithms of its words' mean length and of its percentage of symbols,
#: and the shares of words in repeated wording and of repeated lines.
VALUES = ("word_length", "symbols", "repetition", "same_lines")
PAIRS = [(i, j) for i in range(len(VALUES)) for j in range(i + 1)]
SCALE = 1000
#: Differences that mean nothing in each value, as standard deviations. They also keep the
#: covariance regular where nearly all documents have no symbols or repetitions.
NOISE = (0.05, 0.5, 0.1, 0.1)

#: Share of a group's documents that its estimate rests on, and by how much the covariance
#: of the nearest three quarters of normal values of four dimensions falls short.
NEAREST, SHORTFALL = 0.75, 1.487
#: The squared distance that one in 10,000 normal documents exceeds (chi-squared, four dimensions).
CUTOFF = 23.51
#: Sources with fewer documents in a language are judged together, by language.
LEAST_DOCUMENTS = 100
#: Documents are added up by squared distance in steps of half a percent before each shuffle.
FINENESS = 200
#: A determinant that falls by a smaller share than this has settled.
SETTLED = 1e-6

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WHITE = r"[ \t-\r]+"


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once, however often later steps use them."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the statistics of its column ``t`` in place of the text: ``n_words, word_chars, n_symbols,
    n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``
    (words within three-word sequences found more than once). Words are compared by 64-bit hashes."""
    rest = [c for c in docs.columns if c != "t"]
    split = once(
        docs,
        words=F.array_remove(F.split("t", WHITE), ""),
        lines=F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        n_symbols=F.length("t") - F.length(F.regexp_replace("t", "[#*$%&|<>]+", "")),
    )
    counted = once(
        split.select(*rest, "words", "n_symbols", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines")),
        n_words=F.size("words"), word_chars=F.length(F.array_join("words", "")), ids=F.transform("words", lambda w: F.xxhash64(w)),
    ).drop("words")
    threes = F.transform(F.slice("ids", 1, F.greatest(F.size("ids") - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get("ids", i + 1), F.get("ids", i + 2)))
    hashed = once(counted, threes=threes).drop("ids")
    # Only texts that repeat a sequence are looked at further.
    repeats = F.size(F.array_distinct("threes")) < F.size("threes")
    placed = once(hashed, placed=F.when(repeats, F.sort_array(F.transform("threes", lambda x, i: F.struct(x.alias("x"), i.alias("i")))))).drop("threes")
    again = F.filter("placed", lambda p, i: (p["x"] == F.get("placed", i + 1)["x"]) | ((i > 0) & (p["x"] == F.get("placed", F.greatest(i - 1, F.lit(0)))["x"])))
    places = once(placed, places=F.sort_array(F.transform(again, lambda p: p["i"]))).drop("placed")
    new = F.transform("places", lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get("places", F.greatest(i - 1, F.lit(0))))))
    covered = F.coalesce(F.aggregate(new, F.lit(0), add), F.lit(0))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return places.select(*rest, *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names], covered.cast("long").alias("n_repeat_words"))


def add_values(stats: DataFrame) -> DataFrame:
    """``stats`` with the values in whole thousandths. They are 0 for texts without a word."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    values = (
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / lines,
    )
    return stats.select("*", *[F.round(v * SCALE).cast("long").alias(n) for n, v in zip(VALUES, values, strict=True)])


def squared_distance() -> Column:
    """The squared Mahalanobis distance of the row's values, by its group's ``centre`` and ``factor``."""
    steps: list[Column] = []
    for i, name in enumerate(VALUES):
        left = F.col(name) / SCALE - F.col("centre")[i]
        for j, step in enumerate(steps):
            left -= F.col("factor")[PAIRS.index((i, j))] * step
        steps.append(left / F.col("factor")[PAIRS.index((i, i))])
    return reduce(add, [s * s for s in steps])


def estimates(covariances: DataFrame) -> DataFrame:
    """``kind, centre, factor, spread`` from ``kind, centre, covariance``: the covariance's Cholesky
    factor, by rows, and its determinant."""
    lower: dict[tuple[int, int], Column] = {}
    for place, (i, j) in enumerate(PAIRS):
        noise = NOISE[i] ** 2 if i == j else 0.0
        left = F.col("covariance")[place] * SHORTFALL + noise
        for k in range(j):
            left -= lower[i, k] * lower[j, k]
        covariances = covariances.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / lower[j, j])
        lower[i, j] = F.col(f"l{i}{j}")
    spread = reduce(lambda x, y: x * y, [lower[i, i] * lower[i, i] for i in range(len(VALUES))])
    return covariances.select("kind", "centre", F.array(*lower.values()).alias("factor"), spread.alias("spread"))


def first_estimates(rows: DataFrame) -> DataFrame:
    """Medians, and variances by the distance between quartiles."""
    quartiles = rows.groupBy("kind").agg(*[F.percentile(n, [0.25, 0.5, 0.75]).alias(n) for n in VALUES])
    variance = [F.pow((F.col(n)[2] - F.col(n)[0]) / SCALE / 1.349, 2) for n in VALUES]
    return estimates(
        quartiles.select(
            "kind",
            F.array(*[F.col(n)[1] / SCALE for n in VALUES]).alias("centre"),
            F.array(*[variance[i] / SHORTFALL if i == j else F.lit(0.0) for i, j in PAIRS]).alias("covariance"),
        )
    )


def concentrated(rows: DataFrame, last: DataFrame) -> DataFrame:
    """Estimates from the documents nearest to the last ones."""
    near = F.floor(F.log1p(squared_distance()) * FINENESS)
    sums = [F.sum(n).alias(n) for n in VALUES]
    products = [F.sum(F.col(VALUES[i]) * F.col(VALUES[j])).alias(f"p{i}{j}") for i, j in PAIRS]
    shells = rows.join(last, "kind").groupBy("kind", near.alias("near")).agg(F.count("*").alias("n"), *sums, *products)
    inner = Window.partitionBy("kind").orderBy("near")
    before = F.sum("n").over(inner) - F.col("n")
    core = shells.withColumn("before", before).withColumn("all", F.sum("n").over(Window.partitionBy("kind")))
    totals = core.filter(F.col("before") < NEAREST * F.col("all")).groupBy("kind").agg(*[F.sum(c).alias(c) for c in shells.columns[2:]])
    means = [F.col(n) / F.col("n") for n in VALUES]
    covariance = [(F.col(f"p{i}{j}") / F.col("n") - means[i] * means[j]) / SCALE**2 for i, j in PAIRS]
    return estimates(totals.select("kind", F.array(*[m / SCALE for m in means]).alias("centre"), F.array(*covariance).alias("covariance")))


def ordinary(rows: DataFrame) -> DataFrame:
    """``kind, centre, factor`` of each kind's ordinary documents: the estimate with the least
    determinant that the concentration steps reach."""
    start = first_estimates(rows).withColumn("spread", F.lit(float("inf"))).withColumn("moving", F.lit(True))
    best = stored(start, "quality-estimates")
    while not best.filter("moving").isEmpty():
        new = concentrated(rows, best.filter("moving")).select("kind", F.struct("centre", "factor", "spread").alias("new"))
        both = best.select("kind", F.struct("centre", "factor", "spread").alias("old")).join(new, "kind", "left")
        falls = F.coalesce(F.col("new.spread") < F.col("old.spread") * (1 - SETTLED), F.lit(False))
        best = stored(both.select("kind", F.when(falls, F.col("new")).otherwise(F.col("old")).alias("best"), falls.alias("moving")).select("kind", "best.*", "moving"), "quality-estimates")
    return best.select("kind", "centre", "factor")


def judge(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The columns ``keep`` of each document with its statistics (see ``text_statistics``), ``base_failed``
    (too few words or too much repeated wording), ``distance`` (squared, from the ordinary
    documents of its language and source) and ``kept``.

    Null texts are empty ones. Documents without a language or source count as one more
    language or source. Documents that fail outright have no part in the estimates and no distance.
    """
    read = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("own"),
        F.struct(F.col(f"`{language}`").alias("language"), F.col(f"`{source}`").alias("source")).alias("kind"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    all_rows = stored(add_values(text_statistics(read)).withColumn("base_failed", failed), "quality-values")

    large = stored(all_rows.filter("not base_failed").groupBy("kind").count().filter(F.col("count") >= LEAST_DOCUMENTS).select("kind", F.lit(True).alias("large")), "quality-kinds")
    pooled = F.struct(F.col("kind.language").alias("language"), F.lit(None).cast("string").alias("source"))
    placed = all_rows.join(large, "kind", "left").withColumn("kind", F.when(F.col("large"), F.col("kind")).otherwise(pooled))

    found = ordinary(placed.filter("not base_failed").select("kind", *VALUES))
    judged = placed.join(found, "kind", "left").withColumn("distance", F.when(~F.col("base_failed"), squared_distance()))
    results = (*STATISTICS, "base_failed", "distance", "kept")
    own = [c for c in keep if c.lower() not in results]
    return judged.withColumn("kept", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False))).select(*[F.col(f"own.`{c}`") for c in own], *results)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all ``documents`` to keep."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
