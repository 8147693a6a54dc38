"""Finding personal data, first by form and then by the company it keeps.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
These are the seeds: the words that introduce them ("ssn:", "account number is")
are lexical patterns, and what else these words introduce may be personal too. So
patterns and the identifiers next to them form a graph. In each round a pattern is
scored by how often its words introduce something known to be personal, out of all
the places where they stand; patterns with a high score make the identifiers they
introduce known in turn, wherever else those occur. This goes on until a round finds
nothing new.

Everything runs as DataFrame operations. The texts are read once for the matches
and once for the patterns' frequencies; all else works on short rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.workspace import scratch

KINDS = ("email", "ip", "card", "phone", "id")

#: Forms of each kind. Where a form starts with a run of characters, a match can only
#: begin where the run does or where the last match ended, which spares Java from
#: trying every character of long runs. Card numbers need twelve digits in any case.
FORMS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9]){11,}+",
    r"\+[0-9][ ().0-9-]+[0-9]",
    # Other identifiers: a word of six characters or more with four digits or more, less the
    # labels attached to it ("ssn:", "id="). Web and hardware addresses stay whole.
    r"(?:(?<!\S)|(?<=[:=][\"'(<\[]{0,2})(?![\"'(<\[:=]))(?!(?!(?:[0-9A-Fa-f]{1,4}:){2})[^\s0-9:=]++[:=]++(?!//)\S)(?=(?:[^\s0-9]*+[0-9]){4})\S{5,}[0-9A-Za-z]",
)
#: What a text must hold for a form to occur in it.
NEEDED = ("@", r"[0-9]\.[0-9]", "[0-9]{2}|[0-9][ -][0-9]", r"\+[0-9]", "[0-9]")

#: A word, which ends at white space or behind ':' and '=' with the quotes and brackets they open.
WORD = r"(?:[^\s:=]++(?:[:=]++[\"'(<\[]*+)?|[:=]++[\"'(<\[]*+)"
#: The last word before a match, less words that only lead over to it. It is read backwards from
#: the match, so that neither the word nor the white space around it has a longest length.
LEADS_OVER = ("is", "are", "was", "no", "no.", "nr", "nr.", "number", "number:", ":", "=", "#")
INTRODUCTION = (
    rf"\A\s*+(?:(?:{'|'.join(re.escape(w[::-1]) for w in LEADS_OVER)})\s++(?=\S))*+"
    r"((?:[\"'(<\[]*+[:=]++)?[^\s:=]++|[\"'(<\[]*+[:=]++)"
)

#: A pattern needs so many different known identifiers, and this share of all its places.
SUPPORT, CONFIDENCE = 3, 0.5


def matches(text: Column, kind: int) -> Column:
    """The matches of a form, each with its number, the characters since the match
    before, its length and value, and the word that introduces it."""
    form = F.lit(FORMS[kind])
    found = F.regexp_extract_all(text, form, F.lit(0))
    parts = F.zip_with(
        F.split(text, FORMS[kind], -1),
        found,
        lambda gap, value: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"),
            F.reverse(F.regexp_extract(F.reverse(F.lower(gap)), INTRODUCTION, 1)).alias("word"),
        ),
    )
    numbered = F.transform(parts, lambda x, i: F.struct(i.alias("nth"), *[x[c].alias(c) for c in ("kind", "gap", "size", "value", "word")]))
    return F.when(text.rlike(NEEDED[kind]), F.filter(numbered, lambda x: x["value"].isNotNull()))


def well_formed() -> Column:
    """Whether a match is valid beyond its form."""
    value, digits = F.col("value"), F.regexp_replace("value", "[^0-9]", "")
    in_range = F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    return (
        F.when(F.col("kind") == 0, True)
        .when(F.col("kind") == 1, in_range)
        .when(F.col("kind") == 2, F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == 3, F.length(digits).between(9, 15))
        .otherwise(~F.rlike(value, F.lit(f"@|^[+(]|{FORMS[1]}")))
    )


def introduced(mentions: DataFrame, texts: DataFrame, support: int, confidence: float, path: str) -> DataFrame:
    """Bootstrapping over ``mentions`` (``kind, value, word``): the ``value`` of each
    unseen identifier that patterns of high confidence lead to. ``texts`` has the column ``t``."""
    spark = mentions.sparkSession
    # How often words and identifiers stand together; words with digits introduce nothing.
    edges = mentions.filter("word <> '' and not word rlike '[0-9@]'").groupBy("word", "value").agg(
        F.count("*").alias("n"), F.max(F.col("kind") < 4).alias("seed")
    )
    edges.write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    common = edges.groupBy("word").agg(F.count("*").alias("values")).filter(F.col("values") >= support).select("word")
    common.write.parquet(f"{path}/words")
    common = spark.read.parquet(f"{path}/words")
    everywhere = texts.select(F.explode(F.regexp_extract_all(F.lower("t"), F.lit(WORD), F.lit(0))).alias("word")).join(common, "word", "left_semi")
    everywhere.groupBy("word").agg(F.count("*").alias("places")).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")

    known = edges.filter("seed").select("value").distinct()
    before, now, r = -1, known.count(), 0
    while now > before:
        scored = edges.join(known, "value", "left_semi").groupBy("word").agg(F.count("*").alias("values"), F.sum("n").alias("hits"))
        trusted = scored.filter(F.col("values") >= support).join(places, "word").filter(F.col("hits") >= confidence * F.col("places"))
        found = edges.join(trusted.select("word"), "word", "left_semi").select("value")
        known.union(found).distinct().write.parquet(f"{path}/known-{r}")
        known = spark.read.parquet(f"{path}/known-{r}")
        before, now, r = now, known.count(), r + 1
    return known.join(edges.filter("seed").select("value").distinct(), "value", "left_anti")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """One row for each document: ``doc_id``, the numbers of matches by form (``n_email,
    n_ip, n_card, n_phone``), the SHA-256 of their list (``base_sha256``) and the list of
    all personal data, with the kind ``id`` for what patterns led to (``spans``):
    ``kind:start:end`` in code points, comma-joined, in order of start and kind.

    Null texts count as empty. Repeated documents and null keys give a row each.
    """
    spark, path = docs.sparkSession, scratch(docs.sparkSession, "personal-data")
    keyed = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("t"))
    every = [F.coalesce(matches(F.col("t"), k), F.array()) for k in range(len(FORMS))]
    keyed.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*every).alias("found")).write.parquet(f"{path}/matches")
    stored = spark.read.parquet(f"{path}/matches")

    in_order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(in_order)
    mentions = stored.select("row", F.inline("found")).withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    mentions.filter(well_formed()).select("row", "kind", "start", "end", "value", "word").write.parquet(f"{path}/mentions")
    mentions = spark.read.parquet(f"{path}/mentions")

    new = introduced(mentions, keyed, support, confidence, path)
    spans = mentions.filter("kind < 4").select("row", "kind", "start", "end").union(
        mentions.filter("kind = 4").join(new, "value", "left_semi").select("row", "kind", "start", "end")
    )
    by_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    rows = stored.select("row", "doc_id").join(by_row, "row", "left").withColumn("all", F.coalesce("all", F.array()))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    kinds = F.transform("all", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    base = F.filter("all", lambda s: s["kind"] < 4)
    return rows.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
