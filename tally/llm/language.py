"""Language identification by multinomial logistic regression on character n-grams.

Texts are read as two- and three-letter sequences, hashed to a fixed number of
features and weighted by TF-IDF. The document frequencies come from all documents
that may be learned from. These are dealt into shards. The regression is fitted on each with
follow-the-regularised-leader updates, whose L1 part keeps most weights at zero and
whose L2 part keeps the rest small, and the weights are averaged. Then one temperature, chosen
on a fifth of the rows, which the regression hasn't seen, scales the scores so that they read as
probabilities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.columns import add_by_text

FEATURES = 1 << 16
#: Rows, and characters, that a shard holds, about.
SHARD_ROWS, SHARD_CHARS = 8000, 1 << 25
#: What the scores may be divided by.
TEMPERATURES = np.geomspace(0.05, 20, 60)
UNKNOWN = "und"
#: Brings the values, term frequencies times IDF, near 1, where the penalties are set for.
SCALE = 20.0

#: By code point: whether it is a letter (in the first plane; others are looked up).
LETTERS = np.array([chr(i).isalpha() for i in range(1 << 16)])


def grams(text: str) -> np.ndarray | None:
    """Feature numbers of a text's n-grams, repeats included; None if it has no letter.
    Anything but letters counts as a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    high = codes > 0xFFFF
    letter = LETTERS[np.where(high, 0, codes)]
    if high.any():
        letter[high] = [chr(c).isalpha() for c in codes[high]]
    if not letter.any():
        return None
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    codes = codes[(codes != 32) | (np.append(0, codes[:-1]) != 32)]
    mixed = codes * np.uint32(0x9E3779B1)
    two = (mixed[:-1] ^ codes[1:] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    three = (two[:-1] ^ codes[2:] * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    return np.concatenate([two, three]) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``weights`` (features by languages) already hold the features' IDF."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        features = grams(text)
        if features is None or not self.languages:
            return UNKNOWN, 0.0
        # As mean(axis=0), which is slow on few columns.
        average = np.einsum("ij->j", self.weights.take(features, axis=0)) / np.float32(len(features))
        logits = (average + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts with letters."""

    def count(batches):
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for t in batch["t"]:
                found = grams(t)
                if found is not None:
                    there = np.zeros(FEATURES + 1, bool)
                    there[found] = there[FEATURES] = True
                    seen += there
        there = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": there, "n": seen[there]})

    rows = docs.select(F.col(f"`{text}`").alias("t")).filter("t is not null").mapInPandas(count, "feature int, n long")
    total = rows.groupBy("feature").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each feature
    out = np.zeros(FEATURES + 1, np.int64)
    out[total["feature"]] = total["n"]
    return out[:FEATURES], int(out[FEATURES])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3, rate: float = 0.5, l1: float = 0.2, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after FTRL-proximal updates over ``rows`` of (features, values)."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0, -(z[i] - np.sign(z[i]) * l1) / ((1 + np.sqrt(n[i])) / rate + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            i, x = rows[r]
            w = weights(i)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[r]] -= 1
            g = np.outer(x, p)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    w = weights(np.arange(FEATURES + 1))
    return w[:FEATURES], w[FEATURES]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from all rows with a text and a language. Without such rows the model knows no
    language."""
    known = docs.select(F.col(f"`{text}`").alias("t"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{key}`").alias("k")).filter("t is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("t")).alias("chars")).toPandas()  # one row for each language
    languages = sorted(sizes["lang"])
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    frequency, total = document_frequencies(docs, text)
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    shards = max(1, -(-int(sizes["n"].sum()) // SHARD_ROWS), -(-int(sizes["chars"].sum()) // SHARD_CHARS))
    known = known.withColumn("order", F.xxhash64("t", "k")).withColumn("held", F.pmod(F.xxhash64("k", "t"), F.lit(5)) == 0)

    def vector(t: str) -> tuple[np.ndarray, np.ndarray] | None:
        if (found := grams(t)) is None:
            return None
        f, c = np.unique(found, return_counts=True)
        return np.append(f, FEATURES), np.append(SCALE * idf[f] * c / c.sum(), 1.0)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(t.encode(), 1) for t in texts])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "lang"])
        vectors = [(v, name) for t, name in zip(rows["t"], rows["lang"], strict=True) if (v := vector(zlib.decompress(t).decode()))]
        found = follow_the_leader([v for v, _ in vectors], np.searchsorted(languages, [name for _, name in vectors]), len(languages), 3 if shards == 1 else 1)
        flat = np.vstack(found).ravel()
        there = np.flatnonzero(flat)
        return pd.DataFrame({"i": there, "w": flat[there]})

    dealt = known.filter("not held").select(packed("t").alias("t"), "lang", "order", F.pmod("order", F.lit(shards)).alias("shard"))
    summed = dealt.groupBy("shard").applyInPandas(learn, "i int, w double").groupBy("i").agg(F.sum("w").alias("w")).toPandas()
    weights = np.zeros((FEATURES + 1) * len(languages))  # which bounds the rows
    weights[summed["i"]] = summed["w"] / shards
    weights = weights.reshape(FEATURES + 1, len(languages))
    weights, bias = weights[:FEATURES], weights[FEATURES]

    def losses(batches):
        """For each temperature, the summed log scores of the right language and of all on average."""
        sums, n = np.zeros((2, len(TEMPERATURES))), 0
        for batch in batches:
            for t, name in zip(batch["t"], batch["lang"], strict=True):
                if v := vector(t):
                    s = (v[1][:-1] @ weights[v[0][:-1]] + bias) / TEMPERATURES[:, None]
                    s -= s.max(axis=1, keepdims=True)
                    s -= np.log(np.exp(s).sum(axis=1, keepdims=True))
                    sums += s[:, np.searchsorted(languages, name)], s.mean(axis=1)
                    n += 1
        yield pd.DataFrame({"i": range(len(TEMPERATURES)), "own": sums[0], "mean": sums[1], "n": n})

    judged = known.filter("held").select("t", "lang").mapInPandas(losses, "i int, own double, mean double, n long")
    judged = judged.groupBy("i").agg(F.sum("own").alias("own"), F.sum("mean").alias("mean"), F.sum("n").alias("n")).toPandas().sort_values("i")
    temperature = 1.0
    if len(judged) and judged["n"].iloc[0]:
        doubt = 1 / (judged["n"] + 2)  # shrinks with the number of rows, as in Platt scaling
        temperature = TEMPERATURES[int(np.argmax((1 - doubt) * judged["own"] + doubt * judged["mean"]))]
    return LanguageModel(languages, (SCALE * weights * idf[:, None]).astype(np.float32), bias, float(temperature))


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of each text, and ``score``,
    its probability. Null texts and texts without letters get ``und`` and 0. Columns of
    these names are replaced; only the text counts."""
    return add_by_text(docs, text, lambda: model.predict, "lang_pred string, score double")


def held_out(key: str = "doc_id"):
    """A fifth of all rows, which no model learns from; rows without an id aren't in it."""
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    return add_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
