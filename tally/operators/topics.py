"""Learning topics (latent Dirichlet allocation) by variational rounds over all documents.

A round settles every document's shares of the topics under the present word weights, in Spark
tasks, and moves the weights towards what the documents say, as online LDA does. Settling takes
most of the time. Plain steps creep, above all in long documents, so every other step is
extrapolated from the two before it (squared extrapolation, Varadhan and Roland 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Features whose sums travel in one row.
BLOCK = 1 << 12
#: Word places of the documents that are settled together; their weights fit a core's cache.
PLACES = 1 << 13
#: Extrapolations after which a document goes on in plain steps, which always settle.
EXTRAPOLATIONS = 500


class Topics(NamedTuple):
    """``weights``: features by topics; ``alpha``: how strongly documents lean to each topic beforehand."""

    weights: np.ndarray
    alpha: np.ndarray


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    tail = r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    return np.log(y) - 0.5 / y - tail - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    tail = r / y * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))
    return 1 / y + r / 2 + tail + sum(1 / (x + i) ** 2 for i in range(6))


def _expected_log(x: np.ndarray, axis: int) -> np.ndarray:
    """Expected logarithms of what Dirichlet distributions with the parameters ``x`` draw."""
    return _digamma(x) - _digamma(x.sum(axis=axis, keepdims=True))


def _step(shares: np.ndarray, words: np.ndarray, counts: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """The shares that follow from dealing each document's words to the topics by ``shares``."""
    theta = np.exp(_expected_log(shares, 1))
    seen = np.matmul(words, theta[:, :, None])[:, :, 0] + 1e-100
    return alpha + theta * np.matmul((counts / seen)[:, None, :], words)[:, 0, :]


def _settled(words: np.ndarray, counts: np.ndarray, alpha: np.ndarray, tol: float) -> np.ndarray:
    """Documents' shares, once a plain step changes them by less than ``tol`` on average.
    ``words``: documents by places by topics; ``counts``: documents by places, 0 where there is no word."""
    out = np.empty((len(words), len(alpha)))
    open_ = np.arange(len(words))
    shares = alpha + counts.sum(axis=1, keepdims=True) / len(alpha)
    rounds = 0
    while True:
        first = _step(shares, words, counts, alpha)
        done = np.abs(first - shares).mean(axis=1) < tol
        if done.any():
            out[open_[done]] = first[done]
            open_, words, counts, shares, first = (x[~done] for x in (open_, words, counts, shares, first))
            if not len(open_):
                return out
        second = _step(first, words, counts, alpha)
        change = first - shares
        bend = second - first - change
        size = np.sqrt((change**2).sum(axis=1) / np.maximum((bend**2).sum(axis=1), 1e-300))[:, None]
        size = np.maximum(size, 1) if rounds < EXTRAPOLATIONS else np.ones_like(size)
        # A topic that fades from a document loses at most nine tenths of its words at once.
        shares = np.maximum(shares + 2 * size * change + size**2 * bend, alpha + 0.1 * (second - alpha))
        rounds += 1


def _flat(column: pd.Series) -> np.ndarray:
    return np.concatenate(column.to_numpy())


def document_shares(
    features: pd.Series, counts: pd.Series, word_weights: np.ndarray, alpha: np.ndarray, tol: float = 1e-3
) -> np.ndarray:
    """Documents by topics: how many of its words each document gives to each topic, plus ``alpha``.
    No document may be without words. Documents of similar length are settled together."""
    lengths = features.map(len).to_numpy()
    starts = np.cumsum(lengths) - lengths
    features, counts = _flat(features), _flat(counts)
    order = np.argsort(lengths, kind="stable")
    out = np.empty((len(order), len(alpha)))
    at = 0
    while at < len(order):
        most = int(lengths[order[at]] * 1.25) + 2
        docs = order[at : at + max(1, PLACES // most)]
        docs = docs[lengths[docs] <= most]
        places = np.arange(lengths[docs[-1]])
        real = places < lengths[docs][:, None]
        where = np.where(real, starts[docs][:, None] + places, 0)
        out[docs] = _settled(word_weights[features[where]], np.where(real, counts[where], 0.0), alpha, tol)
        at += len(docs)
    return out


def _round(documents: DataFrame, word_weights: np.ndarray, alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Over all documents: each feature's counts by topic (still to be multiplied by its weights),
    the sum of the expected log shares, and the number of documents."""
    num_features, k = word_weights.shape
    sent = documents.sparkSession.sparkContext.broadcast(word_weights)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = sent.value
        total, logs = np.zeros((k, num_features)), np.zeros(k + 1)
        for batch in batches:
            if batch.empty:
                continue
            expected = _expected_log(document_shares(batch["features"], batch["counts"], weights, alpha), 1)
            logs += [*expected.sum(axis=0), len(batch)]
            features, doc = _flat(batch["features"]), np.repeat(np.arange(len(batch)), batch["features"].map(len))
            theta = np.exp(expected)
            seen = sum(weights[features, t] * theta[doc, t] for t in range(k)) + 1e-100
            share = _flat(batch["counts"]) / seen
            for t in range(k):
                total[t] += np.bincount(features, share * theta[doc, t], num_features)
        if logs[k]:
            blocks = [total[:, i : i + BLOCK] for i in range(0, num_features, BLOCK)]
            yield pd.DataFrame({"block": range(-1, len(blocks)), "sums": [x.astype("f4").tobytes() for x in [logs, *blocks]]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "f4").astype("f8") for x in rows["sums"])
        return pd.DataFrame({"block": rows["block"][:1], "sums": [total.tobytes()]})

    schema = "block int, sums binary"
    rows = documents.mapInPandas(sums, schema).groupBy("block").applyInPandas(added, schema).collect()
    sent.destroy()
    if not rows:
        return np.zeros_like(word_weights), np.zeros(k), 0
    logs, *blocks = (np.frombuffer(r.sums, "f8") for r in sorted(rows, key=lambda r: r.block))
    return np.concatenate([b.reshape(k, -1) for b in blocks], axis=1).T, logs[:k], round(logs[k])


def _refitted(alpha: np.ndarray, mean_logs: np.ndarray, rate: float) -> np.ndarray:
    """``alpha`` after part of a Newton step towards the documents' shares."""
    slope = mean_logs - _expected_log(alpha, 0)
    own = -_trigamma(alpha)
    common = (slope / own).sum() / (1 / _trigamma(alpha.sum()) + (1 / own).sum())
    new = alpha - rate * (slope - common) / own
    return new if (new > 0).all() else alpha


def _first_weights(spark: SparkSession, num_features: int, k: int, seed: int) -> np.ndarray:
    """The random weights that Spark ML's online LDA starts from; they don't depend on documents."""
    nothing = spark.createDataFrame([(Vectors.sparse(num_features, {}),)], ["features"])
    return LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(nothing).topicsMatrix().toArray()


def learn_topics(documents: DataFrame, num_features: int, k: int, max_iter: int, seed: int) -> Topics:
    """Topics after ``max_iter`` rounds over all ``documents`` (``features`` array<int>, ``counts``
    array<double>), with the start, priors and learning rates that Spark ML's online LDA has by default."""
    weights = _first_weights(documents.sparkSession, num_features, k, seed)
    alpha = np.full(k, 1 / k)
    # Dealt out evenly: few files, or long documents side by side, would keep few cores busy.
    parts = 2 * documents.sparkSession.sparkContext.defaultParallelism
    documents = documents.select("features", "counts").where(F.size("features") > 0).repartition(parts).persist()
    try:
        for i in range(1, max_iter + 1):
            word_weights = np.exp(_expected_log(weights, 0))
            sums, logs, n = _round(documents, word_weights, alpha)
            if not n:
                break
            rate = (1024 + i) ** -0.51
            weights = (1 - rate) * weights + rate * (sums * word_weights + 1 / k)
            alpha = _refitted(alpha, logs / n, rate)
    finally:
        documents.unpersist()
    return Topics(weights, alpha)


def with_mixtures(documents: DataFrame, topics: Topics) -> DataFrame:
    """``documents`` with ``topic_mixture``, the topics' parts in each (null without words)."""
    sent = documents.sparkSession.sparkContext.broadcast(np.exp(_expected_log(topics.weights, 0)))
    alpha = topics.alpha

    @F.pandas_udf("array<double>")
    def mixture(features: pd.Series, counts: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(features), dtype=object)
        some = np.flatnonzero(features.map(len))
        if len(some):
            shares = document_shares(features.iloc[some], counts.iloc[some], sent.value, alpha)
            out.iloc[some] = pd.Series(list(shares / shares.sum(axis=1, keepdims=True)), index=some)
        return out

    return documents.withColumn("topic_mixture", mixture("features", "counts"))
