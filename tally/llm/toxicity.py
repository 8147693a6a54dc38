"""Toxicity scores from a small convolutional network.

Words are hashed to two rows of an embedding table each, so that words sharing one
row still differ in the other. Filters one, two and three words wide run over the
whole text; each keeps its strongest response, and a logistic layer weighs these.
Its first weights come from word counts over the labelled texts. These are then dealt
into shards; each shard trains the network in numpy from the same first weights, and the
changes are averaged. A fifth of the labelled texts is kept from the network: on all of
these, its decision threshold is calibrated for each language, as read from the text
itself, and moved to 0.5.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import language
from tally.llm.columns import add_by_text
from tally.plans.workspace import stored

ROWS, HALF, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Labelled texts, and words, that a shard holds, about.
SHARD_TEXTS, SHARD_WORDS = 8000, 1 << 23
#: Bits that tell which keys may have a label: 8 MB, whatever the input.
SPOTS = 1 << 26
#: Held-out texts of each label that a language needs for a threshold of its own.
ENOUGH = 10
#: What an error in another language counts for a language's own threshold, so that a few
#: texts of its own don't decide alone.
ELSEWHERE = 0.2
#: Bytes that part words, as spaces: ASCII punctuation and control characters.
PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words, parted by white space and ASCII punctuation."""
    return (text or "").lower().encode().translate(PARTING).split()


def word_hashes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(words), np.uint32)


@dataclass
class Network:
    """``table``: two halves of embeddings; ``filters``: per width, an array (word,
    embedding, filter) and biases; ``out``: weights of the pooled responses, and a bias."""

    table: np.ndarray
    filters: list[tuple[np.ndarray, np.ndarray]]
    out: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.table, *(x for pair in self.filters for x in pair), self.out]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.arrays()])

    def moved(self, change: np.ndarray) -> Network:
        """A new network with ``change`` added to the weights, in the order of ``flat``."""
        own = self.arrays()
        parts = np.split(change, np.cumsum([x.size for x in own])[:-1])
        table, *filters, out = [(x + p.reshape(x.shape)).astype(np.float32) for x, p in zip(own, parts, strict=True)]
        return Network(table, list(zip(filters[::2], filters[1::2], strict=True)), out)

    def embed(self, hashes: np.ndarray) -> np.ndarray:
        """Word vectors, with empty ones after the last word for the wider filters."""
        x = np.zeros((len(hashes) + max(WIDTHS), 2 * HALF), np.float32)
        x[: len(hashes), :HALF] = self.table[0, hashes & 0xFFFF]
        x[: len(hashes), HALF:] = self.table[1, hashes >> 16]
        return x

    def pool(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response, at least 0, and where it is."""
        strongest, places, at = [], [], 0
        # One product for all filters, with a row for each word of each, which is fast to search.
        single = np.concatenate([weights.transpose(0, 2, 1).reshape(-1, 2 * HALF) for weights, _ in self.filters]) @ x.T
        for weights, bias in self.filters:
            n = len(x) - len(weights) + 1
            response = single[at : at + FILTERS, :n]
            for i in range(1, len(weights)):
                response += single[at + i * FILTERS : at + (i + 1) * FILTERS, i : i + n]
            place = response.argmax(axis=1)
            strongest.append(np.maximum(response[np.arange(FILTERS), place] + bias, 0))
            places.append(place)
            at += len(weights) * FILTERS
        return np.concatenate(strongest), np.stack(places)

    def logit(self, hashes: np.ndarray) -> float:
        """The score of a text, which is worked through in stretches that overlap."""
        step, lap = 1 << 14, max(WIDTHS) - 1
        parts = [self.pool(self.embed(hashes[i : i + step + lap]))[0] for i in range(0, max(1, len(hashes)), step)]
        return float(np.max(parts, axis=0) @ self.out[:-1] + self.out[-1])


def first_weights(counts: np.ndarray, sizes: np.ndarray) -> Network:
    """A network whose first embedding coordinates say how clearly more often a word's
    row occurs in toxic training texts than in others; the rest starts near zero.
    ``counts``: by label, half and row, the texts with such a word; ``sizes``: all texts."""
    random = np.random.default_rng(11)
    table = (0.02 * random.standard_normal((2, ROWS, HALF))).astype(np.float32)
    sizes = np.maximum(sizes, 1)
    for half in (0, 1):
        found = counts[:, half]
        overall = np.clip(found.sum(axis=0) / sizes.sum(), 1e-9, 1 - 1e-9)
        sigmas = (found[1] / sizes[1] - found[0] / sizes[0]) / np.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1]))
        table[half, found.sum(axis=0) == 0] = 0
        table[half, :, 0] = np.sign(sigmas) * np.clip(np.abs(sigmas) - 3, 0, 5) / 5
    filters = []
    for width in WIDTHS:
        weights = (0.1 * random.standard_normal((width, 2 * HALF, FILTERS))).astype(np.float32)
        weights[:, [0, HALF]] += 1
        filters.append((weights, np.full(FILTERS, -1, np.float32)))
    return Network(table, filters, np.append(np.full(FILTERS * len(WIDTHS), 0.3), -2).astype(np.float32))


def train(first: Network, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, rate: float = 0.03) -> Network:
    """``first`` after stochastic gradient steps with per-weight rates (Adagrad) on the logistic
    loss. Only the words at the filters' strongest responses pass a gradient on."""
    net, order = first.moved(np.zeros(len(first.flat()))), np.random.default_rng(12)
    sums = [np.full_like(x, 0.1) for x in (net.table, *(w for w, _ in net.filters), *(b for _, b in net.filters), net.out)]

    def move(x: np.ndarray, total: np.ndarray, at, g: np.ndarray) -> None:
        total[at] += g * g
        x[at] -= rate * g / np.sqrt(total[at])

    for _ in range(epochs):
        for r in order.permutation(len(texts)):
            hashes = texts[r]
            x = net.embed(hashes)
            pooled, places = net.pool(x)
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.out[:-1] + net.out[-1], -30, 30))) - labels[r]
            if abs(error) < 0.01:
                continue
            back = (error * net.out[:-1] * (pooled > 0)).reshape(len(WIDTHS), FILTERS).astype(np.float32)
            move(net.out, sums[-1], slice(None), error * np.append(pooled, 1).astype(np.float32))
            for k, (weights, bias) in enumerate(net.filters):
                for i in range(len(weights)):
                    at = places[k] + i
                    passed = weights[i] * back[k]
                    move(weights, sums[1 + k], i, x[at].T * back[k])
                    for f in np.flatnonzero((at < len(hashes)) & (back[k] != 0)):
                        h = hashes[at[f]]
                        move(net.table, sums[0], (0, h & 0xFFFF), passed[:HALF, f])
                        move(net.table, sums[0], (1, h >> 16), passed[HALF:, f])
                move(bias, sums[1 + len(WIDTHS) + k], slice(None), back[k])
    return net


def threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The logit that parts the labels with the least weighted error; of equally good
    ones, the middle of the widest gap."""
    order = np.argsort(logits)
    logits, labels, weights = logits[order], labels[order], weights[order]
    missed = np.append(0, np.cumsum(weights * labels))
    wrong = missed + np.append(np.cumsum((weights * (1 - labels))[::-1])[::-1], 0)
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    gaps = np.where(wrong <= wrong.min() + 1e-9, np.diff(edges), -1)
    best = int(np.argmax(gaps))
    return float((edges[best] + edges[best + 1]) / 2)


@dataclass
class ToxicityModel:
    network: Network | None
    languages: language.LanguageModel
    thresholds: dict[str, float]

    def predict(self, text: str) -> tuple[float, int]:
        if self.network is None:
            return 0.0, 0
        cut = self.thresholds.get(self.languages.predict(text)[0], self.thresholds[""])
        score = float(1 / (1 + np.exp(-np.clip(self.network.logit(word_hashes(text)) - cut, -30, 30))))
        return score, int(score >= 0.5)


def may_be_among(keys: DataFrame, key: str) -> Column:
    """Whether a row's ``key`` may be one in ``keys``: true for all of these, and for few others
    while there are far fewer keys than ``SPOTS``."""
    spot = F.pmod(F.xxhash64(key), F.lit(SPOTS)) + 1  # bitmaps count from 1
    rows = keys.groupBy(F.bitmap_bucket_number(spot).alias("i")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).toPandas()
    bits = np.zeros((SPOTS >> 15, 1 << 12), np.uint8)  # which bounds the rows
    for i, found in zip(rows["i"], rows["bits"], strict=True):
        bits[i - 1] = np.frombuffer(found, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def there(spots: pd.Series) -> pd.Series:
        at = spots.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return there(spot)


def word_counts(known: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """By label, half and row, how many texts have a word of that row, from their packed
    ``words``; the texts of each label; and the number of words."""

    def count(batches):
        seen, sizes, words = np.zeros((2, 2, ROWS), np.int64), np.zeros(2, np.int64), 0
        for batch in batches:
            for packed, label in zip(batch["words"], batch["label"], strict=True):
                hashes = np.unique(found := unpacked(packed))
                seen[label, 0, np.unique(hashes & 0xFFFF)] += 1
                seen[label, 1, np.unique(hashes >> 16)] += 1
                sizes[label] += 1
                words += len(found)
        flat = np.concatenate([seen.ravel(), sizes, [words]])
        there = np.flatnonzero(flat)
        yield pd.DataFrame({"i": there, "n": flat[there]})

    rows = known.select("words", "label").mapInPandas(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(4 * ROWS + 3, np.int64)  # which bounds the rows
    flat[rows["i"]] = rows["n"]
    return flat[:-3].reshape(2, 2, ROWS), flat[-3:-1], int(flat[-1])


def train_in_shards(known: DataFrame, first: Network, shards: int, epochs: int) -> Network:
    """``first`` with the average of the changes that training on each shard makes. A word's
    weights only count the shards that changed them."""
    spark = known.sparkSession
    start = spark.sparkContext.broadcast(first)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "label"])
        texts = [unpacked(w) for w in rows["words"]]
        change = train(start.value, texts, rows["label"].to_numpy(), epochs).flat() - start.value.flat()
        there = np.flatnonzero(change)
        return pd.DataFrame({"i": there, "change": change[there].astype(float)})

    dealt = known.select(F.pmod("order", F.lit(shards)).alias("shard"), "order", "label", "words")
    changes = dealt.groupBy("shard").applyInPandas(learn, "i int, change double").groupBy("i").agg(F.avg("change").alias("change")).toPandas()
    total = np.zeros(len(first.flat()))  # which bounds the rows
    total[changes["i"]] = changes["change"]
    return first.moved(total)


def calibrated(known: DataFrame, net: Network) -> dict[str, float]:
    """The threshold of each language with enough texts of both labels, and, as "", of all
    others. Logits are told apart to 1/64, so that their counts stay few."""
    shared = known.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("int")
    def judged(words: pd.Series) -> pd.Series:
        return pd.Series([round(64 * float(np.clip(shared.value.logit(unpacked(w)), -60, 60))) for w in words], dtype="int32")

    rows = known.select("label", "lang", judged("words").alias("logit")).groupBy("label", "lang", "logit").count().toPandas()
    rows = rows.sort_values(["lang", "logit", "label"])
    logits, y, n, langs = rows["logit"].to_numpy() / 64, rows["label"].to_numpy(), rows["count"].to_numpy(), rows["lang"].to_numpy()
    cuts = {"": threshold(logits, y, n)}
    for name in set(langs):
        own = langs == name
        if min(np.bincount(y[own], n[own], minlength=2)) >= ENOUGH:
            cuts[name] = threshold(logits, y, n * np.where(own, 1, ELSEWHERE))
    return cuts


def fit(docs: DataFrame, labels: DataFrame, languages: language.LanguageModel, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from all rows of ``docs`` that have a 0 or 1 in ``labels``: four fifths, by a hash
    of the key, train the network, and the others set the thresholds. Where a label never
    occurs, the model scores everything 0."""
    marked = labels.select(F.col(f"`{key}`").alias("k"), F.col(f"`{label}`").cast("int").alias("label")).filter("label in (0, 1)").distinct()

    @F.pandas_udf("words binary, lang string")
    def read(texts: pd.Series) -> pd.DataFrame:
        values = [t if isinstance(t, str) else "" for t in texts]
        return pd.DataFrame({"words": [zlib.compress(word_hashes(t).tobytes(), 1) for t in values], "lang": [languages.predict(t)[0] for t in values]})

    # Only packed words of texts that have a label go through the join, and they are stored as
    # each step needs them. Labels grow with the texts, so both are merged by key at any size.
    rows = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t"))
    if rows.schema["k"].dataType == marked.schema["k"].dataType:  # or equal keys may differ in their hashes
        rows = rows.filter(may_be_among(marked, "k"))
    rows = rows.select("k", read("t").alias("x")).select("k", "x.*").join(marked.hint("merge"), "k")
    known = stored(rows.select("label", "words", "lang", F.xxhash64("k", F.lit(1)).alias("order"), (F.pmod(F.xxhash64("k", F.lit(2)), F.lit(5)) == 0).alias("held")), "labelled")
    learned, held = known.filter("not held"), known.filter("held")
    counts, sizes, words = word_counts(learned)
    others = {r["label"] for r in held.select("label").distinct().collect()}
    if len(others | set(np.flatnonzero(sizes).tolist())) < 2:
        return ToxicityModel(None, languages, {"": 0.0})
    shards = max(1, -(-int(sizes.sum()) // SHARD_TEXTS), -(-words // SHARD_WORDS))
    # Few texts are gone through several times.
    net = train_in_shards(learned, first_weights(counts, sizes), shards, epochs=4 if shards == 1 else 2)
    return ToxicityModel(net, languages, calibrated(held if len(others) == 2 else known, net))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.
    Null texts count as empty, which have a score too. Columns of these names are
    replaced; only the text counts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return add_by_text(docs, text, lambda: shared.value.predict, "score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that aren't held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    learned = docs.filter(~language.held_out())
    model = fit(learned, labels.filter(~language.held_out()), language.fit(learned))
    return add_toxicity(docs.select("doc_id", "text"), model).select("doc_id", language.held_out().alias("held_out"), "score", "predicted")
