"""The best documents for each of a set of queries, by the words they share.

A document's score adds up, over the words of a query, the word's rarity times its impact:
a share of its occurrences that levels off, and does so later in long documents.

The queries are known beforehand, so only posting lists of their words are needed. Tasks
build them for some thousand documents at a time, and search them there. Each list is clustered
into blocks of similar documents, and a block's summary holds, for every word, the greatest
impact in any of its documents. A query's score by the summary is thus at least that of each
document in the block: if it is below the lowest of the best scores so far, the block is
skipped, and nothing that belongs to the result is lost. Documents of other blocks are
scored in full.

Texts are read once. What later steps use, and what a lost task is rebuilt from, is a stored table
with the counts of the queries' words in each document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tally.llm.columns import rows_of
from tally.plans.workspace import stored

#: Documents returned for a query.
BEST = 20
#: Characters of queries that tasks hold at a time.
QUERY_CHARS = 2_000_000
#: Numbers that tasks hold at a time: counts of words in documents.
POSTINGS = 150_000
#: About how many documents form a block.
BLOCK = 64
#: Documents with more of the queries' words are scored for each query; their blocks would skip little.
MANY_WORDS = 1_000
#: Numbers of a document's sketch, by which lists are clustered.
SKETCH = 16
#: Bits that an impact fits in.
IMPACT_BITS = 20

#: Bytes of words as they are compared: A to Z as small letters, all others but digits and non-ASCII as spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, in UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(LETTERS).split()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Blocks:
    """Posting lists of some documents, as blocks with summaries.

    Document ``d`` holds the words ``words[first[d] : first[d + 1]]``, in ascending order and
    with an impact each.
    """

    def __init__(self, first: np.ndarray, words: np.ndarray, impacts: np.ndarray, rarity: np.ndarray):
        self.first, self.words, self.impacts = first, words, impacts
        sizes = np.diff(first)
        docs = np.repeat(np.arange(len(sizes)), sizes)
        self.apart = np.flatnonzero(sizes > MANY_WORDS)
        listed = np.flatnonzero(sizes[docs] <= MANY_WORDS)
        listed = listed[np.argsort(words[listed], kind="stable")]
        owners, self.members = words[listed], docs[listed]
        labels = self._clusters(owners, docs, rarity)
        order = np.lexsort((labels, owners))
        owners, labels, self.members = owners[order], labels[order], self.members[order]
        new = np.ones(len(owners), bool)
        new[1:] = (np.diff(owners) != 0) | (np.diff(labels) != 0)
        #: Block ``b`` has the documents ``members[starts[b] : starts[b + 1]]``.
        self.starts = np.append(np.flatnonzero(new), len(owners))
        #: The list of word ``w`` has the blocks ``lists[w]`` to ``lists[w + 1]``.
        self.lists = np.searchsorted(owners[new], np.arange(len(rarity) + 1))
        self._summarise(len(rarity))

    def _clusters(self, owners: np.ndarray, docs: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """The cluster of each posting within its list: the nearest of the sketches of some of
        the list's documents, taken at even distances."""
        signs = (self.words.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)) >> np.arange(40, 40 + SKETCH, dtype=np.uint64)
        weighted = ((signs & np.uint64(1)).astype(np.float32) * 2 - 1) * (self.impacts * rarity[self.words]).astype(np.float32)[:, None]
        sketches = np.zeros((len(self.first) - 1, SKETCH), np.float32)
        np.add.at(sketches, docs, weighted)
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        labels = np.zeros(len(owners), np.int64)
        ends = np.append(np.flatnonzero(np.diff(owners)) + 1, len(owners))
        for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
            if end - start > BLOCK:
                own = sketches[self.members[start:end]]
                labels[start:end] = np.argmax(own @ own[::BLOCK].T, axis=1)
        return labels

    def _summarise(self, n_words: int) -> None:
        """For each word, the blocks that hold it (``at``) and its greatest impact there (``most``)."""
        keys = []
        sizes = np.diff(self.first)[self.members]
        upto = np.append(0, np.cumsum(sizes))[self.starts]
        block = 0
        while block < len(self.starts) - 1:
            end = max(block + 1, int(np.searchsorted(upto, upto[block] + 20 * POSTINGS, "right")) - 1)
            some = slice(self.starts[block], self.starts[end])
            places = spread(self.first[self.members[some]], sizes[some])
            owner = np.repeat(np.arange(block, end), np.diff(upto[block : end + 1]))
            key = ((self.words[places].astype(np.int64) * len(self.starts) + owner) << IMPACT_BITS) | self.impacts[places]
            key.sort()
            keys.append(key[np.append(np.diff(key >> IMPACT_BITS) != 0, True)])
            block = end
        key = np.sort(np.concatenate(keys or [np.zeros(0, np.int64)]))
        self.most = (key & ((1 << IMPACT_BITS) - 1)).astype(np.int32)
        word, at = np.divmod(key >> IMPACT_BITS, len(self.starts))
        self.at = at.astype(np.int32)
        self.summaries = np.searchsorted(word, np.arange(n_words + 1))

    def search(self, query: np.ndarray, weights: np.ndarray, lowest: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, by a query's distinct words and their weights: all that
        score at least ``lowest`` and may be among the ``best``, and maybe others."""
        bounds = np.zeros(len(self.starts) - 1, np.int64)
        peaks = np.zeros(len(query), np.int64)
        for i, (word, weight) in enumerate(zip(query, weights, strict=True)):
            own = slice(self.summaries[word], self.summaries[word + 1])
            gains = weight * self.most[own]
            bounds[self.at[own]] += gains
            peaks[i] = gains.max(initial=0)
        # It is enough to find a document by the word of the highest peak that it holds, so a block
        # needs to reach no higher than the peaks up to its own word's.
        order = np.argsort(peaks, kind="stable")
        query, weights, reach = query[order], weights[order], np.cumsum(peaks[order])
        sizes = self.lists[query + 1] - self.lists[query]
        blocks = spread(self.lists[query], sizes)
        bounds[blocks] = np.minimum(bounds[blocks], np.repeat(reach, sizes))
        blocks = blocks[np.argsort(-bounds[blocks], kind="stable")]
        by_word = np.zeros(len(self.lists), np.int64)
        by_word[query] = weights
        scores = np.full(len(self.first) - 1, -1)

        def score(docs: np.ndarray) -> None:
            sizes = self.first[docs + 1] - self.first[docs]
            places = spread(self.first[docs], sizes)
            scores[docs] = np.add.reduceat(by_word[self.words[places]] * self.impacts[places], np.cumsum(sizes) - sizes)

        if len(self.apart):
            score(self.apart)
        done, more = 0, 4
        while done < len(blocks):
            some = blocks[done : done + more]
            some = some[bounds[some] >= lowest]
            if not len(some):
                break
            docs = np.unique(self.members[spread(self.starts[some], self.starts[some + 1] - self.starts[some])])
            docs = docs[scores[docs] < 0]
            if len(docs):
                score(docs)
            if (scores >= lowest).sum() >= best:
                lowest = max(lowest, int(np.partition(scores, -best)[-best]))
            done, more = done + more, 2 * more
        found = np.flatnonzero(scores >= lowest)
        return found, scores[found]


def counted(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc, length, words, times`` from ``doc, text``: how many words a text has, and the known ones
    of them, by number, with their occurrences."""
    fields = StructType([docs.schema["doc"], StructField("length", LongType()), *[StructField(c, ArrayType(LongType())) for c in ("words", "times")]])
    kinds = to_arrow_schema(fields)
    shared = docs.sparkSession.sparkContext.broadcast(known)  # the words of at most QUERY_CHARS, or of one query

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc, text in rows_of(batch):
                words = terms_of(text)
                own = sorted(Counter(known[w] for w in words if w in known).items())
                rows.append((doc, len(words), [w for w, _ in own], [n for _, n in own]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    return docs.select("doc", F.col("text").cast("binary")).mapInArrow(count, fields)


def ranked(found: list[tuple], best: int) -> list[tuple]:
    """The first of ``(score, doc)``: high scores first, then null and low ids."""
    return sorted(found, key=lambda x: (-x[0], x[1] is not None, x[1] if x[1] is not None else 0))[:best]


def best_documents(vectors: DataFrame, queries: list[tuple], rarity: np.ndarray, documents: int, total: int, best: int, query: StructField) -> DataFrame:
    """``query, row, doc, score``: of each task, the best documents for each ``(query, row, words, weights)``."""
    fields = StructType([query, StructField("row", LongType()), vectors.schema["doc"], StructField("score", LongType())])
    kinds = to_arrow_schema(fields)
    shared = vectors.sparkSession.sparkContext.broadcast((queries, rarity))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        top: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            doc, length, words, times = batch.columns
            ends = np.append(0, np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False)))
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(ends, ends[start] + POSTINGS, "right")) - 1)
                first, cut = ends[start : end + 1] - ends[start], slice(start, end)
                own, tf = (c[cut].flatten().to_numpy(zero_copy_only=False) for c in (words, times))
                level = np.array([100 - 25 + 25 * n * documents // total for n in length[cut].to_pylist()], np.int64)
                impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(level, np.diff(first)))
                blocks = Blocks(first, own, impacts, rarity)
                ids = doc[cut].to_pylist()
                for i, (_, _, asked, weights) in enumerate(queries):
                    lowest = top[i][-1][0] if len(top[i]) == best else 1
                    docs, scores = blocks.search(asked, weights, lowest, best)
                    if len(docs):
                        top[i] = ranked(top[i] + [(s, ids[d]) for d, s in zip(docs.tolist(), scores.tolist(), strict=True)], best)
                start = end
        rows = [(q, row, d, s) for (q, row, _, _), found in zip(queries, top, strict=True) for s, d in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    return vectors.filter(F.size("words") > 0).mapInArrow(search, fields)


def rank(docs: DataFrame, queries: DataFrame, best: int = BEST, doc: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: each query's highest-scoring documents with a score above 0,
    from rank 1; equal scores by ascending id, null first. The ids keep their names.

    Null texts have no words. Queries repeated under one id are ranked each by itself, and
    documents repeated under one id each have a place.
    """
    asked = queries.select(F.col(f"`{query}`").alias("query"), F.col(f"`{query_text}`").alias("text")).filter("text is not null")
    texts = docs.select(F.col(f"`{doc}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    passes = (asked.agg(F.sum(F.length("text"))).head()[0] or 0) // QUERY_CHARS + 1

    def searched(number: int) -> DataFrame:
        own = asked.filter(F.pmod(F.xxhash64("query", "text"), F.lit(passes)) == number) if passes > 1 else asked
        counts = [(q, Counter(terms_of(t))) for q, t in own.collect()]  # at most QUERY_CHARS, or one query
        known = {w: i for i, w in enumerate(sorted({w for _, c in counts for w in c}))}
        vectors = stored(counted(texts, known), "search-vectors")
        documents, total = vectors.agg(F.count_if(F.col("length") > 0), F.sum("length")).head()
        held = np.zeros(len(known), np.int64)
        for word, n in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # no more than known words
            held[word] = n
        rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        weighted = []
        for row, (q, words) in enumerate(counts):
            ids = np.array([known[w] for w in words], np.int64)
            weighted.append((q, row, ids, rarity[ids] * np.array(list(words.values()), np.int64)))
        return best_documents(vectors, weighted, rarity, documents, total or 1, best, asked.schema["query"]).withColumn("pass", F.lit(number))

    found = reduce(DataFrame.union, map(searched, range(passes)))
    order = Window.partitionBy("pass", "row").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    placed = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return placed.select(F.col("query").alias(query), "rank", F.col("doc").alias(doc), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best of all ``documents`` for each ``benchmark`` item."""
    return rank(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
