"""Finding benchmark passages in documents, reordered ones included.

Words shared in runs of five seed the comparison: a Karp-Rabin hash runs over every
document, and hashes that a benchmark item has too mark where the two may match.
Greedy string tiling then covers the item: the longest match is taken first, its
words count as used on both sides, and so on until no match of five words is left.
A document holds an item if the tiles cover at least 0.8 of the item's words,
whatever their order.

The benchmark is a set of queries: it is read in blocks of limited size, and each
block is held against all documents where they lie, so no text is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.columns import rows_of

RUN, COVERAGE = 5, 0.8
#: Characters of benchmark texts that tasks hold at a time.
BLOCK_CHARS = 20_000_000

#: A word: letters and digits, or one character of a script that is written without spaces.
ALONE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W_{ALONE}]+|[{ALONE}]")
#: What parts words of ASCII texts, as spaces: a quicker way to the same words.
SPACES = {b: " " for b in range(128) if not chr(b).isalnum()}
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def words_of(text: str | None) -> list[str]:
    """Lower-case words, parted by white space, punctuation and symbols of any script."""
    low = (text or "").lower()
    return low.translate(SPACES).split() if low.isascii() else WORD.findall(low)


class Runs:
    """Karp-Rabin hashes of all runs of some ids, for any length."""

    def __init__(self, ids: np.ndarray):
        values = (ids.astype(np.uint64) + np.uint64(1)) * BASE
        values = (values ^ (values >> np.uint64(31))) * BASE
        ones = np.ones(len(ids) + 1, np.uint64)
        powers = np.cumprod(np.concatenate([ones[:1], ones[1:] * BASE]))
        self.back = np.cumprod(np.concatenate([ones[:1], ones[1:] * INVERSE]))
        self.upto = np.concatenate([ones[:1] - ones[:1], np.cumsum((values ^ (values >> np.uint64(29))) * powers[:-1])])

    def hashes(self, length: int) -> np.ndarray:
        return (self.upto[length:] - self.upto[:-length]) * self.back[: max(0, len(self.upto) - length)]


def free_runs(used: np.ndarray, length: int) -> np.ndarray:
    """The starts of the runs of that length without a used word."""
    upto = np.concatenate([[0], np.cumsum(used)])
    return np.flatnonzero(upto[length:] == upto[:-length])


def tile(item: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy string tiling of ``item`` with ``doc`` (arrays of word ids, 0 for unknown ones in
    ``doc``): tiles ``(place in item, place in doc, words)`` of at least five words, longest first.

    A run that both have has shorter ones in it, so the length of the longest is found by
    halving the range of lengths. Memory grows with the two texts, not with their equal pairs.
    """
    shared = np.flatnonzero(np.isin(Runs(doc).hashes(RUN), Runs(item).hashes(RUN)))
    near = np.zeros(len(doc) + 1, bool)  # words in shared runs, and one behind each stretch of them
    for i in range(RUN + 1):
        near[shared + i] = True
    places = np.flatnonzero(near[:-1])
    inside = np.zeros(len(doc) + 1, bool)
    for i in range(RUN):
        inside[shared + i] = True
    doc = np.where(inside[places], doc[places], 0)

    own, other = Runs(item), Runs(doc)
    used, taken = np.zeros(len(item), bool), doc == 0

    def common(length: int) -> tuple[int, int] | None:
        """The first free run of the item that the document has too, and its first place there."""
        mine, theirs = free_runs(used, length), free_runs(taken, length)
        wanted, first = np.unique(own.hashes(length)[mine], return_index=True)
        if not len(wanted):
            return None
        found = other.hashes(length)[theirs]
        at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
        met = np.flatnonzero(wanted[at] == found)
        if not len(met):
            return None
        best = met[np.argmin(first[at[met]])]
        return int(mine[first[at[best]]]), int(theirs[best])

    tiles, longest = [], min(len(item), len(doc))
    while longest >= RUN:
        low, best = RUN - 1, common(longest)
        if best is None:
            longest -= 1
            while low < longest:
                middle = (low + longest + 1) // 2
                if at := common(middle):
                    low, best = middle, at
                else:
                    longest = middle - 1
            if best is None:
                break
        i, d = best
        tiles.append((i, int(places[d]), longest))
        used[i : i + longest] = taken[d : d + longest] = True
    return tiles


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles``: the documents that hold benchmark items.

    Null texts and items of fewer than five words match nothing. Rows with a null id
    are reported with it, repeated documents each time; of items repeated under one
    id, each that matches gives a row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item}`").cast("long").alias("item"), F.col(f"`{item_text}`").alias("t")).filter("t is not null")
    blocks = (items.agg(F.sum(F.length("t"))).head()[0] or 0) // BLOCK_CHARS + 1
    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("k"), F.col(f"`{text}`").alias("t"))

    def matches(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item", "t"), F.lit(blocks)) == block).collect() if blocks > 1 else items.collect()
        split = [(r["item"], words_of(r["t"])) for r in rows]
        known = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in split for w in ws}))}
        queries = [(k, np.array([known[w] for w in ws], np.int64)) for k, ws in split if len(ws) >= RUN]
        seeds = np.concatenate([Runs(q).hashes(RUN) for _, q in queries] or [np.zeros(0, np.uint64)])
        # Where each seed stands, in all items written one after the other.
        starts = np.cumsum([0, *(len(q) for _, q in queries)])
        stands = np.concatenate([np.arange(a, b - RUN + 1) for a, b in zip(starts, starts[1:])] or [np.zeros(0, np.int64)])
        order = np.argsort(seeds, kind="stable")
        shared = spark.sparkContext.broadcast((known, queries, seeds[order], stands[order], starts))  # of at most BLOCK_CHARS, or one item

        def search(batches):
            known, queries, seeds, stands, starts = shared.value
            for batch in batches:
                found = []
                for k, t in rows_of(batch):
                    words = words_of(t)
                    ids = np.fromiter((known.get(w, 0) for w in words), np.int64, len(words))
                    hashes = np.unique(Runs(ids).hashes(RUN)[free_runs(ids == 0, RUN)])
                    first, last = (np.searchsorted(seeds, hashes, side) for side in ("left", "right"))
                    met = [stands[a:b] for a, b in zip(first[last > first], last[last > first], strict=True)]
                    if not met:
                        continue
                    # Tiles cover no more than the words in shared runs.
                    reached = np.unique(np.concatenate(met)[:, None] + np.arange(RUN))
                    most = np.diff(np.searchsorted(reached, starts))
                    for o in np.flatnonzero(most >= np.maximum(coverage * np.diff(starts), 1)).tolist():
                        name, query = queries[o]
                        tiles = tile(query, ids)
                        covered = sum(n for _, _, n in tiles) / len(query)
                        if covered >= coverage:
                            found.append((k, name, covered, len(tiles)))
                columns = zip(*found, strict=True) if found else [()] * 4
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "coverage", "tiles"])

        return keyed.mapInArrow(search, "doc_id long, item_id long, coverage double, tiles int")

    return reduce(DataFrame.union, map(matches, range(blocks)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold an item of the ``benchmark`` table."""
    return find_passages(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
