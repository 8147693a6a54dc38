"""Near-duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``2 * radius`` bits have a common variant
within ``radius`` bits of both, and fingerprints that have one differ in no more.
So every fingerprint emits all variants within the radius, equal variants meet in
one task, and what meets there is linked, after a check of the bits.

A variant's group is its parities over classes of bit positions. The variants of
a fingerprint fall into few groups, so one row per group carries them all to
their task, where they are spelled out, instead of one row per variant. Even if a
third of all fingerprints were near copies, these groups would share the work.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.components import connected_components
from tally.plans.workspace import scratch

BITS, SHINGLE, SEED, RADIUS = 64, 4, 42, 2
#: Variants that meet in a group on average, at most.
GROUP_VARIANTS = 1 << 21


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text's lower-cased words (A-Z only, parted by ASCII white
    space): a bit is set if it is in over half of the shingles' 64-bit hashes. A text
    of fewer words is one shingle; one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        spans = zip(starts[i : min(n, i + (1 << 16))].tolist(), ends[i : i + (1 << 16)].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def parities(values: np.ndarray, classes: int) -> np.ndarray:
    """Bit c of each result: the parity of the value's bits at positions c, c + classes, ..."""
    out = np.zeros(len(values), np.int64)
    for c in range(classes):
        mask = np.uint64(sum(1 << i for i in range(c, BITS, classes)))
        out |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << c
    return out


def changes(radius: int, classes: int) -> dict[int, np.ndarray]:
    """All changes of at most ``radius`` bits, by their parities."""
    masks = np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(BITS), r)], np.uint64)
    kinds = parities(masks, classes)
    return {int(k): masks[kinds == k] for k in np.unique(kinds)}


def components_within(pairs: np.ndarray, size: int) -> np.ndarray:
    """The smallest index reachable from each index below ``size`` over ``pairs``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        new = label.copy()
        for end in (label[pairs[:, 0]], label[pairs[:, 1]], pairs[:, 0], pairs[:, 1]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that join all fingerprints within ``2 * radius`` bits of each
    other, directly or over others. ``prints`` has distinct ``print`` and ``node`` (longs)."""
    n, around = prints.count(), sum(comb(BITS, r) for r in range(radius + 1))
    classes = next(c for c in range(8, 41) if n * around <= GROUP_VARIANTS << c or c == 40)
    by_kind = changes(radius, classes)
    kinds = np.array(sorted(by_kind), np.int64)

    def spread(batches):
        for batch in batches:
            for i in range(0, len(batch), 4096):
                part = batch.iloc[i : i + 4096]
                groups = parities(part["print"].to_numpy(np.int64).view(np.uint64), classes)[:, None] ^ kinds
                yield part.loc[part.index.repeat(len(kinds))].assign(group=groups.ravel())

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        values, nodes = rows["print"].to_numpy(np.int64).view(np.uint64), rows["node"].to_numpy()
        own = parities(values, classes) ^ int(rows["group"].iloc[0])
        variants, owners = [], []
        for kind in np.unique(own):
            mine, masks = np.flatnonzero(own == kind), by_kind[int(kind)]
            variants.append((values[mine][:, None] ^ masks).ravel())
            owners.append(np.repeat(mine.astype(np.int32), len(masks)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(shared):
            return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
        at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        met = shared[at] == variants
        at, owners = at[met], owners[met]
        first = np.full(len(shared), len(values))
        np.minimum.at(first, at, owners)
        pairs = np.unique(np.stack([owners, first[at]], axis=1), axis=0)
        near = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= 2 * radius
        root = components_within(pairs[near], len(values))
        moved = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})

    dealt = prints.select("print", "node").mapInPandas(spread, "print long, node long, group long")
    return dealt.groupBy("group").applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row for each document: the SimHash as
    16 hex digits, and the smallest id among all documents that can be reached over
    fingerprints at most ``2 * radius`` bits apart.

    Null and empty texts have fingerprint 0 and link like any other. Rows without an
    id get their fingerprint and no component, and link nothing. Rows with the same id
    each give a row.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        hashes = [simhash(None if t != t else t, shingle) for t in texts]
        return pd.Series(np.array(hashes, np.uint64).view(np.int64))

    path = scratch(spark, "simhash")
    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("t"))
    keyed.select("doc_id", printed("t").alias("print")).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    documents.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    link_fingerprints(prints, radius).distinct().write.parquet(f"{path}/links")
    found = connected_components(spark.read.parquet(f"{path}/links"))
    prints.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")).write.parquet(f"{path}/components")
    return (
        documents.join(spark.read.parquet(f"{path}/components"), "print", "left")
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, four bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
