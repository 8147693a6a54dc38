"""Token ids on disk with constant-time access by document key.

``write_store`` encodes a table's texts and writes a folder with three parts:

* ``payload``: the raw ids, little-endian and of fixed width, in ascending key
  order. A shard is what one task wrote; its blocks of a few MB each hold whole
  documents.
* ``index``: where each document lies, by minimal perfect hashing. The keys are
  dealt to parts by hash. In a part, a cascade of bit arrays gives each key a slot
  of its own; the slot holds a fingerprint of the key and the document's place.
  The keys themselves aren't stored.
* ``shards``: the number of ids in each shard and in all shards before it.

``locate`` finds documents by key, ``read_ids`` also fetches their ids, and
``digests`` reads all documents back.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.columns import rows_of
from tally.llm.tokens import Encoder, read_tokenizer, worker_encoder
from tally.plans.workspace import scratch

BLOCK_BYTES = 4 << 20
#: Documents that one part of the index holds on average.
PART_KEYS = 4096
#: Bit arrays of a part at most; keys that meet others in all of them are listed apart.
LEVELS = 48
#: A null key is stored as this one, which sorts first.
NULL_KEY = -(1 << 63)

PAYLOAD_DDL = (
    "shard int, block int, keys array<long>, copies array<int>, offsets array<long>, lengths array<long>, width int, ids binary"
)
SLOT = np.dtype([("print", "<u4"), ("shard", "<i4"), ("block", "<i4"), ("offset", "<i8"), ("length", "<i8")])
PLACE_DDL = "key long, copy int, shard int, block int, offset long, length long"


def write_store(
    docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0
) -> None:
    """Encode every text, append ``end_id`` to its ids and write the store to ``path``.

    Null texts count as empty. Documents with the same key stand in the order of
    their texts and are told apart by a copy number from 0. An empty table gives an
    empty store. Other columns aren't read.
    """
    spark = docs.sparkSession
    vocabulary = read_tokenizer(tokenizer)
    width = 2 if max(Encoder(vocabulary).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def encode(batches):
        from pyspark import TaskContext

        shard, encoder = TaskContext.get().partitionId(), worker_encoder(vocabulary)
        block, at, held, last, copy = 0, 0, 0, None, 0
        rows: list[tuple] = []

        def flush():
            keys, copies, offsets, lengths, ids = map(list, zip(*rows, strict=True))
            return pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                    "keys": pa.array([keys], pa.list_(pa.int64())), "copies": pa.array([copies], pa.list_(pa.int32())),
                    "offsets": pa.array([offsets], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "width": pa.array([width], pa.int32()), "ids": pa.array([b"".join(ids)], pa.binary()),
                }
            )

        for batch in batches:
            for k, t in rows_of(batch):
                copy = copy + 1 if k == last else 0
                last = k
                raw = np.append(encoder.ids(t), np.uint32(end_id)).astype(f"<u{width}").tobytes()
                rows.append((k, copy, at, len(raw) // width, raw))
                at += len(raw) // width
                held += len(raw)
                if held >= BLOCK_BYTES:
                    yield flush()
                    block, held = block + 1, 0
                    rows.clear()
        if rows:
            yield flush()

    keyed = docs.select(stored_key(F.col(f"`{key}`")).alias("k"), F.col(f"`{text}`").alias("t"))
    keyed.repartitionByRange("k").sortWithinPartitions("k", "t").mapInArrow(encode, PAYLOAD_DDL).write.parquet(f"{path}/payload")

    places = spark.read.parquet(f"{path}/payload").select(
        "shard", "block", F.inline(F.arrays_zip("keys", "copies", "offsets", "lengths"))
    ).toDF("shard", "block", "key", "copy", "offset", "length")
    totals = places.groupBy("shard").agg(F.sum("length").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each shard
    totals.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{path}/shards")

    parts = places.count() // PART_KEYS + 1
    index = places.withColumn("part", part_of(parts)).groupBy("part").applyInPandas(
        index_part, "part int, parts int, sizes array<int>, bits binary, apart array<long>, slots binary"
    )
    index.withColumn("parts", F.lit(parts)).write.parquet(f"{path}/index")


def stored_key(key: Column) -> Column:
    return F.coalesce(key.cast("long"), F.lit(NULL_KEY))


def part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("key", "copy"), F.lit(parts)).cast("int")


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """64-bit integers scattered by multiplying and shifting."""
    z = values.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return z ^ (z >> np.uint64(31))


def hashed(keys: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and a 32-bit fingerprint of each (key, copy)."""
    h = mixed(mixed(keys["key"].to_numpy(np.int64).view(np.uint64), 101) ^ keys["copy"].to_numpy(np.uint64), 102)
    return h, (mixed(h ^ keys["key"].to_numpy(np.int64).view(np.uint64), 103) >> np.uint64(32)).astype(np.uint32)


def index_part(places: pd.DataFrame) -> pd.DataFrame:
    """Minimal perfect hash of a part's keys: at each level, keys that are alone at
    their position set its bit and stop; the others go on to the next, smaller level.
    A key's slot is the number of bits set before its own."""
    h, prints = hashed(places)
    left, sizes, levels, order = np.arange(len(h)), [], [], []
    while len(left) and len(sizes) < LEVELS:
        size = max(8, 2 * len(left))
        at = mixed(h[left], len(sizes)) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size)[at.astype(np.int64)] == 1
        bits = np.zeros(size, bool)
        bits[at[alone].astype(np.int64)] = True
        order.append(left[alone][np.argsort(at[alone])])
        levels.append(bits)
        sizes.append(size)
        left = left[~alone]
    order = np.concatenate([*order, left]).astype(np.int64)
    slots = np.zeros(len(h), SLOT)
    slots["print"] = prints[order]
    for c in ("shard", "block", "offset", "length"):
        slots[c] = places[c].to_numpy()[order]
    row = (places["part"].iloc[0], 0, sizes, np.packbits(np.concatenate(levels)).tobytes(), h[left].view(np.int64).tolist(), slots.tobytes())
    return pd.DataFrame([row], columns=["part", "parts", "sizes", "bits", "apart", "slots"])


def find_in_part(keys: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
    """The places of the keys that a part of the index holds."""
    if not len(keys) or not len(part):
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("key", "copy", *SLOT.names[1:])})
    part = part.iloc[0]
    h, prints = hashed(keys)
    bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8)).astype(bool)
    rank, slots = np.cumsum(bits) - 1, np.frombuffer(part["slots"], SLOT)
    slot, base = np.full(len(h), -1), 0
    for level, size in enumerate(part["sizes"]):
        at = base + (mixed(h, level) % np.uint64(size)).astype(np.int64)
        slot = np.where((slot < 0) & bits[at], rank[at], slot)
        base += int(size)
    first_apart = len(slots) - len(part["apart"])
    for i, other in enumerate(part["apart"]):  # hardly ever any
        slot[(h.view(np.int64) == other) & (prints == slots["print"][first_apart + i])] = first_apart + i
    found = (slot >= 0) & (slots["print"][slot] == prints)
    return pd.DataFrame({"key": keys["key"].to_numpy()[found], "copy": keys["copy"].to_numpy()[found]} | {c: slots[c][slot[found]] for c in SLOT.names[1:]})


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``key, copy, shard, block, offset, length`` of the documents named by ``keys``
    (columns ``key`` and ``copy``), looked up in the index. Absent keys give no row,
    save that one in 2^32 of them passes for another. Repeated keys give one row."""
    index = spark.read.parquet(f"{path}/index")
    parts = (index.select("parts").head() or [1])[0]
    wanted = keys.select(stored_key(F.col("key")).alias("key"), F.col("copy").cast("int")).distinct()
    return wanted.withColumn("part", part_of(parts)).groupBy("part").cogroup(index.groupBy("part")).applyInPandas(find_in_part, PLACE_DDL)


def read_ids(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``key, copy, ids``: the ids of the documents named by ``keys``."""

    @F.pandas_udf("array<long>")
    def unpacked(raw: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(r, f"<u{w}").astype(np.int64) for r, w in zip(raw, width, strict=True)])

    blocks = spark.read.parquet(f"{path}/payload").select("shard", "block", "width", "ids", F.col("offsets")[0].alias("first"))
    cut = F.substring("ids", ((F.col("offset") - F.col("first")) * F.col("width") + 1).cast("int"), (F.col("length") * F.col("width")).cast("int"))
    return locate(spark, path, keys).join(blocks, ["shard", "block"]).select("key", "copy", unpacked(cut, "width").alias("ids"))


def digests(spark: SparkSession, path: str) -> DataFrame:
    """``shard, offset, ids_crc32`` of every document: the CRC-32 of its ids as
    little-endian unsigned 32-bit integers, read from the payload where it lies."""

    def sums(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = np.cumsum(row["lengths"])
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), row["lengths"], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array([row["shard"]] * len(crc), pa.int32()), "offset": pa.array(row["offsets"], pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                )

    return spark.read.parquet(f"{path}/payload").select("shard", "offsets", "lengths", "width", "ids").mapInArrow(
        sums, "shard int, offset long, ids_crc32 long"
    )


def stored_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back by key: where each begins
    among all ids, how many it has, and their CRC-32."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = scratch(spark, "token-store")
    write_store(docs, path)
    copies = docs.groupBy(F.col("doc_id").alias("key")).count()
    keys = copies.select("key", F.explode(F.sequence(F.lit(0), (F.col("count") - 1).cast("int"))).alias("copy"))
    return (
        locate(spark, path, keys)
        .join(digests(spark, path), ["shard", "offset"])
        .join(spark.read.parquet(f"{path}/shards"), "shard")
        .select(
            F.nullif("key", F.lit(NULL_KEY)).alias("doc_id"),
            (F.col("start") + F.col("offset")).alias("start"),
            F.col("length").alias("n_tokens"),
            "ids_crc32",
        )
    )
