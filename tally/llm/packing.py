"""Packing token sequences of limited length as full as possible.

Lengths are whole numbers up to the capacity, so an instance of any size is
described by how many pieces there are of each length. On that table, which
never outgrows the capacity, the packing is planned in two steps:

1. Martello and Toth's dominance: while some set of at most three pieces is at
   least as good as any other set with its longest piece, that set gets a
   sequence of its own for good, and the instance shrinks.
2. The rest goes by best fit, longest first: into the fullest sequence that
   still has room.

The plan assigns places to the n-th pieces of each length. Spark numbers the
pieces of each length and looks their places up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.columns import rows_of, with_results
from tally.llm.tokens import read_tokenizer, worker_encoder
from tally.plans.workspace import scratch

CAPACITY = 1024
#: Pieces that a task hands on at a time.
AT_ONCE = 2048


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Take dominating sets out of ``counts`` (pieces by length, index 0 unused) until
    none is left to find; returns ``(sequences, lengths in each)``."""
    capacity, fixed = len(counts) - 1, []

    def fix(*sizes: int) -> None:
        need = np.bincount(sizes, minlength=capacity + 1)
        times = int((counts[need > 0] // need[need > 0]).min())
        counts[:] -= times * need
        fixed.append((times, sizes))

    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while counts[size]:
                found = dominating(counts, size)
                if not found:
                    break
                fix(*found)
                changed = True
    return fixed


def dominating(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """A set with a piece of length ``size`` that dominates all other such sets, or None."""
    room = len(counts) - 1 - size
    counts[size] -= 1
    try:
        there = np.flatnonzero(counts[: room + 1])
        if not len(there):
            return (size,)
        best = int(there[-1])
        smallest = np.repeat(there[:3], np.minimum(counts[there[:3]], 3))[:3]
        if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return (size, best)
        if len(smallest) > 2 and smallest.sum() <= room:
            return None
        # At most two companions fit. The pair of them with the largest sum, longer one first:
        below = np.minimum(np.searchsorted(there, room - there, side="right"), np.arange(len(there)) + (counts[there] > 1)) - 1
        pairs = below >= 0
        partner = there[np.maximum(below, 0)]
        if not pairs.any():
            return (size, best)
        i = int(np.argmax(np.where(pairs, there + partner, -1)))
        a, b = int(there[i]), int(partner[i])
        if best >= a + b:
            return (size, best)
        above = there[there > b]
        above = np.repeat(above[:2], np.minimum(counts[above[:2]], 2))[:2]
        if a == best and (len(above) < 2 or above.sum() > room):
            return (size, a, b)
        return None
    finally:
        counts[size] += 1


def best_fit(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit, longest first, of the pieces in ``counts``; sequences with the same
    content are filled together. Returns ``(sequences, lengths in each)``."""
    capacity = len(counts) - 1
    open_by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = min((r for r in open_by_room if r >= size), default=capacity)
            times, content = open_by_room[room].pop() if room in open_by_room else (left, ())
            if room in open_by_room and not open_by_room[room]:
                del open_by_room[room]
            # The fullest sequence with room stays the fullest, so it takes all it can.
            each = room // size
            filled = min(times, left // each)
            new = [(filled, each)] if filled else []
            if filled < times and left - filled * each:
                new.append((1, left - filled * each))
            for n, took in new:
                open_by_room.setdefault(room - took * size, []).append((n, content + (size,) * took))
            left -= sum(n * took for n, took in new)
            if content and (rest := times - sum(n for n, _ in new)):
                open_by_room.setdefault(room, []).append((rest, content))
    return [x for group in open_by_room.values() for x in group]


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Places for all pieces counted by length: those of ``length`` numbered from
    ``first`` lie ``each`` to a sequence, from ``offset`` on in sequences from ``sequence``."""
    left = counts.astype(np.int64).copy()
    rows, number, sequence = [], np.zeros(len(counts), np.int64), 0
    for times, sizes in reduce_by_dominance(left) + best_fit(left):
        offset = 0
        for size in dict.fromkeys(sizes):
            each = sizes.count(size)
            rows.append((size, int(number[size]), each, sequence, offset))
            number[size] += times * each
            offset += size * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in one of as few
    sequences of at most ``capacity`` as the method finds, without gaps.

    Rows whose length is null, below 1 or above the capacity get null for both.
    Columns of these names are replaced. The rows are first written to the shared
    folder, so that their numbers hold however often tasks run.
    """
    spark = pieces.sparkSession
    size = F.when(F.col(f"`{length}`").between(1, capacity), F.col(f"`{length}`")).otherwise(0).cast("int")

    path, names = scratch(spark, "pieces"), ["_task", "_row", "_size"]
    placed_by = F.struct(F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"), size.alias("_size"))
    with_results(pieces, placed_by, names).write.parquet(path)
    held = spark.read.parquet(path)

    in_task = Window.partitionBy("_size", "_task").orderBy("_row")
    by_task = held.groupBy("_size", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before_task = by_task.select("_size", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("_size").agg(F.sum("_n").alias("n")).collect():  # at most one row for each length
        counts[row["_size"]] = row["n"]
    counts[0] = 0
    places = plan(counts)
    columns = {c: places[c].to_numpy(np.int64) for c in places}
    starts = columns["length"] * (1 << 44) + columns["first"]

    @F.pandas_udf("sequence_id long, offset int")
    def placed(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        wanted = sizes.to_numpy(np.int64) * (1 << 44) + numbers.to_numpy(np.int64)
        at = np.maximum(np.searchsorted(starts, wanted, side="right") - 1, 0)
        if not len(starts):
            return pd.DataFrame({"sequence_id": [None] * len(sizes), "offset": [None] * len(sizes)})
        nth = wanted - starts[at]
        sequence = pd.Series(columns["sequence"][at] + nth // columns["each"][at], dtype="Int64")
        offset = pd.Series(columns["offset"][at] + nth % columns["each"][at] * columns["length"][at], dtype="Int64")
        return pd.DataFrame({"sequence_id": sequence.mask(sizes.to_numpy() == 0), "offset": offset.mask(sizes.to_numpy() == 0)})

    numbered = held.withColumn("_number", F.row_number().over(in_task) - 1).join(before_task, ["_size", "_task"])
    result = with_results(numbered, placed(F.col("_size"), F.col("_number") + F.col("_before")), ["sequence_id", "offset"])
    return result.drop(*names, "_number", "_before")


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids with ``end_id``
    appended, cut only where they exceed ``capacity``. All pieces but the first are then
    full. Null texts count as empty; a repeated document gives its pieces each time.
    ``with_ids`` adds ``ids``, each piece's token ids as little-endian unsigned 32-bit numbers."""
    vocabulary = read_tokenizer(tokenizer)
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.binary()} if with_ids else {}

    def as_batch(rows):
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    def cut(batches):
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            rows = []
            for k, t in rows_of(batch):
                ids = np.append(encoder.ids(t), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids), capacity), len(ids)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((k, i, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].tobytes() if with_ids else b"")[: len(kinds)])
                if len(rows) >= AT_ONCE:
                    yield as_batch(rows)
                    rows = []
            yield as_batch(rows)

    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("k"), F.col(f"`{text}`").alias("t"))
    return keyed.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids packed into sequences of 1024."""
    return pack(token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet")))
