"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over the last seven bytes of a text. Where its value meets a condition
that depends on the block size, a piece ends; each piece gives one character of the
signature. Since an edit only moves the piece boundaries near it, similar texts have
similar signatures. The block size grows with the text, so that a signature has 32
to 64 characters for all but short texts, and a second signature at twice the block
size lets texts of somewhat different length be compared, by edit distance.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.columns import rows_of
from tally.plans.workspace import scratch

WINDOW, SMALLEST_BLOCK, LONGEST = 7, 3, 64
FACTOR = np.uint32(0x01000193)
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Signatures of unrelated texts hardly ever share this many characters in a row.
COMMON = 4

RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def rolling(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: a polynomial in the last seven of them."""
    value = np.zeros(len(data), np.uint32)
    wide = data.astype(np.uint32) + np.uint32(1)
    for back in range(WINDOW - 1, -1, -1):
        value *= FACTOR
        if back < len(data):
            value[back:] += wide[: len(data) - back]
    return value ^ (value >> np.uint32(15))


def signature(raw: bytes, ends: np.ndarray) -> str:
    cuts = [0, *(ends + 1).tolist()]
    if cuts[-1] < len(raw):
        cuts.append(len(raw))
    return "".join([DIGITS[zlib.crc32(raw[a:b]) & 63] for a, b in zip(cuts, cuts[1:], strict=False)])


def fingerprint(raw: bytes, hashes: np.ndarray | None = None) -> str:
    """``block size:signature:signature at twice the block size`` of a text's bytes."""
    hashes = rolling(np.frombuffer(raw, np.uint8)) if hashes is None else hashes
    block = SMALLEST_BLOCK
    while block * LONGEST * 4 < len(raw):
        block *= 2
    ends = np.flatnonzero(hashes % np.uint32(block) == block - 1)
    while len(ends) < LONGEST // 2 and block > SMALLEST_BLOCK:
        block //= 2
        ends = np.flatnonzero(hashes % np.uint32(block) == block - 1)
    while len(ends) >= LONGEST and 2 * block < 1 << 32:
        block *= 2
        ends = ends[hashes[ends] % np.uint32(block) == block - 1]
    double = ends[hashes[ends] % np.uint64(2 * block) == 2 * block - 1]
    return f"{block}:{signature(raw, ends)}:{signature(raw, double)}"


def alike(a: str, b: str) -> float:
    """Likeness of two signatures: 1 less their edit distance (insertions and deletions)
    over their joint length; 0 if they have no four characters in a row in common."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    if min(len(a), len(b)) >= COMMON:
        grams = {a[i : i + COMMON] for i in range(len(a) - COMMON + 1)}
        if not any(b[i : i + COMMON] in grams for i in range(len(b) - COMMON + 1)):
            return 0.0
    # Longest common subsequence, a row of the table at a time as the bits of a number.
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & at.get(c, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 0 where their block sizes aren't compatible
    (equal, or one twice the other)."""
    if a == b:
        return 1.0
    (x, x1, x2), (y, y1, y2) = a.split(":"), b.split(":")
    if int(x) == int(y):
        return max(alike(x1, y1), alike(x2, y2) if min(len(x2), len(y2)) >= COMMON else 0.0)
    if int(x) == 2 * int(y):
        return alike(x1, y2)
    return alike(x2, y1) if int(y) == 2 * int(x) else 0.0


def compared(key: int | None, text: str, own: tuple, following: str, following_print: str) -> tuple:
    """A document's result row. ``own``: its bytes, rolling hashes and fingerprint."""
    raw, hashes, name = own
    replaced = len(text) // 4
    kept = len(text[: len(text) - replaced].encode())
    edited = raw[:kept] + following[:replaced].encode()
    begin = max(0, kept - WINDOW + 1)
    tail = rolling(np.frombuffer(edited[begin:], np.uint8))[kept - begin :]
    edited_name = fingerprint(edited, np.concatenate([hashes[:kept], tail]))
    return key, len(text), hashlib.sha256(edited).hexdigest(), name, edited_name, likeness(name, edited_name), likeness(name, following_print)


def prepared(text: str) -> tuple:
    raw = text.encode()
    hashes = rolling(np.frombuffer(raw, np.uint8))
    return raw, hashes, fingerprint(raw, hashes)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of each document, and how like it is to that of the document
    after an edit and to that of the next document.

    The edit replaces the last quarter of the characters by as many from the start of
    the next document by ``key``, or all it has; the first one follows the last. Null
    texts count as empty, null keys come first, and documents with equal keys stand in
    the order of their texts.

    Sorted tasks hold each document beside the next, save the last one of each task:
    its text is stored with the results, as is each task's first, and a second, small
    step joins these.
    """
    spark, path = docs.sparkSession, scratch(docs.sparkSession, "fingerprints")
    names = [f.split()[0] for f in RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def table(rows: list[tuple], more: dict[str, pa.DataType]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * (len(names) + len(more))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*kinds, *more.values()], strict=True)], names=[*names, *more])

    def in_order(batches):
        from pyspark import TaskContext

        part, last, head = TaskContext.get().partitionId(), None, None
        more = {"part": pa.int32(), "head": pa.string(), "tail": pa.string()}
        for batch in batches:
            rows = []
            for k, t in rows_of(batch):
                t = t or ""
                own = prepared(t)
                if last is None:
                    head = t
                else:
                    rows.append((*compared(*last, t, own[2]), part, head, None))
                    head = None
                last = k, t, own
            yield table(rows, more)
        if last is not None:
            yield table([(last[0], len(last[1]), None, last[2][2], None, None, None, part, head, last[1])], more)

    def across(batches):
        for batch in batches:
            rows = [compared(r["doc_id"], r["tail"], prepared(r["tail"]), r["head"], r["next_print"]) for r in batch.to_pylist()]
            yield table(rows, {})

    keyed = docs.select(F.col(f"`{key}`").cast("long").alias("k"), F.col(f"`{text}`").alias("t"))
    more = ", part int, head string, tail string"
    keyed.repartitionByRange("k").sortWithinPartitions("k", "t").mapInArrow(in_order, RESULT + more).write.parquet(path)
    stored = spark.read.parquet(path)
    parts = sorted(r["part"] for r in stored.filter("head is not null").select("part").collect())  # one number for each task
    follows = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next int")
    heads = stored.filter("head is not null").select(F.col("part").alias("next"), "head", F.col("fingerprint").alias("next_print"))
    tails = stored.filter("tail is not null").select("doc_id", "tail", "part").join(follows, "part").join(heads, "next")
    return stored.filter("tail is null").select(names).union(tails.select("doc_id", "tail", "head", "next_print").mapInArrow(across, RESULT))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next one."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
