"""Words that are one typing error away from a much more frequent one.

Comparing all pairs of words is out of the question, and not needed: of two words that are one
error apart, one error key is the same. A character too many or two swapped ones turn the rare word
into the frequent one itself; a missing character is a frequent word without it; and of words that
differ in one character, the rest and its place are equal. Each key keeps only the most frequent
word, so that a rare word meets one candidate for each of its keys, however many words share it.

Keys are two 64-bit hashes of the changed word, computed from those of its parts, so that the time
and memory that a word takes grow only in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.shipping import ship_by_value
from tally.plans.workspace import stored

ship_by_value(__name__)

#: Shorter words have too many neighbours to be called misspelt.
LEAST_LENGTH = 4
#: How much more frequent the word meant must be.
TIMES = 10

#: Kinds of keys: a whole word, and a word with a character left out. Keys of words that differ in their
#: character at a place have the kind ``REPLACED`` plus that place.
WHOLE, SHORTENED, REPLACED = 0, 1, 2
LETTERS_ONLY = r"\A[\p{L}\p{M}]+\z"

#: Odd factors of the hashes; two words differ in both with near certainty.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Characters of words that a task works on at a time, or one word.
AT_ONCE = 200_000


def error_keys(words: list[str], meant: bool) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Which word each key belongs to, the keys' kinds and their two hashes: of words that may be
    meant by others, or of words that may be misspelt."""
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - starts[owner]
    inner = np.flatnonzero(place < lengths[owner] - 1)
    if meant:
        kinds = [np.full(len(words), WHOLE), np.full(len(codes), SHORTENED), REPLACED + place]
        owners = [np.arange(len(words)), owner, owner]
    else:
        kinds = [np.full(len(words), SHORTENED), np.full(len(codes), WHOLE), REPLACED + place, np.full(len(inner), WHOLE)]
        owners = [np.arange(len(words)), owner, owner, owner[inner]]
    hashes = []
    for factor in FACTORS:
        powers = np.cumprod(np.full(lengths.max(initial=0) + 1, factor, np.uint64))
        values = (codes + np.uint64(1)) * np.uint64(factor)
        values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        terms = values * powers[place]
        upto = np.append(np.uint64(0), np.cumsum(terms))
        whole = upto[starts + lengths] - upto[starts]
        before, behind = upto[:-1] - upto[starts[owner]], upto[(starts + lengths)[owner]] - upto[1:]
        without = before + behind * np.uint64(pow(factor, -1, 1 << 64))
        own = [whole, without, without]
        if not meant:
            a, b = values[inner], values[inner + 1]
            own.append(whole[owner[inner]] + (b - a) * (powers[place[inner]] - powers[place[inner] + 1]))
        hashes.append(np.concatenate(own).view(np.int64))
    return np.concatenate(owners), np.concatenate(kinds), hashes


def keyed(words: DataFrame, meant: bool) -> DataFrame:
    """``place, count, kind, h1, h2``: the keys of ``place, count, word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = (batch[c].to_numpy() for c in ("place", "count"))
            ends = np.cumsum(batch["word"].to_pandas().str.len().to_numpy(int))
            start = 0
            while start < len(places):
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + AT_ONCE, "right")))
                owners, kinds, hashes = error_keys(batch["word"].slice(start, end - start).to_pylist(), meant)
                columns = [places[start:end][owners], counts[start:end][owners], kinds.astype(np.int64), *hashes]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "count", "kind", "h1", "h2"])
                start = end

    return words.select("place", "count", "word").mapInArrow(run, "place long, count long, kind long, h1 long, h2 long")


def misspelt_words(words: DataFrame) -> DataFrame:
    """``word, count, suggestion, suggestion_count`` from distinct ``word, count``: words of at least four
    characters for which another is at least ten times as frequent and one error away (a
    character more, less or different, or two neighbours swapped), with the most frequent such
    word, among equals the first in byte order. Words that don't consist of letters and marks
    alone have no part in it."""
    known = words.filter(F.col("word").rlike(LETTERS_ONLY)).orderBy(F.desc("count"), "word")
    known = stored(known.select(F.monotonically_increasing_id().alias("place"), "word", F.col("count").cast("long").alias("count")), "words")
    best = keyed(known.filter(F.col("count") >= TIMES), True).groupBy("kind", "h1", "h2").agg(F.min(F.struct("place", "count")).alias("best"))
    met = keyed(known.filter(F.length("word") >= LEAST_LENGTH), False).join(best, ["kind", "h1", "h2"])
    found = met.filter(F.col("best.count") >= TIMES * F.col("count")).groupBy("place").agg(F.min("best.place").alias("meant"))
    meant = known.select(F.col("place").alias("meant"), F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"))
    return known.join(found, "place").join(meant, "meant").select("word", "count", "suggestion", "suggestion_count")
