"""Token store and packing, against whole-text encoding and exhaustive search."""

import itertools
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm import packing, token_store
from tally.llm.tokens import Encoder, read_tokenizer

TEXTS = [
    (5, "Hello world, hello  again.\n\nIt's"), (3, None), (9, ""), (7, "a" * 5000), (2, "word " * 3000), (1, "Ünïcode 漢字 \x1c  \n <|endoftext|> x"),
    (11, "Hello world, hello  again.\n\nIt's"), (12, "tail"),
]


@cache
def one_encoder():
    return Encoder(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return one_encoder()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 's\n\t\r\x1c\x85\xa0　é1,.!漢<|"), max_size=20))
def test_pieces_give_the_ids_of_the_whole_text(text):
    e = one_encoder()
    assert e.ids(text).tolist() == e.tokenizer.encode(text, add_special_tokens=False).ids


def whole(encoder, text, end):
    ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [end]
    return ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_store_round_trip(spark, out_dir, encoder):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in TEXTS], "doc_id long, text string, shard string, length int").repartition(3)
    path = f"{out_dir}/store"
    token_store.write_store(docs, path)
    keys = docs.selectExpr("doc_id as key", "0 as copy").union(spark.createDataFrame([(77, 0), (5, 1)], "key long, copy int"))
    got = {r["key"]: r["ids"] for r in token_store.read_ids(spark, path, keys).collect()}
    assert got == {k: whole(encoder, t, 0) for k, t in TEXTS}


def test_store_keeps_repeated_and_null_keys(spark, out_dir, encoder):
    rows = [(4, "b"), (4, "a"), (4, "a"), (None, "n"), (6, None)]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), f"{out_dir}/s")
    keys = spark.createDataFrame([(4, 0), (4, 1), (4, 2), (4, 3), (None, 0), (6, 0)], "key long, copy int")
    got = {(r["key"], r["copy"]): r["ids"] for r in token_store.read_ids(spark, f"{out_dir}/s", keys).collect()}
    want = {(4, 0): "a", (4, 1): "a", (4, 2): "b", (token_store.NULL_KEY, 0): "n", (6, 0): ""}
    assert got == {k: whole(encoder, t, 0) for k, t in want.items()}


def test_store_of_an_empty_table(spark, out_dir):
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), f"{out_dir}/s")
    assert token_store.locate(spark, f"{out_dir}/s", spark.createDataFrame([(1, 0)], "key long, copy int")).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    import pandas as pd

    n = 5000
    places = pd.DataFrame({"part": 0, "key": np.arange(n) * 7, "copy": 0, "shard": 1, "block": 2, "offset": np.arange(n), "length": 3})
    part = token_store.index_part(places)
    assert len(part["slots"][0]) == n * token_store.SLOT.itemsize
    found = token_store.find_in_part(places[["key", "copy"]], part)
    assert (found["offset"].to_numpy() == np.arange(n)).all()
    assert len(token_store.find_in_part(pd.DataFrame({"key": np.arange(n) * 7 + 1, "copy": 0}), part)) <= 1


def test_stored_digests_over_the_documents(spark, data_dir, encoder):
    docs = sorted(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    want, start = [], 0
    for k, t in docs:
        ids = whole(encoder, t, 0)
        want.append((k, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_store.stored_token_digests(spark, f"{data_dir}/sf0.001").collect())) == want


def fewest(sizes, capacity):
    """The least number of sequences, by trying all assignments."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= sizes[i] and rooms[j] not in rooms[:j]:
                place(i + 1, rooms[:j] + [rooms[j] - sizes[i]] + rooms[j + 1 :])
        place(i + 1, rooms + [capacity - sizes[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_dominance_loses_no_sequence(sizes):
    counts = np.bincount(sizes, minlength=13)[:13].astype(np.int64)
    fixed = packing.reduce_by_dominance(counts)
    rest = [s for s in range(12, 0, -1) for _ in range(counts[s])]
    assert all(sum(content) <= 12 for _, content in fixed)
    assert sum(n for n, _ in fixed) + fewest(rest, 12) == fewest(sorted(sizes, reverse=True), 12)


def check_packing(rows, capacity):
    """rows: (sequence_id, offset, length); no gaps, no overlaps, nothing too long."""
    for _, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        at = 0
        for _, offset, length in group:
            assert offset == at
            at += length
        assert at <= capacity


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=300))
def test_plan_places_each_piece_once(sizes):
    counts = np.bincount(sizes, minlength=41)[:41]
    rows = []
    places = packing.plan(counts).to_dict("records")
    for size in range(1, 41):
        mine = [p for p in places if p["length"] == size]
        for n in range(counts[size]):
            p = [p for p in mine if p["first"] <= n][-1]
            rows.append((p["sequence"] + (n - p["first"]) // p["each"], p["offset"] + (n - p["first"]) % p["each"] * size, size))
    assert len(rows) == len(sizes)
    check_packing(rows, 40)


def test_pack_odd_rows(spark):
    rows = [(1, 5), (2, 5), (3, None), (4, 0), (5, 11), (6, 10), (7, 5), (8, 5)]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "id long, length int, OFFSET string")
    got = {r["id"]: r for r in packing.pack(df, 10).collect()}
    assert {k for k, r in got.items() if r["sequence_id"] is None} == {3, 4, 5}
    placed = [(r["sequence_id"], r["offset"], r["length"]) for r in got.values() if r["sequence_id"] is not None]
    check_packing(placed, 10)
    assert len({r[0] for r in placed}) == 3
    assert packing.pack(df.limit(0), 10).count() == 0


def test_packed_documents(spark, data_dir, encoder):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = packing.packed_documents(spark, f"{data_dir}/sf0.001").collect()
    check_packing([(r["sequence_id"], r["offset"], r["length"]) for r in got], 1024)
    assert len({r["sequence_id"] for r in got}) <= -(-sum(r["length"] for r in got) // 1024) + 1
    pieces = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got}
    want = {}
    for k, t in docs:
        ids = whole(encoder, t, 2)
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)] if len(ids) > 1024 else [0, len(ids)]
        want |= {(k, i): (a, b - a, crc(ids[a:b])) for i, (a, b) in enumerate(itertools.pairwise(cuts))}
    assert pieces == want
