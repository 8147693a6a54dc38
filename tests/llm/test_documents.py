"""Near-duplicates, passages, secrets, fingerprints and licences against plain versions."""

import base64
import bz2
import gzip
import hashlib
import random
import re
from itertools import combinations
from urllib.parse import quote

import numpy as np
import pytest
import xxhash

from tally.llm import decontaminate, fuzzy_hash, licenses, secrets, simhash


def plain_simhash(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over at most four differing bits, from all pairs."""
    label = {k: k for k, _ in prints}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in combinations(prints, 2):
            if (x ^ y).bit_count() <= 4 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_near_duplicates_match_all_pairs(spark, data_dir):
    r = random.Random(3)
    base = [r.choice("abcdefgh") * r.randint(1, 4) for _ in range(400)]
    near = [" ".join(w if r.random() > 0.004 else "new" for w in base) for _ in range(60)]
    odd = [None, "", "  \n", "One TWO", "one two", "É x \x1c y z"]
    table = [x["text"] for x in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    docs = [(i * 3 + 1, t) for i, t in enumerate(near + odd + table)]
    df = spark.createDataFrame([*docs, (None, "one two")], "doc_id long, text string")
    got = simhash.near_duplicates(df.repartition(5)).collect()
    prints = [(k, plain_simhash(t)) for k, t in docs]
    want = plain_components(prints)
    assert {x["doc_id"]: (x["fingerprint"], x["component_id"]) for x in got if x["doc_id"] is not None} == {k: (f"{p:016x}", want[k]) for k, p in prints}
    assert [x["component_id"] for x in got if x["doc_id"] is None] == [None] and len(got) == len(docs) + 1
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_links_join_all_fingerprints_in_reach(spark):
    r = random.Random(8)
    prints = {r.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:20]:
        for _ in range(12):
            prints.add(p := p ^ sum({1 << r.randrange(64) for _ in range(r.randint(1, 5))}))
    rows = [(k, p) for k, p in enumerate(sorted(prints))]
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), k) for k, p in rows], "print long, node long")
    pairs = np.array([tuple(x) for x in simhash.link_fingerprints(df).collect()])
    labels = simhash.components_within(pairs, len(rows))
    assert dict(enumerate(labels.tolist())) == plain_components(rows)


def test_passages_found_in_any_order(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    item = [r.choice(words) for _ in range(60)]
    filler = lambda n: [r.choice(words) for _ in range(n)]
    turned = item[40:] + filler(5) + item[20:40] + item[:20]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    docs = [
        (1, " ".join(filler(200) + item + filler(50))), (2, " ".join(turned).upper().replace(" ", ", ")), (3, " ".join(filler(500))), (4, None), (5, ""),
        (6, " ".join(item[:40] + filler(100))), (7, " ".join(changed)), (8, " ".join((filler(3) + item) * 300)), (None, " ".join(item)),
    ]
    benchmark = [(10, " ".join(item)), (11, None), (12, "too short an item"), (13, " ".join(filler(30)))]
    found = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    ).collect()
    assert sorted((x["doc_id"] or 0, x["item_id"]) for x in found) == [(0, 10), (1, 10), (2, 10), (7, 10), (8, 10)]
    assert {x["doc_id"]: round(x["coverage"], 3) for x in found}[2] == 1.0


def test_tiles_equal_plain_greedy_tiling():
    def plain(item, doc):
        used_i, used_d, total = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for i in range(len(item)):
                for d in range(len(doc)):
                    n = 0
                    while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in used_i and d + n not in used_d:
                        n += 1
                    best = max(best, (n, -i, -d))
            if best[0] < decontaminate.RUN:
                return total
            n, i, d = best[0], -best[1], -best[2]
            used_i |= set(range(i, i + n))
            used_d |= set(range(d, d + n))
            total += n

    r = random.Random(6)
    for _ in range(60):
        item = [r.randint(1, 3) for _ in range(r.randint(5, 25))]
        doc = [r.randint(0, 3) for _ in range(10)] + item[r.randrange(5) :] + item[: r.randint(5, 12)]
        tiles = decontaminate.tile(np.array(item), np.array(doc))
        assert tiles[0][2] >= max(n for _, _, n in tiles)
        assert all(item[i : i + n] == doc[d : d + n] for i, d, n in tiles)
        assert abs(sum(n for _, _, n in tiles) - plain(item, doc)) <= 4  # ties may part differently


def test_texts_that_share_much_with_many_items(spark):
    r = random.Random(5)
    start = "Answer the following question with one of the words below:"
    items = [(i, f"{start} " + " ".join(f"q{r.randrange(10**6)}" for _ in range(20))) for i in range(10_000)]
    same = [(-1, "0 " * 200)]
    docs = [(1, f"{start} nothing " * 200), (2, "0 " * 1_000_000), (3, f"so: {items[77][1]}"), (4, "0 " * 150)]
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + same, "item_id long, text string"))
    assert sorted((x["doc_id"], x["item_id"]) for x in found.collect()) == [(2, -1), (3, 77)]


def test_words_of_all_scripts(spark):
    pairs = [("“What’s the capital of France?” she asked", "so: what's the capital of france - she asked"), ("世界上最高的山是什麼？", "問題：「世界上最高的山是什麼」。")]
    for item, text in pairs:
        docs, items = (spark.createDataFrame([(1, t)], f"{k} long, text string") for k, t in (("doc_id", text), ("item_id", item)))
        assert decontaminate.find_passages(docs, items).count() == 1
        assert decontaminate.find_passages(docs.limit(0), items).count() == decontaminate.find_passages(docs, items.limit(0)).count() == 0


# All credentials are made up for the test.
SECRET = 'password = "hunter2hunter2"'


def test_secrets_in_nested_layers():
    nested = SECRET
    for wrap in (
        lambda s: base64.b64encode(s.encode()).decode(), lambda s: quote("é" + s, safe=""), lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s), lambda s: base64.urlsafe_b64encode(bz2.compress(s.encode())).decode(),
    ):
        text = f"see é {wrap(SECRET)} end"
        base, spans = secrets.find_secrets(text)
        assert base == [] and len(spans) == 1
        start, kind, end = spans[0]
        assert kind == 0 and text.index(" é ") + 3 <= start < end <= text.index(" end")
        nested = wrap(nested)
    assert secrets.find_secrets(f"x {nested} y")[1]
    exact = "a " + quote(SECRET)
    (start, _, end), = secrets.find_secrets(exact)[1]
    assert exact[start:end] == quote('password = "hunter2hunter2')


def test_escapes_nested_very_deep():
    prose = "".join(random.Random(1).choices("etaoins ,.", k=500_000))
    for depth in (1, 5, 1000, 20_000):
        text = f"{prose} password%{'25' * depth}3Dhunter2hunter2 {prose}"
        spans = secrets.find_secrets(text)[1]
        assert (500_001, 0, 500_001 + 9 + 2 * depth + 16) in spans
    turned = "="
    for i in range(200):
        turned = "".join(f"%{ord(c):02x}" if c in "%\\=" else c for c in turned) if i % 2 else turned.replace("%", "\\u0025").replace("=", "\\u003d")
    assert secrets.find_secrets(f"password{turned}hunter2hunter2")[1] == [(0, 0, 22 + len(turned))]


def test_base_forms_over_the_documents(spark, data_dir):
    """The open secrets of whole texts, by the rules as they are stated."""
    forms = [
        (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32),
    ]
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    some = 0
    for r in secrets.add_secrets(docs).collect():
        want = sorted((m.start(), k, m.end()) for k, (form, group, least) in enumerate(forms) for m in re.finditer(form, texts[r["doc_id"]]) if len(m[group]) >= least)
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in want)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        some += len(want)
    assert some
    assert secrets.add_secrets(docs.limit(0)).count() == 0


def test_every_copy_of_an_encoded_secret_is_found():
    for data in (SECRET.encode(), gzip.compress(SECRET.encode())):
        code = base64.b64encode(data).decode()
        spans = secrets.find_secrets(f"{code} and {code}")[1]
        assert len(spans) == 2 and spans[0][2] <= len(code) < spans[1][0]


def test_secrets_in_wrapped_joined_and_large_codes():
    def code(data):
        return base64.b64encode(data).decode()

    data, half = SECRET.encode(), len(SECRET) // 2
    wrapped = base64.encodebytes(b"." * 45 + data + b"." * 60).decode()
    packed = base64.encodebytes(gzip.compress(str(random.Random(3).choices(range(1000), k=99)).encode() + data)).decode()
    members = gzip.compress(data[:half]) + gzip.compress(data[half:])
    for text in (
        wrapped, base64.encodebytes(b"." * 40 + data).decode(), packed, packed.replace("\n", "\r\n> "), packed.replace("\n", "\\n"),
        "io/cb/" + code(data), "a-b_c/" + code(gzip.compress(data)), code(members), code(b"\x1b[31m" + data), code(b"\xff" + data),
        code(gzip.compress(bytes(65 << 20) + data)),
    ):
        base, spans = secrets.find_secrets(f"é {text} end")
        assert base == [] and [k for _, k, _ in spans] == [0], text[:80]
        assert 2 <= spans[0][0] < spans[0][2] <= 2 + len(text)
    (start, _, end), = secrets.find_secrets("io/cb/" + code(data))[1]
    assert (start, end) == (6, 6 + -(-4 * (len(data) - 1) // 3))


def test_pieces_part_no_secret_and_no_code(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    r = random.Random(4)
    inner = gzip.compress(r.randbytes(3000) + SECRET.encode())
    for n in range(0, 1500, 97):
        for hidden in (SECRET.encode(), base64.b64encode(b"." * 2000 + SECRET.encode()), inner):
            packed = base64.b64encode(gzip.compress(b"(x) " * (n // 4) + hidden + b" (y)" * 900)).decode()
            assert [k for _, k, _ in secrets.find_secrets(packed)[1]] == [0]


def test_secret_rules_and_redaction(spark):
    rows = [
        (1, f"x {SECRET} y"), (2, "TOKEN:short token=12345678"), (3, "AKIA123 AKIA123456789012X"), (4, "f" * 31 + " " + "0" * 32 + "g"), (5, None), (6, ""),
        (7, "api_key='aaaaaaaa' ſecret=aaaaaaaaa"), (8, "%" * 40000), (9, "QUJD" * 30000),
    ]
    df = spark.createDataFrame([(*r, 7, "s") for r in rows], "doc_id long, text string, n_chars long, SPANS string")
    got = {r["doc_id"]: r for r in secrets.add_secrets(df).collect()}
    assert got[1]["spans"] == "assign:2:28" and got[2]["spans"] == "assign:12:26" and got[3]["spans"] == "access:8:25"
    assert got[4]["spans"] == "hex:32:64" and got[7]["spans"] == "assign:0:17"
    assert [got[k]["base_sha256"] for k in (5, 6)] == [hashlib.sha256(b"").hexdigest()] * 2
    clean = {r["doc_id"]: r for r in secrets.redact(df).collect()}
    assert clean[1]["text"] == 'x [secret]" y' and clean[1]["n_chars"] == 13
    assert clean[5]["text"] is None and clean[8]["text"] == "%" * 40000 and clean[8]["n_chars"] == 7


def test_fingerprints_follow_edits_and_order(spark):
    r = random.Random(2)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(2000)]
    texts = [" ".join(r.choice(words) for _ in range(n)) for n in (3000, 40, 400, 150, 900, 20000)]
    docs = [(i * 2, t) for i, t in enumerate([*texts, None, "", texts[2], "é漢" * 50, "a" * 50000])]
    got = sorted(fuzzy_hash.compare_with_next(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect())
    assert [g["doc_id"] for g in got] == [k for k, _ in docs]
    for (_, t), (_, after), row in zip(docs, docs[1:] + docs[:1], got):
        t, after = t or "", after or ""
        q = len(t) // 4
        edited = t[: len(t) - q] + after[:q]
        assert row["n_chars"] == len(t) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fuzzy_hash.fingerprint(t.encode()) and row["edited_fingerprint"] == fuzzy_hash.fingerprint(edited.encode())
        assert row["near_next"] == fuzzy_hash.likeness(row["fingerprint"], fuzzy_hash.fingerprint(after.encode()))
    assert all(g["near_edited"] > 0.5 for g in got[:6]) and all(g["near_next"] < 0.3 for g in got[:5])
    assert got[2]["fingerprint"] == got[8]["fingerprint"]
    one = fuzzy_hash.compare_with_next(spark.createDataFrame(docs[:1], "doc_id long, text string")).collect()
    assert one[0]["near_next"] == 1.0
    assert fuzzy_hash.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rolling_hash_sees_seven_bytes():
    data = np.frombuffer(bytes(range(40)) + b"0123456789" + bytes(9) + b"0123456789", np.uint8)
    hashes = fuzzy_hash.rolling(data)
    assert (hashes[46:50] == hashes[65:69]).all() and hashes[45] != hashes[64]


@pytest.mark.parametrize(("name", "wordings"), licenses.TEMPLATES.items())
def test_each_licence_is_told_apart(name, wordings):
    scanner = licenses.Scanner()
    for w in wordings:
        text = f"Words before.\n\n{w}\nand words after it"
        found = scanner.find(text)
        assert [x[0] for x in found] == [name]
        assert text[found[0][1] : found[0][2]] in w


@pytest.mark.parametrize(("name", "wordings"), licenses.TEMPLATES.items())
def test_licences_in_running_prose(name, wordings):
    r = random.Random(name)
    words = "the river carried old boats past quiet villages while people told stories about winter and bread near a market".split()
    scanner = licenses.Scanner()
    for w in wordings:
        for n in (10, 40, 90, 400):
            before, after = (" ".join(r.choices(words, k=n + r.randrange(9))) for _ in range(2))
            text = f"{before} {w} {after}"
            (found,) = scanner.find(text)
            assert found[0] == name and text[found[1] : found[2]] in w


def test_edited_licence_before_an_exact_copy():
    mit = licenses.TEMPLATES["MIT"][2]
    edited = mit.replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace("to deal in", "to trade in")
    for texts in ([edited, mit], [edited, mit, edited], [mit, edited, edited, mit]):
        found = licenses.Scanner().find("\n".join(texts))
        assert [x[0] for x in found] == ["MIT"] * len(texts)


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"), ("License: GPLv3", "GPL-3.0"), ("Released under the 3-clause BSD license.", "BSD-3-Clause"),
        ("It is distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("free under the GPL v2, as ever", "GPL-2.0"),
        ("made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"), ("a licence to kill", None),
        ("They renewed the license. MIT researchers were glad.", None), ("under the GPL version 4", None), ("the license number 2.0", None),
    ],
)
def test_short_statements(text, name):
    found = licenses.Scanner().find(f"Some words come first. {text} And some more.")
    assert [x[0] for x in found] == ([name] if name else [])


def test_own_templates(spark):
    # A made-up licence.
    templates = {"Acme-1": ["You may use this work under the Acme terms 1."]}
    docs = spark.createDataFrame([(1, "By permission: you may use this work under the Acme terms 1."), (2, "Released under the MIT License.")], "doc_id long, text string")
    found = licenses.find_licenses(docs, templates=templates, telling=frozenset(["acme"])).collect()
    assert [(x["doc_id"], x["license"]) for x in found] == [(1, "Acme-1")]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_licence_rows(spark):
    mit = licenses.TEMPLATES["MIT"][2].replace("copies", "all copies", 1)
    rows = [
        (1, f"{mit}\n\nLicensed under CC BY 4.0."), (2, "Licensed under the Apache License, Version 3.0."), (3, None), (4, ""), (5, "a licence to kill"),
        (6, "license " * 20000), (None, "Released under the MIT License."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x["doc_id"] or 0, x["license"]) for x in found) == [(0, "MIT"), (1, "CC-BY-4.0"), (1, "MIT")]
