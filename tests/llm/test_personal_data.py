"""Personal data by form, against Python's own reading of the forms, and by pattern."""

import hashlib
import re

from tally.llm.personal_data import find_personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    out = []
    for kind, (name, form) in enumerate(zip(("email", "ip", "card", "phone"), (EMAIL, IP, CARD, PHONE))):
        for m in form.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": name == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[name]
            if good:
                out.append((m.start(), kind, m.end(), name))
    out.sort()
    listed = ",".join(f"{n}:{a}:{b}" for a, _, b, n in out)
    return [sum(x[1] == k for x in out) for k in range(4)], hashlib.sha256(listed.encode()).hexdigest(), listed


# All addresses and numbers are made up for the test.
ODD = [
    None, "", "é x@y.zz 漢 a@b.c_d@e.fg", "a@b.c.d@e.f", "@x.y a@b a@.c a@b..c", "1.2.3.4.5 1.2.3.4.5.6.7.8 300.1.2.3 0001.2.3.4", "1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111 1111 1111 11112222", "12 34 5 6", "+1 (988) 555-2485 +49 30.1234-5 +1", "+1 +2 345678901 (",
    "x" * 30000, "1" * 30000, "1.2." * 5000, "a.b@" * 3000, "+1 " + " " * 5000, "𝒳 𝒳 q.r@s.tu 𝒳 10.0.0.1", "4111111111111111+4111111111111111",
]


def test_forms_match_python(spark, data_dir):
    docs = [(i, t) for i, t in enumerate(ODD)] + [(None, "a@b.cd"), (3, "a@b.cd")]
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").selectExpr("doc_id + 1000", "text").collect()
    docs += [tuple(r) for r in table]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, row string").repartition(4)
    got = find_personal_data(df).collect()
    want = [(k, *n, sha) for k, (n, sha, _) in ((k, expected(t)) for k, t in docs)]
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(map(repr, want))
    listed = {(r["doc_id"], r["base_sha256"]): r["spans"] for r in got}
    for k, t in docs:
        _, sha, base = expected(t)
        assert set(filter(None, base.split(","))) <= set(listed[k, sha].split(","))


def test_patterns_lead_to_unseen_identifiers(spark):
    docs = [f"Please note contact: user{i}@mail.example today" for i in range(6)]
    docs += ["more contact: QX-55-1234, thanks", "the ledger says QX-55-1234 again", "model AB-99-5555 is the best", "the model is the model"]
    docs += [f"the thing user{i}@mail.example" for i in range(6)] + ["the 2024-11-05 list and the rest of the the the the the the the the the"]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()}
    assert got[6] == "id:14:24" and got[7] == "id:16:26"
    assert got[8] == got[9] == got[16] == ""


def test_attached_labels_and_long_chains(spark):
    # All addresses and numbers are made up for the test.
    docs = ["mail:QX-55-1234", "the ledger says QX-55-1234 again", 'say "ssn":"123-45-6789" or', "at 00:1A:2B:33:4D:5E or http://x.example/12345"]
    docs += [f"write mail:user{i}@mail.example or" for i in range(6)] + [f'"ssn":"user{i}@mail.example"' for i in range(6)]
    docs += [f"the {word}:user{i}@mail.example" for i in range(3) for word in ("seldom",)] + ["seldom:x"] * 9 + ["seldom:ZZ-77-4321"]
    chain = "abcdefgh"
    docs += [f"step{c}={c}{i}-{n}0000" for n, c in enumerate(chain) for i in "xyz"]
    docs += [f"step{c}={b}{i}-{n}0000" for n, (b, c) in enumerate(zip(chain, chain[1:])) for i in "xyz"]
    docs += [f"stepa=user{i}@mail.example" for i in range(3)]
    got = [r["spans"] for r in sorted(find_personal_data(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect())]
    assert got[:4] == ["id:5:15", "id:16:26", "id:11:22", ""]
    assert got[docs.index("seldom:ZZ-77-4321")] == ""
    assert all(s for d, s in zip(docs, got) if d.startswith("step"))


def test_long_words_and_wide_gaps_introduce(spark):
    # All addresses and numbers are made up for the test.
    word, gap = "w" * 3000, " " * 2000
    docs = [f"{word}{gap}user{i}@mail.example" for i in range(4)] + [f"see {word}{gap}is{gap}QX-55-1234", "is " * 50000 + "10.0.0.1", "number is 10.0.0.1"]
    got = [r["spans"] for r in sorted(find_personal_data(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect())]
    assert got[4] == f"id:{4 + 3000 + 2000 + 2 + 2000}:{4 + 3000 + 2000 + 2 + 2000 + 10}"
    assert got[5:] == ["ip:150000:150008", "ip:10:18"]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
