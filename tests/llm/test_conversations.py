"""Conversation repair against trying every sequence of edits. All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from tally.llm import conversations as conv

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(codes):
    """(cost, edits) of every repair with at most two turns put in at a place (one in longer conversations)."""
    for put_in in product(range(3), repeat=len(codes) + 1) if len(codes) < 3 else product((0, 1), repeat=4):
        for edits in product("DKR", repeat=len(codes)):
            names = "".join("I" * n + e for n, e in zip(put_in, (*edits, "")))
            for roles in product("ua", repeat=sum(put_in) + edits.count("R")):
                new, cost, said, left = iter(roles), 3 * sum(put_in), "", iter(codes)
                for e in names:
                    code = next(left) if e != "I" else ""
                    if e == "D":
                        cost += 4
                        continue
                    if code == conv.GONE:
                        break
                    said += code.lower() if e == "K" else next(new)
                    cost += 3 * (e == "R") + 3 * (code.isupper())
                else:
                    if SOUND.fullmatch(said):
                        yield cost, names


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_edits_are_the_cheapest_and_first_by_name(length):
    for codes in product("suaoxSUA" if length < 3 else "suxA", repeat=length):
        assert conv.cheapest_edits("".join(codes)) == min(all_repairs(codes)), codes


def shortest(codes):
    """Least costs and edits from the end, for conversations of any length."""
    best = {0: (0, ""), 1: (6, "II"), 2: (3, "I"), 3: (0, "")}
    for code in reversed(codes):
        here = {}
        for state in range(4):
            here[state] = min((c + best[t][0], n + best[t][1]) for n, c, read, t in conv.ARCS[code][state] if read)
        for _ in range(3):
            here = {s: min(here[s], (3 + here[conv.PUT_IN[s]][0], "I" + here[conv.PUT_IN[s]][1])) for s in here}
        best = here
    return best[0]


def test_long_conversations():
    r = random.Random(4)
    for n in (63, 64, 65, 400, 3000):
        codes = "".join(r.choice("uaua" * 4 + "sxoUAS") for _ in range(n))
        assert conv.cheapest_edits(codes) == shortest(codes)
    assert conv.cheapest_edits("u" * 5000) == shortest("u" * 5000)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 1, "user", "One."), (2, 4, "user", "Two"), (2, 4, "user", "Two"), (2, 5, "assistant", " \t"),
    (3, None, None, None), (3, None, "assistant", "Yes!"), (None, 7, "user", "So?\n"), (None, 9, "assistant", "So."),
    (4, 0, "user", ""), (5, 3, "", "x."), (6, 1, "assistant", "A."), (6, 0, "user", "Q?"),
]


def test_report_and_turns(spark):
    turns = spark.createDataFrame([(*x, "y") for x in ROWS], "conv_id long, turn long, role string, text string, Part string").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in conv.repair_report(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hi.")),
        2: (2, 1, 1, 1, 2, 14, "KRDD", sha("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 1, 7, "DIK", sha("user:", "assistant:Yes!")),
        None: (1, 0, 0, 0, 0, 0, "KK", sha("user:So?\n", "assistant:So.")),
        4: (0, 1, 0, 0, 0, 4, "D", sha("")), 5: (0, 0, 0, 0, 0, 4, "D", sha("")),
        6: (0, 0, 0, 0, 0, 0, "KK", sha("user:Q?", "assistant:A.")),
    }
    plans = conv.plan_repairs(turns)
    rows = conv.repaired_turns(turns, plans).filter("conv = 3").orderBy("place").collect()
    assert [tuple(r) for r in rows] == [(3, 0, "user", "", "I"), (3, 1, "assistant", "Yes!", "K")]


def test_no_turns_at_all(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conv.repair_report(none).collect() == []


def test_other_names_and_types(spark):
    turns = spark.createDataFrame([("a", 1, "user", "Q?"), ("a", 2, "assistant", "x" * 300_000)], "chat string, n int, who string, said string")
    [row] = conv.repair_report(turns, "chat", "n", "who", "said").collect()
    assert (row["chat"], row["cost"], row["audit"], row["truncated"]) == ("a", 3, "KK", 1)
