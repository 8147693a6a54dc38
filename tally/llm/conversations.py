"""Repairing the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Damaged ones have turns that are blank, repeated, cut short,
missing or under the wrong role. Edits mend them, each at a cost: a turn is kept (0),
given the role that may stand there (3) or deleted (4, the only choice for blank and
repeated turns), and an empty turn is inserted (3). A turn cut short adds 3 unless deleted.

The choices form a lattice: a node for each number of turns read and state of the
grammar, an arc for each edit. The auction algorithm finds its shortest path: a path grows
from the start along the arcs that are cheapest at the prices of their ends; where none
matches a node's own price, that price rises and the path draws back. Prices only
rise and end as exact costs to the goal, so that the arcs whose price difference equals
their cost are those of the cheapest repairs, of which the first by name is taken.

Only a short code of each turn is needed for this. Texts are shuffled once, to meet their
conversation's edits, and stream through the tasks: of a conversation, a task holds a few
bytes for each turn, however long its texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tally.llm.columns import rows_of
from tally.plans.workspace import stored

DELETE, INSERT, RETITLE = 4, 3, 3
CUT_SHORT = 3

#: States of the grammar: nothing yet, behind a system, a user and an assistant turn.
STATES = 4
#: The state that a role leads to, by its initial.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state behind the one role that can be put in at each state.
PUT_IN = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}

#: Codes of a turn: its role's initial, a capital if cut short, or GONE if it must be deleted.
GONE, OTHER, END = "x", "o", "."
#: Turns whose prices are settled at a time.
STRETCH = 64

FAULTS = ("blank", "duplicate", "truncated", "illegal")
#: Rows that a task hands on at a time.
AT_ONCE = 256


def arcs(code: str) -> list[list[tuple[str, int, int, int]]]:
    """The edits at a turn of this code, by state: name, cost, turns read, next state."""
    out = []
    for state in range(STATES):
        edits = [("I", INSERT, 0, PUT_IN[state])]
        if code == END:
            edits += [("", 0, 1, 0)] if state in (0, 3) else []
        else:
            more = CUT_SHORT if code.isupper() else 0
            edits.append(("D", DELETE, 1, state))
            if code != GONE:
                edits.append(("R", RETITLE + more, 1, PUT_IN[state]))
                if (state, code.lower()) in FOLLOWS:
                    edits.append(("K", more, 1, FOLLOWS[state, code.lower()]))
        out.append(sorted(edits))
    return out


ARCS = {code: arcs(code) for code in ("s", "u", "a", OTHER, "S", "U", "A", OTHER.upper(), GONE, END)}


@lru_cache(maxsize=10_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits' initials in order. Of
    equally cheap repairs, the one whose initials come first in ASCII order."""
    turns = codes + END
    goal = STATES * len(turns)
    price, exact = [0] * (goal + 1), bytearray(goal + 1)
    exact[goal] = True

    def ahead(node: int) -> list[tuple[str, int, int]]:
        at, state = divmod(node, STATES)
        return [(name, cost, STATES * (at + read) + then) for name, cost, read, then in ARCS[turns[at]][state]]

    def settle(start: int) -> None:
        """Raise prices until those on a path from ``start`` to the goal are exact."""
        path = [start]
        while not exact[path[-1]]:
            least, to = min((cost + price[to], to) for _, cost, to in ahead(path[-1]))
            if price[path[-1]] < least:
                price[path[-1]] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            exact[node] = True

    # Stretch by stretch from the end, so that prices start close to their final values:
    # no repair is cheaper than the least that each turn costs by itself.
    for first in range(len(codes) // STRETCH * STRETCH, -1, -STRETCH):
        last = min(first + STRETCH, len(turns))
        bound = min(price[STATES * last : STATES * last + STATES])
        for at in range(last - 1, first - 1, -1):
            bound += DELETE if turns[at] == GONE else CUT_SHORT if turns[at].isupper() else 0
            price[STATES * at : STATES * at + STATES] = [bound] * STATES
        for state in range(STATES):
            settle(STATES * first + state)

    node, names = 0, []
    while node != goal:
        for name, cost, to in ahead(node):
            if price[node] == cost + price[to]:
                settle(to)  # the price of a dead end rises, and its arc is no longer tight
                if price[node] == cost + price[to]:
                    names.append(name)
                    node = to
                    break
    return price[0], "".join(names)


def in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, part, turn, role, mark, text`` of each turn. ``mark`` identifies the text, and
    orders turns of one number and role."""
    names = {"conv": conversation, "turn": turn, "role": role, "text": text}
    rows = turns.select(*[F.col(f"`{c}`").alias(n) for n, c in names.items()])
    return rows.select("conv", F.lit(1).alias("part"), "turn", "role", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("mark"), "text")


def by_conversation(rows: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``each`` applied to the rows of every conversation in turn, those of part 0 first.
    It yields rows of ``schema``, which the conversation's id (``conv``) is added to. Rows
    stream through; a conversation's results follow each other in one partition."""
    together = rows.repartition("conv").sortWithinPartitions("conv", "part", "turn", "role", "mark")
    return streamed(together, each, schema)


def streamed(rows: DataFrame, each: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """As ``by_conversation``, for rows that already follow each other."""
    conv = rows.schema["conv"]
    fields = StructType([StructField("conv", conv.dataType), *StructType.fromDDL(schema)])
    kinds = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(results: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*results, strict=True), kinds, strict=True)], schema=kinds)

        done = []
        one_by_one = (row for batch in batches for row in rows_of(batch))
        for key, own in groupby(one_by_one, key=itemgetter(0)):
            for result in each(own):
                done.append((key, *result))
                if len(done) == AT_ONCE:
                    yield as_batch(done)
                    done = []
        if done:
            yield as_batch(done)

    return rows.mapInArrow(run, fields)


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation (``conv``): ``gaps`` (turn numbers missing between the first
    and the last), how many turns are ``blank``, ``duplicate`` (role and text seen before)
    and ``truncated`` (not ended by ``.``, ``!`` or ``?``), each turn counted by the first
    fault that holds; ``illegal`` (neighbouring roles that may not follow each other), the
    ``cost`` of the cheapest repair and its edits in order (``audit``: K for keep, D for
    delete, R for a new role, I for insert).

    Turns are taken by number, null ones first. Null texts are blank, a null role fits
    nowhere, and turns with a null id form a conversation of their own.
    """
    white = F.lit(" \t\n\x0b\x0c\r")
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), white), F.lit(1))
    rows = in_order(turns, conversation, turn, role, text)
    rows = rows.select("conv", "part", "turn", "role", "mark", (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("open"))

    def plan(own: Iterator[tuple]) -> Iterator[tuple]:
        faults, seen, numbers = Counter(), set(), []
        codes, before = [], None
        for _, _, number, who, mark, blank, is_open in own:
            fault = "blank" if blank else "duplicate" if (who, mark) in seen else "truncated" if is_open else "none"
            faults[fault] += 1
            seen.add((who, mark))
            initial = (who or "")[:1]
            code = initial if initial in ("s", "u", "a") else OTHER
            codes.append(GONE if fault in ("blank", "duplicate") else code.upper() if fault == "truncated" else code)
            faults["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if number is not None and (not numbers or number != numbers[1]):
                numbers = [numbers[0] if numbers else number, number, numbers[2] + 1 if numbers else 1]
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        yield (gaps, *(faults[f] for f in FAULTS), *cheapest_edits("".join(codes)))

    return by_conversation(rows, plan, f"gaps long, {', '.join(f'{f} long' for f in FAULTS)}, cost long, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``conv``, ``place`` (from 0), ``role``, ``text`` and
    the ``edit`` that each comes from. ``plans`` is the stored result of ``plan_repairs`` for
    the same turns. A conversation's turns follow each other in one partition."""
    rows = in_order(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv", F.lit(0).alias("part"), "audit")

    def apply(own: Iterator[tuple]) -> Iterator[tuple]:
        edits, state, place = iter(next(own)[-1]), 0, 0
        for _, _, _, who, _, said, _ in chain(own, [(None,) * 7]):
            for edit in edits:
                if edit != "D":
                    state = FOLLOWS[state, who[0]] if edit == "K" else PUT_IN[state]
                    yield place, who if edit == "K" else ROLES[state], "" if edit == "I" else said, edit
                    place += 1
                if edit != "I":
                    break

    return by_conversation(rows.unionByName(first, allowMissingColumns=True), apply, "place long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the SHA-256 of each repaired conversation
    written as lines of ``role:text``. The id keeps its name."""
    names = conversation, turn, role, text
    plans = stored(plan_repairs(turns, *names), "repair-plans")

    def digest(own: Iterator[tuple]) -> Iterator[tuple]:
        found = hashlib.sha256()
        for _, place, who, said, _ in own:
            found.update(f"{chr(10) if place else ''}{who}:{said}".encode())
        yield (found.hexdigest(),)

    digests = streamed(repaired_turns(turns, plans, *names), digest, "repaired_sha256 string").withColumnRenamed("conv", "_of")
    both = plans.join(digests, F.col("conv").eqNullSafe(F.col("_of")), "left").drop("_of")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))).withColumnRenamed("conv", conversation)
