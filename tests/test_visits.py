"""Bursts, open visits and the importance of pages, over made-up web logs."""

import datetime as dt
import random

import numpy as np
import pytest

from tally.operators import importance
from tally.operators.importance import FOLLOWED, page_importance
from tally.plans import weblogs

DAY = dt.datetime(2024, 3, 30, 23, 0)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def solved(urls, moves):
    """Importance by solving the equations of the walk, dead ends included."""
    place = {u: i for i, u in enumerate(urls)}
    steps = np.zeros((len(urls), len(urls)))
    for a, b, n in moves:
        steps[place[b], place[a]] = n
    out = steps.sum(axis=0)
    steps = np.where(out > 0, FOLLOWED * steps / np.maximum(out, 1) + (1 - FOLLOWED) / len(urls), 1 / len(urls))
    system = np.vstack([steps - np.eye(len(urls)), np.ones(len(urls))])
    return dict(zip(urls, np.linalg.lstsq(system, np.append(np.zeros(len(urls)), 1), rcond=None)[0], strict=True))


def assert_importance(got, want):
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    for u, v in want.items():
        assert abs(got[u] - v) <= 1e-3 * v, u


CHAIN = [(chr(97 + i), chr(98 + i), 5) for i in range(12)]
LOOPS = [("A", "A", 3), ("B", "C", 1), ("C", "B", 1), ("D", "E", 900), ("D", "F", 100), ("E", "G", 1), ("F", "F", 7), ("H", "D", 1), ("I", "D", 1)]


@pytest.mark.parametrize("moves", [[], CHAIN + LOOPS])
def test_importance_solves_the_equations(spark, moves):
    urls = sorted({"lonely", "a"} | {u for m in moves for u in m[:2]})
    pages = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    got = page_importance(pages, spark.createDataFrame(moves, "from_url string, to_url string, moves long"))
    assert_importance({r["url"]: r["importance"] for r in got.collect()}, solved(urls, moves))


def test_importance_needs_few_rounds_where_visitors_mix(spark, monkeypatch):
    names, r, rounds = [f"p{i}" for i in range(30)], random.Random(4), []
    moves = [(a, b, r.randint(1, 9)) for a in names for b in names]
    monkeypatch.setattr(importance, "still_to_come", lambda w, known=importance.still_to_come: rounds.append(1) or known(w))
    got = page_importance(spark.createDataFrame([(u,) for u in names], "url string"), spark.createDataFrame(moves, "from_url string, to_url string, moves long"))
    assert_importance({r["url"]: r["importance"] for r in got.collect()}, solved(names, moves))
    assert len(rounds) < 12


def test_importance_over_web_logs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    moves = [tuple(r) for r in weblogs.moves_between_pages(spark, tables).collect()]
    got = {r["url"]: r["importance"] for r in weblogs.pages_by_importance(spark, tables).collect()}
    assert_importance(got, solved(sorted(got), moves))
