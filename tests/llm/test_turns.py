"""Conversation repair against a plain search over edits, on made-up turns."""

from __future__ import annotations

import random
from collections import defaultdict

import brute_force

from landfall.llm import turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def made_up(rng: random.Random, count: int):
    """Turns of invented conversations with faults, ties, repeated rows and nulls."""
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Fine.", "So?", "and then", "", " \n", None, "Fine.  ", " "]
    return [(rng.choice([None, *range(count)]), rng.choice(roles[1:3] * 4 + roles), rng.choice(texts + [f"Number {rng.randrange(99)}."] * 9)) for _ in range(count)]


def test_repairs_match_a_search_over_edits(spark):
    rng = random.Random(5)
    rows = {c: made_up(rng, rng.randint(1, 12)) for c in range(300)} | {1000: made_up(rng, 900), 1001: [(1, "user", "Same.")] * 50}
    df = spark.createDataFrame([(c, *t, "x") for c, own in rows.items() for t in own], TURNS).repartition(5)
    found = turns.repairs(df).checkpoint()
    got = {r["conv_id"]: r.asDict() for r in found.collect()}
    left = defaultdict(list)
    for r in turns.repaired_turns(df, found).orderBy("conv_id", "position").collect():
        left[r["conv_id"]].append((r["role"], r["text"]))
    for c, own in rows.items():
        want = brute_force.repair([(t, " " if role is None else role, " " if text is None else text) for t, role, text in own])
        assert left[c] == want.pop("left")
        assert got[c] == {"conv_id": c, **want}
    digests = {r["conv_id"]: r["audit"] for r in turns.repair_digests(df).collect()}
    assert digests == {c: r["audit"] for c, r in got.items()}


def test_no_turns(spark):
    assert turns.repair_digests(spark.createDataFrame([], TURNS)).count() == 0
