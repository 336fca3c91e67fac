"""Periodic runs against a plain search, on made-up texts."""

from __future__ import annotations

import random
import re

import brute_force
import numpy as np
import pytest

from landfall.llm import periods


def made_up(rng: random.Random) -> list[str]:
    """Words from a small vocabulary, with stretches that repeat."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 40))
        words += (part * rng.randint(1, 9))[: rng.randint(1, 200)]
    return words


@pytest.mark.parametrize("candidates", [1 << 20, 50])
def test_runs_match_a_plain_search(candidates, monkeypatch):
    monkeypatch.setattr(periods, "CANDIDATES", candidates)
    rng = random.Random(7)
    texts = [made_up(rng) for _ in range(400)] + [["a"] * 3000, list("ab") * 700, []]
    hashes = np.array([hash(w) & (1 << 63) - 1 for t in texts for w in t], np.uint64)
    found = periods.find_runs(hashes, np.cumsum([0, *map(len, texts)]))
    for i, text in enumerate(texts):
        assert [tuple(r) for r in found[found[:, 0] == i][:, 1:].tolist()] == brute_force.runs(text)


def test_documents(spark, docs, texts, empty):
    rng = random.Random(8)
    more = [(1000 + i, " \n".join(made_up(rng)), None) for i in range(60)] + [(2000, "Zwölf ☃ " * 40_000, None), (None, "x " * 30, None), (None, None, None)]
    df = docs.union(spark.createDataFrame([(i, t, lang, "p", "t") for i, t, lang in more], docs.schema))
    got = {(r["doc_id"], r["n_words"]): r for r in periods.periodic_documents(df).collect()}
    for i, text, _ in texts + more:
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        row = got[i, len(words)]
        want = [(0, 80_000, 2)] if i == 2000 else brute_force.runs(words)
        assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == (want, brute_force.collapsed(words, want))
    assert periods.run_digests(empty).count() == 0


def test_summary_takes_the_run_with_most_periods(spark):
    text = " ".join([*"abc" * 10, *"xy" * 15, "-", *"pq" * 15])  # made-up runs of 10, 15 and 15 periods
    row = periods.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (1, 3, 30, 30, 2, 15_000)
