"""Small made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest


DOCS = "doc_id long, text string, lang string, part string, token string"
SYLLABLES = {"en": ["the", "ing", "and", "er", "on"], "de": ["sch", "ung", "ein", "ü", "te"]}


def invented(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, lang): invented prose with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(11)
    rows = [(i, invented(rng, "en" if i % 3 else "de", rng.randint(3, 300)), "en" if i % 3 else "de") for i in range(120)]
    passage = invented(rng, "en", 60)
    for i in range(120, 150):
        words = rows[i % 7][1].split(" ") * 2
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), None))
    rows += [(i, f"{invented(rng, 'en', 40)} {passage} {invented(rng, 'en', 20)}", "en") for i in range(150, 160)]
    rows += [(i, rows[5][1], "en") for i in range(160, 165)]
    odd = [None, "", " ", "\n\n", "...!?", "a", "one two three four", "<|endoftext|> it's 'tis  we'll\n\n x", "日本語 ñandú ☃", "ab" * 3000, "x " * 2000, "\x00 null\x85 "]
    return rows + [(200 + i, text, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "p", "t") for i, t, lang in texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCS)
