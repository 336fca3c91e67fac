"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "and", "er"], "de": ["sch", "ung", "ein", "ü"], "fr": ["eau", "oix", "que", "é"], "es": ["ño", "ción", "lla", "dad"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Invented words in the manner of a language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], DOCS)


def test_a_text_in_four_languages_is_kept(spark):
    rng = random.Random(5)
    rows = [(4 * i + k, prose(rng, lang, 60), lang) for i in range(30) for k, lang in enumerate(SYLLABLES)]
    leaflet = "\n".join(prose(rng, lang, 50) for lang in SYLLABLES)
    kept = corpus_pipeline.known_language(spark, table(spark, [*rows, (500, leaflet, None), (501, "12 + 30 = 42", None)]), "")
    assert {r["doc_id"] for r in kept.collect()} == {i for i, *_ in rows} | {500}


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is not None, i))


def test_few_or_one_sided_labels_reject_nothing(spark, tmp_path):
    rng = random.Random(6)
    docs = table(spark, [*((i, prose(rng, "en", 80), None) for i in range(20)), (20, "too short", None), (21, None, None)])
    labels = {
        "few": [(i, int(i < 3)) for i in range(9)],
        "bad only": [(i, 0) for i in range(20)],
        "one good": [(i, int(i == 4)) for i in range(20)],
        "null": [(i, None) for i in range(20)],
    }
    for name, rows in labels.items():
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert ids(corpus_pipeline.good_quality(spark, docs, f"{tmp_path}/{name}")) == list(range(20)), name


def test_without_language_labels_texts_with_a_letter_stay(spark):
    texts = ["plain words", "日本語", "12 + 30 = 42", "", None]
    for lang in ([None] * 5, ["en", "ja", None, "de", "fr"]):
        docs = table(spark, [(i, text, x) for i, (text, x) in enumerate(zip(texts, lang))])
        assert ids(corpus_pipeline.known_language(spark, docs, "")) == [0, 1]


def test_rows_without_or_with_the_same_id_are_judged_by_themselves(spark, tmp_path):
    rng = random.Random(7)
    one, two, three, four = (prose(rng, "en", 80) for _ in range(4))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table(spark, [(None, one, None), (None, "too short", None), (1, two, None), (1, "1 2 3", None)])
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.known_language):
        kept = {r["text"] for r in stage(spark, docs, str(tmp_path)).collect()}
        assert kept == {one, two} | ({"too short"} if stage is corpus_pipeline.known_language else set())

    near = one + " changed"
    rows = [(None, one, None), (None, near, None), (5, near, None), (7, one, None), (7, two, None), (7, two, None), (7, three, None), (8, three, None), (None, four, None), (None, four, None), (9, None, None)]
    kept = corpus_pipeline.one_of_each_group(spark, table(spark, rows), "")
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, [(5, near), (7, two), (7, three), (None, four), (9, None)]))


def test_repeats_and_packing_take_null_columns(spark):
    text = prose(random.Random(8), "en", 80)
    docs = table(spark, [(None, text, None), (None, None, None), (3, text, None), (4, None, "en")])
    left = corpus_pipeline.without_repeats(spark, docs, "")
    assert [(r["doc_id"], r["text"]) for r in left.collect()] == [(None, text)]
    assert corpus_pipeline.packed(spark, docs, "").count() >= 2
