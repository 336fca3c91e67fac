"""Each text operator against a brute-force version, the tokenizers library, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from landfall.llm import bpe, id_arrays, languages, neighbours, packing, piece_counts, prediction, quality, repeats, similarity, token_files, words
from landfall.llm.words import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_json())


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_scores_match_counts_and_beat_them_on_known_text(docs, texts, empty):
    got = by_id(prediction.score(docs.withColumn("held_out", F.col("doc_id") % 7 == 2)))
    words = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t, _ in texts}
    counts = Counter(w for i, own in words.items() if i % 7 != 2 for w in own)
    total = counts.total()
    for i, own in words.items():
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert row["score"] < 0
    assert sum(r["score"] - r["base_score"] for r in got.values() if not r["held_out"]) > 0
    assert prediction.score(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_code_lengths_are_a_distribution():
    # made-up followers of one context and what other contexts add
    rng = np.random.default_rng(1)
    text = rng.choice(list(b"abcd"), 4000).astype(np.uint8)
    keys, counts = np.unique(prediction.contexts(text, np.array([0, len(text)]))[0], return_counts=True)
    pairs = np.zeros((256, 256), np.int64)
    np.add.at(pairs, (np.append(prediction.EDGE, text), np.append(text, prediction.EDGE)), 1)
    near = keys[keys >> np.uint64(48) == (ord("a") << 8 | ord("b"))]
    one = near[7] & ~np.uint64(0xFFFF)
    every = one | np.arange(256, dtype=np.uint64) << np.uint64(8)
    known = dict(zip(keys.tolist(), counts.tolist()))
    asked = np.union1d(near, every)
    lengths = prediction.code_lengths(asked, np.array([known.get(k, 0) for k in asked.tolist()]), pairs)
    assert abs((10 ** lengths[np.isin(asked, every)]).sum() - 1) < 1e-9


def test_packing_keeps_every_token_in_few_sequences(docs, texts, library, empty):
    pieces = packing.pack(packing.token_pieces(docs, tokenizer_json())).toPandas()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in texts}
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("piece")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids[doc_id]
        assert (own["length"].iloc[1:] == 1024).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 1024) * 1.1 + 1
    assert packing.pack(packing.token_pieces(empty, tokenizer_json())).count() == 0


def test_many_pieces_of_full_length_are_placed_by_several_tasks(spark):
    count, coalesce = 40_000, "spark.sql.adaptive.coalescePartitions.enabled"
    pieces = spark.range(count).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(1024).cast("long").alias("length"))
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = packing.pack(pieces).select("sequence_id", "offset", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert {r["sequence_id"] for r in rows} == set(range(count)) and {r["offset"] for r in rows} == {0}
    assert max(Counter(r["task"] for r in rows).values()) <= count * 0.75


@pytest.mark.parametrize("part_bytes", [1 << 23, 20_000])
def test_repeats_match_brute_force(docs, texts, empty, part_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    got, seen = by_id(repeats.remove_repeats(docs, carry=["part"])), set()
    for i, text, _ in sorted(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i]["n_bytes"], got[i]["n_spans"], bytes(got[i]["kept"]), got[i]["carried"]["part"]) == (len(raw), spans, kept, "p")
    assert repeats.remove_repeats(empty).count() == 0


def test_finding_stretches_hashes_less_than_a_value_per_byte(monkeypatch):
    text, hashed, pair = np.random.default_rng(5).integers(97, 123, 100_000).astype(np.uint8), [], repeats.pair
    monkeypatch.setattr(repeats, "pair", lambda a, b: hashed.append(len(a)) or pair(a, b))
    found = repeats.stretches(text, np.array([0, 60_000, 60_000, 60_050, 100_000]), 100)
    assert (found["last"] - found["first"] + 1).sum() == 60_000 - 99 + 39_950 - 99
    assert sum(hashed) < len(text)


def test_piece_counts_match_the_library(docs, texts, empty):
    vocabulary = piece_counts.read_vocabulary()
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    got = by_id(piece_counts.count_pieces(docs, vocabulary))
    assert {i: len(tokenizer.encode(t or "").ids) for i, t, _ in texts} == {i: r["n_tokens"] for i, r in got.items()}
    assert piece_counts.count_pieces(empty, vocabulary).count() == 0


@pytest.mark.parametrize("rare, block", [(24, 2048), (2, 4)])
def test_groups_match_brute_force(docs, texts, empty, rare, block, monkeypatch):
    monkeypatch.setattr(similarity, "RARE", rare)
    monkeypatch.setattr(similarity, "BLOCK", block)
    sets = {}
    for i, text, _ in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    top = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 80 * len(sets[i] | sets[j]) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = {k: low if v == high else v for k, v in top.items()}
    got = by_id(similarity.similar_groups(docs))
    assert {i: (len(s), top[i]) for i, s in sets.items()} == {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()}
    assert similarity.similar_groups(empty).count() == 0


def test_links_reach_components_without_a_second_python_worker(docs, monkeypatch):
    plans, find = [], similarity.components_of_edges

    def noted(edges, a, b):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return find(edges, a, b)

    monkeypatch.setattr(similarity, "components_of_edges", noted)
    similarity.similar_groups(docs)
    assert len(plans) == 2 and not any("InArrow" in plan for plan in plans)


def shuffle_bytes(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(f.length() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle_"))


def test_shuffled_texts_and_tokens_go_before_links_are_followed(spark, docs, texts, monkeypatch):
    left, find = [], similarity.components_of_edges

    def noted(edges, a, b):
        deadline = time.monotonic() + 10
        while (held := shuffle_bytes(spark) - before) > room and time.monotonic() < deadline:
            time.sleep(0.1)  # files are deleted in the background
        left.append(held)
        return find(edges, a, b)

    monkeypatch.setattr(similarity, "components_of_edges", noted)
    before, room = shuffle_bytes(spark), sum(len(t or "") for _, t, _ in texts) // 2
    similarity.similar_groups(docs)
    assert left[0] <= room
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


@pytest.mark.parametrize("bits", [8, 48])
def test_groups_do_not_depend_on_how_well_counts_tell_tokens_apart(docs, bits, monkeypatch):
    expected = by_id(similarity.similar_groups(docs))
    monkeypatch.setattr(similarity, "counted_bits", lambda parts: ~np.uint64((1 << 64 - bits) - 1))
    assert by_id(similarity.similar_groups(docs)) == expected


def test_encoding_equals_the_library_and_decodes_back(docs, texts, library, empty):
    got = by_id(bpe.encode_documents(docs, tokenizer_json()))
    for i, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i]["n_tokens"], got[i]["ids_text"], got[i]["decoded"]) == (len(ids), ",".join(map(str, ids)), text or "")
    assert bpe.encode_documents(empty, tokenizer_json()).count() == 0


def test_token_files_round_trip(spark, docs, texts, library, tmp_path, empty):
    token_files.write_token_files(token_files.encoded_documents(token_files.in_order(docs), tokenizer_json()), f"{tmp_path}/a")
    got, before = by_id(token_files.read_token_files(spark, f"{tmp_path}/a")), 0
    for i, text, _ in sorted(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i]["start"] == before and np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        before += len(ids)
    token_files.write_token_files(token_files.encoded_documents(empty, tokenizer_json()), f"{tmp_path}/b")
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_blocks_decode_from_checkpoints_and_notice_damage():
    ids = np.minimum(np.random.default_rng(2).geometric(0.01, 600_000), 3000)
    frequency = token_files.scaled(np.bincount(ids)).astype(np.uint64)
    begin, symbol = np.cumsum(frequency) - frequency, np.repeat(np.arange(len(frequency)), frequency.astype(int))
    block = token_files.encode_block(ids, frequency, begin)
    stretch = token_files.LANES * token_files.STRETCH
    assert (token_files.decode_block(block, len(ids), frequency, begin, symbol) == ids).all()
    assert (token_files.decode_block(block, len(ids), frequency, begin, symbol, 1, 2) == ids[stretch : 2 * stretch]).all()
    with pytest.raises(ValueError):
        token_files.decode_block(block | {"words": block["words"][:4000] + b"damaged!" + block["words"][4008:]}, len(ids), frequency, begin, symbol)


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(4)  # made-up vectors in clusters, with copies and odd rows
    points = (rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + 0.3 * rng.normal(size=(3000, 16))).tolist()
    points[10] = points[20] = points[30] = points[0]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(points + odd)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    found, matrix = 0, np.array(points)
    for i, own in got.groupby("query_id"):
        away = np.sqrt(((matrix - matrix[i]) ** 2).sum(1))
        away[i] = np.inf
        assert own["rank"].tolist() == [*range(1, 11)] and np.allclose(away[own["vec_id"]], own["score"])
        found += len(set(np.lexsort((np.arange(3000), away))[:10]) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 60 and found >= 0.9 * 600
    assert got[got["query_id"] == 0]["vec_id"].tolist()[:3] == [10, 20, 30]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_quality_measures_and_verdict(spark, docs, texts, empty):
    rng = random.Random(3)
    bad = [(1000 + i, " ".join(f"{w}$$$" for w in rng.choice(texts[:100])[1].split(" ")), None, "p", "t") for i in range(60)]
    every = docs.union(spark.createDataFrame(bad, docs.schema))
    labels = every.where("doc_id < 100 or doc_id >= 1000 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    got = by_id(quality.judge(every, quality.fit_quality(every, labels)))
    for i, text, *_ in texts + bad:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again), failed)
        assert tuple(got[i])[1:7] == want
    assert not any(got[i]["kept"] for i, *_ in bad)
    assert all(got[i]["kept"] for i in range(100, 120) if not got[i]["base_failed"])
    assert quality.judge(empty, quality.fit_quality(empty, labels)).count() == 0


def test_languages_of_unseen_and_odd_texts(docs, texts, empty):
    got = by_id(languages.identify(docs, languages.fit_languages(docs.where("doc_id % 3 <> 1 or doc_id % 2 = 0"))))
    unseen = [(i, lang) for i, _, lang in texts if lang and i % 3 == 1 and i % 2]
    assert sum(got[i]["lang_pred"] == lang for i, lang in unseen) >= 0.95 * len(unseen)
    for i, text, _ in texts:
        assert 0 <= got[i]["score"] <= 1
        assert (got[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or "")), text
    assert languages.identify(empty, languages.fit_languages(empty)).count() == 0


def test_a_rare_language_is_learned(spark):
    rng = random.Random(9)
    common = [(i, " ".join(rng.choices(["the", "thing", "and", "under"], k=20)), "en") for i in range(4000)]
    rare = [(5000 + i, " ".join(rng.choices(["zwölf", "schöne", "über", "größe"], k=20)), "de") for i in range(2)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs, rows=50)
    assert languages.Chains.load(model).names == ["de", "en"]
    assert {r["lang_pred"] for r in languages.identify(docs.where("doc_id >= 5000"), model).collect()} == {"de"}


def test_the_middle_of_text_without_blanks_counts():
    rng = random.Random(10)
    letters = {"ja": "のはをにがでと", "zh": "的是不了在有我"}
    texts = [(lang, "文字" + "".join(rng.choices(letters[lang], k=30)) + "文字") for _ in range(100) for lang in letters]
    model = languages.fit(pa.array([t for _, t in texts[:160]]), [lang for lang, _ in texts[:160]])
    for lang, text in texts[160:]:
        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        first, end = languages.labelled_spans(data)
        pieces = [data[a:b].tobytes().decode() for a, b in zip(first, end)]
        assert "".join(pieces) == text
        posterior = model.posteriors(model.features(data, first, end), np.array([0, len(first)]))
        assert model.names[posterior.mean(0).argmax()] == lang


def test_digests_do_not_depend_on_columns_or_order(docs):
    first = bpe.encode_documents(docs, tokenizer_json())
    again = bpe.encode_documents(docs.select("token", "text", "doc_id").repartition(5), tokenizer_json())
    digest = [hashlib.sha256(repr(sorted((r["doc_id"], zlib.crc32(r["ids_text"].encode())) for r in df.collect())).encode()).hexdigest() for df in (first, again)]
    assert digest[0] == digest[1]


def test_ids_equal_the_library_for_odd_text(library):
    rng = random.Random(12)
    odd = ["", " ", "a  b", " 's", "it's 'tis", "'", "x'", "'re've", "a<|endoftext|> b <|endoftext|>", None, "日本 語 ", "A'S", "ab" * 9000, "'ll'll"]
    odd += ["".join(rng.choices("ab 1.'\nslre é☃ \t\u3000", k=rng.randint(0, 40))) for _ in range(3000)]
    encoder = id_arrays.ArrayEncoder(tokenizer_json(), words.character_classes())
    for _ in range(2):  # the second time from memory
        got = [ids[a:b].tolist() for ids, bounds in encoder.encode(odd, 2) for a, b in zip(bounds, bounds[1:])]
        assert got == [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in odd]
