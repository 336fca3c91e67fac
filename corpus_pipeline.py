"""From raw documents to packed training sequences.

Five stages, in this order: drop documents of poor quality, drop those whose language can't be told, keep one document of
each group of near copies, cut passages that repeat earlier text, pack what is left into training
sequences. Each stage works on all that the one before it kept, written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.languages import fit_languages, identify
from landfall.llm.packing import pack, token_pieces
from landfall.llm.quality import fit_quality, judge
from landfall.llm.repeats import remove_repeats
from landfall.llm.similarity import similar_groups
from landfall.llm.words import tokenizer_json
from landfall.session import scratch_folder

#: Words must be told apart with this certainty on average; how many languages a text mixes doesn't matter.
MIN_CERTAINTY = 0.4


def _carried(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents that an operator carried along with its verdicts."""
    return docs.select(*(F.col("carried")[c].alias(c) for c in columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and, if there are labels enough to fit one, the quality classifier."""
    weights = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _carried(judge(docs, weights, carry=docs.columns).where("kept"), docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words the model assigns to languages, one or several, with some certainty.

    Without labels to learn languages from, all documents with a letter.
    """
    found = identify(docs, fit_languages(docs), carry=docs.columns)
    return _carried(found.where(F.col("certainty").isNull() | (F.col("certainty") >= MIN_CERTAINTY)), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; one without an id only if none has one.

    Rows are told apart by a hash of all their columns, as ids may be missing or repeated. Equal rows count as one.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first["_row"].alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that stand in earlier text; emptied documents go.

    A character that a cut leaves incomplete goes too; in a text that has replacement characters of its own, it becomes one.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    own_marks = docs.withColumn("_own_marks", F.coalesce(F.col("text").contains("\ufffd"), F.lit(False)))
    cut = remove_repeats(own_marks, carry=[*others, "_own_marks"])
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when((F.col("n_spans") > 0) & ~F.col("carried._own_marks"), F.regexp_replace(whole, "\ufffd", "")).otherwise(whole)
    left = cut.select("doc_id", text.alias("text"), *(F.col("carried")[c].alias(c) for c in others)).where(F.trim("text") != "")
    if "n_chars" in others:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences of at most 1024 tokens."""
    return pack(token_pieces(docs, tokenizer_json()))


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_folder(spark, f"stage-{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
