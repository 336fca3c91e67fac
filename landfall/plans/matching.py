"""City names that differ only in case or accents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.tables import read_stored

#: Compares letters alone: case, accents and Unicode form don't count, blanks and punctuation do.
COLLATION = "UNICODE_CI_AI"


def matched_names(names: DataFrame, city: DataFrame) -> DataFrame:
    """Each distinct ``city_name`` of ``names`` with every city row whose name matches it; a name without one keeps a row with NULLs.

    ``exact`` tells whether both texts are the same. NULL names take no part.
    """
    names = names.select("city_name").where("city_name IS NOT NULL").distinct()
    names = names.withColumn("_letters", F.collate("city_name", COLLATION))
    rows = city.select("city_id", F.col("city_name").alias("stored_name"), F.collate("city_name", COLLATION).alias("_letters"))
    # An inner join, unlike an outer one, can be split where one name has very many city rows.
    matches = names.join(rows, "_letters").select("city_name", "city_id", "stored_name", (F.col("city_name") == F.col("stored_name")).alias("exact"))
    stored = city.select("city_name").distinct().select(F.collate("city_name", COLLATION).alias("_letters"))
    unknown = names.join(stored, "_letters", "left_anti").select("city_name")
    return matches.unionByName(unknown, allowMissingColumns=True)


def match_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Names in stored cities, landed pages and airport searches, matched to stored cities whatever their case and accents.

    Shows towns that are stored under several spellings, or will be once the pages are loaded.
    """
    city = read_stored(spark, root, "city")
    feeds = [read_stored(spark, root, feed).select("city_name") for feed in ("city_pages", "airport_replies")]
    return matched_names(reduce(DataFrame.unionByName, feeds, city.select("city_name")), city)
