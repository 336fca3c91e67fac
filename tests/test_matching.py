"""Names matched whatever their case and accents."""

from __future__ import annotations

from comparing import data_dir
from landfall.plans.matching import match_city_names, matched_names


def test_letters_decide(spark):
    city = spark.createDataFrame([(1, "Köln"), (2, "KOLN"), (3, "Tromsø"), (4, "Gießen"), (5, "Bad Ems"), (6, None), (7, "Köln")], "city_id long, city_name string")
    names = ["Köln", "Köln", "Tromso", "GIESSEN", "BadEms", "Bad-Ems", "Bad Ems ", "", None, "Köln"]
    got = matched_names(spark.createDataFrame([(n,) for n in names], "city_name string"), city)
    assert got.columns == ["city_name", "city_id", "stored_name", "exact"]
    expected = {("Köln", 1, "Köln", True), ("Köln", 2, "KOLN", False), ("Köln", 7, "Köln", True), ("Tromso", 3, "Tromsø", False), ("GIESSEN", 4, "Gießen", False)}
    expected |= {("Köln", i, n, False) for i, n in ((1, "Köln"), (2, "KOLN"), (7, "Köln"))}
    expected |= {(n, None, None, None) for n in ("BadEms", "Bad-Ems", "Bad Ems ", "")}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_every_stored_name_finds_itself(spark):
    for folder in ("sf0.01", "odd"):
        got = match_city_names(spark, data_dir(folder))
        city = spark.read.parquet(f"{data_dir(folder)}/city.parquet").where("city_name IS NOT NULL").select("city_id", "city_name")
        assert got.where("exact").select("city_id", "city_name").exceptAll(city).count() == 0
        assert city.exceptAll(got.where("exact").select("city_id", "city_name")).count() == 0
