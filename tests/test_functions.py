import datetime as dt

from pyspark.sql import functions as F

from tripwise.functions import lookups
from tripwise.functions.prefs import json_string_list, normalized_list, value_set


def test_json_lists(spark):
    # Malformed and cut-off values are made up for the test.
    rows = [('["Adventure", "Nature"]',), ("oops",), ('["A", "B"',), ("",), (None,), ("[]",),
            ('[1, " Tropical ", null]',), ('{"a": 1}',)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(json_string_list("t")).collect()]
    assert got == [["Adventure", "Nature"], [], [], [], [], [], [" Tropical "], []]
    norm = [r[0] for r in df.select(normalized_list("t")).collect()]
    assert norm[6] == ["tropical"]
    sets = spark.createDataFrame([('["b", "A", "a"]',)], "t string").select(value_set("t")).first()[0]
    assert sets == ["a", "b"]


def test_lookups(spark):
    df = spark.createDataFrame([(" Desert ", "USA", "$$$"), (None, "Spain", None), ("alpine", "Peru", "$")],
                               "c string, k string, p string")
    rows = df.select(lookups.climate_group(F.col("c")).alias("g"), lookups.cost_level(F.col("k")).alias("l"),
                     lookups.dollar_signs(F.col("p")).alias("d"), *lookups.climate_flag_columns(F.col("c"))).collect()
    assert [(r["g"], r["l"], r["d"], r["is_desert"]) for r in rows] == [
        ("hot", "high", 3, 1), ("varied", "medium", 0, 0), ("varied", "low", 1, 0)]
