"""Operators on small tables whose results are worked out by hand."""

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from tripwise.functions.lookups import percent_text, score_band
from tripwise.operators import history
from tripwise.operators.maintenance import adhoc_sql, table_profile
from tripwise.operators.recommend import apply_preference_weights
from tripwise.sources.tables import Tables


def test_profile_counts_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "id long, name string")
    got = {r.column_name: (r.position, r.data_type, r.null_count, r.row_count) for r in table_profile({"t": df}).collect()}
    assert got == {"id": (1, "bigint", 1, 3), "name": (2, "string", 2, 3)}


def test_adhoc_sql_answers_questions_and_refuses_commands(spark):
    tables = {"users": spark.range(5).withColumnRenamed("id", "user_id")}
    assert adhoc_sql(spark, tables, "SELECT * FROM users WHERE user_id > :low;", {"low": 2}).count() == 2
    for text in ("DROP VIEW users", "SET spark.sql.ansi.enabled = false", "CREATE TABLE x AS SELECT 1"):
        with pytest.raises((ParseException, AnalysisException)):
            adhoc_sql(spark, tables, text)
    with pytest.raises(ValueError):
        adhoc_sql(spark, tables, "SELECT 1; SELECT 2")


def test_preference_weights_scale_only_named_features(spark):
    features = spark.createDataFrame([(1, 7, "climate_cold", 1.0), (1, 7, "cost_high", 1.0), (2, 7, "climate_cold", 1.0)],
                                     "user_id long, destination_id long, feature string, value double")
    weights = spark.createDataFrame([(1, "climate", " Cold ", 1.5), (1, "unknown", "high", 9.0)],
                                    "user_id long, preference_type string, preference_value string, weight double")
    got = {(r.user_id, r.feature): r.value for r in apply_preference_weights(features, weights).collect()}
    assert got == {(1, "climate_cold"): 1.5, (1, "cost_high"): 1.0, (2, "climate_cold"): 1.0}


def test_score_bands_and_percentages(spark):
    df = spark.createDataFrame([(0.8,), (0.79,), (0.4,), (0.1,)], "s double")
    got = [tuple(r) for r in df.select(score_band(F.col("s")), percent_text(F.col("s"))).collect()]
    assert got == [("green", "80.0%"), ("lightgreen", "79.0%"), ("orange", "40.0%"), ("red", "10.0%")]


def test_interaction_scans_read_only_what_they_need(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # the scan's filters in full
    plan = history.destination_likes(Tables(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(interaction_type,like)" in plan
    assert "interaction_details" not in plan and "timestamp" not in plan
