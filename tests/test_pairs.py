from pyspark.sql import functions as F
from tripwise.operators.recommend import recommend_random
from tripwise.operators.relational import pair_with_catalog
from tripwise.sources.tables import Tables


def test_users_stay_spread_over_tasks(spark):
    users = spark.range(500).select(F.col("id").alias("user_id")).distinct()
    pairs = pair_with_catalog(users, spark.range(20).select(F.col("id").alias("destination_id")), True)
    assert pairs.count() == 10_000
    assert pairs.select(F.spark_partition_id()).distinct().count() > 2


def random_tables(spark, users, places):
    return Tables(spark, frames={"users": spark.range(users).select(F.col("id").alias("user_id")),
                                 "destinations": spark.range(places).select(F.col("id").alias("destination_id"))})


def ranked(rows):
    best = {}
    for r in sorted(rows, key=lambda r: (r.user_id, -r.score, r.destination_id)):
        best.setdefault(r.user_id, []).append((r.destination_id, r.score))
    return {(u, k + 1, *x) for u, xs in best.items() for k, x in enumerate(xs[:3])}
