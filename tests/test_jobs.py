import os
import tempfile

from pyspark.sql import functions as F
from tripwise.plans import jobs
from tripwise.sources import store
from tripwise.streaming import interactions


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_stream_ingest_restart_equals_batch(spark, sf0001):
    base = scratch()
    q = interactions.start_ingest(spark, sf0001, f"{base}/out", f"{base}/ck", file_glob="user_interactions.parquet")
    q.awaitTermination()
    q = interactions.start_ingest(spark, sf0001, f"{base}/out", f"{base}/ck", file_glob="user_interactions.parquet")
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/out")
    want = interactions.batch_ingest(spark.read.parquet(f"{sf0001}/user_interactions.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_counts_stream_equals_batch(spark, sf0001):
    base = scratch()
    q = interactions.start_daily_counts(spark, sf0001, f"{base}/state", f"{base}/ck",
                                        file_glob="user_interactions.parquet")
    q.awaitTermination()
    got = interactions.daily_counts(spark, f"{base}/state")
    i = spark.read.parquet(f"{sf0001}/user_interactions.parquet").dropDuplicates(["interaction_id"])
    want = i.groupBy(F.to_date("timestamp").alias("day"), "entity_type", "interaction_type").agg(
        F.count(F.lit(1)).alias("interactions"), F.countDistinct("user_id").alias("users"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streams_resume_over_part_files_and_keep_late_rows(spark, sf0001):
    base = scratch()
    rows = spark.read.parquet(f"{sf0001}/user_interactions.parquet")
    late = rows.limit(1).withColumns({"interaction_id": F.lit(10**12), "timestamp": F.lit("2020-01-01 23:30:00").cast("timestamp_ntz")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for part in (rows.repartition(3), late.unionByName(rows.limit(5))):
            part.write.mode("append").parquet(f"{base}/user_interactions.parquet")
            clean = jobs.interaction_stream_ingest(spark, base)
            days = jobs.interaction_daily_counts_stream(spark, base)
        distinct = rows.select("interaction_id").distinct().count()
        assert clean.count() == clean.select("interaction_id").distinct().count() == distinct + 1
        assert days.agg(F.sum("interactions")).first()[0] == distinct + 1
        assert days.where("day = '2020-01-01'").first().interactions == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unpublished_version_stays_hidden(spark):
    root = scratch()
    assert store.current_version(spark, root) is None
    store.write_version({"t": spark.range(3)}, root)
    spark.range(9).write.parquet(f"{root}/v=unfinished/t")
    assert store.read_current(spark, root, "t").count() == 3
    store.write_version({"t": spark.range(4)}, root)
    assert store.read_current(spark, root, "t").count() == 4
