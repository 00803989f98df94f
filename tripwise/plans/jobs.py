"""Jobs that write result tables.  Each takes ``(spark, data_dir)``, writes
below the session's shared work folder (``spark.checkpoint.dir``) and
returns its result read back from what it wrote."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import analytics, evaluate, history, maintenance, ml, planning, quality, recommend
from tripwise.schema import ALL_TABLES, OPERATIONAL_TABLES
from tripwise.session import new_run_id, work_dir
from tripwise.sources import catalog, csv_io, store
from tripwise.sources.tables import Tables
from tripwise.streaming import interactions


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder per job and data folder below the shared work folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/tripwise/{job}/{tag}"


def travel_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard charts, written together and published only when all are done."""
    t = Tables(spark, data_dir)
    charts = {
        "popular_destinations": analytics.popular_destinations(t).select(
            F.concat_ws(", ", "name", "country").alias("label"), F.col("visit_count").cast("double").alias("value")),
        "hotel_spending": analytics.hotel_avg_spending(t).select(
            F.col("name").alias("label"), F.col("avg_spending").cast("double").alias("value")),
        "seasonal_bookings": analytics.seasonal_bookings(t).select(
            F.col("month_name").alias("label"), F.col("booking_count").cast("double").alias("value")),
        "ratings": analytics.rating_distribution(t).select(
            F.col("rating").cast("string").alias("label"), F.col("review_count").cast("double").alias("value")),
    }
    root = job_dir(spark, "travel_dashboard", data_dir)
    store.write_version(charts, root)
    frames = [store.read_current(spark, root, name).select(F.lit(name).alias("chart"), "label", "value")
              for name in charts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten table by climate-gated popularity, for all users."""
    root = job_dir(spark, "recommend_popular", data_dir)
    store.write_version({"recommendations": recommend.recommend_popular(Tables(spark, data_dir))}, root)
    return store.read_current(spark, root, "recommendations")


def trip_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hotel and tours for every recommended destination of every user."""
    root = job_dir(spark, "trip_offers", data_dir)
    store.write_version({"offers": planning.trip_offers(Tables(spark, data_dir))}, root)
    return store.read_current(spark, root, "offers")


def hotel_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live forecast, the test forecast and its errors; return both forecasts."""
    root = job_dir(spark, "hotel_demand_forecast", data_dir)
    store.write_version(planning.hotel_demand_forecast(Tables(spark, data_dir)), root)
    return store.read_current(spark, root, "test").unionByName(store.read_current(spark, root, "live"))


def recommend_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = job_dir(spark, "recommend_discover", data_dir)
    store.write_version({"recommendations": recommend.recommend_discover(t)}, root)
    return store.read_current(spark, root, "recommendations")


def recommend_all_users(spark: SparkSession, data_dir: str, sample_size: int | None = None) -> DataFrame:
    """Nightly batch: top ten for every user by the popularity and hybrid methods."""
    t = Tables(spark, data_dir)
    users = None
    if sample_size is not None:
        from tripwise.operators.relational import sample_n
        users = sample_n(t.users, "user_id", sample_size, 42)
    cols = ["user_id", "rank", "destination_id", "score"]
    results = {
        "popular": recommend.recommend_popular(t, users).select(F.lit("popular").alias("method"), *cols),
        "hybrid": recommend.recommend_hybrid(t, users).select(F.lit("hybrid").alias("method"), *cols),
    }
    root = job_dir(spark, "recommend_all_users", data_dir)
    store.write_version(results, root)
    return reduce(lambda a, b: a.unionByName(b),
                  [store.read_current(spark, root, m) for m in results])


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of both recommenders on the trips that followed the cutoff date."""
    return evaluate.evaluate_recommenders(Tables(spark, data_dir))


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = f"{job_dir(spark, 'validate_and_quarantine', data_dir)}/run={new_run_id()}"
    counts = quality.validate_tables(t, root)
    counts.write.mode("overwrite").parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/counts")


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = f"{job_dir(spark, 'export_tables_csv', data_dir)}/run={new_run_id()}"
    return csv_io.export_tables({n: t[n] for n in OPERATIONAL_TABLES}, root)


def current_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = job_dir(spark, "current_preferences", data_dir)
    store.write_version({"current_preferences": history.current_preferences(t)}, root)
    return store.read_current(spark, root, "current_preferences")


def ingest_place_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed places to the stored destinations; a rerun adds none twice."""
    return catalog.append_places(Tables(spark, data_dir), job_dir(spark, "ingest_place_feed", data_dir))


def ingest_lodging_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed lodging near each destination to the stored hotels; a rerun adds none twice."""
    return catalog.append_lodging(Tables(spark, data_dir), job_dir(spark, "ingest_lodging_feed", data_dir))


def train_recommender_model(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return ml.train_classifier(t, f"{job_dir(spark, 'models', data_dir)}", force=force)


def recommend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    root = job_dir(spark, "recommend_model", data_dir)
    recs = ml.recommend_model(t, job_dir(spark, "models", data_dir))
    store.write_version({"recommendations": recs}, root)
    return store.read_current(spark, root, "recommendations")


def train_preference_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    model = ml.fit_regressor(t, job_dir(spark, "models", data_dir))
    return ml.score_with_regressor(t, model)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    mdir = job_dir(spark, "models", data_dir)
    model = ml.load_regressor(spark, mdir) or ml.fit_regressor(t, mdir)
    return ml.feature_importance(model, spark)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return maintenance.table_profile({n: t[n] for n in ALL_TABLES})


def interaction_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in what arrived since the last run; the clean table and the progress stay in one place."""
    root = job_dir(spark, "interaction_stream_ingest", data_dir)
    source, name = interactions.table_stream(spark, f"{data_dir.rstrip('/')}/user_interactions.parquet")
    interactions.start_ingest(spark, source, f"{root}/clean", f"{root}/checkpoint", file_glob=name).awaitTermination()
    return spark.read.parquet(f"{root}/clean")


def interaction_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily counts up to date with what arrived since the last run."""
    root = job_dir(spark, "interaction_daily_counts_stream", data_dir)
    source, name = interactions.table_stream(spark, f"{data_dir.rstrip('/')}/user_interactions.parquet")
    interactions.start_daily_counts(spark, source, f"{root}/state", f"{root}/checkpoint", file_glob=name).awaitTermination()
    return interactions.daily_counts(spark, f"{root}/state")
