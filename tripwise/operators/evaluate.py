"""How well recommendations made from the past foresee the trips that users take afterwards."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.history import booking_destinations, visited
from tripwise.operators.recommend import popular_lists, recommend_hybrid
from tripwise.session import materialize
from tripwise.sources.tables import Tables

CUTOFF = datetime.date(2023, 10, 1)


def new_trips(t: Tables, since: datetime.date) -> DataFrame:
    """(user_id, destination_id) of completed trips booked from ``since`` on to places the user never booked before."""
    later = t.with_frames(bookings=t.bookings.where(F.col("booking_date") >= F.lit(since)))
    reached = booking_destinations(later, "completed").select("user_id", "destination_id").distinct()
    return (reached.join(t.user_ids(), "user_id", "left_semi")
            .join(visited(t.before(since), "any"), ["user_id", "destination_id"], "left_anti"))


def ranked_list_metrics(lists: DataFrame, targets: DataFrame, methods: list[str], places: int) -> DataFrame:
    """Precision, recall, hit rate and coverage of each method's lists (method, user_id, destination_id).

    Only users with a target (user_id, destination_id) count. A method without any list has zeros.
    """
    users, wanted = targets.agg(F.count_distinct("user_id"), F.count("*")).first()
    asked = lists.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    found = asked.join(targets.withColumn("hit", F.lit(1)), ["user_id", "destination_id"], "left").groupBy("method").agg(
        F.count("*").alias("recommended"), F.count("hit").alias("hits"),
        F.count_distinct(F.when(F.col("hit") == 1, F.col("user_id"))).alias("hit_users"),
        F.count_distinct("destination_id").alias("places"))
    rows = lists.sparkSession.createDataFrame([(m, users, wanted) for m in methods], "method string, users long, targets long")
    rows = rows.join(found, "method", "left").na.fill(0)
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return rows.select("method", "users", "targets", "recommended", "hits",
                       ratio(F.col("hits"), F.col("recommended")).alias("precision"), ratio(F.col("hits"), F.col("targets")).alias("recall"),
                       ratio(F.col("hit_users"), F.col("users")).alias("hit_rate"), ratio(F.col("places"), F.lit(places)).alias("coverage"))


def evaluate_recommenders(t: Tables, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Compare the popularity and hybrid recommenders, each run on what was known before ``cutoff``.

    Random lists, which users get when popularity knows nothing about any place, count as empty.
    """
    past = t.before(cutoff)
    targets = materialize(new_trips(t, cutoff))
    users = targets.select("user_id").distinct()
    lists = {"popular": popular_lists(past, users).where("not random"), "hybrid": recommend_hybrid(past, users)}
    both = [df.select(F.lit(name).alias("method"), "user_id", "destination_id") for name, df in lists.items()]
    return ranked_list_metrics(both[0].unionByName(both[1]), targets, list(lists), t.destinations.count())
