"""What hotels earn, what led to a booking, and which places share their visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.history import visited
from tripwise.operators.relational import top_n
from tripwise.sources.tables import Tables


def counted_stays(t: Tables, *booking_columns: str) -> DataFrame:
    """Hotel stays of at least one night whose booking exists and is not canceled."""
    return (t.hotel_bookings.where("check_out_date > check_in_date")
            .select("booking_id", "hotel_id", "check_in_date", "check_out_date", "rate_per_night")
            .join(t.bookings.where("booking_status <> 'canceled'").select("booking_id", *booking_columns), "booking_id",
                  "inner" if booking_columns else "left_semi"))


def nights_by_month(stays: DataFrame) -> DataFrame:
    """``stays`` with one row per calendar month that each touches, and its nights there."""
    return (stays.withColumn("month", F.explode(F.expr(
        "sequence(trunc(check_in_date, 'MM'), date_sub(check_out_date, 1), interval 1 month)")))
        .withColumn("nights", F.expr("datediff(least(check_out_date, add_months(month, 1)), greatest(check_in_date, month))")))


def hotel_performance(t: Tables) -> DataFrame:
    """Room nights, revenue, average rate and occupancy per hotel and calendar month.

    Every night of a stay that is not canceled belongs to the month of its own date. A stay
    becomes one row per month it touches, not per night, and months are summed before the
    hotels are joined.
    """
    monthly = (nights_by_month(counted_stays(t)).groupBy("hotel_id", "month")
               .agg(F.sum("nights").alias("room_nights"),
                    F.sum(F.col("nights") * F.col("rate_per_night")).cast("decimal(18,2)").alias("revenue")))
    room_days = F.col("rooms_available") * F.dayofmonth(F.last_day("month"))
    return (monthly.join(t.hotels.select("hotel_id", "rooms_available"), "hotel_id")
            .select("hotel_id", "month", "room_nights", "revenue",
                    (F.col("revenue").cast("double") / F.col("room_nights")).alias("average_rate"),
                    F.when(F.col("rooms_available") > 0, F.col("room_nights") / room_days).alias("occupancy")))


def booked_entities(t: Tables) -> DataFrame:
    """Distinct hotels, tours and their destinations of every booking: booking_id, entity_type, entity_id."""
    stays = t.hotel_bookings.select("booking_id", "hotel_id")
    lines = t.tour_bookings.select("booking_id", "tour_id")

    def tagged(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select("booking_id", F.lit(kind).alias("entity_type"), F.col(column).alias("entity_id"))

    return (tagged(stays, "hotel", "hotel_id").unionByName(tagged(lines, "tour", "tour_id"))
            .unionByName(tagged(stays.join(t.hotels.select("hotel_id", "destination_id"), "hotel_id"), "destination", "destination_id"))
            .unionByName(tagged(lines.join(t.tours.select("tour_id", "destination_id"), "tour_id"), "destination", "destination_id"))
            .where("entity_id is not null").distinct())


def booking_attribution(t: Tables, days: int = 30) -> DataFrame:
    """Per booking, the user's interactions with anything booked in the ``days`` before it, and the last one.

    Time is cut into spans of ``days``. A window overlaps at most two of them, so bookings and
    interactions meet on equal user, entity and span, and a busy account's history is never
    joined whole. All bookings are kept, those without an interaction with 0 touches.
    """
    def span(day):
        return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / days)

    b = t.bookings.select("booking_id", "user_id", "booking_date")
    wanted = (b.join(booked_entities(t), "booking_id")
              .withColumn("span", F.explode(F.array_distinct(F.array(
                  span(F.date_sub("booking_date", days)), span(F.date_sub("booking_date", 1)))))))
    day = F.to_date("timestamp")
    seen = (t.interactions("user_id", "entity_type", "entity_id", "interaction_type", "timestamp")
            .withColumn("day", day).withColumn("span", span(F.col("day"))))
    touches = (wanted.join(seen, ["user_id", "entity_type", "entity_id", "span"])
               .where((F.col("day") < F.col("booking_date")) & (F.col("day") >= F.date_sub("booking_date", days)))
               .groupBy("booking_id")
               .agg(F.count("*").alias("touches"),
                    F.max(F.struct("timestamp", "interaction_id", "interaction_type", "entity_type", "day")).alias("last")))
    return (b.join(touches, "booking_id", "left")
            .select("booking_id", F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
                    "last.interaction_id", "last.interaction_type", "last.entity_type",
                    F.datediff("booking_date", "last.day").alias("days_before")))


def similar_destinations(t: Tables, n: int = 10) -> DataFrame:
    """Per destination, the ``n`` others with the largest share of common visitors on completed trips.

    Pairs are formed within a user's visited places, of which there are at most as many as the
    catalog has, and are counted before the shuffle.
    """
    v = visited(t, "completed")
    size = v.groupBy("destination_id").agg(F.count("*").alias("visitors"))
    shared = (v.alias("x").join(v.alias("y"), "user_id").where("x.destination_id < y.destination_id")
              .groupBy(F.col("x.destination_id").alias("a"), F.col("y.destination_id").alias("b"))
              .agg(F.count("*").alias("shared_users")))
    pairs = (shared.join(size.select(F.col("destination_id").alias("a"), F.col("visitors").alias("na")), "a")
             .join(size.select(F.col("destination_id").alias("b"), F.col("visitors").alias("nb")), "b")
             .withColumn("similarity", F.round(F.expr("shared_users / (na + nb - shared_users)"), 6)))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("destination_id"), F.col("b").alias("similar_id"), "similarity", "shared_users"),
        F.struct(F.col("b").alias("destination_id"), F.col("a").alias("similar_id"), "similarity", "shared_users"))).alias("p")).select("p.*")
    best = top_n(both, "destination_id", [F.desc("similarity"), F.desc("shared_users"), F.asc("similar_id")], n)
    return best.select("destination_id", "rank", "similar_id", "similarity", "shared_users")
