"""Dashboard statistics, catalog features and booking arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import dates, lookups
from tripwise.operators.relational import value_counts
from tripwise.sources.tables import Tables

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


# ------------------------------------------------------------- dashboard
def popular_destinations(t: Tables, n: int = 10) -> DataFrame:
    """Hotel stays (any status) counted per destination name and country."""
    stays = (t.hotel_bookings.select("booking_id", "hotel_id")
             .join(t.bookings.select("booking_id"), "booking_id", "left_semi")
             .join(t.hotels.select("hotel_id", "destination_id"), "hotel_id")
             .groupBy("destination_id").agg(F.count(F.lit(1)).alias("_n")))
    per_name = (stays.join(t.catalog("destination_id", "name", "country"), "destination_id")
                .groupBy("name", "country").agg(F.sum("_n").cast("long").alias("visit_count")))
    return per_name.orderBy(F.desc("visit_count"), "name", "country").limit(n)


def hotel_avg_spending(t: Tables, n: int = 10) -> DataFrame:
    """Mean whole-booking total_cost of the stays at each hotel name."""
    j = (t.hotel_bookings.select("booking_id", "hotel_id")
         .join(t.bookings.select("booking_id", "total_cost"), "booking_id")
         .join(t.hotels.select("hotel_id", "name"), "hotel_id"))
    agg = j.groupBy("name").agg(F.avg(F.col("total_cost").cast("double")).alias("avg_spending"))
    return agg.orderBy(F.desc("avg_spending"), "name").limit(n)


def seasonal_bookings(t: Tables) -> DataFrame:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return (t.bookings.groupBy(F.month("booking_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("booking_count"))
            .where(F.col("month").isNotNull())
            .select(F.col("month").cast("int"), F.element_at(names, F.col("month")).alias("month_name"),
                    "booking_count"))


def rating_distribution(t: Tables) -> DataFrame:
    counts = t.reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("review_count") / total)


def _names_long(t: Tables) -> DataFrame:
    u = t.distinct_users().select("user_id", "first_name", "last_name")
    return u.select("user_id", F.explode(F.array(
        F.struct(F.lit("first").alias("name_kind"), F.col("first_name").alias("name_value")),
        F.struct(F.lit("last").alias("name_kind"), F.col("last_name").alias("name_value")))
    ).alias("_n")).select("user_id", "_n.*")


def name_frequencies(t: Tables, n: int = 10) -> DataFrame:
    counts = _names_long(t).groupBy("name_kind", "name_value").agg(
        F.count(F.lit(1)).alias("user_count"))
    w = Window.partitionBy("name_kind").orderBy(F.desc("user_count"), F.asc_nulls_first("name_value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def name_diversity(t: Tables) -> DataFrame:
    # Each distinct user appears once per name kind; wrapping the name in a
    # struct makes a NULL name count as one distinct value.
    return (_names_long(t).groupBy("name_kind")
            .agg(F.count_distinct(F.struct("name_value")).alias("distinct_names"),
                 F.count(F.lit(1)).alias("user_count"))
            .withColumn("ratio", F.col("distinct_names") / F.col("user_count")))


def distinct_names(t: Tables) -> DataFrame:
    return _names_long(t).select("name_kind", "name_value").distinct()


def destinations_per_region(t: Tables) -> DataFrame:
    return t.destinations.groupBy("region").agg(F.count(F.lit(1)).alias("destination_count"))


def top_destination_countries(t: Tables, n: int = 15) -> DataFrame:
    return value_counts(t.destinations, "country", n, "destination_count")


def frequent_hotel_names(t: Tables, n: int = 20) -> DataFrame:
    return value_counts(t.hotels, "name", n, "name_count")


def valid_coordinates(t: Tables) -> DataFrame:
    d = t.destinations.where(lookups.valid_point(F.col("latitude"), F.col("longitude"))).select(
        F.lit("destination").alias("entity_type"), F.col("destination_id").alias("entity_id"),
        "name", "latitude", "longitude")
    h = t.hotels.where(lookups.valid_point(F.col("latitude"), F.col("longitude"))).select(
        F.lit("hotel").alias("entity_type"), F.col("hotel_id").alias("entity_id"),
        "name", "latitude", "longitude")
    return d.unionByName(h)


def map_center(t: Tables) -> DataFrame:
    v = t.destinations.where(lookups.valid_point(F.col("latitude"), F.col("longitude")))
    agg = v.agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return agg.select(F.when(ok, F.col("lat")).otherwise(F.lit(20.0)).alias("center_latitude"),
                      F.when(ok, F.col("lon")).otherwise(F.lit(0.0)).alias("center_longitude"))


def user_picker_list(t: Tables, n: int = 1000) -> DataFrame:
    u = t.distinct_users().orderBy("user_id").limit(n)
    return u.select("user_id", F.concat(
        F.col("user_id").cast("string"), F.lit(": "), F.coalesce("first_name", F.lit("")),
        F.lit(" "), F.coalesce("last_name", F.lit(""))).alias("label"))


# ----------------------------------------------------------- catalog data
def inventory_by_destination(t: Tables) -> DataFrame:
    h = t.hotels.where(F.col("destination_id").isNotNull()).groupBy("destination_id").agg(
        F.sort_array(F.collect_list("hotel_id")).alias("hotel_ids"))
    tr = t.tours.where(F.col("destination_id").isNotNull()).groupBy("destination_id").agg(
        F.sort_array(F.collect_list("tour_id")).alias("tour_ids"))
    empty = F.array().cast("array<bigint>")
    return (t.destinations.select("destination_id").join(h, "destination_id", "left")
            .join(tr, "destination_id", "left")
            .select("destination_id", F.coalesce("hotel_ids", empty).alias("hotel_ids"),
                    F.coalesce("tour_ids", empty).alias("tour_ids")))


def destination_features(t: Tables) -> DataFrame:
    """Climate flags, continent flags, climate group and cost level per destination."""
    d = t.destinations
    return d.select("destination_id", *lookups.climate_flag_columns(F.col("climate_type")),
                    *lookups.continent_flag_columns(F.col("country")),
                    lookups.climate_group(F.col("climate_type")).alias("climate_group"),
                    lookups.cost_level(F.col("country")).alias("cost_level"))


def trip_cost_estimates(t: Tables) -> DataFrame:
    levels = F.array(*[F.lit(k) for k in lookups.TRIP_BASE])
    d = t.destinations.select("destination_id", lookups.cost_level(F.col("country")).alias("cost_level"))
    return d.select("destination_id", F.explode(levels).alias("budget_level"), "cost_level") \
        .withColumn("trip_cost", lookups.trip_cost(F.col("budget_level"), F.col("cost_level")))


def hotel_rate_estimates(t: Tables) -> DataFrame:
    signs = lookups.dollar_signs(F.col("price_category"))
    return t.hotels.select("hotel_id", signs.alias("dollar_signs"),
                           (signs * 100).cast("int").alias("base_nightly_rate"))


# ------------------------------------------------------------ popularity
def destination_bookers(t: Tables) -> DataFrame:
    """(destination_id, user_id) pairs of users with a hotel stay there, any status."""
    return (t.hotel_bookings.select("booking_id", "hotel_id")
            .join(t.bookings.select("booking_id", "user_id"), "booking_id")
            .join(t.hotels.select("hotel_id", "destination_id"), "hotel_id")
            .select("destination_id", "user_id").distinct())


def destination_review_stats(t: Tables) -> DataFrame:
    return (t.reviews.where(F.col("entity_type") == "destination")
            .groupBy(F.col("entity_id").alias("destination_id"))
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")))


def destination_popularity(t: Tables) -> DataFrame:
    """Per destination: destination-review mean and count, distinct hotel bookers.

    Each side is aggregated to one row per destination before the joins,
    so the fact tables never fan out.
    """
    return t.memo("destination_popularity", lambda: _destination_popularity(t))


def _destination_popularity(t: Tables) -> DataFrame:
    bookers = destination_bookers(t).groupBy("destination_id").agg(
        F.count(F.lit(1)).alias("booking_count"))
    return (t.destinations.select("destination_id")
            .join(destination_review_stats(t), "destination_id", "left")
            .join(bookers, "destination_id", "left")
            .select("destination_id", "avg_rating",
                    F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
                    F.coalesce("booking_count", F.lit(0)).cast("long").alias("booking_count")))


def approx_destination_popularity(t: Tables, rsd: float = 0.01) -> DataFrame:
    """As destination_popularity, with bookers counted by a HyperLogLog++ sketch.

    The sketch merges partial states per map task, so no (destination, user)
    set is ever shuffled; relative standard deviation is ``rsd``.
    """
    bookers = (t.hotel_bookings.select("booking_id", "hotel_id")
               .join(t.bookings.select("booking_id", "user_id"), "booking_id")
               .join(t.hotels.select("hotel_id", "destination_id"), "hotel_id")
               .groupBy("destination_id")
               .agg(F.approx_count_distinct("user_id", rsd).alias("booking_count")))
    return (t.destinations.select("destination_id")
            .join(destination_review_stats(t), "destination_id", "left")
            .join(bookers, "destination_id", "left")
            .select("destination_id", "avg_rating",
                    F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
                    F.coalesce("booking_count", F.lit(0)).cast("long").alias("booking_count")))


# --------------------------------------------------------- booking sums
def booking_totals(t: Tables) -> DataFrame:
    """Recompute each booking's total from its lines, in exact decimals."""
    nights = F.datediff("check_out_date", "check_in_date")
    stays = t.hotel_bookings.groupBy("booking_id").agg(
        F.sum(F.col("rate_per_night") * nights).alias("_h"))
    lines = (t.tour_bookings.select("booking_id", "tour_id", "number_of_participants")
             .join(t.tours.select("tour_id", "price"), "tour_id")
             .groupBy("booking_id").agg(F.sum(F.col("price") * F.col("number_of_participants")).alias("_t")))
    b = t.bookings.select("booking_id", "total_cost", "booking_status")
    total = (F.coalesce(F.col("_h"), F.lit(0)) + F.coalesce(F.col("_t"), F.lit(0)))
    out = b.join(stays, "booking_id", "left").join(lines, "booking_id", "left").select(
        "booking_id", F.round(total, 2).cast("decimal(18,2)").alias("lines_total"),
        F.col("total_cost").alias("stored_total"),
        F.when(F.col("booking_status") == "canceled", "refunded").otherwise("paid")
        .alias("payment_status_derived"))
    return out.withColumn("difference", (F.col("stored_total") - F.col("lines_total"))
                          .cast("decimal(18,2)")).select(
        "booking_id", "lines_total", "stored_total", "difference", "payment_status_derived")


def trip_dates(t: Tables, as_of=None) -> DataFrame:
    s = t.hotel_bookings.select("hotel_booking_id", "booking_id", "check_in_date", "check_out_date")
    b = t.bookings.select("booking_id", "booking_date")
    j = s.join(b, "booking_id", "left")
    age = F.datediff(F.lit(as_of or dates.AS_OF).cast("date"), F.col("booking_date"))
    return j.select(
        "hotel_booking_id", "booking_id",
        F.datediff("check_out_date", "check_in_date").cast("int").alias("nights"),
        F.date_format("check_in_date", "yyyy-MM-dd").alias("check_in_text"),
        F.datediff("check_in_date", "booking_date").cast("int").alias("lead_days"),
        age.cast("int").alias("booking_age_days"),
        dates.age_band(age).alias("age_band"))
