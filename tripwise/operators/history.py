"""User history: preferences, profiles, booking history, visits and feedback.

A booking has no destination of its own; it reaches destinations through
its hotel stays and its tour lines.  "Visited" has four meanings, chosen by
booking status (completed or any) and path (stays and tours, or stays only).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import dates
from tripwise.functions.prefs import json_string_list, normalized_list, norm
from tripwise.operators.relational import sequence_within, top_n
from tripwise.sources.tables import Tables

# The four meanings of "visited": (booking status filter, paths).
VISIT_MEANINGS = {
    "completed": ("completed", ("hotel", "tour")),
    "any": (None, ("hotel", "tour")),
    "hotel_any": (None, ("hotel",)),
    "hotel_completed": ("completed", ("hotel",)),
}


# ---------------------------------------------------------------- preferences
def current_preference_rows(t: Tables) -> DataFrame:
    """Each user's preference row with the largest preference_id (raw columns)."""
    return t.memo("current_preference_rows", lambda: _current_preference_rows(t))


def _current_preference_rows(t: Tables) -> DataFrame:
    p = t.user_preferences
    cols = ["preference_id"] + [c for c in p.columns if c not in ("user_id", "preference_id")]
    # The largest struct leads with preference_id; other columns only break
    # ties between repeated keys, so the pick never depends on row order.
    return (p.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(F.struct(*cols)).alias("_p"))
            .select("user_id", "_p.*"))


def current_preferences(t: Tables) -> DataFrame:
    """One current row per known user, with the JSON lists parsed as written."""
    cur = current_preference_rows(t).join(t.user_ids(), "user_id", "left_semi")
    return cur.select(
        "user_id", "preference_id", "preferred_hotel_stars", "preferred_budget_category",
        json_string_list("preferred_activities").alias("preferred_activities"),
        json_string_list("preferred_climates").alias("preferred_climates"),
        "travel_style", "maximum_flight_duration")


def user_taste(t: Tables) -> DataFrame:
    """Normalized current preferences per user: climates, activities, style, budget.

    Users without a preference row get empty lists and NULL text.
    """
    return t.memo("user_taste", lambda: _user_taste(t))


def _user_taste(t: Tables) -> DataFrame:
    cur = current_preference_rows(t)
    taste = cur.select(
        "user_id",
        normalized_list("preferred_climates").alias("climates"),
        normalized_list("preferred_activities").alias("activities"),
        norm("travel_style").alias("style"),
        norm("preferred_budget_category").alias("budget"),
        "preferred_hotel_stars", "preferred_budget_category", "travel_style")
    return taste


# ------------------------------------------------------------------- profiles
def user_profile(t: Tables, as_of=None) -> DataFrame:
    """Every distinct user with current preferences, parsed lists and ages."""
    users = t.distinct_users()
    cur = current_preference_rows(t)
    j = users.join(cur, "user_id", "left")
    return j.select(
        "user_id", "first_name", "last_name", "email", "country_of_residence", "loyalty_tier",
        dates.age_days365(F.col("date_of_birth"), as_of).alias("age_days365"),
        dates.age_exact(F.col("date_of_birth"), as_of).alias("age_exact"),
        "preferred_hotel_stars", "preferred_budget_category", "travel_style",
        json_string_list("preferred_activities").alias("preferred_activities"),
        json_string_list("preferred_climates").alias("preferred_climates"))


def user_ages(t: Tables, as_of=None) -> DataFrame:
    dob = F.col("date_of_birth")
    return t.distinct_users().select(
        "user_id", dates.age_year(dob, as_of).alias("age_year"),
        dates.age_exact(dob, as_of).alias("age_exact"),
        dates.age_days365(dob, as_of).alias("age_days365"))


# ------------------------------------------------------------ booking history
def booking_history(t: Tables) -> DataFrame:
    """Completed bookings with every stay and every tour line (rows multiply)."""
    b = t.bookings.where(F.col("booking_status") == "completed").select(
        "user_id", "booking_id", "booking_date", "total_cost")
    stays = t.hotel_bookings.select(
        "booking_id", "hotel_booking_id", "hotel_id", "check_in_date", "check_out_date",
        "room_type", "number_of_guests").join(
        t.hotels.select("hotel_id", F.col("name").alias("hotel_name")), "hotel_id", "left")
    lines = t.tour_bookings.select(
        "booking_id", "tour_booking_id", "tour_id", "tour_date", "number_of_participants").join(
        t.tours.select("tour_id", F.col("name").alias("tour_name")), "tour_id", "left")
    return (b.join(stays, "booking_id", "left").join(lines, "booking_id", "left")
            .select("user_id", "booking_id", "booking_date", "total_cost", "hotel_booking_id",
                    "hotel_id", "hotel_name", "check_in_date", "check_out_date", "room_type",
                    "number_of_guests", "tour_booking_id", "tour_id", "tour_name", "tour_date",
                    "number_of_participants"))


def recent_bookings(t: Tables, n: int = 5) -> DataFrame:
    h = booking_history(t)
    order = [F.desc("booking_date"), F.desc("booking_id"),
             F.asc_nulls_first("hotel_booking_id"), F.asc_nulls_first("tour_booking_id")]
    return top_n(h, "user_id", order, n).select(
        "user_id", "rank", "booking_id", "booking_date", "hotel_booking_id", "hotel_name",
        "check_in_date", "room_type", "number_of_guests", "tour_booking_id", "tour_name",
        "tour_date", "number_of_participants")


# ----------------------------------------------------------------- activity
def user_activity(t: Tables) -> DataFrame:
    """Every distinct interaction numbered newest first within its user.

    The numbering is split over many tasks even for the heavy agency
    account, which holds a large share of all interactions.
    """
    i = t.interactions("user_id", "timestamp", "interaction_type", "entity_type", "entity_id",
                       "interaction_details")
    seq = sequence_within(i, "user_id", [F.desc("timestamp"), F.desc("interaction_id")])
    return seq.select("user_id", "seq", "interaction_id", "timestamp", "interaction_type",
                      "entity_type", "entity_id", "interaction_details")


# ------------------------------------------------------------------- visits
def stay_destinations(t: Tables, status: str | None = None) -> DataFrame:
    """(user_id, booking_id, destination_id) for each stay, via the stay's hotel."""
    b = t.bookings.select("booking_id", "user_id", "booking_status")
    if status:
        b = b.where(F.col("booking_status") == status)
    return (t.hotel_bookings.select("booking_id", "hotel_id")
            .join(b.select("booking_id", "user_id"), "booking_id")
            .join(t.hotels.select("hotel_id", "destination_id")
                  .where(F.col("destination_id").isNotNull()), "hotel_id")
            .select("user_id", "booking_id", "destination_id"))


def tour_destinations(t: Tables, status: str | None = None) -> DataFrame:
    """(user_id, booking_id, destination_id) for each tour line, via its tour."""
    b = t.bookings.select("booking_id", "user_id", "booking_status")
    if status:
        b = b.where(F.col("booking_status") == status)
    return (t.tour_bookings.select("booking_id", "tour_id")
            .join(b.select("booking_id", "user_id"), "booking_id")
            .join(t.tours.select("tour_id", "destination_id")
                  .where(F.col("destination_id").isNotNull()), "tour_id")
            .select("user_id", "booking_id", "destination_id"))


def booking_destinations(t: Tables, status: str | None = None,
                         via: tuple[str, ...] = ("hotel", "tour")) -> DataFrame:
    """(user_id, booking_id, destination_id) reached by bookings, catalog places only."""
    parts = []
    if "hotel" in via:
        parts.append(stay_destinations(t, status))
    if "tour" in via:
        parts.append(tour_destinations(t, status))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.join(t.catalog("destination_id"), "destination_id", "left_semi")


def visited(t: Tables, meaning: str = "completed") -> DataFrame:
    """Distinct (user_id, destination_id) under one meaning of visited."""
    status, via = VISIT_MEANINGS[meaning]
    return t.memo(f"visited:{meaning}", lambda: booking_destinations(t, status, via)
                  .select("user_id", "destination_id").distinct())


def visited_destinations(t: Tables) -> DataFrame:
    """All four meanings, tagged by meaning."""
    frames = [visited(t, m).select(F.lit(m).alias("meaning"), "user_id", "destination_id")
              for m in VISIT_MEANINGS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def history_depth(t: Tables, limit: int = 3) -> DataFrame:
    """Distinct destinations stayed at on completed bookings, 0 if none."""
    counts = visited(t, "hotel_completed").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visit_count"))
    return (t.user_ids().join(counts, "user_id", "left")
            .select("user_id", F.coalesce("visit_count", F.lit(0)).cast("long").alias("visit_count"))
            .withColumn("limited_history", F.col("visit_count") < limit))


# ----------------------------------------------------------------- feedback
def positive_feedback(t: Tables) -> DataFrame:
    r = t.reviews.where(F.col("rating") >= 4).select(
        F.lit("review").alias("source"), F.col("review_id").alias("source_id"), "user_id",
        "entity_type", "entity_id", "rating")
    i = destination_views(t).select(
        F.lit("interaction").alias("source"), F.col("interaction_id").alias("source_id"),
        "user_id", "entity_type", "entity_id", F.lit(None).cast("int").alias("rating"))
    return r.unionByName(i)


def destination_views(t: Tables) -> DataFrame:
    """Distinct 'view' and 'save' interactions on destinations."""
    return t.interactions("user_id", "entity_type", "entity_id", where=(
        (F.col("entity_type") == "destination") & F.col("interaction_type").isin("view", "save")))


def review_destinations(t: Tables, min_rating: int = 4) -> DataFrame:
    """Positive reviews resolved to the destination of the reviewed hotel or tour."""
    r = t.reviews.where(F.col("rating") >= min_rating).select(
        "review_id", "user_id", "entity_type", "entity_id", "rating")
    h = t.hotels.select(F.col("hotel_id").alias("entity_id"), F.col("destination_id").alias("_hd"),
                        F.lit("hotel").alias("entity_type"))
    tr = t.tours.select(F.col("tour_id").alias("entity_id"), F.col("destination_id").alias("_td"),
                        F.lit("tour").alias("entity_type"))
    return (r.join(h, ["entity_type", "entity_id"], "left")
            .join(tr, ["entity_type", "entity_id"], "left")
            .select("review_id", "user_id", "entity_type", "entity_id", "rating",
                    F.coalesce("_hd", "_td").alias("destination_id")))


def destination_interactions(t: Tables) -> DataFrame:
    i = t.interactions("user_id", "interaction_type", "timestamp", "entity_id",
                       where=F.col("entity_type") == "destination").select(
        "interaction_id", "user_id", "interaction_type", "timestamp",
        F.col("entity_id").alias("destination_id"))
    d = t.catalog("destination_id", "name", "country", "region", "climate_type")
    return i.join(d, "destination_id").select(
        "interaction_id", "user_id", "interaction_type", "timestamp", "destination_id",
        "name", "country", "region", "climate_type")


def destination_reviews(t: Tables) -> DataFrame:
    """(user_id, destination_id, rating) of reviews of destinations."""
    return t.reviews.where(F.col("entity_type") == "destination").select(
        "user_id", F.col("entity_id").alias("destination_id"), "rating")


def destination_likes(t: Tables) -> DataFrame:
    """Distinct 'like' interactions on destinations: (user_id, destination_id)."""
    return t.interactions("user_id", "entity_id", where=(
        (F.col("entity_type") == "destination") & (F.col("interaction_type") == "like"))).select("user_id", F.col("entity_id").alias("destination_id"))


def visited_feedback(t: Tables) -> DataFrame:
    """Visited (any) destinations x the user's destination reviews x likes.

    A missing side counts as one empty item, so rows multiply as the
    hybrid scorer reads them.
    """
    return t.memo("visited_feedback", lambda: _visited_feedback(t))


def _visited_feedback(t: Tables) -> DataFrame:
    v = visited(t, "any")
    rv = destination_reviews(t).join(v, ["user_id", "destination_id"], "left_semi")
    lk = destination_likes(t).join(v, ["user_id", "destination_id"], "left_semi") \
        .withColumn("_like", F.lit(1))
    return (v.join(rv, ["user_id", "destination_id"], "left")
            .join(lk, ["user_id", "destination_id"], "left")
            .select("user_id", "destination_id",
                    F.coalesce("rating", F.lit(0)).cast("int").alias("rating"),
                    F.coalesce("_like", F.lit(0)).cast("int").alias("liked")))


def _signals(t: Tables) -> DataFrame:
    """Positive signals (user_id, destination_id, source) with the number of times each counts.

    A booking with s stays and l tour lines gives max(s, 1) * max(l, 1) rows of history, each
    carrying its stay's and its tour's destination.
    """
    b = t.bookings.where(F.col("booking_status") == "completed").select("booking_id", "user_id")

    def lines(table: DataFrame, parents: DataFrame, key: str) -> DataFrame:
        return (table.select("booking_id", key).join(parents.select(key, "destination_id"), key, "left")
                .groupBy("booking_id", "destination_id").agg(F.count(F.lit(1)).alias("n")))

    def total(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("booking_id").agg(F.sum("n").alias(name))

    stays, tours = lines(t.hotel_bookings, t.hotels, "hotel_id"), lines(t.tour_bookings, t.tours, "tour_id")
    booked = b.join(total(stays, "stays"), "booking_id", "left").join(total(tours, "tours"), "booking_id", "left")
    # Each stay repeats once per tour line (at least once), and vice versa.
    parts = [own.join(booked, "booking_id").select("user_id", "destination_id", F.lit(source).alias("source"),
                                                   (F.col("n") * F.greatest(F.coalesce(other, F.lit(1)), F.lit(1))).alias("times"))
             for own, source, other in ((stays, "hotel", "tours"), (tours, "tour", "stays"))]
    parts += [df.select("user_id", F.col(place).alias("destination_id"), F.lit(source).alias("source"), F.lit(1).cast("long").alias("times"))
              for df, place, source in ((review_destinations(t), "destination_id", "review"), (destination_views(t), "entity_id", "interaction"))]
    return reduce(DataFrame.unionByName, parts).where(F.col("destination_id").isNotNull())


def positive_signals(t: Tables) -> DataFrame:
    """The bag of positive (user, destination, source) signals that label training pairs, repeats kept."""
    return (_signals(t).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("user_id", "destination_id", "source"))


def signal_counts(t: Tables) -> DataFrame:
    """Positive signals counted per (user_id, destination_id), without expanding repeats."""
    return _signals(t).groupBy("user_id", "destination_id").agg(F.sum("times").alias("visit_count"))
