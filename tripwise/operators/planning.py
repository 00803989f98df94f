"""What the service plans ahead: free rooms, offers for recommended trips, and coming demand."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import lookups
from tripwise.operators.history import booking_destinations, current_preferences
from tripwise.operators.insights import counted_stays, nights_by_month
from tripwise.operators.recommend import recommend_popular
from tripwise.operators.relational import top_n
from tripwise.session import materialize
from tripwise.sources.tables import Tables
from tripwise.streaming.interactions import detail_fields

CALENDAR = datetime.date(2024, 2, 1), datetime.date(2025, 1, 31)
CUTOFFS = datetime.date(2023, 7, 1), datetime.date(2024, 2, 1)
MONTHS_AHEAD = 6
WORD = r"[\p{L}\p{N}]+"


# ------------------------------------------------------------------- rooms
def room_availability(t: Tables, first: datetime.date = CALENDAR[0], last: datetime.date = CALENDAR[1]) -> DataFrame:
    """Free rooms of every hotel from ``first`` to ``last``, as the longest periods of nights with equal numbers.

    A stay takes a room on its first night and gives it back on the day it ends. These changes
    are summed per hotel and day before they are ordered, so a hotel has at most one row a day.
    """
    start, end = F.lit(first), F.lit(last)
    stays = counted_stays(t).where((F.col("check_out_date") > start) & (F.col("check_in_date") <= end))
    changes = (stays.select("hotel_id", F.explode(F.array(
        F.struct(F.greatest("check_in_date", start).alias("day"), F.lit(1).alias("rooms")),
        F.struct(F.col("check_out_date").alias("day"), F.lit(-1).alias("rooms")))).alias("c"))
        .select("hotel_id", "c.*").where(F.col("day") <= end)
        .groupBy("hotel_id", "day").agg(F.sum("rooms").alias("rooms"))
        .where((F.col("rooms") != 0) & (F.col("day") > start) | (F.col("day") == start)))
    by_day = Window.partitionBy("hotel_id").orderBy("day")
    taken = changes.select("hotel_id", "day", F.sum("rooms").over(by_day).alias("taken"), F.lead("day").over(by_day).alias("next"))
    # Until its first change a hotel is empty.
    opening = taken.groupBy("hotel_id").agg(F.min("day").alias("next"))
    hotels = t.hotels.select("hotel_id", F.col("rooms_available").cast("long").alias("rooms"))
    empty = (hotels.join(opening, "hotel_id", "left").where(F.col("next").isNull() | (F.col("next") > start))
             .select("hotel_id", "rooms", start.alias("day"), F.lit(0).cast("long").alias("taken"), "next"))
    periods = hotels.join(taken, "hotel_id").select("hotel_id", "rooms", "day", "taken", "next").unionByName(empty)
    return periods.select("hotel_id", F.col("day").alias("first_night"), F.coalesce(F.date_sub("next", 1), end).alias("last_night"),
                          (F.col("rooms") - F.col("taken")).alias("free_rooms"))


# ---------------------------------------------------------------- searches
def named_places(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Which of ``names`` (name) stand in which of ``texts`` (text), both lower-case and distinct: text, name.

    No letter or digit may touch a name, and one that stands inside a longer name doesn't count.
    A text meets only the names whose first word it holds.
    """
    words = lambda c: F.regexp_extract_all(c, F.lit(f"({WORD})"))
    # Names without any word are compared with every text.
    keyed = names.withColumn("word", F.coalesce(F.get(words("name"), 0), F.lit("")))
    held = texts.withColumn("word", F.explode(F.array_distinct(F.array_append(words("text"), F.lit("")))))
    beside = lambda i: F.when(i > 0, F.substring("text", i, F.lit(1))).otherwise("").rlike(WORD)
    size = F.length("name")
    at = F.filter(F.sequence(F.lit(1), F.length("text")), lambda i: (F.substring("text", i, size) == F.col("name"))
                  & ~beside(i - 1) & ~beside(i + size))
    places = (held.join(keyed, "word").where(F.contains("text", "name"))
              .select("text", "name", F.explode(at).alias("start")).withColumn("end", F.col("start") + size))
    # Before a place in this order stand all longer ones that could hold it.
    earlier = Window.partitionBy("text").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return (places.withColumn("covered", F.max("end").over(earlier)).where("covered is null or covered < end")
            .select("text", "name").distinct())


def search_demand(t: Tables) -> DataFrame:
    """Per destination, the searches that name it, their users, those of them who then booked it, and its hotels.

    Each distinct text is read once, and a user's searches for a text are counted before they
    meet the names in it.
    """
    terms = detail_fields(F.col("interaction_details"))[0]
    searches = materialize(
        t.interactions("user_id", "timestamp", "interaction_details", where=F.col("interaction_type") == "search")
        .select("user_id", F.to_date("timestamp").alias("day"), F.lower(terms).alias("text")).where("text is not null")
        .groupBy("text", "user_id").agg(F.count("*").alias("n"), F.min("day").alias("since")))
    places = t.destinations.select("destination_id", F.lower(F.trim("name")).alias("name")).where("name <> ''")
    found = named_places(searches.select("text").distinct(), places.select("name").distinct())
    wanted = (searches.join(found, "text").groupBy("name", "user_id").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
              .join(places, "name"))
    dated = t.bookings.where("booking_status <> 'canceled'").select("booking_id", "booking_date")
    booked = (booking_destinations(t).join(dated, "booking_id")
              .groupBy("destination_id", "user_id").agg(F.max("booking_date").alias("latest")))
    counts = (wanted.join(booked, ["destination_id", "user_id"], "left").groupBy("destination_id")
              .agg(F.sum("n").alias("searches"), F.count("*").alias("searchers"), F.count_if(F.col("latest") >= F.col("since")).alias("bookers")))
    hotels = t.hotels.groupBy("destination_id").agg(F.count("*").alias("hotels"))
    return (t.destinations.select("destination_id").join(counts, "destination_id", "left").join(hotels, "destination_id", "left")
            .na.fill(0).select("destination_id", "searches", "searchers", "bookers", "hotels"))


# ------------------------------------------------------------------ offers
def _worst_last(rating: Column) -> Column:
    """Sorts ratings from best to worst; unknown ones come last."""
    return F.coalesce(-F.nanvl(rating, F.lit(None)), F.lit(float("inf")))


def _place_offers(t: Tables) -> DataFrame:
    """Per destination the hotels and tours that any user could be offered: the best hotel
    of each star rating and the three best tours of each category."""
    rate = F.coalesce(lookups.dollar_signs(F.col("price_category")) * 100, F.lit(0)).cast("int")
    hotels = (t.hotels.where("destination_id is not null").groupBy("destination_id", "star_rating")
              .agg(F.min(F.struct(_worst_last(F.col("average_rating")).alias("order"), "hotel_id", rate.alias("rate"))).alias("h"))
              .groupBy("destination_id").agg(F.collect_list(F.struct("star_rating", "h.*")).alias("hotels")))
    tours = t.tours.select("destination_id", F.lower(F.trim("category")).alias("category"),
                           _worst_last(F.col("average_rating")).alias("order"), "tour_id", F.col("price").cast("decimal(18,2)").alias("price"))
    best = (top_n(tours, ["destination_id", "category"], [F.asc("order"), F.asc("tour_id")], 3)
            .groupBy("destination_id").agg(F.array_sort(F.collect_list(F.struct("order", "tour_id", "price", "category"))).alias("tours")))
    return hotels.join(best, "destination_id", "full")


def trip_offers(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """A hotel and up to three tours for each of the users' top ten destinations, with their prices.

    The hotel's stars are nearest to what the user prefers; tours are of the preferred
    categories, or of any if the user names none. Better ratings and smaller ids go first.
    """
    taste = current_preferences(t).select("user_id", "preferred_hotel_stars", F.transform(
        "preferred_activities", lambda a: F.lower(F.trim(a))).alias("activities"))
    trips = (recommend_popular(t, users).select("user_id", "rank", "destination_id")
             .join(taste, "user_id", "left").join(_place_offers(t), "destination_id", "left"))
    far = lambda h: F.coalesce(F.abs(h["star_rating"] - F.col("preferred_hotel_stars")), F.lit(0))
    hotel = F.array_min(F.transform("hotels", lambda h: F.struct(far(h).alias("far"), h["order"].alias("order"),
                                                                 h["hotel_id"].alias("hotel_id"), h["rate"].alias("rate"))))
    any_tour = F.coalesce(F.size("activities") <= 0, F.lit(True))
    fitting = F.filter("tours", lambda x: any_tour | F.coalesce(F.array_contains("activities", x["category"]), F.lit(False)))
    chosen = trips.withColumns({"hotel": hotel, "chosen": F.coalesce(F.slice(fitting, 1, 3), F.expr("slice(tours, 1, 0)"))})
    total = F.aggregate("chosen", F.lit(0).cast("decimal(18,2)"), lambda s, x: (s + x["price"]).cast("decimal(18,2)"))
    return chosen.select("user_id", "rank", "destination_id", "hotel.hotel_id", F.col("hotel.rate").alias("nightly_rate"),
                         F.coalesce("chosen.tour_id", F.array().cast("array<bigint>")).alias("tour_ids"),
                         F.coalesce(total, F.lit(0)).cast("decimal(18,2)").alias("tours_price"))


# ------------------------------------------------------------------ demand
def demand_forecast(nights: DataFrame, places: DataFrame, cutoff: datetime.date, learn_months: int = 6) -> DataFrame:
    """Room nights per destination in each of the six months from ``cutoff`` (a month's first day) on.

    ``nights`` counts them by destination_id, month and booked_month. What is still to be booked
    is learned from the last months that have ended: how many nights came in when they
    were as far ahead as the month in question. Destinations share these by their part in last
    year's bookings.
    """
    day = F.lit(cutoff)
    past = nights.where(F.col("booked_month") < day)
    ended = past.where((F.col("month") < day) & (F.col("month") >= F.add_months(day, -learn_months)))
    late = [F.sum(F.when(F.col("booked_month") >= F.add_months("month", -k), F.col("nights"))).alias(f"late_{k}") for k in range(MONTHS_AHEAD)]
    *coming, seen = ended.agg(*late, F.count_distinct("month")).first()
    coming = [float(n or 0) / max(seen, 1) for n in coming]
    recent = past.where(F.col("booked_month") >= F.add_months(day, -12)).groupBy("destination_id").agg(F.sum("nights").alias("recent"))
    total = recent.agg(F.sum("recent")).first()[0] or 1
    ahead = places.select("destination_id", F.posexplode(F.expr(
        f"sequence(date'{cutoff}', add_months(date'{cutoff}', {MONTHS_AHEAD - 1}), interval 1 month)")).alias("k", "month"))
    booked = past.groupBy("destination_id", "month").agg(F.sum("nights").alias("booked"))
    return (ahead.join(booked, ["destination_id", "month"], "left").join(recent, "destination_id", "left").na.fill(0, ["booked", "recent"])
            .select(day.alias("cutoff"), "destination_id", "month", "booked",
                    (F.col("booked") + F.get(F.array(*map(F.lit, coming)), F.col("k")) * F.col("recent") / total).alias("forecast")))


def hotel_demand(t: Tables) -> DataFrame:
    """Room nights by destination_id, month, and booked_month, the month in which they were booked."""
    stays = nights_by_month(counted_stays(t, "booking_date")).withColumn("booked_month", F.trunc("booking_date", "MM"))
    return (stays.groupBy("hotel_id", "month", "booked_month").agg(F.sum("nights").alias("nights"))
            .join(t.hotels.select("hotel_id", "destination_id"), "hotel_id")
            .groupBy("destination_id", "month", "booked_month").agg(F.sum("nights").alias("nights")))


def hotel_demand_forecast(t: Tables, test: datetime.date = CUTOFFS[0], live: datetime.date = CUTOFFS[1]) -> dict[str, DataFrame]:
    """Tables ``live``, ``test`` (with what came in the end) and ``errors`` of the test forecast."""
    nights, places = materialize(hotel_demand(t)), t.destinations.select("destination_id")
    final = nights.groupBy("destination_id", "month").agg(F.sum("nights").alias("actual"))
    tested = materialize(demand_forecast(nights, places, test).join(final, ["destination_id", "month"], "left").na.fill(0, ["actual"])
                         .select("cutoff", "destination_id", "month", "booked", "forecast", "actual"))
    errors = tested.groupBy("cutoff").agg(
        F.sum("booked").alias("booked"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_error"), F.avg(F.abs(F.col("booked") - F.col("actual"))).alias("mean_error_booked"))
    return {"live": demand_forecast(nights, places, live).withColumn("actual", F.lit(None).cast("long")), "test": tested, "errors": errors}
