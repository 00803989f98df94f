"""Landed place-feed payloads to catalog rows, and nearest lodging.

The feed lands two tables: listings per requested country and kind
(``places``) and a detail payload per place (``place_details``).  These
operators turn them into new destination and hotel rows and find lodging
near each destination with a distance join on a grid over the unit sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import lookups
from tripwise.operators.relational import assign_ids, top_n
from tripwise.schema import LODGING_KINDS
from tripwise.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0


def _kinds(c: str = "kinds") -> Column:
    return F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda x: F.trim(x))


def is_lodging(kinds: Column) -> Column:
    return F.arrays_overlap(kinds, F.array(*[F.lit(k) for k in LODGING_KINDS]))


def clean_details(t: Tables) -> DataFrame:
    """Detail rows without error, one per xid."""
    return t.place_details.dropDuplicates(["xid"]).where(F.col("error").isNull())


def earliest_points(t: Tables) -> DataFrame:
    """Each xid at the point of its earliest listing that has one."""
    p = t.places.distinct().where(F.col("point").isNotNull() & F.col("point.lat").isNotNull()
                                  & F.col("point.lon").isNotNull())
    earliest = F.min(F.struct("fetched_at", "requested_kind", F.col("point.lat").alias("lat"),
                              F.col("point.lon").alias("lon")))
    return p.groupBy("xid").agg(earliest.alias("_p")) \
        .select("xid", F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def within_radius(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of (left, right) points at most ``radius_km`` apart on the sphere.

    Both sides carry ``lat``/``lon``; right columns are prefixed ``r_``.
    Points are bucketed in a cubic grid over 3-D unit vectors whose cell is
    the chord of the radius, so the poles and the date line need no special
    case; each left point probes its 27 surrounding cells by equi-join.
    """
    cell = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))

    def cells(df: DataFrame) -> DataFrame:
        x, y, z = _unit(F.col("lat"), F.col("lon"))
        return (df.withColumn("_cx", F.floor(x / cell)).withColumn("_cy", F.floor(y / cell))
                .withColumn("_cz", F.floor(z / cell)))

    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    lc = cells(left).withColumn("_o", F.explode(offsets)).select(
        "*", (F.col("_cx") + F.col("_o.a")).alias("_kx"), (F.col("_cy") + F.col("_o.b")).alias("_ky"),
        (F.col("_cz") + F.col("_o.c")).alias("_kz")).drop("_o", "_cx", "_cy", "_cz")
    rc = cells(right)
    rc = rc.select(*[F.col(c).alias(f"r_{c}") for c in right.columns],
                   F.col("_cx").alias("_kx"), F.col("_cy").alias("_ky"), F.col("_cz").alias("_kz"))
    j = lc.join(rc, ["_kx", "_ky", "_kz"]).drop("_kx", "_ky", "_kz")
    j = j.withColumn("distance_km", great_circle_km(F.col("lat"), F.col("lon"), F.col("r_lat"), F.col("r_lon")))
    return j.where(F.col("distance_km") <= radius_km)


def lodging_places(t: Tables, named: bool = False) -> DataFrame:
    d = clean_details(t).where(is_lodging(_kinds()))
    if named:
        d = d.where(F.length(F.trim(F.coalesce("name", F.lit("")))) > 0)
    return d.join(earliest_points(t), "xid")


def valid_destinations(t: Tables) -> DataFrame:
    d = t.destinations.where(lookups.valid_point(F.col("latitude"), F.col("longitude")))
    return d.select("destination_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def nearby_lodging(t: Tables, radius_km: float = 10.0, k: int = 6) -> DataFrame:
    places = lodging_places(t).select("xid", "lat", "lon")
    pairs = within_radius(valid_destinations(t), places, radius_km)
    best = top_n(pairs, "destination_id", [F.asc("distance_km"), F.asc("r_xid")], k)
    return best.select("destination_id", F.col("r_xid").alias("xid"), "distance_km", "rank")


HOTEL_COLUMNS = ["hotel_id", "xid", "name", "destination_id", "star_rating", "price_category",
                 "average_rating", "address", "latitude", "longitude", "image_url"]


def lodging_to_hotels(t: Tables, stored: DataFrame | None = None) -> DataFrame:
    """New hotel rows: lodging near destinations that ``stored`` (default: the hotels table) doesn't hold yet.

    Ids continue those of ``stored``. A place is known there by its destination and ``xid``.
    """
    stored = t.hotels if stored is None else stored
    rows = lodging_near_destinations(t)
    if "xid" in stored.columns:
        rows = rows.join(stored.select("destination_id", "xid"), ["destination_id", "xid"], "left_anti")
    return assign_ids(rows, stored, "hotel_id", ["destination_id", "distance_km", "xid"]).select(*HOTEL_COLUMNS)


def lodging_near_destinations(t: Tables, radius_km: float = 10.0, cap: int = 3) -> DataFrame:
    """Hotel rows without ids: named lodging within the radius, nearest ``cap`` per destination."""
    places = lodging_places(t, named=True).select(
        "xid", "lat", "lon", "name", "rate", F.col("address.road").alias("road"),
        F.col("preview.source").alias("preview"))
    pairs = within_radius(valid_destinations(t), places, radius_km)
    best = top_n(pairs, "destination_id", [F.asc("distance_km"), F.asc("r_xid")], cap)
    return best.select(
        F.col("r_xid").alias("xid"), F.col("r_name").alias("name"), "destination_id", "distance_km",
        F.lit(None).cast("int").alias("star_rating"), F.lit(None).cast("string").alias("price_category"),
        lookups.clamp(F.col("r_rate"), 2.5, 5.0, 4.0).alias("average_rating"),
        F.col("r_road").alias("address"), F.col("r_lat").alias("latitude"), F.col("r_lon").alias("longitude"),
        F.coalesce(F.col("r_preview"), F.lit("")).alias("image_url"))


BAND_DEGREES = 10


def _band(lat: Column) -> Column:
    return F.floor(F.abs(lat) / BAND_DEGREES)


def usual_seasons(destinations: DataFrame) -> DataFrame:
    """The most frequent climate and best season among known places per latitude band."""
    known = destinations.where(lookups.valid_point(F.col("latitude"), F.col("longitude")))
    return known.groupBy(_band(F.col("latitude")).alias("band")).agg(
        F.mode("climate_type", True).alias("climate_type"), F.mode("best_season_to_visit", True).alias("best_season_to_visit"))


DESTINATION_COLUMNS = ["destination_id", "xid", "name", "country", "region", "city", "latitude", "longitude", "popularity_score",
                       "average_rating", "climate_type", "best_season_to_visit", "description", "place_type", "image_url"]


def places_to_destinations(t: Tables, stored: DataFrame | None = None) -> DataFrame:
    """New destination rows: listed places that ``stored`` (default: the destinations table) doesn't hold yet.

    Ids continue those of ``stored``. A place is known there by its ``xid``.
    """
    stored = t.destinations if stored is None else stored
    rows = listed_destinations(t)
    if "xid" in stored.columns:
        rows = rows.join(stored.select("xid"), "xid", "left_anti")
    return assign_ids(rows, stored, "destination_id", ["xid"]).select(*DESTINATION_COLUMNS)


def listed_destinations(t: Tables) -> DataFrame:
    """Destination rows without ids from non-lodging listings with named, error-free details.

    Climate and season are those of most known places as far from the equator.
    """
    listings = t.places.distinct().where(~F.col("requested_kind").isin(*LODGING_KINDS))
    first = listings.groupBy("xid").agg(F.min(
        F.struct("fetched_at", "requested_kind", "requested_country", "rate", "point")).alias("_l")) \
        .select("xid", "_l.requested_country", "_l.requested_kind", "_l.rate", "_l.point")
    d = clean_details(t).where(F.length(F.coalesce("name", F.lit(""))) > 0)
    j = first.join(d.select("xid", "name", "kinds", "address", "wikipedia_extracts", "info", "preview"), "xid")
    lat = F.coalesce(F.col("point.lat"), F.lit(0.0))
    lon = F.coalesce(F.col("point.lon"), F.lit(0.0))
    kinds_first = F.element_at(F.split(F.col("kinds"), ","), 1)
    rows = j.select(
        "xid", "name", F.col("requested_country").alias("country"),
        F.coalesce(F.col("address.state"), F.lit("Unknown")).alias("region"),
        F.coalesce(F.col("address.city"), F.lit("")).alias("city"),
        lat.alias("latitude"), lon.alias("longitude"),
        F.least(F.lit(10.0), F.greatest(F.lit(1.0), F.lit(2.0) * F.coalesce("rate", F.lit(5.0)))).alias("popularity_score"),
        lookups.clamp(F.col("rate"), 3.0, 5.0, 4.0).alias("average_rating"),
        F.coalesce(F.col("wikipedia_extracts.text"), F.col("info.descr"),
                   F.concat(F.lit("Beautiful destination in "), F.col("requested_country"), F.lit("."))
                   ).alias("description"),
        F.coalesce(F.when(F.length(F.coalesce("kinds", F.lit(""))) > 0, kinds_first),
                   F.col("requested_kind")).alias("place_type"),
        F.coalesce(F.col("preview.source"), F.lit("")).alias("image_url"))
    # At most ten bands.
    return rows.withColumn("band", _band(F.col("latitude"))).join(F.broadcast(usual_seasons(t.destinations)), "band", "left").drop("band")


CITY_PAYLOAD_SCHEMA = ("data array<struct<id:bigint, name:string, country:string, region:string, "
                       "latitude:double, longitude:double, population:bigint>>")


def cities_to_destinations(payloads: DataFrame, t: Tables) -> DataFrame:
    """New destination rows from city-search payloads, with ids after those of ``t.destinations``."""
    return assign_ids(city_destinations(payloads), t.destinations, "destination_id", ["country", "name", "source_id"]).drop("source_id")


def city_destinations(payloads: DataFrame) -> DataFrame:
    """Flatten city-search payloads (a ``body`` JSON text column) into destination rows without ids.

    Each record of ``data[]`` becomes a destination with defaults: region
    'Unknown', city = the name, coordinates 0, description from the
    country; invented scores stay NULL.
    """
    rec = payloads.select(F.from_json("body", CITY_PAYLOAD_SCHEMA).alias("p")).select(F.explode("p.data").alias("c"))
    return rec.select(
        F.coalesce(F.col("c.name"), F.lit("Unknown")).alias("name"),
        F.coalesce(F.col("c.country"), F.lit("Unknown")).alias("country"),
        F.coalesce(F.col("c.region"), F.lit("Unknown")).alias("region"),
        F.coalesce(F.col("c.name"), F.lit("")).alias("city"),
        F.coalesce(F.col("c.latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("c.longitude"), F.lit(0.0)).alias("longitude"),
        F.lit(None).cast("double").alias("popularity_score"),
        F.lit(None).cast("double").alias("average_rating"),
        F.concat(F.lit("Beautiful destination in "), F.coalesce(F.col("c.country"), F.lit("Unknown")),
                 F.lit(".")).alias("description"),
        F.lit("city").alias("place_type"), F.col("c.id").alias("source_id"))
