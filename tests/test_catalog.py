"""Feeds that extend or replace the stored catalog, on small made-up tables."""

import datetime
import tempfile

import pytest

from tripwise.sources import catalog, places, store
from tripwise.sources.tables import Tables

DAY = datetime.datetime(2024, 1, 1)
LISTINGS = "xid string, requested_country string, requested_kind string, rate double, point struct<lat:double,lon:double>, fetched_at timestamp_ntz"
DETAILS = ("xid string, name string, error string, kinds string, rate double, address struct<state:string,city:string,road:string>, "
           "wikipedia_extracts struct<text:string>, info struct<descr:string>, preview struct<source:string>")
DESTINATIONS = ("destination_id long, name string, country string, region string, latitude double, longitude double, "
                "climate_type string, best_season_to_visit string")
PAYLOAD = '{"data":[{"id":5,"name":"Nazu","country":"Peru","region":null,"latitude":%s,"longitude":7.5}]}'


def tables(spark, sights=(), lodging=(), destinations=((4, "Old", "Peru", "South", 10.0, 20.0, "Dry", "May"),)):
    """``sights`` are xids, ``lodging`` holds (xid, latitude, longitude)."""
    listed = [(x, "Peru", "museums", 2.0, (1.0, 2.0), DAY) for x in sights] + [(x, "Peru", "hotels", None, (a, b), DAY) for x, a, b in lodging]
    details = [(x, f"Name {x}", None, k, 3.0, None, None, None, None) for x, _, k, *_ in listed]
    return Tables(spark, frames={
        "places": spark.createDataFrame(listed * 2, LISTINGS), "place_details": spark.createDataFrame(details * 2, DETAILS),
        "destinations": spark.createDataFrame(list(destinations), DESTINATIONS),
        "hotels": spark.createDataFrame([(9, "Inn", 4, 3)], "hotel_id long, name string, destination_id long, star_rating int")})


def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_places_are_added_once_and_without_gaps(spark):
    at = root()
    first = catalog.append_places(tables(spark, ["b", "d"]), at)
    assert sorted((r.xid, r.destination_id) for r in first.collect()) == [("b", 5), ("d", 6)]
    again = catalog.append_places(tables(spark, ["b", "d"]), at)
    assert sorted(again.collect()) == sorted(first.collect())
    more = catalog.append_places(tables(spark, ["a", "b", "c", "d"]), at)
    assert sorted((r.xid, r.destination_id) for r in more.collect()) == [("a", 7), ("b", 5), ("c", 8), ("d", 6)]
    assert store.read_current(spark, at, "destinations").count() == 5  # the four places and the old destination


def test_lodging_is_added_once_per_destination(spark):
    at, near = root(), [("x", 10.0, 20.01), ("y", 10.0, 20.02)]
    for lodging, expected in ((near[1:], [("y", 10)]), (near, [("x", 11), ("y", 10)]), (near, [("x", 11), ("y", 10)])):
        got = catalog.append_lodging(tables(spark, lodging=lodging), at).collect()
        assert sorted((r.xid, r.hotel_id) for r in got) == expected
    assert store.read_current(spark, at, "hotels").where("hotel_id = 9 and star_rating = 3 and xid is null").count() == 1


def test_lodging_across_the_date_line_and_near_the_pole(spark):
    spots = [(1, "Line", "X", None, 0.0, 179.99, None, None), (2, "Pole", "X", None, 89.99, 0.0, None, None), (3, "Nowhere", "X", None, float("nan"), 0.0, None, None)]
    lodging = [("east", 0.0, -179.99), ("far", 0.0, -179.9), ("over", 89.99, 180.0)]
    got = places.nearby_lodging(tables(spark, lodging=lodging, destinations=spots)).collect()
    # One degree is 111.195 km on the sphere.
    assert sorted((r.destination_id, r.xid, round(r.distance_km, 2)) for r in got) == [(1, "east", 2.22), (2, "over", 2.22)]


def test_refresh_replaces_the_catalog_from_one_feed(spark):
    at, t = root(), tables(spark, ["b", "a"], [(x, 1.0, 2.0 + k / 100) for k, x in enumerate("pqrs")])
    feed = lambda *latitudes: spark.createDataFrame([(PAYLOAD % x,) for x in latitudes], "body string")
    got = [tuple(r) for r in catalog.refresh(t, feed("1.5"), at).collect()]
    assert got == [("5", "Nazu", "Peru", "Unknown", 1.5, 7.5, 0)]
    got = sorted(tuple(r) for r in catalog.refresh(t, feed(), at).collect())
    assert got == [(x, f"Name {x}", "Peru", "Unknown", 1.0, 2.0, 3) for x in "ab"]
    destinations, hotels = (store.read_current(spark, at, n).collect() for n in ("destinations", "hotels"))
    assert {r.destination_id: r.xid for r in destinations} == {1: "a", 2: "b"}
    assert sorted((r.hotel_id, r.destination_id, r.xid) for r in hotels) == [(k + 1, 1 + k // 3, "pqr"[k % 3]) for k in range(6)]
    with pytest.raises(ValueError):
        catalog.refresh(tables(spark), feed(), at)
    assert store.read_current(spark, at, "hotels").count() == 6


def test_unset_coordinates_survive_the_city_feed(spark):
    rows = spark.createDataFrame([(PAYLOAD % '"NaN"',), (PAYLOAD % "95.0",)], "body string")
    assert sorted(str(r.latitude) for r in places.city_destinations(rows).collect()) == ["95.0", "nan"]
