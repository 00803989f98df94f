"""The stored catalog: destinations and hotels that feeds extend or replace.

Both tables carry the feed's place id (``xid``), NULL for rows that came from elsewhere. A
run either adds the rows that are not there yet, or replaces both tables at once, so
hotels always point at destinations of the same generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.relational import assign_ids
from tripwise.session import materialize
from tripwise.sources import places, store
from tripwise.sources.tables import Tables


def _stored(t: Tables, root: str, name: str) -> DataFrame:
    """The stored table, which starts as a copy of the operational one."""
    if store.current_version(t.spark, root) is None:
        store.write_version({name: t[name].withColumn("xid", F.lit(None).cast("string"))}, root)
    return store.read_current(t.spark, root, name)


def _append(new: DataFrame, root: str, name: str) -> DataFrame:
    new = materialize(new)  # its ids depend on what is stored now
    if not new.isEmpty():
        store.append_version({name: new}, root)
    return store.read_current(new.sparkSession, root, name).where("xid is not null").select(*new.columns)


def append_places(t: Tables, root: str) -> DataFrame:
    """Add listed places to the stored destinations; returns all rows that feeds brought.

    A second run over the same feed adds nothing.
    """
    return _append(places.places_to_destinations(t, _stored(t, root, "destinations")), root, "destinations")


def append_lodging(t: Tables, root: str) -> DataFrame:
    """Add lodging near destinations to the stored hotels; returns all rows that feeds brought.

    A second run over the same feed adds nothing.
    """
    return _append(places.lodging_to_hotels(t, _stored(t, root, "hotels")), root, "hotels")


def first_nonempty(*sources: DataFrame) -> DataFrame:
    """The first source with any row, so that feeds are never mixed."""
    for rows in sources:
        if not rows.isEmpty():
            return rows
    raise ValueError("no feed yields a row")


def refresh(t: Tables, city_payloads: DataFrame, root: str) -> DataFrame:
    """Replace the stored catalog by the city feed's destinations, or by listed places if it has none.

    New destinations and their hotels (lodging within 10 km, at most three each) are numbered
    from 1 and published together. If no feed yields a destination the run fails and the
    stored catalog stays. Returns one row per destination with its source's id and number of hotels.
    """
    cities = places.city_destinations(city_payloads).withColumn("source_id", F.col("source_id").cast("string"))
    listed = places.listed_destinations(t).withColumn("source_id", F.col("xid"))
    rows = first_nonempty(cities.unionByName(listed.limit(0), allowMissingColumns=True), listed)
    destinations = materialize(assign_ids(rows, None, "destination_id", ["source_id", "country", "name"]))
    near = places.lodging_near_destinations(t.with_frames(destinations=destinations))
    hotels = assign_ids(near, None, "hotel_id", ["destination_id", "distance_km", "xid"]).select(*places.HOTEL_COLUMNS)
    store.write_version({"destinations": destinations, "hotels": hotels}, root)
    counts = store.read_current(t.spark, root, "hotels").groupBy("destination_id").agg(F.count("*").cast("int").alias("hotel_count"))
    return (store.read_current(t.spark, root, "destinations").join(counts, "destination_id", "left")
            .select("source_id", "name", "country", "region", "latitude", "longitude", F.coalesce("hotel_count", F.lit(0)).alias("hotel_count")))
