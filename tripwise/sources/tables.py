"""Loading the travel tables as one bundle of DataFrames."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.schema import ALL_TABLES
from tripwise.session import BROADCAST_ROW_LIMIT, broadcast_by_measured_size, materialize


class Tables:
    """The twelve travel tables of one data folder, read lazily from Parquet.

    Also offers the cleaned views every job starts from: distinct users
    (reloaded export rows removed), distinct interactions (repeated
    deliveries removed) and the destination catalog marked for broadcast
    once its size has been checked.  Joins of the session broadcast other
    sides by their measured size.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        broadcast_by_measured_size(spark)
        self.data_dir = data_dir.rstrip("/") if data_dir else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._catalog_small: bool | None = None
        self._memo: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(name)
            self._frames[name] = self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables replaced."""
        merged = {n: self[n] for n in ALL_TABLES if n in self._frames or self.data_dir}
        merged.update(frames)
        return Tables(self.spark, None, merged)

    def before(self, date: datetime.date) -> "Tables":
        """The tables as they were at the start of ``date``: without later bookings, their lines,
        later reviews and interactions. Rows without a date stay."""
        early = lambda name, col: self[name].where((F.col(col) < F.lit(date)) | F.col(col).isNull())
        late = self["bookings"].where(F.col("booking_date") >= F.lit(date)).select("booking_id")
        lines = {n: self[n].join(late, "booking_id", "left_anti") for n in ("hotel_bookings", "tour_bookings")}
        return self.with_frames(bookings=early("bookings", "booking_date"), reviews=early("reviews", "review_date"),
                                user_interactions=early("user_interactions", "timestamp"), **lines)

    def memo(self, key: str, build) -> DataFrame:
        """A derived table computed once per bundle and checkpointed.

        Jobs that read the same derived table through several branches get
        one computation and one short lineage.
        """
        if key not in self._memo:
            self._memo[key] = materialize(build())
        return self._memo[key]

    # ---- cleaned views -------------------------------------------------
    def user_ids(self) -> DataFrame:
        """Every distinct user_id of users."""
        return self["users"].select("user_id").where(F.col("user_id").isNotNull()).distinct()

    def distinct_users(self) -> DataFrame:
        """users with reloaded identical rows removed (one row per user_id)."""
        return self["users"].dropDuplicates(["user_id"])

    def interactions(self, *cols: str, where: Column | None = None) -> DataFrame:
        """user_interactions with repeated deliveries of an interaction_id removed.

        Repeats are identical, so ``where`` and the choice of ``cols`` (interaction_id
        always stays) apply before they are removed, and reach the Parquet scan.
        """
        df = self["user_interactions"]
        if where is not None:
            df = df.where(where)
        if cols:
            df = df.select("interaction_id", *[c for c in cols if c != "interaction_id"])
        return df.dropDuplicates(["interaction_id"])

    def catalog(self, *cols: str) -> DataFrame:
        """The destination catalog, marked for broadcast when its size is checked small."""
        df = self["destinations"]
        if cols:
            df = df.select(*cols)
        if self._catalog_small is None:
            self._catalog_small = self["destinations"].count() <= BROADCAST_ROW_LIMIT
        return F.broadcast(df) if self._catalog_small else df

    @property
    def catalog_is_small(self) -> bool:
        if self._catalog_small is None:
            self.catalog()
        return bool(self._catalog_small)
