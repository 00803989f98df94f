"""Table upkeep: column profiles, ad-hoc read-only SQL, change sets,
truncation of activity tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.schema import ACTIVITY_TABLES, OPERATIONAL_TABLES
from tripwise.sources import store


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, NULL count and row count of every top-level column of every table.

    One aggregate pass per table computes all its NULL counts together.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)])
        frames.append(agg.select(F.lit(name).alias("table_name"), F.explode(entries).alias("_c"),
                                 F.col("_rows").alias("row_count"))
                      .select("table_name", "_c.column_name", "_c.position", "_c.data_type",
                              "_c.null_count", "row_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str,
              params: list | dict | None = None) -> DataFrame:
    """Run read-only SQL text over the tables with ``?`` or ``:name`` parameters.

    The text is wrapped as a subquery, so Spark's parser refuses commands
    (DDL, DML, SET, ...).  This guards against mistakes, not attacks.
    """
    body = text.strip().rstrip(";")
    if ";" in body:
        raise ValueError("only one statement is allowed")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM ({body}) AS adhoc_result", args=params)


def truncate_activity(spark: SparkSession, store_root: str) -> DataFrame:
    """Empty the five activity tables of a store, keeping their schemas.

    The catalog and user tables are left alone.  Returns the row count of
    all ten tables after the job; running it twice gives the same result.
    """
    for name in ACTIVITY_TABLES:
        path = f"{store_root}/{name}"
        schema: StructType = spark.read.parquet(path).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    frames = [spark.read.parquet(f"{store_root}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in OPERATIONAL_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def apply_changes(current: DataFrame, changes: DataFrame, key: str = "destination_id",
                  updatable: tuple[str, ...] = ("popularity_score", "average_rating")) -> DataFrame:
    """Apply inserts, updates and deletes by key, in ``seq`` order, to a snapshot.

    ``changes`` holds seq, op, the key, ``row`` (a full row for inserts) and
    the updatable columns.  Per key, the changes are folded over the stored
    row: delete removes it, update replaces only the updatable columns,
    insert adds a row when the key is not stored at that point.  Changes
    with a NULL key are ignored.
    """
    cols = current.columns
    row_type = current.select(F.struct(*cols).alias("r")).schema["r"].dataType.simpleString()
    ch = changes.where(F.col(key).isNotNull())
    grouped = ch.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "seq", "op", F.col("row").cast(row_type).alias("row"),
        *[F.col(c).alias(c) for c in updatable]))).alias("_ops"))
    stored = current.select(key, F.struct(*cols).alias("_row"))
    j = stored.join(grouped, key, "full")
    init = F.struct(F.col("_row").isNotNull().alias("exists"), F.col("_row").alias("row"))

    def step(state, c):
        row = state["row"]
        updated = row.withField(updatable[0], c[updatable[0]])
        for u in updatable[1:]:
            updated = updated.withField(u, c[u])
        exists = state["exists"]
        new_exists = (F.when((c["op"] == "delete") & exists, F.lit(False))
                      .when((c["op"] == "insert") & ~exists, F.lit(True)).otherwise(exists))
        new_row = (F.when((c["op"] == "update") & exists, updated)
                   .when((c["op"] == "insert") & ~exists, c["row"]).otherwise(row))
        return F.struct(new_exists.alias("exists"), new_row.alias("row"))

    final = F.when(F.col("_ops").isNull(), init).otherwise(
        F.aggregate(F.col("_ops"), init, step))
    out = j.select(final.alias("_s")).where(F.col("_s.exists")).select("_s.row.*")
    return out.select(*cols)


#: Tables that hold users' data: by their user_id, and by the booking a line belongs to.
OWNED_TABLES = ("users", "user_preferences", "bookings", "reviews", "user_interactions")
BOOKING_LINES = ("hotel_bookings", "tour_bookings")


def without_users(df: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``df`` without the rows of the given users; rows with a NULL user_id stay."""
    return df.join(user_ids, "user_id", "left_anti").select(df.columns)


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, root: str,
                results: dict[str, list[str]] | None = None) -> DataFrame:
    """Erase the requested users (column user_id) from all seven tables that hold their data.

    The tables are published together as a new version of the store ``root``, so a run that
    stops halfway changes nothing and can simply be repeated. ``results`` names stored
    recommendation tables (store folder: table names); each store gets a new version without
    these users too. Repeated, NULL and unknown ids erase nothing more. Returns table_name,
    rows_before, rows_erased and rows_left.

    Earlier versions stay on disk until the store's owner removes them; an erasure is
    complete only when they are gone.
    """
    spark = requests.sparkSession
    asked = requests.select("user_id").where("user_id is not null").distinct()
    gone = tables["bookings"].join(asked, "user_id", "left_semi").select("booking_id").distinct()
    left = {n: without_users(tables[n], asked) for n in OWNED_TABLES}
    left |= {n: tables[n].join(gone, "booking_id", "left_anti").select(tables[n].columns) for n in BOOKING_LINES}
    store.write_version(left, root)
    for folder, names in (results or {}).items():
        if store.current_version(spark, folder) is not None:
            store.write_version({n: without_users(store.read_current(spark, folder, n), asked) for n in names}, folder)

    def rows(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count("*").alias(column)).select(F.lit(name).alias("table_name"), column)

    counts = [rows(tables[n], n, "rows_before").join(rows(store.read_current(spark, root, n), n, "rows_left"), "table_name") for n in left]
    return reduce(lambda a, b: a.unionByName(b), counts).select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
