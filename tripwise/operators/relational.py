"""Generic relational building blocks: normalization, top-n, numbering,
sampling and value counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.rand import unit_hash
from tripwise.session import materialize, work_dir


def max_normalize(df: DataFrame, col: str, by: str | list[str], out: str | None = None) -> DataFrame:
    """Divide ``col`` by its group maximum when that is positive, else keep it."""
    by = [by] if isinstance(by, str) else by
    m = F.max(col).over(Window.partitionBy(*by))
    return df.withColumn(out or col, F.when(m > 0, F.col(col) / m).otherwise(F.col(col)))


def top_n(df: DataFrame, by: str | list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Best ``n`` rows per group, numbered from 1 without gaps.

    Filtering right after ``row_number`` lets Spark apply a partial group
    limit before the shuffle, so a hot group never ships all its rows.
    """
    by = [by] if isinstance(by, str) else by
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def sequence_within(df: DataFrame, by: str, order: list[Column], out: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Number every row within its ``by`` group (1, 2, ...) in ``order``.

    Unlike a plain window, one group holding a large share of all rows is
    split over many tasks: rows are range-partitioned on the group key *and*
    the order keys, numbered inside each partition, and each partition's
    numbers are shifted by the counts of the same group in earlier
    partitions (a small per-partition summary).
    """
    spark = df.sparkSession
    work_dir(spark)  # the range bounds are sampled, so the split has to be stored once
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(by), *order).sortWithinPartitions(F.col(by), *order)
    # Range bounds come from sampling, so the partition ids are fixed once
    # and both the numbering and the offsets read the same assignment.
    with_pid = materialize(ordered.withColumn("_pid", F.spark_partition_id()))
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", by).orderBy(*order)))
    counts = with_pid.groupBy(by, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(by).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(by, "_pid", "_offset")
    return (local.join(offsets, [by, "_pid"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def assign_ids(new: DataFrame, existing: DataFrame | None, id_col: str,
               order: list[str]) -> DataFrame:
    """Gap-free ids in ``order``, from ``1 + max(existing id)`` or from 1.

    Rows are range-partitioned by ``order``; each partition numbers its rows
    locally and adds the row count of all earlier partitions, so no single
    task sees every row.
    """
    spark = new.sparkSession
    work_dir(spark)  # the range bounds are sampled, so the split has to be stored once
    base = existing.agg(F.max(id_col)).first()[0] or 0 if existing is not None else 0
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(new.repartitionByRange(n, *[F.col(c) for c in order])
                          .sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id()))
    local = ordered.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct keys without replacement (all if fewer).

    Each key's rank is a seeded hash of the key, so the sample is the same
    whatever the partitioning, row order or repeated rows.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return (keys.withColumn("_h", unit_hash(seed, key))
            .orderBy("_h", key).limit(n).select(key))


def value_counts(df: DataFrame, col: str, n: int, count_col: str = "count",
                 rank_col: str | None = "rank") -> DataFrame:
    """The ``n`` most frequent values of ``col``, ties by value ascending."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.desc(count_col), F.asc_nulls_first(col)).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(
            Window.orderBy(F.desc(count_col), F.asc_nulls_first(col))).cast("int"))
    return top


def pair_with_catalog(users: DataFrame, catalog: DataFrame, catalog_small: bool,
                      user_col: str = "user_id") -> DataFrame:
    """Every user with every destination of the catalog.

    Only for results defined as user-by-destination pairs.  The catalog is
    a fixed list of places whose size is checked before it is broadcast;
    users are hash-partitioned by id first so that later per-user windows
    need no further shuffle.  A catalog past the broadcast limit is split
    into chunks that are joined by chunk number instead.
    """
    # With a fixed number the few user rows stay spread over tasks, each of which makes many pairs.
    # It differs from that of other shuffles: Spark leaves out a repartition that changes nothing,
    # and then puts small partitions together.
    users = users.repartition(2 * int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")), user_col)
    if catalog_small:
        return users.join(F.broadcast(catalog), how="cross")
    chunks = 64
    cat = catalog.withColumn("_chunk", F.pmod(F.xxhash64(*catalog.columns), F.lit(chunks)))
    u = users.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    return u.join(cat, "_chunk").drop("_chunk")
