"""Reading tables from, and appending them to, a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.schema import KEYS, LOAD_ORDER


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a table in ``partitions`` parallel key ranges (bounds from the key's min and max)."""
    props = dict(properties or {})
    key = KEYS.get(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    if key is None or partitions <= 1:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .options(**props).load().first())
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", partitions).load())


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 1000) -> None:
    """Append rows in batches of ``batch_size`` per insert round trip, one connection per task."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def sync_out(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
             batch_size: int = 1000) -> None:
    """Append the operational tables to a database, parents first, skipping stored keys."""
    spark = next(iter(tables.values())).sparkSession
    for level in LOAD_ORDER:
        for name in level:
            if name not in tables:
                continue
            key = KEYS[name]
            try:
                stored = read_table(spark, url, name, properties, 1).select(key)
                new = tables[name].join(stored, key, "left_anti")
            except Exception:
                new = tables[name]
            append_table(new.dropDuplicates([key]), url, name, properties, batch_size)


def sync_in(spark: SparkSession, url: str, names: list[str], properties: dict | None = None,
            partitions: int = 8) -> dict[str, DataFrame]:
    return {n: read_table(spark, url, n, properties, partitions).select("*") for n in names}

