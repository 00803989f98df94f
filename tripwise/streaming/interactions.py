"""Streaming ingestion and daily counts of user interactions.

Both jobs read the interactions as a file stream, keep their progress in a
checkpoint folder and write through sinks that commit each micro-batch
once, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.schema import DDL


def interaction_schema() -> StructType:
    return StructType.fromDDL(DDL["user_interactions"])


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def detail_fields(details: Column) -> list[Column]:
    """search_terms, view_duration_seconds, saved_to_list and rating from the JSON object."""
    v = F.try_parse_json(details)
    obj = F.when(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v)

    def text(key: str) -> Column:
        return F.try_variant_get(obj, f"$.{key}", "string")

    dur = F.try_variant_get(obj, "$.view_duration_seconds", "variant")
    dur_int = F.when(F.schema_of_variant(dur).isin(*INTEGER_TYPES),
                     F.try_variant_get(obj, "$.view_duration_seconds", "int"))
    return [text("search_terms").alias("search_terms"), dur_int.alias("view_duration_seconds"),
            text("saved_to_list").alias("saved_to_list"), text("rating").alias("rating")]


def parse_interactions(df: DataFrame) -> DataFrame:
    cols = [f.name for f in interaction_schema().fields]
    return df.select(*cols, *detail_fields(F.col("interaction_details")))


def table_stream(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file filter that stream the table at ``path``: a folder of part files, or one file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(where).isDirectory():
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name


def read_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Interaction files of folder ``source`` as a stream (``file_glob`` picks the files)."""
    r = spark.readStream.schema(interaction_schema())
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state (every id seen) in RocksDB, outside the executors' heap.

    A stream that has a checkpoint goes on with the store that it was started with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                 available_now: bool = True, file_glob: str | None = None):
    """Drop repeated deliveries across batches and restarts, parse details, append.

    Deduplication keeps every interaction_id seen in the state store, so a
    repeat is dropped however late it comes; the Parquet sink's commit log
    makes each batch land exactly once.
    """
    stream = read_stream(spark, source, file_glob=file_glob).dropDuplicates(["interaction_id"])
    w = (parse_interactions(stream).writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return w.start()


def start_daily_counts(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                       available_now: bool = True, file_glob: str | None = None):
    """Keep interaction counts per (day, entity_type, interaction_type, user) up to date.

    Every interaction_id counts once and however late it comes. Each batch
    writes the rows it adds under its own number, so a batch that is
    repeated after a stop replaces itself; ``daily_counts`` sums them.
    """
    stream = read_stream(spark, source, file_glob=file_glob).dropDuplicates(["interaction_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.to_date("timestamp").alias("day"), "entity_type", "interaction_type", "user_id")
         .agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}"))

    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return w.start()


def daily_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current counts per day, entity_type and interaction_type from all batches."""
    s = spark.read.parquet(state_path)
    latest = s.groupBy("day", "entity_type", "interaction_type", "user_id").agg(F.sum("n").alias("n"))
    return latest.groupBy("day", "entity_type", "interaction_type").agg(
        F.sum("n").cast("long").alias("interactions"), F.count(F.lit(1)).alias("users"))


def batch_ingest(df: DataFrame) -> DataFrame:
    """The same result computed once in batch, for comparison and backfills."""
    return parse_interactions(df.dropDuplicates(["interaction_id"]))
