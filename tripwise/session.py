"""Session helpers: building a session, locating the shared work folder and
materializing what several plans read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"

# Largest row count a side may have to be broadcast.  The destination catalog
# is a fixed list of places; anything larger goes through a shuffle join.
BROADCAST_ROW_LIMIT = 200_000

# Largest estimated size that Spark may broadcast by itself.  Estimates come from the size of
# compressed files, so a table of keys can take 30 times as much in the driver.
ESTIMATED_BROADCAST_BYTES = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tripwise", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``driver_memory`` matters only in local mode, where the driver runs the tasks.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage.  Jobs write their tables below it so
    that a lost executor never loses a finished stage.
    """
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{WORK_DIR_CONF} is not set; point it at shared storage before running jobs")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when unset."""
    current = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set(WORK_DIR_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Let joins broadcast a side on a mere estimate only when that is very small.

    Larger sides are still broadcast up to the session's own limit, once a shuffle
    has measured them.  A session with a lower limit keeps it.
    """
    static, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if limit > ESTIMATED_BROADCAST_BYTES:
        if spark.conf.get(measured, None) is None:
            spark.conf.set(measured, str(limit))
        spark.conf.set(static, str(ESTIMATED_BROADCAST_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from there.

    Used for intermediates that several later plans read (visits, current
    preferences, neighbor lists, affinities): each is computed once, a lost
    executor never forces recomputing its lineage, and later plans stay
    short.  Without a checkpoint folder the frame is returned unchanged.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get(WORK_DIR_CONF, None)
        if not path:
            return df
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
