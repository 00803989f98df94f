"""Writing result tables so readers never see a half-written result.

Each run writes a new version folder; a small pointer naming it is added only
after every table of the run is written, and readers follow the newest pointer.
A version replaces the one before it or extends it by more rows. Versions are never
modified in place, so a rerun after a stop just writes a fresh version.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripwise.session import new_run_id

POINTER = "published"
POINTER_SCHEMA = "published bigint, version string, extends string"


def write_version(tables: dict[str, DataFrame], root: str, version: str | None = None, extends: str | None = None) -> str:
    """Write every table under ``root/v=<version>/<name>`` and then publish the version."""
    version = version or new_run_id()
    base = f"{root.rstrip('/')}/v={version}"
    spark = None
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        spark = df.sparkSession
    publish(spark, root, version, extends)
    return base


def append_version(tables: dict[str, DataFrame], root: str) -> str:
    """Add rows to the published tables; a column that either side lacks is NULL there.

    One run at a time may add rows to a root. After many runs, writing what
    :func:`read_current` returns as a new version puts the parts together again.
    """
    spark = next(iter(tables.values())).sparkSession
    latest = current_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no published version under {root}")
    return write_version(tables, root, extends=latest)


def publish(spark: SparkSession, root: str, version: str, extends: str | None = None) -> None:
    """Add a pointer to the version; earlier pointers stay, so a stop here hides nothing."""
    now = time.time_ns()
    spark.createDataFrame([(now, version, extends)], POINTER_SCHEMA).coalesce(1) \
        .write.json(f"{root.rstrip('/')}/{POINTER}/at={now}-{version}")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored under the path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _chain(spark: SparkSession, root: str) -> list[str]:
    """The newest version and those that it extends, newest first."""
    try:
        rows = (spark.read.schema(POINTER_SCHEMA).json(f"{root.rstrip('/')}/{POINTER}/*")
                .where("version is not null").orderBy("published", "version", ascending=False).collect())
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return []
    extends = {r["version"]: r["extends"] for r in rows}
    chain = [rows[0]["version"]] if rows else []
    while chain and extends.get(chain[-1]):
        chain.append(extends[chain[-1]])
    return chain


def current_version(spark: SparkSession, root: str) -> str | None:
    return next(iter(_chain(spark, root)), None)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published rows of a table: those of the newest version and of all that it extends."""
    out = None
    for version in reversed(_chain(spark, root)):
        try:
            part = spark.read.parquet(f"{root.rstrip('/')}/v={version}/{name}")
        except AnalysisException as e:
            if not is_missing(e):
                raise
            continue  # this version adds nothing to the table
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return out
