"""Scratch tables in the cluster's shared folder, and Arrow helpers for tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import new_run_id, work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back.

    Later plans start from files that every executor can read, so the work is
    done once and losing an executor never repeats it.
    """
    return Scratch().saved(df, name)


class Scratch:
    """Saved tables that nothing needs once later ones are written; ``clear`` removes them."""

    def __init__(self):
        self.paths: list[tuple[SparkSession, str]] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        spark = df.sparkSession
        path = f"{work_dir(spark)}/llm/{name}-{new_run_id()}"
        df.write.parquet(path)
        self.paths.append((spark, path))
        return spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        for spark, path in self.paths:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
        self.paths.clear()


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and ``row``, which holds every row whole.

    Operators can then add columns of any name; ``select("row.*")`` gives the rows back.
    """
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def free_names(taken: Iterable[str], *names: str) -> list[str]:
    """``names``, each with as many underscores in front as keep it apart from ``taken``."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out


def slices(column: pa.Array, target_bytes: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into pieces of about ``target_bytes`` (never inside a text).

    Yields the index of the first row and the piece, so that a task's memory
    follows the piece, not the number of rows in an Arrow batch.
    """
    sizes = column.fill_null("").cast(pa.large_string())
    start = held = 0
    for i, n in enumerate(pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False)):
        if held and held + n > target_bytes:
            yield start, sizes[start:i]
            start, held = i, 0
        held += int(n)
    if start < len(sizes):
        yield start, sizes[start:]
