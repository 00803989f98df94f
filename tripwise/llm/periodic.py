"""Stretches of text that repeat themselves: runs of words with a small period.

A dictionary of basic factors names every stretch of 8, 16, 32, ... words, so that equal
stretches have equal names. Where a name comes again within its own length, the two places
lie a period apart, and such places in a row are one arithmetic progression: its first and
last place give the whole run. Only stretches that come again in their text go on to the
next length, so ordinary prose drops out early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tripwise.llm.work import free_names, slices
from tripwise.llm.words import Words, split

LEAST_WORDS = 24    # shortest run
LEAST_PERIODS = 3   # fewest periods in a run
_FIRST = 8          # shortest stretch that is compared; LEAST_WORDS leaves room for two of them

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_TYPE = ArrayType(StructType([StructField(f.name, LongType()) for f in RUN]))


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair, the same for equal pairs."""
    order = np.lexsort((right, left))
    new = np.ones(len(order), np.int64)
    new[1:] = (left[order][1:] != left[order][:-1]) | (right[order][1:] != right[order][:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _next_place(name: np.ndarray, place: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words up to the next place of the same name in the same text (0: none), and whether
    the name has another place in the text at all. Places are in rising order."""
    order = np.argsort(name, kind="stable")
    n, p, t = name[order], place[order], text[order]
    again = (n[1:] == n[:-1]) & (t[1:] == t[:-1])
    gap, common = np.zeros(len(name), np.int64), np.zeros(len(name), bool)
    gap[order[:-1][again]] = (p[1:] - p[:-1])[again]
    common[order[:-1][again]] = common[order[1:][again]] = True
    return gap, common


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (numbered over all texts), length and period of every run, in that order.

    A stretch of ``size`` words inside a run whose period is at most ``size`` first comes
    again exactly one period later. A run of three periods holds two such places for the
    smallest ``size`` that is no less than the period, so each run is found once, whole.
    """
    end = words.first[1:][words.text]
    place = np.arange(len(words.hash))
    name = np.unique(words.hash, return_inverse=True)[1].astype(np.int64)
    size, found = 1, []
    while len(place):
        gap, common = _next_place(name, place, words.text[place])
        if size >= _FIRST:
            near = np.flatnonzero((gap > (size // 2 if size > _FIRST else 0)) & (gap <= size))
            at, period = place[near], gap[near]
            first = np.ones(len(at), bool)
            first[1:] = (np.diff(at) != 1) | (np.diff(period) != 0)
            last = np.roll(first, -1)
            start = at[first]
            length = at[last] - start + period[first] + size
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period[first])
            found.append(np.stack([start, length, period[first]])[:, long])
        # Twice the length: both halves must come again in the text.
        place, name = place[common], name[common]
        half = np.searchsorted(place, place + size)
        half[half == len(place)] = 0
        whole = (place[half] == place + size) & (place + 2 * size <= end[place]) if len(place) else np.zeros(0, bool)
        name = _names(name[whole], name[half[whole]])
        place, size = place[whole], 2 * size
    runs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapsed(words: Words, runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """The texts without what repeats: of each run only the first period stays; one space between words."""
    start, length, period = runs
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
    texts = len(words.first) - 1
    final = np.ones(len(kept), bool)
    final[:-1] = words.text[kept[1:]] != words.text[kept[:-1]]
    # A kept word that isn't its text's last is followed by a space, in whose place the new one goes.
    data = np.append(words.data, np.uint8(0))
    gaps = words.end[kept[~final]]
    data[gaps] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.start[kept]] += 1
    edge[words.end[kept]] -= 1
    stays = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    stays[gaps] = True
    size = np.bincount(words.text[kept], words.end[kept] - words.start[kept] + ~final, texts)
    offsets = np.concatenate([[0], np.cumsum(size.astype(np.int64))])
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column(batch.num_columns - 1), 1_000_000):
            words = split(texts, exact=True)
            runs = find_runs(words)
            text = words.text[runs[0]]
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(runs[0] - words.first[text]), pa.array(runs[1]), pa.array(runs[2])], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(at, len(texts)).columns[:-1], pa.array(np.diff(words.first), pa.int64()),
                 pa.ListArray.from_arrays(offsets, rows), _collapsed(words, runs).cast(pa.string())],
                names=[*batch.schema.names[:-1], "words", "runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row's ``keep`` columns with ``words`` (how many), ``runs`` and ``collapsed``.

    A run is a longest stretch of at least 24 words and three periods in which words one
    period apart are equal; its period is the smallest such distance. ``runs`` lists start
    (words from 0), length and period by start, then period. ``collapsed`` is the text with
    only the first period of each run, its words one space apart. Words are parted by ASCII
    white space, and capitals count. Null and empty texts have no words, no runs and an
    empty ``collapsed``; repeated rows are answered each. ``keep`` may not hold the names
    of the three new columns; other columns of ``docs`` are not read.
    """
    if taken := {"words", "runs", "collapsed"} & set(keep):
        raise ValueError(f"columns {sorted(taken)} would be overwritten")
    rows = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias(free_names(keep, "text")[0]))
    kept = docs.select(*keep).schema
    return rows.mapInArrow(_scan, kept.add("words", "long").add("runs", RUNS_TYPE).add("collapsed", "string"))


def run_digest(found: DataFrame) -> DataFrame:
    """One row per row of :func:`with_runs`: its strongest run and checksums of all runs and of the collapsed text.

    The strongest run has the most periods, ties going to the smaller start, then period.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda b, r: F.when(
        r["length"] * b["period"] > b["length"] * r["period"], r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
