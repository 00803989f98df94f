"""Context-triggered piecewise hashing: fingerprints that stay alike when texts do.

A hash over the last seven bytes decides where pieces end, so an edit moves only the
borders near it. Each piece adds one of 64 letters to the signature. Pieces are about
``size`` bytes long, and the fingerprint ``size:signature:signature`` also holds the
signature for pieces of twice that size, so texts up to twice as long can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.words import mix

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
REACH = 7             # bytes that decide on a border
LEAST_SIZE = 4        # bytes per piece of the shortest texts
MOST_PIECES = 96      # expected pieces at most; longer texts get longer pieces
GROUP_ROWS = 2000     # neighbouring documents that are handled together, until there are MOST_GROUPS
MOST_GROUPS = 10_000

_ODD = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(_ODD, k, 2**64) for k in range(REACH)], np.uint64)
_ALPHABET = np.frombuffer(LETTERS.encode(), np.uint8)


def _signature(rolling: np.ndarray, size: int) -> str:
    ends = np.flatnonzero(rolling & np.uint64(size - 1) == 0) + 1
    starts = np.concatenate([[0], ends])
    starts = starts[starts < len(rolling)]
    sums = np.add.reduceat(rolling, starts)
    return _ALPHABET[(mix(sums) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """The text's fingerprint; null counts as empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    n = len(data)
    if not n:
        return f"{LEAST_SIZE}::"
    size = LEAST_SIZE
    while n > size * MOST_PIECES:
        size *= 2
    wide = data.astype(np.uint64) + np.uint64(1)
    rolling = np.zeros(n, np.uint64)
    for k in range(min(REACH, n)):
        rolling[k:] += wide[:n - k] * _STEPS[k]
    # Each byte counts with what precedes it, so a piece's sum depends on the bytes' order.
    rolling = mix(rolling)
    return f"{size}:{_signature(rolling, size)}:{_signature(rolling, 2 * size)}"


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, a bit-parallel row at a time."""
    masks: dict[str, int] = {}
    for i, c in enumerate(a):
        masks[c] = masks.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        hit = row & masks.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """0 to 1: one minus the edit distance (insertions and deletions) per letter of the
    signatures for the same piece size; 0 if no piece size is common."""
    if a == b:
        return 1.0
    (size_a, *sig_a), (size_b, *sig_b) = a.split(":"), b.split(":")
    by_size = {int(size_a): sig_a[0], 2 * int(size_a): sig_a[1]}
    best = 0.0
    for size, sig in ((int(size_b), sig_b[0]), (2 * int(size_b), sig_b[1])):
        if size in by_size and (total := len(sig) + len(by_size[size])):
            best = 2 * common_length(by_size[size], sig) / total
            break  # the finer signature says more
    return best


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by the start of ``other``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + other[:cut]


_OUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                  ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by group in falling order, each group followed by a copy of the next one's first row."""
    last, out = None, []
    for batch in batches:
        for group, doc_id, text, guest in zip(*(batch.column(c) for c in ("group", "doc_id", "text", "guest"))):
            now = (group.as_py(), doc_id.as_py(), text.as_py(), guest.as_py())
            mark = fingerprint(now[2])
            if last and last[0][0] == now[0] and not last[0][3]:
                (_, i, t, _), own = last
                e = edited(t, now[2])
                f = fingerprint(e)
                out.append((i, len(t), hashlib.sha256(e.encode()).hexdigest(), own, f, likeness(own, f), likeness(own, mark)))
            last = (now, mark)
            if len(out) == 1000:
                yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*out), _OUT)], schema=_OUT)
                out = []
    if out:
        yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*out), _OUT)], schema=_OUT)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text (doc_id, text) and compare it with an edited version and the next text.

    The next text is that of the next smaller doc_id, after the last one the first; the
    edited version ends in its beginning. Null texts count as empty and documents
    without an id come last. Repeated ids stand side by side in the order of a text hash. A
    single document is its own next one. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-2**63))
    # Ids may be dense numbers or hashes, so the groups' borders follow how the ids lie.
    n = min(MOST_GROUPS, docs.count() // GROUP_ROWS + 1)
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else None
    borders = np.unique(np.array(cuts or [], np.int64))

    def number(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in ids:
            yield pd.Series(np.searchsorted(borders, part.to_numpy()))
    group = F.pandas_udf(number, "long")(key)
    # The first document of each group also closes the group before it.
    tops = docs.select(group.alias("group"), key.alias("k")).groupBy("group").agg(F.max("k").alias("k"))
    closes = tops.select("k", F.coalesce(F.lead("group").over(Window.orderBy("group")), F.min("group").over(Window.partitionBy())).alias("closes"))
    closes = F.broadcast(closes)  # one row per group
    rows = docs.withColumn("k", key).withColumn("group", group)
    both = (rows.join(closes, "k", "left")
            .withColumn("at", F.explode(F.when(F.col("closes").isNull(), F.array(F.struct(F.col("group").alias("group"), F.lit(False).alias("guest"))))
                                        .otherwise(F.array(F.struct(F.col("group").alias("group"), F.lit(False).alias("guest")),
                                                           F.struct(F.col("closes").alias("group"), F.lit(True).alias("guest")))))))
    return (both.select("at.group", "at.guest", "k", "doc_id", "text").repartition("group")
            .sortWithinPartitions("group", "guest", F.col("k").desc(), F.xxhash64("text"))
            .select("group", "doc_id", "text", "guest")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))
