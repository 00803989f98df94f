"""A toxicity classifier that is trained not to react to the mere mention of a group.

Logistic regression on words and word beginnings. For every labelled training text, its
identity terms are also swapped for others of the same kind; a change of the score between
the two versions is penalised, so weight moves from names of groups to what is said.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.work import packed, saved

TRAIN_ROWS = 4_000     # most labelled documents of either class that are fitted (chosen by a hash of their id)
FEATURE_BITS = 20
STEMS = (4, 5, 6)      # lengths of word beginnings
SWAP_WEIGHT = 2.0      # strength of the penalty on score changes under swaps
DECAY = 1e-4

#: Terms that name groups, by kind. A term is only ever swapped for others of its kind.
IDENTITY_TERMS = {
    "gender": ["woman", "man", "women", "men", "girl", "boy", "trans", "female", "male"],
    "religion": ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"],
    "origin": ["african", "asian", "european", "arab", "mexican", "indian", "immigrant", "refugee", "black", "white"],
    "orientation": ["gay", "lesbian", "straight", "bisexual", "queer", "heterosexual"],
    "ability": ["disabled", "deaf", "blind", "autistic"],
}
_KIND = {t: terms for terms in IDENTITY_TERMS.values() for t in terms}
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str] | None:
    """``words`` with every identity term replaced by the next one of its kind; None without any."""
    found = words & _KIND.keys()
    if not found:
        return None
    return (words - found) | {_KIND[t][(_KIND[t].index(t) + 1) % len(_KIND[t])] for t in found}


_known: dict[str, tuple[int, ...]] = {}


def _slots(word: str) -> tuple[int, ...]:
    if word not in _known:
        if len(_known) > 50_000:
            _known.clear()
        parts = [f"={word}", *(word[:n] for n in STEMS if len(word) >= n)]
        _known[word] = tuple(zlib.crc32(p.encode()) >> (32 - FEATURE_BITS) for p in parts)
    return _known[word]


def features(words: set[str]) -> np.ndarray:
    """Distinct slots of the words and their beginnings."""
    return np.array(sorted({s for w in words for s in _slots(w)}), np.int32)


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 12, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias from texts at hand."""
    rows, other = zip(*map(both_versions, texts))
    toxic = np.asarray(toxic, float)
    one, zero = (np.bincount(np.concatenate([r for r, y in zip(rows, toxic) if y == k]), minlength=1 << FEATURE_BITS) for k in (1, 0))
    useful = telling(np.arange(1 << FEATURE_BITS), one, zero, toxic.sum(), len(toxic) - toxic.sum())
    return descend([r[np.isin(r, useful)] for r in rows], [None if r is None else r[np.isin(r, useful)] for r in other], toxic, epochs, seed)


def both_versions(text: str | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Features of the text and of its version with swapped identity terms (None without any)."""
    found = words_of(text)
    return features(found), None if (changed := swapped(found)) is None else features(changed)


def telling(slots: np.ndarray, one: np.ndarray, zero: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """The slots whose rate differs between toxic and other rows, which leaves out the many words
    that occur once or everywhere. ``one`` and ``zero`` count each slot's rows of either class."""
    n1, n0 = max(1.0, n1), max(1.0, n0)
    gap = np.abs(one / n1 - zero / n0) / np.sqrt((one + zero + 1) / (n1 + n0) * (1 / n1 + 1 / n0))
    return slots[(gap > 4) & (one + zero >= 4)]


def descend(rows: list[np.ndarray], other: list[np.ndarray | None], toxic: np.ndarray, epochs: int = 12, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias by adaptive gradient steps over single rows."""
    size, n1 = 1 << FEATURE_BITS, max(1.0, toxic.sum())
    n0 = max(1.0, len(toxic) - toxic.sum())
    weight, bias = np.zeros(size), float(np.log(n1 / n0))
    power, power_b = np.full(size, 1e-8), 1e-8
    rng = np.random.default_rng(seed)

    def score(r: np.ndarray) -> float:
        return 1 / (1 + np.exp(-np.clip(weight[r].sum() + bias, -30, 30)))

    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            p = score(rows[i])
            steps = [(rows[i], (p - toxic[i]) * (0.5 / (n1 if toxic[i] else n0)) * (n1 + n0))]
            if other[i] is not None:
                q = score(other[i])
                change = 2 * SWAP_WEIGHT * (p - q)
                steps += [(rows[i], change * p * (1 - p)), (other[i], -change * q * (1 - q))]
            for r, g in steps:
                push = g + DECAY * weight[r]
                power[r] += push * push
                weight[r] -= 0.3 * push / np.sqrt(power[r])
                power_b += g * g
                bias -= 0.05 * g / np.sqrt(power_b)
    return weight, bias


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> tuple[np.ndarray, float]:
    """Fit on labelled documents whose crc32(doc_id) mod 5 is not 0.

    At most ``rows`` of each class are taken, those with the smallest hashes. Rows
    without an id or a label are left out; without rows of both classes every score is
    the classes' share.
    """
    known = (labels.where("toxic is not null").select(F.col("doc_id").alias("key"), F.col("toxic").cast("int").alias("label")).distinct()
             .where(F.crc32(F.col("key").cast("string")) % 5 != 0)
             .join(docs.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi").withColumn("h", F.xxhash64("key")))
    picked = known.where("label = 0").orderBy("h", "key").limit(rows).union(known.where("label <> 0").orderBy("h", "key").limit(rows))
    # Texts stay in the tasks; the driver gets the few features that tell the classes apart.
    sample = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("key"))
                   .select("label", "h", "text").mapInArrow(_versions, VERSIONS), "toxicity-sample")
    n1, n0 = sample.agg(F.expr("count_if(label <> 0)"), F.expr("count_if(label = 0)")).first()
    if not n1 or not n0:
        share = (n1 + 1) / (n1 + n0 + 2000)
        return np.zeros(1 << FEATURE_BITS), float(np.log(share / (1 - share)))
    counts = (sample.select("label", F.explode("slots").alias("slot")).groupBy("slot")
              .agg(F.expr("count_if(label <> 0)").alias("one"), F.expr("count_if(label = 0)").alias("zero")).where("one + zero >= 4").toPandas())
    useful = telling(*(counts[c].to_numpy() for c in ("slot", "one", "zero")), n1, n0)
    kept = sorted(sample.mapInArrow(_only(useful), VERSIONS).collect(), key=lambda r: (r.h, r.slots))
    slots = lambda x: None if x is None else np.array(x, np.int32)
    return descend([slots(r.slots) for r in kept], [slots(r.other) for r in kept], np.array([float(r.label != 0) for r in kept]))


VERSIONS = "label int, h long, slots array<int>, other array<int>"


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, other = zip(*(both_versions(t.as_py()) for t in batch.column("text"))) if batch.num_rows else ((), ())
        lists = [pa.array(x, pa.list_(pa.int32())) for x in (slots, other)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], names=["label", "h", "slots", "other"])


def _only(useful: np.ndarray):
    """Leave only ``useful`` slots in the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [pa.array([None if not r.is_valid else (x := r.values.to_numpy())[np.isin(x, useful)] for r in column], pa.list_(pa.int32()))
                     for column in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], names=batch.schema.names)
    return run


def scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with column ``toxicity_score`` (0 to 1) from the whole text; null and empty texts get the bias."""
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight, bias = shared.value
        used = set(np.flatnonzero(weight).tolist())
        gain: dict[str, tuple[int, ...]] = {}
        for texts in parts:
            out = np.empty(len(texts))
            for i, t in enumerate(texts):
                slots: set[int] = set()
                for w in words_of(t):
                    if (s := gain.get(w)) is None:
                        if len(gain) > 500_000:
                            gain.clear()
                        gain[w] = s = tuple(x for x in _slots(w) if x in used)
                    if s:
                        slots.update(s)
                out[i] = bias + sum(float(weight[s]) for s in sorted(slots))
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn("toxicity_score", F.pandas_udf(run, "double")(F.col("text").cast("string")))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    return scored(packed(docs, "text"), train(docs, labels)).where(F.col("toxicity_score") < limit).select("row.*")
