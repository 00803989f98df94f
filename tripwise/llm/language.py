"""Language of words and texts by a linear-chain conditional random field.

Every word gets a score per language from its beginning and ending, its three-byte
sequences and the word itself; learned transitions say how likely the language changes
from one word to the next. Forward and backward sums turn both into each word's share of
every language, so texts that switch languages are labelled word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words
from tripwise.llm.work import slices

TRAIN_ROWS = 400       # labelled documents per language that are fitted (chosen by a hash)
FEATURE_BITS = 18
AFFIXES = (1, 2, 3, 4)
CHAIN = 64             # words that are labelled together
SWITCH_EVERY = 16      # in training, runs of so many words from different languages alternate

_LETTER = re.compile(r"[^\W\d_]")  # also fractions and small raised digits, which isalpha tells apart
_MASK = np.uint64((1 << FEATURE_BITS) - 1)


class Model(NamedTuple):
    languages: list[str]
    weight: np.ndarray       # feature slot x language
    transition: np.ndarray   # language x language, as logarithms


def slots(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of every word (word x kind), and of the three bytes from every byte on."""
    kinds = [w.hash]
    for n in AFFIXES:
        kinds += [w.part(w.start, np.minimum(w.start + n, w.end)) + np.uint64(n), w.part(np.maximum(w.end - n, w.start), w.end) + np.uint64(10 + n)]
    table = np.stack([words.mix(k + np.uint64(100 * i)) & _MASK for i, k in enumerate(kinds)], axis=1).astype(np.int32)
    b = np.append(w.data, [32, 32]).astype(np.int64)
    return table, (b[:-2] * 7919 + b[1:-1] * 104729 + b[2:] * 1299709) & int(_MASK)


def emissions(w: words.Words, weight: np.ndarray) -> np.ndarray:
    """Score of every word for every language."""
    table, grams = slots(w)
    out = weight[table[:, 0]].copy()
    for k in range(1, table.shape[1]):
        out += weight[table[:, k]]
    if len(out):
        total = np.concatenate([np.zeros((1, weight.shape[1])), np.cumsum(weight[grams], axis=0, dtype=np.float64)])
        out += ((total[w.end] - total[w.start]) / (w.end - w.start)[:, None]).astype(out.dtype)
    return out


def shares(scores: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain x word x language): the share of every language
    for every word, and the expected number of changes between languages."""
    e = np.exp(scores - scores.max(axis=2, keepdims=True))
    t = np.exp(transition)
    ahead, behind = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, e.shape[1]):
        a = (ahead[:, k - 1] @ t) * e[:, k]
        ahead[:, k] = a / a.sum(axis=1, keepdims=True)
    changes = np.zeros_like(t)
    for k in range(e.shape[1] - 2, -1, -1):
        later = behind[:, k + 1] * e[:, k + 1]
        b = later @ t.T
        joint = np.einsum("ci,cj->cij", ahead[:, k], later) * t
        changes += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[:, k] = b / b.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=2, keepdims=True), changes


def fit(texts: list[str], langs: list[str], epochs: int = 3, seed: int = 0) -> Model:
    """Learn from whole texts of one language each, cut into runs that are strung together."""
    names, rng = sorted(set(langs)), np.random.default_rng(seed)
    w = words.split(pa.array(texts, pa.large_string()))
    table, grams = slots(w)
    truth = np.array([names.index(x) for x in langs])[w.text]
    runs = np.array_split(np.arange(len(truth)), max(1, len(truth) // SWITCH_EVERY))
    weight, transition = np.zeros((1 << FEATURE_BITS, len(names))), np.zeros((len(names),) * 2)
    power, power_t = np.full_like(weight, 1e-6), np.full_like(transition, 1e-6)
    for _ in range(epochs):
        # Two runs of a document, then two of another.
        pairs = rng.permutation(len(runs) // 2)
        order = np.concatenate([np.concatenate(runs[2 * p:2 * p + 2]) for p in pairs]) if len(pairs) else np.arange(len(truth))
        for at in range(0, len(order), 32 * CHAIN):
            pick = order[at:at + 32 * CHAIN]
            pick = pick[:len(pick) // CHAIN * CHAIN] if len(pick) >= CHAIN else pick
            shape = (-1, min(CHAIN, len(pick)), len(names))
            size = (w.end - w.start)[pick]
            word = np.repeat(np.arange(len(pick)), size)
            gram = grams[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(w.start[pick], size)]
            score = weight[table[pick]].sum(axis=1)
            np.add.at(score, word, weight[gram] / size[word, None])
            share, changes = shares(score.reshape(shape), transition)
            gap = share.reshape(-1, len(names)).copy()
            gap[np.arange(len(pick)), truth[pick]] -= 1
            push = np.zeros_like(weight)
            np.add.at(push, table[pick].ravel(), np.repeat(gap, table.shape[1], axis=0))
            np.add.at(push, gram, gap[word] / size[word, None])
            used = np.flatnonzero(push.any(axis=1))
            power[used] += push[used] ** 2
            weight[used] -= 0.1 * push[used] / np.sqrt(power[used])
            chain = truth[pick].reshape(shape[:2])
            np.add.at(changes, (chain[:, :-1].ravel(), chain[:, 1:].ravel()), -1)
            power_t += changes ** 2
            transition -= 0.1 * changes / np.sqrt(power_t)
    return Model(names, weight.astype(np.float32), transition.astype(np.float32))


def train(docs: DataFrame, rows: int = TRAIN_ROWS) -> Model | None:
    """Fit on documents with a language whose crc32(doc_id) mod 4 is not 2, at most ``rows`` per language."""
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    narrow = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("h")).distinct()
    names = [r.lang for r in narrow.select("lang").distinct().collect()]
    picked = None
    for name in sorted(names):
        part = narrow.where(F.col("lang") == name).orderBy("h", "doc_id").limit(rows)
        picked = part if picked is None else picked.union(part)
    if picked is None:
        return None
    sample = known.join(F.broadcast(picked), ["doc_id", "lang"]).select("text", "lang", "h").toPandas().sort_values(["h", "text"], kind="stable")
    return fit(sample.text.tolist(), sample.lang.tolist())


def text_shares(column: pa.Array, model: Model) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Language shares of every word, and each text's first word, for pieces of the column."""
    for _, part in slices(column, 1_000_000):
        w = words.split(part)
        score, n = emissions(w, model.weight), np.diff(w.first)
        chains = -(-n // CHAIN)
        begin = np.cumsum(chains) - chains
        row = np.repeat(begin, n) * CHAIN + np.arange(len(score)) - np.repeat(w.first[:-1], n)
        padded = np.zeros((int(chains.sum()) * CHAIN, score.shape[1]), np.float32)
        padded[row] = score
        yield (shares(padded.reshape(-1, CHAIN, score.shape[1]), model.transition)[0].reshape(padded.shape)[row] if len(row) else score), w.first


def with_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``language`` (name, share): the one with the largest share of the text's words.

    Null texts and texts without a letter get ``und`` and share 0, as all do without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            names, scores = [], []
            if shared.value is not None:
                for share, first in text_shares(pa.array(texts, pa.string()), shared.value):
                    total = np.concatenate([np.zeros((1, share.shape[1])), np.cumsum(share, axis=0, dtype=np.float64)])
                    mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))[:, None]
                    names += [shared.value.languages[k] for k in mean.argmax(axis=1)]
                    scores += np.clip(mean.max(axis=1), 0, 1).tolist()
            lettered = [bool(names) and t is not None and any(m[0].isalpha() for m in _LETTER.finditer(t)) for t in texts]
            yield pd.DataFrame({"name": [names[i] if ok else "und" for i, ok in enumerate(lettered)],
                                "share": [scores[i] if ok else 0.0 for i, ok in enumerate(lettered)]})
    return docs.withColumn("language", F.pandas_udf(run, "name string, share double")(F.col("text").cast("string")))
