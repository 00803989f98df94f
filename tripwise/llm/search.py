"""Ranked word search over a document table: the best texts for each of a set of questions.

``index`` packs documents into shards. A shard lists, for each term, the documents that hold
it in blocks of 64, and keeps each block's most occurrences and shortest text, which bound any
score in the block. ``best`` scores every shard for every question by Block-Max MaxScore: terms
whose bounds together can't reach the tenth best score so far don't propose documents, and
their blocks are only unpacked for documents that the blocks' bounds leave a chance. The
best documents of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.work import saved, slices
from tripwise.llm.words import split

SHARD_BYTES = 32_000_000      # text in one shard
BLOCK = 64                    # documents in one block of a list
QUERY_CHARS = 4_000_000       # questions that are answered at once

#: Bytes that part terms: ASCII characters other than letters and digits.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX = ("texts long, words long, docs array<long>, lengths array<int>, terms array<long>, holders array<int>, "
         "widths array<int>, first array<int>, most array<int>, least array<int>, postings binary")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every term occurrence, and the number of terms of each text."""
    words = split(texts, _APART)
    return words.hash.view(np.int64), words.text, np.diff(words.first)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else np.zeros(0, np.int64)


def _width(largest: np.ndarray) -> np.ndarray:
    """Bytes for numbers up to ``largest``: 1, 2 or 4."""
    return np.where(largest < 256, 1, np.where(largest < 65536, 2, 4))


def _put(data: np.ndarray, at: np.ndarray, values: np.ndarray, width: np.ndarray) -> None:
    for w in (1, 2, 4):
        some = width == w
        data[at[some][:, None] + np.arange(w)] = values[some].astype(f"<u{w}").view(np.uint8).reshape(-1, w)


class _Shard:
    """Documents and postings that wait to be packed."""

    def __init__(self):
        self.bytes = self.texts = self.words = self.count = 0
        self.docs, self.lengths, self.term, self.doc, self.times = [], [], [], [], []

    def add(self, ids: np.ndarray, texts: pa.Array, wanted: np.ndarray | None) -> None:
        h, text, size = _terms(texts)
        self.bytes += texts.nbytes
        self.texts += int((size > 0).sum())
        self.words += len(h)
        if wanted is not None and len(h):
            hit = np.minimum(np.searchsorted(wanted, h), len(wanted) - 1)
            some = wanted[hit] == h if len(wanted) else np.zeros(len(h), bool)
            h, text = h[some], text[some]
        name, number = np.unique(h, return_inverse=True)
        pair, times = np.unique(number * len(texts) + text, return_counts=True)
        held, doc = np.unique(pair % len(texts), return_inverse=True)  # only documents in some list are numbered
        self.docs.append(ids[held])
        self.lengths.append(size[held])
        self.term.append(name[pair // len(texts)])
        self.doc.append(doc + self.count)
        self.times.append(times)
        self.count += len(held)

    def row(self) -> pa.RecordBatch:
        term, doc, times, size = (np.concatenate(x) for x in (self.term, self.doc, self.times, self.lengths))
        order = np.argsort(term, kind="stable")
        term, doc, times = term[order], doc[order], times[order]
        terms, holders = np.unique(term, return_counts=True)
        begin = _starts(holders)
        place = np.arange(len(term)) - np.repeat(begin, holders)
        cut = np.flatnonzero(place % BLOCK == 0)
        first, most, least, far, wide = doc[cut], times[:0], times[:0], times[:0], times[:0]
        offset = doc - np.repeat(first, np.diff(np.append(cut, len(doc))))
        if len(term):
            most, least = np.maximum.reduceat(times, cut), np.minimum.reduceat(size[doc], cut)
            far, wide = _width(np.maximum.reduceat(offset, begin)), _width(np.maximum.reduceat(times, begin))
        # Each list holds its offsets inside the blocks, then its counts.
        at = _starts(holders * (far + wide))
        data = np.zeros(int((holders * (far + wide)).sum()), np.uint8)
        of = np.repeat(np.arange(len(terms)), holders)
        _put(data, at[of] + place * far[of], offset, far[of])
        _put(data, (at + holders * far)[of] + place * wide[of], times, wide[of])
        lists = [np.concatenate(self.docs), size, terms, holders, 8 * far + wide, first, most, least]
        columns = [pa.array([x], pa.list_(pa.int64() if i in (0, 2) else pa.int32())) for i, x in enumerate(lists)]
        return pa.RecordBatch.from_arrays([pa.array([self.texts]), pa.array([self.words]), *columns, pa.array([data.tobytes()])],
                                          names=["texts", "words", "docs", "lengths", "terms", "holders", "widths", "first", "most", "least", "postings"])


def index(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Shards of ``docs`` (doc_id, text), one row each.

    ``wanted``, sorted hashes of terms, leaves other terms out of the lists (not out of the
    texts' lengths): a search for known questions then stores little. Null and empty texts
    have no terms. Documents without an id take no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, texts in slices(batch.column("text"), 1_000_000):
                shard.add(ids[at:at + len(texts)], texts, shared.value)
                if shard.bytes >= SHARD_BYTES:
                    yield shard.row()
                    shard = _Shard()
        if shard.bytes:
            yield shard.row()

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, INDEX))


class _List(NamedTuple):
    """One term's documents in a shard, packed; ``bound`` holds the most that any of a block's documents can score."""

    offsets: np.ndarray
    times: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    weight: int

    def unpack(self, blocks: np.ndarray | None, fine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks (None: all) and what the term adds to their scores."""
        if blocks is None:
            at = np.arange(len(self.offsets))
        else:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < len(self.offsets)]
        doc = self.first[at // BLOCK] + self.offsets[at].astype(np.int64)
        return doc, _gain(self.weight, self.times[at].astype(np.int64), fine[doc])


def _fine(length: np.ndarray, texts: int, words: int) -> np.ndarray:
    """What a text's length takes from each occurrence: 100 for a text of mean length."""
    return 10 + 90 * length.astype(np.int64) * texts // words


def _gain(weight: int, times: np.ndarray, fine: np.ndarray) -> np.ndarray:
    return weight * (1_000_000_000 * times // (1000 * times + 8 * fine))


class _Lists:
    """The lists of one shard for the terms asked for."""

    def __init__(self, row: dict, terms: np.ndarray, weights: np.ndarray, texts: int, words: int):
        self.docs, self.fine = row["docs"], _fine(row["lengths"], texts, words)
        holders, far, wide = row["holders"].astype(np.int64), row["widths"] // 8, row["widths"] % 8
        at, block = _starts(holders * (far + wide)), _starts(-(-holders // BLOCK))
        self.found: dict[int, _List] = {}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        place = np.searchsorted(row["terms"], terms)
        for k in np.flatnonzero(place < len(row["terms"])).tolist():
            i = place[k]
            if row["terms"][i] != terms[k]:
                continue
            n, f, w, b = int(holders[i]), int(far[i]), int(wide[i]), slice(block[i], block[i] - (-holders[i] // BLOCK))
            bound = _gain(int(weights[k]), row["most"][b].astype(np.int64), _fine(row["least"][b], texts, words))
            self.found[k] = _List(np.frombuffer(row["postings"], f"<u{f}", n, at[i]), np.frombuffer(row["postings"], f"<u{w}", n, at[i] + n * f),
                                  row["first"][b].astype(np.int64), bound, int(weights[k]))

    def all(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        if k not in self.whole:
            self.whole[k] = self.found[k].unpack(None, self.fine)
        return self.whole[k]

    def best(self, asked: list[int], count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``count`` highest scores of at least ``floor``, ties included, and the scores."""
        lists = sorted((k for k in asked if k in self.found), key=lambda k: int(self.found[k].bound.max()))
        if not lists:
            return self.docs[:0], self.docs[:0]
        bounds = np.cumsum([int(self.found[k].bound.max()) for k in lists])
        # The documents of the strongest term set a first floor.
        doc, part = self.all(lists[-1])
        if len(doc) >= count:
            floor = max(floor, int(np.partition(part, -count)[-count]))
        split_at = int(np.searchsorted(bounds, floor))  # the lists before it can't reach the floor together
        score = np.zeros(len(self.docs), np.int64)
        for k in lists[split_at:]:
            doc, part = self.all(k)
            score[doc] += part
        left = np.flatnonzero(score)
        for i in range(split_at - 1, -1, -1):
            left = left[score[left] + bounds[i] >= floor]
            if len(left) >= count:
                floor = max(floor, int(np.partition(score[left], -count)[-count]))
            held, rest = self.found[lists[i]], int(bounds[i - 1]) if i else 0
            block = np.searchsorted(held.first, left, "right") - 1
            near = (block >= 0) & (score[left] + held.bound[block] + rest >= floor)
            # Documents that even the block's bound leaves below the floor are out unless other terms carry them.
            left = left[near | (score[left] + rest >= floor)]
            if near.any():
                doc, part = self.all(lists[i]) if lists[i] in self.whole else held.unpack(np.unique(block[near]), self.fine)
                score[doc] += part
        final = score[left]
        if len(left) > count:
            floor = max(floor, int(np.partition(final, -count)[-count]))
        left = left[(final >= floor) & (final > 0)]
        return self.docs[left], score[left]


class _Top:
    """The best documents for one question so far: highest score, then smallest id."""

    def __init__(self, count: int):
        self.count, self.docs, self.scores = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs]), np.concatenate([self.scores, scores])
        order = np.lexsort((docs, -scores))[:self.count]
        self.docs, self.scores = docs[order], scores[order]


def _questions(items: DataFrame) -> Iterator[dict[int, np.ndarray]]:
    """Distinct term hashes by item, in groups of bounded size."""
    rows = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    groups = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    for g in range(groups):
        some = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g).toPandas()
        h, text, _ = _terms(pa.array(some.text, pa.large_string()))
        item = some.item_id.to_numpy(np.int64)[text]
        order = np.argsort(item, kind="stable")
        ids, start = np.unique(item[order], return_index=True)
        yield {i: np.unique(part) for i, part in zip(ids.tolist(), np.split(h[order], start[1:]))}


def _answers(questions: dict[int, np.ndarray], docs: DataFrame, count: int) -> DataFrame:
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([*questions.values(), np.zeros(0, np.int64)]))
    shards = saved(index(docs, terms), "search")
    total = shards.agg(F.sum("texts"), F.sum("words")).first()
    held = {r.term: r.docs for r in shards.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
            .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holders").alias("docs")).collect()}
    texts, words = int(total[0] or 0), int(total[1] or 0)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * held.get(int(t), 0) + 1))) for t in terms], np.int64)
    shared = spark.sparkContext.broadcast(({i: np.searchsorted(terms, t).tolist() for i, t in questions.items()}, terms, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, terms, weights = shared.value
        tops = {i: _Top(count) for i in asked}
        for batch in batches:
            for r in range(batch.num_rows):
                row = {n: c[r].as_buffer() if n == "postings" else c[r].values.to_numpy(zero_copy_only=False)
                       for n, c in zip(batch.schema.names, batch.columns)}
                lists = _Lists(row, terms, weights, texts, words)
                for i, top in tops.items():
                    top.add(*lists.best(asked[i], count, top.floor))
        yield pa.record_batch([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (
            [np.full(len(t.docs), i) for i, t in tops.items()], [t.docs for t in tops.values()], [t.scores for t in tops.values()])],
            names=["item_id", "doc_id", "score"])

    found = shards.drop("texts", "words").mapInArrow(run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def best(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` highest-scoring documents (doc_id, text) for each item (item_id, text).

    A term is a run of letters, digits and non-ASCII characters; A-Z count as a-z. Rare terms
    weigh more, repeated ones less and less, and long texts need more of them. Only scores above 0
    count, equal ones rank by doc_id. Texts with the same item_id are one item. Items
    without id or terms find nothing, nor does anything in an empty table; repeated documents
    each have a place. Other columns are not read.
    """
    found = [_answers(q, docs, count) for q in _questions(items) if q]
    out = found[0] if found else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for more in found[1:]:
        out = out.union(more)
    return out
