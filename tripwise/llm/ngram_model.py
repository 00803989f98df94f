"""Language-model scores of documents by the corpus's own word pairs (stupid backoff).

A word after another scores (count of the pair) / (count of the first word). Where no
other document holds the pair, the word's own share of all words counts, times 0.4.

Documents are read in blocks. Every block lists its distinct words and pairs once, by
hash, with their numbers. The count tables are partitioned by hash: each part adds up what
all blocks hold and answers every block with the totals of its entries. The totals
are joined to the block's texts, and the logarithms are summed per document. However
common a word is, a block asks for it once, so no part is larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm import words
from tripwise.llm.work import saved, slices

BACKOFF = 0.4
BLOCK_BYTES = 10_000_000  # text of a block; a longer text is a block of its own
PART_BYTES = 1_000_000    # text for each part of the count tables, whose number grows with the corpus


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def packed() -> pa.RecordBatch:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for rows in held:
                stream.write_batch(rows)
        return pa.record_batch([pa.array([(part << 32) + number], pa.int64()), pa.array([size], pa.int64()),
                                pa.array([out.getvalue().to_pybytes()], pa.binary())], ["block", "size", "rows"])

    for batch in batches:
        for start, texts in slices(batch.column("text")):
            n = pc.sum(pc.binary_length(texts)).as_py()
            if held and size + n > BLOCK_BYTES:
                yield packed()
                number, held, size = number + 1, [], 0
            held.append(pa.record_batch([batch.column("doc_id").slice(start, len(texts)), texts], ["doc_id", "text"]))
            size += n
    if held:
        yield packed()


def _words(rows: bytes) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's doc_ids and, for every word: the row, its hash, the hash of it and the word before, and
    whether it is its text's first. First words have no pair and repeat their own hash."""
    table, found, start = pa.ipc.open_stream(rows).read_all(), [], 0
    for texts in table.column("text").chunks:
        w = words.split(texts)
        first = np.ones(len(w.hash), bool)
        first[1:] = w.text[1:] != w.text[:-1]
        pair = np.concatenate([w.hash[:1], words.ngram_hashes(w.hash, 2)])
        found.append((start + w.text, w.hash, np.where(first, w.hash, pair), first))
        start += len(texts)
    return table.column("doc_id"), *map(np.concatenate, zip(*found))


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The numbers from each start up to the next one as one binary value."""
    ends = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _entries(bits: int):
    """Distinct words and pairs of each block with their numbers, cut by the first ``bits`` of the hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                _, _, word, pair, first = _words(rows.as_buffer())
                grams = np.sort(np.concatenate([word, pair[~first]]))
                at = _starts(grams)
                count, grams = np.diff(np.append(at, len(grams))), grams[at]
                part = (grams >> np.uint64(64 - bits)).astype(np.int32)
                cut = _starts(part)
                yield pa.record_batch([pa.array(part[cut]), pa.array(np.full(len(cut), block)),
                                       _binary(grams, cut), _binary(count.astype(np.uint32), cut)], ["part", "block", "grams", "counts"])
    return run


def _totals(table: pa.Table) -> pa.Table:
    """One part of the count tables: for every block, the totals of its entries in their order."""
    grams, counts = _numbers(table.column("grams"), np.uint64), _numbers(table.column("counts"), np.uint32)
    order = np.argsort(grams)
    at = _starts(grams[order])
    total = np.empty(len(grams), np.int64)
    total[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), at), np.diff(np.append(at, len(grams))))
    sizes = pc.binary_length(table.column("grams")).to_numpy()
    ends, data = np.cumsum(sizes), total.tobytes()
    # Most totals are small numbers, which compress to about a byte each.
    packed = [pa.compress(data[end - size:end], "zstd", asbytes=True) for end, size in zip(ends.tolist(), sizes.tolist())]
    return pa.table({"part": table.column("part"), "block": table.column("block"), "size": pa.array(sizes, pa.int32()),
                     "totals": pa.array(packed, pa.binary())})


def _sums(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document of a block: words, summed logarithms, and words that fell back on their own share."""
    doc_id, text, word, pair, first = _words(blocks.column("rows")[0].as_buffer())
    answers = answers.sort_by("part")
    total = np.frombuffer(b"".join(pa.decompress(data, size, "zstd", asbytes=True) for data, size in zip(
        answers.column("totals").to_pylist(), answers.column("size").to_pylist())), np.int64)
    grams, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
    one, two = at[:len(word)], at[len(word):]
    # Each distinct pair of a text is scored at one of its places.
    key = text * len(grams) + two
    order = np.argsort(key)
    start = _starts(key[order])
    n, i = np.diff(np.append(start, len(key))), order[start]
    others = total[two[i]] - n
    known = ~first[i] & (others > 0)
    part = np.where(known, np.log(np.maximum(others, 1)) - np.log(total[one[i - 1]]),
                    np.log(total[one[i]]) + np.where(first[i], 0.0, np.log(BACKOFF)))
    rows = len(doc_id)
    return pa.table({"doc_id": doc_id, "n_words": np.bincount(text, minlength=rows).astype(np.int64),
                     "total": np.bincount(text[i], n * part, rows), "fallen": np.bincount(text[i], n * ~known, rows).astype(np.int64)})


def scores(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words and score, the mean natural
    logarithm per word of the stupid-backoff scores; null without words.

    A pair counts as often as other rows hold it; single words count everywhere.
    Equal rows get the same result. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = saved(docs.mapInArrow(_blocks, "block long, size long, rows binary"), "blocks")
    bits = max(1, int((blocks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES).bit_length())
    entries = blocks.select("block", "rows").mapInArrow(_entries(bits), "part int, block long, grams binary, counts binary")
    answers = entries.groupBy("part").applyInArrow(_totals, "part int, block long, size int, totals binary")
    sums = saved(blocks.select("block", "rows").groupBy("block").cogroup(answers.groupBy("block"))
                 .applyInArrow(_sums, "doc_id long, n_words long, total double, fallen long"), "sums")
    size = sums.agg(F.sum("n_words")).first()[0] or 1
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, (
        F.col("total") - F.col("fallen") * float(np.log(size))) / F.col("n_words")).alias("score"))
