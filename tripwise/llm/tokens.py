"""Token ids of a document collection as wavelet-matrix shards.

Shards are rows of Parquet files, so any store that Spark writes to can hold them:

* ``part``, ``shard``: place in the global order,
* ``doc_ids``, ``lengths``: the shard's documents and their token counts with the end token,
* ``n_tokens``, ``tokens``: their number, and the bytes of a :class:`~tripwise.llm.wavelet.WaveletMatrix`.

Documents stand in ascending order of their id, those without one first.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.wavelet import WaveletMatrix
from tripwise.llm.work import slices

END = 0
SHARD_TOKENS = 1 << 20
SHARD_COLUMNS = "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, tokens binary"
KNOWN_PIECES = 1_200_000  # pieces whose ids a task remembers; then it starts anew

# Letters before an ASCII sign or digit other than an apostrophe are a piece of their own, so
# that "word," and "word" are learned once; anything else runs from white space to white space.
_PIECE = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]++(?![^\s\x00-\x26\x28-\x40\x5B-\x60\x7B-\x7F])"
                    r"| ?\S+|\s+(?!\S)|\s")
_ODD_SPACE = re.compile("[\x1c-\x1f]")

# Byte-level models write every byte as one character: itself if it can be seen, else the next one from 256 on.
_SEEN = [b for b in range(256) if chr(b).isprintable() and b != 32]
_AS_CHARACTER = {b: chr(b) for b in _SEEN} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)).difference(_SEEN)))}


class _Known(dict):
    """Ids of pieces, as bytes. A new run of letters goes to the model directly, which saves
    half the time; anything else takes the tokenizer's whole way."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.of_letters = tokenizer, tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece.lstrip(" ").isalpha():
            ids = [t.id for t in self.of_letters(piece.encode().decode("latin-1").translate(_AS_CHARACTER))]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        self[piece] = out = array("I", ids).tobytes()
        return out


class Encoder:
    """Encodes texts with a tokenizer, each distinct piece only once.

    Byte-level tokenizers never merge across the start of white space or the end of a run of
    letters, so a text's ids are its pieces' ids in a row. Any other tokenizer, and texts that hold a special token,
    are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.by_piece = before.get("type") == "ByteLevel" and before.get("use_regex", True) \
            and not before.get("add_prefix_space") and not parts.get("normalizer")
        self.known = _Known(self.tokenizer)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        whole = [not self.by_piece or any(s in t for s in self.special) or _ODD_SPACE.search(t) is not None for t in texts]
        get = self.known.__getitem__
        return [np.array(self._whole(t), "<u4") if w else np.frombuffer(b"".join(map(get, _PIECE.findall(t))), "<u4")
                for t, w in zip(texts, whole)]


_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def _shards(definition, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, shard = _encoder(definition.value), TaskContext.get().partitionId(), 0
        ids, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            data = WaveletMatrix.build(np.concatenate(held), encoder.bits).to_bytes()
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                                    pa.array([ids], pa.list_(pa.int64())), pa.array([[len(h) for h in held]], pa.list_(pa.int64())),
                                    pa.array([size], pa.int64()), pa.array([data], pa.binary())],
                                   ["part", "shard", "doc_ids", "lengths", "n_tokens", "tokens"])
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for start, texts in slices(batch.column("text"), 1_000_000):
                for i, t in enumerate(encoder.encode(texts.to_pylist()), start):
                    ids.append(doc_ids[i])
                    held.append(np.append(t, np.uint32(END)))
                    size += len(held[-1])
                    if size >= shard_tokens:
                        yield packed()
                        ids, held, size, shard = [], [], 0, shard + 1
        if held:
            yield packed()
    return run


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into shards below ``path``; returns them as read back.

    A null text counts as empty and leaves only its end token. Repeated ids and rows are
    all kept, side by side. An empty table gives no shard. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    (ordered.mapInArrow(_shards(definition, shard_tokens), SHARD_COLUMNS)
     .write.option("compression", "zstd").parquet(path))
    return spark.read.schema(SHARD_COLUMNS).parquet(path)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens = WaveletMatrix.from_bytes(row["tokens"]).tokens().astype("<u4", copy=False)
            end = np.cumsum(row["lengths"])
            start = end - row["lengths"]
            yield pa.record_batch([pa.array(np.full(len(end), row["part"]), pa.int32()), pa.array(np.full(len(end), row["shard"]), pa.int32()),
                                   pa.array(row["doc_ids"], pa.int64()), pa.array(start, pa.int64()), pa.array(end - start, pa.int64()),
                                   pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(start, end)], pa.int64())],
                                  ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def document_spans(shards: DataFrame) -> DataFrame:
    """Decode the shards: doc_id, start (tokens of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian 32-bit integers) of every document."""
    sizes = shards.select("part", "shard", "n_tokens")
    # Running totals over the parts, then within each part: no task sees all shards.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = sizes.withColumn("inside", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens"))
    base = inside.join(before, "part").select("part", "shard", (F.col("before") + F.col("inside")).alias("base"))
    spans = shards.mapInArrow(_spans, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (spans.join(base, ["part", "shard"])
            .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "part", "shard"))


def occurrences(shards: DataFrame, token: int) -> DataFrame:
    """Every place (doc_id, position in the document) of one token, found by rank and select."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                index, end = WaveletMatrix.from_bytes(row["tokens"]), np.cumsum(row["lengths"])
                at = np.array([index.select(token, k) for k in range(index.rank(token, index.n))], np.int64)
                doc = np.searchsorted(end, at, side="right")
                yield pa.record_batch([pa.array([row["doc_ids"][i] for i in doc], pa.int64()),
                                       pa.array(at - (end - row["lengths"])[doc], pa.int64())], ["doc_id", "position"])
    return shards.mapInArrow(run, "doc_id long, position long")
