"""Near duplicates: an exact Jaccard join on word shingles with adaptive multi-match prefixes.

Shingles get one global order, rare ones first. If two sets of sizes a and b reach
similarity t, they share at least t/(1+t)*(a+b) shingles, so their prefixes must share
some too, and the longer the prefixes, the more. Each document lengthens its prefix as
long as the longer list of candidates is paid back by the stricter demand on shared
prefix shingles. What passes is verified on the whole sets.

Groups of similar documents are not expanded into all pairs. Equal sets become one node.
Every node is first compared with the most typical member of each prefix shingle it
holds, and what that links is contracted; all remaining pairs between different
components are then generated and verified, so no component misses a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripwise.llm import words
from tripwise.llm.components import components
from tripwise.llm.work import Scratch, saved, slices

PERCENT = 80           # least similarity that links two documents
SKETCH_BITS = 21       # shingle counts are kept for 2**21 hash groups: 4 MB whatever the input
CHUNK_BITS = 17        # a task hands over its counts in pieces of this size
MOST_MATCHES = 6       # longest prefix extension that is considered
FILTER_BITS = 24       # size of the membership filter for sets to fetch: 2 MB whatever the input
VERIFY_COST = 20.0     # price of verifying a candidate, in prefix entries read
SLICE_BYTES = 500_000  # text that a task hashes at once; it holds several numbers per byte
HOT_COUNT = 20_000     # a shingle counted more often is dealt out over several tasks


def prefix_size(n, matches):
    """Shingles of a set of ``n`` that must be indexed so that partners share ``matches``."""
    return np.minimum(n, n - (PERCENT * n + 99) // 100 + matches)


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for start, part in slices(column, SLICE_BYTES):
        w = words.split(part)
        for i in range(len(part)):
            yield start + i, (words.shingles(w, i) if w.first[i + 1] > w.first[i] else np.zeros(0, np.uint64))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and node of every document; after the last, the task's shingle counts."""
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for batch in batches:
        node, size, held = [], [], []
        for _, s in _sets(batch.column("text")):
            node.append(_node(s) if len(s) else None)
            size.append(len(s))
            held.append(s & np.uint64(len(counts) - 1))
            if len(held) == 500:
                counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts)).astype(np.uint32)
                held = []
        if held:
            counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
                               pa.nulls(len(node), pa.int32()), pa.nulls(len(node), pa.binary())],
                              ["doc_id", "node", "n_shingles", "chunk", "counts"])
    step = 1 << CHUNK_BITS
    for k in range(0, len(counts), step):
        if counts[k:k + step].any():
            yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                   pa.array([k // step], pa.int32()), pa.array([counts[k:k + step].tobytes()], pa.binary())],
                                  ["doc_id", "node", "n_shingles", "chunk", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, c in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            total[k] = total.get(k, 0) + np.frombuffer(c.as_buffer(), np.uint32).astype(np.uint64)
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                          ["chunk", "counts"])


def shingle_counts(measured: DataFrame) -> np.ndarray:
    """Occurrences of every shingle hash group over all documents (a fixed-size table)."""
    chunks = 1 << (SKETCH_BITS - CHUNK_BITS)
    rows = (measured.where("chunk is not null").select("chunk", "counts").repartition(chunks, "chunk")
            .mapInArrow(_add_up, "chunk int, counts binary").collect())
    out = np.zeros((chunks, 1 << CHUNK_BITS), np.uint64)
    for r in rows:
        out[r["chunk"]] = np.frombuffer(r["counts"], np.uint64)
    return out.reshape(-1)


def ordered_prefix(s: np.ndarray, counts: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray, int]:
    """The set's rarest shingles, their estimated counts, and how many of them partners share.

    Each further demanded match adds one shingle to the prefix. The cost of reading its
    list is weighed against the candidates, which fall with the number of demanded matches.
    """
    seen = counts[s & np.uint64(len(counts) - 1)]
    order = np.lexsort((s, seen))
    s, seen = s[order], np.maximum(1.0, seen[order] - mean)
    reach = prefix_size(len(s), np.arange(1, MOST_MATCHES + 1))
    read = np.cumsum(seen)[reach - 1]
    matches = int(np.argmin(read + VERIFY_COST * read / np.arange(1, MOST_MATCHES + 1))) + 1
    if reach[matches - 1] == len(s):
        matches = 1
    p = int(reach[matches - 1])
    return s[:p], seen[:p], matches


def _prefixes(shared, mean: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, done = shared.value, set()
        for batch in batches:
            token, node, size, matches, slot = [], [], [], [], []
            for _, s in _sets(batch.column("text")):
                if not len(s) or (k := _node(s)) in done:
                    continue
                done.add(k)
                t, seen, m = ordered_prefix(s, counts, mean)
                deal = np.maximum(1, seen / HOT_COUNT).astype(np.int64)
                token.append(t.view(np.int64))
                slot.append(np.where(deal > 1, 1 + k % deal, 0))
                node.append(np.full(len(t), k))
                size.append(np.full(len(t), len(s)))
                matches.append(np.full(len(t), m))
            if token:
                yield pa.record_batch([pa.array(np.concatenate(x).astype(kind)) for x, kind in (
                    (token, np.int64), (node, np.int64), (size, np.int32), (matches, np.int32), (slot, np.int32))],
                    ["token", "node", "n", "matches", "slot"])
    return run


def _set_rows(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, done = wanted.value, set()
        for batch in batches:
            node, held, size = [], [], 0
            for _, s in _sets(batch.column("text")):
                if not len(s) or (k := _node(s)) in done:
                    continue
                if bits[(k & ((1 << FILTER_BITS) - 1)) >> 3] >> (k & 7) & 1:
                    done.add(k)
                    node.append(k)
                    held.append(s.tobytes())
                    size += len(held[-1])
                if size > 8_000_000:
                    yield pa.record_batch([pa.array(node, pa.int64()), pa.array(held, pa.binary())], ["node", "items"])
                    node, held, size = [], [], 0
            yield pa.record_batch([pa.array(node, pa.int64()), pa.array(held, pa.binary())], ["node", "items"])
    return run


def _filter(nodes: DataFrame) -> np.ndarray:
    """Bit set of the low bits of all node numbers: of fixed size, with chance hits, never misses."""
    low = F.col("node").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = (nodes.select((low.cast("long") / 32768).cast("int").alias("part"), (low % 32768).alias("bit"))
            .groupBy("part").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).collect())
    out = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


@F.pandas_udf(LongType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _held(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.column("node").to_numpy()
            yield batch.filter(pa.array((wanted.value[(k & ((1 << FILTER_BITS) - 1)) >> 3] >> (k & 7).astype(np.uint8) & 1).astype(bool)))
    return run


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` (a, b, na, nb) whose whole sets reach the similarity, as a saved table."""
    scratch = Scratch()
    pairs = scratch.saved(pairs.select("a", "b", "na", "nb"), "candidates")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    wanted = pairs.sparkSession.sparkContext.broadcast(_filter(ends))
    sets = scratch.saved(docs.mapInArrow(_set_rows(wanted), "node long, items binary").dropDuplicates(["node"]), "sets")

    def only(side: str) -> DataFrame:
        # Sets that no pair needs are left out before they are shuffled.
        bits = pairs.sparkSession.sparkContext.broadcast(_filter(pairs.select(F.col(side).alias("node"))))
        return sets.mapInArrow(_held(bits), "node long, items binary")

    both = (pairs.join(only("b").select(F.col("node").alias("b"), F.col("items").alias("y")), "b")
            .join(only("a").select(F.col("node").alias("a"), F.col("items").alias("x")), "a"))
    o = _overlap("x", "y")
    links = saved(both.select("a", "b", "na", "nb", o.alias("o"))
                  .where(f"100 * o >= {PERCENT} * (na + nb - o)").select("a", "b"), "links")
    scratch.clear()
    return links


def _possible(pairs: DataFrame) -> DataFrame:
    """Pairs whose shared prefix shingles allow the similarity.

    Of the two prefixes, all that the sets share up to the end of the one that ends first
    is in both. Further shared shingles lie in the remainder of that set. A shingle that
    only one prefix holds may still be in the other set's remainder.
    """
    need = f"ceil({PERCENT} * (na + nb) / {100 + PERCENT})"
    return pairs.where(f"100 * na >= {PERCENT} * nb and 100 * nb >= {PERCENT} * na") \
        .where(f"shared >= greatest(least(ma, mb), {need} - greatest(na - prefix_a, nb - prefix_b))")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable by links, the row's own included.
    Texts that are null or hold no word have no shingle and no link: they form their own
    component. Repeated rows and equal texts share one. A null doc_id never names a
    component, except that of rows with none. Other columns are ignored, an empty table
    gives an empty result. Sets are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = saved(docs.mapInArrow(_measure, "doc_id long, node long, n_shingles long, chunk int, counts binary"), "sizes")
    rows = measured.where("chunk is null").select("doc_id", "node", "n_shingles")

    counts = shingle_counts(measured)
    mean = float(counts.mean())
    order = spark.sparkContext.broadcast(np.minimum(counts, 2**32 - 1).astype(np.uint32))
    listed = docs.mapInArrow(_prefixes(order, mean), "token long, node long, n int, matches int, slot int")
    by_token = Window.partitionBy("token", "slot").orderBy("node")
    # A prefix shingle that no other set holds can't link anything.
    scratch = Scratch()
    shared = scratch.saved(listed.withColumns({"before": F.lag("node").over(by_token), "after": F.lead("node").over(by_token)})
                   .where("slot > 0 or before <> node or after <> node")
                   .dropDuplicates(["token", "slot", "node"]).drop("before", "after", "slot"), "prefixes")
    entry = (shared.groupBy("node").agg(F.count("*").alias("kept"), F.first("n").alias("n"), F.first("matches").alias("matches"))
             .withColumn("prefix", F.expr(f"least(n, n - cast(ceil({PERCENT} * n / 100) as int) + matches)"))
             .withColumn("own", F.expr("greatest(prefix - kept, 0)")))
    nodes = saved(entry, "nodes")
    held = Scratch()
    index = held.saved(shared.select("token", "node").join(nodes, "node"), "index")
    scratch.clear()

    def side(name: str, node: str) -> list:
        return [F.col(f"{node}.node").alias(name), F.col(f"{node}.n").alias(f"n{name}"), F.col(f"{node}.matches").alias(f"m{name}"),
                F.col(f"{node}.prefix").alias(f"prefix_{name}")]

    def counted(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*[c for c in pairs.columns]).agg(F.count("*").alias("shared"))

    # The most typical holder of a shingle has the smallest share of prefix shingles to itself.
    typical = index.groupBy("token").agg(
        F.min(F.struct((F.col("own") / F.col("n")).alias("odd"), "node", "n", "matches", "prefix", "own")).alias("h"))
    hubs = index.alias("x").join(typical, "token").where("x.node <> h.node").select(*side("a", "x"), *side("b", "h"))
    links = _verified(_possible(counted(hubs)), docs)
    joined = components(links)

    rooted = (index.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # Only shingles held by several components can add links, and only between those.
    open_tokens = rooted.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi").select("token")
    rest = scratch.saved(rooted.join(open_tokens, "token"), "open")
    held.clear()
    roots = rest.groupBy("token", "root").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    across = (roots.alias("p").join(roots.alias("q"), "token").where("p.root < q.root")
              .where(f"{100 + PERCENT} * least(p.most, q.most) >= {PERCENT} * (p.least + q.least)")
              .select("token", F.col("p.root").alias("ra"), F.col("q.root").alias("rb")))
    x = rest.alias("x").join(across, (F.col("x.token") == across["token"]) & (F.col("x.root") == across["ra"]))
    need = f"ceil({PERCENT} * (x.n + y.n) / {100 + PERCENT})"
    pairs = (x.select("x.*", "rb").alias("x").join(rest.alias("y"), F.expr(
        f"x.token = y.token and x.rb = y.root and least(x.n, y.n) >= {need}"))
        .select(*side("a", "x"), *side("b", "y")))
    more = _verified(_possible(counted(pairs)), docs)
    scratch.clear()
    final = components(links.union(more))

    # Components are named by their smallest document, found on one row per set.
    first = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = first.join(final, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_node = named.join(least, "root").select("node", "component_id")
    return (rows.join(by_node, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def keep_one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with its smallest id stays.

    Rows that repeat under that id are reduced to one. Rows without words or without an id stay.
    """
    found = saved(near_duplicates(docs).where("n_shingles > 0 and doc_id is not null"), "components")
    left = docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    again = saved(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if again.isEmpty():
        return left.select(docs.columns)
    filled = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once = left.join(again, "doc_id", "left_semi")
    return (left.join(again, "doc_id", "left_anti").unionByName(once.where(~filled))
            .unionByName(once.where(filled).dropDuplicates(["doc_id"])).select(docs.columns))
