"""Exact search for the vectors with the largest inner products, as a Voronoi join.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest pivot.
From each cell's size, radius and smallest distances follows how far the neighbours of a
group of questions can lie, so only vectors that may be among them are sent to that group.
One more coordinate lifts all vectors to the same length; the largest inner product is then the
smallest distance, which these bounds need. In many dimensions they exclude little, and the
join compares nearly everything, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.work import saved

MOST_PIVOTS = 256
PIVOT_ROWS = 200           # vectors per pivot, until there are MOST_PIVOTS
GROUP_QUESTIONS = 1_000    # questions that one task answers
GROUP_VECTORS = 20_000     # vectors that one task compares them with
_BLOCK = 4_096

FOUND = "query_id long, rank int, vec_id long, score long"


def finite(vector: Column) -> Column:
    """Whether an array of numbers is there and all of its components are numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(size.max(initial=0)))
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(m: np.ndarray, top: float) -> np.ndarray:
    """The rows with the coordinate that brings their squared length to ``top``."""
    return np.column_stack([m, np.sqrt(np.maximum(0, top - (m * m).sum(1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def _placed(rows: DataFrame, pivots: np.ndarray, top: float | None) -> DataFrame:
    """``rows`` (id, vector) with their cell and the distance to its pivot; questions have no ``top``."""
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for batch in batches:
            m = _matrix(batch.column("vector"), p.shape[1] - 1)
            d = _distances(np.column_stack([m, np.zeros(len(m))]) if top is None else _lifted(m, top), p)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(d.argmin(1), pa.int32()), pa.array(d.min(1), pa.float64())],
                                             names=["id", "vector", "cell", "distance"])
    return rows.mapInArrow(run, "id long, vector array<long>, cell int, distance double")


def _groups(pivots: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
    """Neighbouring cells put together until they hold enough questions for a task."""
    left, out, apart = set(np.flatnonzero(sizes).tolist()), [], _distances(pivots, pivots)
    while left:
        cell = min(left)
        group, held = [], 0
        for near in np.argsort(apart[cell], kind="stable").tolist():
            if near in left and (not group or held + sizes[near] <= GROUP_QUESTIONS):
                group.append(near)
                held += sizes[near]
        left -= set(group)
        out.append(group)
    return out


def _plan(pivots: np.ndarray, asked: dict, held: dict, near: dict, count: int, top: float) -> tuple[list, list]:
    """Who has to meet whom, from the cells' summaries.

    A question at most r from its pivot p finds, in the cell of pivot c, a vector at distance s
    from c within r + |pc| + s. The ``count``-th smallest of these sums, t, bounds how far its
    answers lie, so they are at least |pc| - r - t away from c. Returns that least distance for
    each cell of vectors and group of questions that may meet, and the group of each cell of
    questions; both with the numbers of parts that the group's questions and vectors are split into.
    """
    apart = _distances(pivots, pivots)
    slack = 1e-6 * (1 + top ** .5)  # more than the distances' rounding errors
    cells = sorted(held)
    from_pivot = np.array([s for c in cells for s in near[c]])
    cell = np.array([c for c in cells for _ in near[c]])
    sizes = np.array([asked.get(c, (0, 0))[0] for c in range(len(pivots))])
    meet, groups = [], []
    for g, group in enumerate(_groups(pivots, sizes)):
        least = np.full(len(pivots), np.inf)
        for p in group:
            r = asked[p][1]
            sums = np.sort(r + apart[p, cell] + from_pivot)
            t = sums[count - 1] if len(sums) >= count else np.inf
            least = np.minimum(least, apart[p] - r - t - slack)
        wanted = [c for c in cells if held[c][1] >= least[c]]
        parts = -(-int(sizes[group].sum()) // GROUP_QUESTIONS), -(-sum(held[c][0] for c in wanted) // GROUP_VECTORS)
        meet += [(c, g, float(max(least[c], -1.0)), *parts) for c in wanted]
        groups += [(p, g, *parts) for p in group]
    return meet, groups


def _solve(count: int):
    """Compare a group's questions with some of its vectors and keep each question's best."""
    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("id").to_numpy(), kind="stable")
        ids, own = rows.column("id").to_numpy()[order], asked.column("id").to_numpy()
        data = _matrix(rows.column("vector"))[order]
        questions = _matrix(asked.column("vector"), data.shape[1])
        data = np.pad(data, ((0, 0), (0, questions.shape[1] - data.shape[1])))
        reach = float(np.abs(data).max(initial=0)) * float(np.abs(questions).max(initial=0)) * max(1, data.shape[1])
        if reach * _BLOCK >= 2.0**53:  # sums that doubles can't hold exactly
            data, questions = data.astype(np.int64), questions.astype(np.int64)
        who, which, score = [], [], []
        for at in range(0, len(data), _BLOCK):
            sums = questions @ data[at:at + _BLOCK].T
            there = own[:, None] != ids[at:at + _BLOCK]
            k = min(count, sums.shape[1])
            if sums.dtype == np.float64:
                # Equal scores go by position, that is by id.
                best = np.argpartition(np.where(there, sums * _BLOCK - np.arange(sums.shape[1]), -np.inf), -k, axis=1)[:, -k:]
            else:
                best = np.argsort(np.where(there, -sums, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :k]
            some = np.take_along_axis(there, best, 1)
            who.append(np.nonzero(some)[0])
            which.append(ids[at + best[some]])
            score.append(np.take_along_axis(sums, best, 1)[some].astype(np.int64))
        who, which, score = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (who, which, score))
        order = np.lexsort((which, -score, who))
        who, which, score = who[order], which[order], score[order]
        kept = np.arange(len(who)) - np.searchsorted(who, who) < count
        return pa.table({"query_id": own[who[kept]], "vec_id": which[kept], "score": score[kept]})
    return run


def largest_products(vectors: DataFrame, questions: DataFrame, count: int = 20) -> DataFrame:
    """For each question the ``count`` rows of ``vectors`` with the largest inner products.

    Both tables have columns id (long) and vector (array of long). Equal products go to the
    smaller id; rows with the question's own id are no answers. Rows with a null in either
    column take no part. Shorter vectors count as ending in zeros. A repeated id in
    ``questions`` is asked once, with its smallest vector; in ``vectors`` each row is a
    candidate. Without vectors or questions the result is empty. Products up to 63 bits are exact.
    """
    spark = vectors.sparkSession
    valid = lambda df: df.where("id is not null and vector is not null").select("id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, asked = valid(vectors), valid(questions).groupBy("id").agg(F.min("vector").alias("vector"))
    size = rows.agg(F.count("*").alias("n"), F.max(square).alias("top"), F.max(F.size("vector")).alias("width")).first()
    longest = asked.agg(F.max(F.size("vector"))).first()[0]
    if not size.n or longest is None:
        return spark.createDataFrame([], FOUND)
    repeats = rows.groupBy("id").count().agg(F.max("count")).first()[0]
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(min(MOST_PIVOTS, size.n // PIVOT_ROWS + 1)).toArrow()
    pivots = _lifted(_matrix(chosen.column("vector"), max(size.width, longest)), size.top)
    rows, asked = saved(_placed(rows, pivots, size.top), "vectors"), saved(_placed(asked, pivots, None), "questions")

    # Summaries: a few numbers for each of at most MOST_PIVOTS cells.
    table = lambda df: {r.cell: (r.n, r.far) for r in df.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()}
    by_distance = Window.partitionBy("cell").orderBy("distance")
    first = (rows.select("cell", "distance").withColumn("k", F.row_number().over(by_distance)).where(F.col("k") <= count + repeats)
             .groupBy("cell").agg(F.collect_list("distance").alias("near")))
    meet, groups = _plan(pivots, table(asked), table(rows), {r.cell: r.near for r in first.collect()}, count + repeats, size.top)
    cells = F.broadcast(spark.createDataFrame(groups, "cell int, grp int, parts int, chunks int"))
    meet = F.broadcast(spark.createDataFrame(meet, "cell int, grp int, least double, parts int, chunks int"))

    # Each question meets every chunk of its group's vectors, each vector every part of the questions.
    turn = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = asked.join(cells, "cell").select("grp", turn("parts", 1).alias("part"), every("chunks").alias("chunk"), "id", "vector")
    rows = (rows.join(meet, "cell").where(F.col("distance") >= F.col("least"))
            .select("grp", every("parts").alias("part"), turn("chunks", 2).alias("chunk"), "id", "vector"))
    keys = ["grp", "part", "chunk"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(_solve(count), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
