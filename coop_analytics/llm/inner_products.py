"""Exact search for the largest inner products of whole-numbered vectors.

Vectors are taken by descending length, in groups. The longest group gives each
query its first results, whose lowest score is then a floor for the others: a
group whose longest vector cannot reach it is not read for that query. Within a
group, vectors are turned so that the first coordinates hold most of their length,
and inner products are summed a few coordinates at a time. What the rest can add
is at most the product of the remaining lengths (Cauchy-Schwarz); pairs that cannot
reach the floor are dropped, and the others are scored in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table
from coop_analytics.operators.scans import number_in_order

TOP = 5
SCALE = 256
EVERY = 50

#: Vectors in a group, and about as many queries that meet it in one task.
GROUP = 16_384
#: Vectors that the rotation is fitted on. Any rotation gives the same results; a good one drops more pairs.
SAMPLE = 4_096
#: Queries and vectors whose products are held at once, and coordinates added between two checks.
TILE, STEP = 512, 16

FOUND = "query_id long, vec_id long, score long"


def rotation(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes of ``vectors`` (one a row), those that hold the most length first."""
    return np.linalg.svd(vectors, full_matrices=True)[2].T if len(vectors) else np.eye(vectors.shape[1])


class Turned:
    """Vectors by descending length, as whole numbers and as turned coordinates with the length left after each step."""

    def __init__(self, table: pa.Table, axes: np.ndarray):
        self.ids = table.column("vec_id").to_numpy()
        rows = table.column("vector").combine_chunks()
        size = rows.value_lengths().to_numpy()
        self.whole = np.zeros((len(size), len(axes)), np.int64)
        at = np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        self.whole[at] = rows.flatten().to_numpy()
        self.turned = (self.whole @ axes).astype(np.float32)
        squares = np.cumsum(self.turned[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
        # Rounding in 32 bits is far below the thousandth that every bound is raised by.
        self.rest = np.sqrt(np.append(squares, np.zeros((len(size), 1)), axis=1)).astype(np.float32)


def keep_top(query: np.ndarray, ids: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each query, the smaller id first among equals."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < top], ids[rank < top], score[rank < top]


def search(queries: Turned, floors: np.ndarray, vectors: Turned, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vec_id, score) of the best ``top`` vectors for each query that reach its floor."""
    out = []
    for low in range(0, len(queries.ids), TILE):
        mine = np.arange(low, min(low + TILE, len(queries.ids)))
        floor = floors[mine].copy()
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        at, width = 0, max(16, top)
        while at < len(vectors.ids):
            part, at, width = slice(at, at + width), at + width, min(TILE, 2 * width)
            margin = 1e-3 * queries.rest[mine, :1] * vectors.rest[part, 0] + 1e-3
            active = np.flatnonzero(queries.rest[mine, 0] * vectors.rest[part, 0][0] * 1.001 + 1e-3 >= floor)
            if not len(active):
                break
            q, limit = mine[active], floor[active][:, None] - margin[active]
            total = np.zeros(limit.shape, np.float32)
            for k in range(0, queries.turned.shape[1], STEP):
                total += queries.turned[q, k:k + STEP] @ vectors.turned[part, k:k + STEP].T
                end = min(k + STEP, queries.turned.shape[1])
                alive = total + queries.rest[q, end][:, None] * vectors.rest[part, end] >= limit
                if np.count_nonzero(alive) * 16 < alive.size:
                    break
            i, j = np.nonzero(alive)
            i, j = q[i], j + part.start
            i, j = i[queries.ids[i] != vectors.ids[j]], j[queries.ids[i] != vectors.ids[j]]
            score = np.einsum("ij,ij->i", queries.whole[i], vectors.whole[j])
            best = keep_top(*(np.append(a, b) for a, b in zip(best, (i, vectors.ids[j], score))), top)
            full = np.flatnonzero(np.bincount(best[0] - low, minlength=len(mine)) == top)
            floor[full] = np.maximum(floor[full], best[2][np.searchsorted(best[0], full + low, side="right") - 1])
        out.append(best)
    return tuple(np.concatenate(c) for c in zip(*out)) if out else tuple(np.zeros(0, np.int64) for _ in range(3))


def _searcher(axes: np.ndarray, top: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            queries = Turned(left, axes)
            vectors = Turned(right.sort_by([("length", "descending")]), axes)
            number, ids, score = search(queries, left.column("floor").to_numpy(), vectors, top)
            found = [queries.ids[number], ids, score]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return run


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP, group: int = GROUP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` highest inner products of each query with other vectors.

    Both tables have vec_id and ``vector``, an array of whole numbers; ids are
    unique within a table, and a query leaves out the vector with its own id.
    Equal scores go by vec_id. A query with fewer other vectors gets all of
    them, one without any gets no row, and so do empty tables. Rows with a NULL id, a NULL vector or a
    NULL in it take no part; shorter vectors count as filled up with zeros. Other columns are not read.
    Scores have to fit into 62 bits.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)

    def usable_rows(table: DataFrame) -> DataFrame:
        kept = table.where(usable).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        return kept.withColumn("length", length)

    asked = stored(usable_rows(queries), "queries")
    placed = number_in_order(usable_rows(vectors), [F.col("length").desc(), F.col("vec_id")], 0, "place")
    placed = stored(placed.withColumn("group", F.floor(F.col("place") / group)).drop("place"), "vectors")
    counts = placed.agg(F.max("group"), F.max(F.size("vector"))).first()
    n, width = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if counts[0] is None or not n:
        return placed.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = placed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    width = max(1, counts[1], width)
    fitted = Turned(sample.append_column("vec_id", pa.array(np.zeros(len(sample), np.int64))), np.eye(width)).whole
    run = _searcher(rotation(fitted), top)
    blocks = -(-n // group)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def searched(asked: DataFrame, placed: DataFrame) -> DataFrame:
        return asked.groupBy("group", "block").cogroup(placed.groupBy("group", "block")).applyInArrow(run, FOUND)

    lowest = F.lit(float("-inf"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    first = stored(searched(asked.withColumns({"floor": lowest, "group": F.lit(0).cast("long")}),
                            placed.where("group = 0").select("*", every)), "longest")
    if not counts[0]:
        return _best(first, top).select("query_id", "rank", "vec_id", "score")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == top, F.min("score").cast("double")).alias("floor"))
    asked = stored(asked.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", lowest)), "floors")
    # How long a vector has to be for any query of a block: one number for each block of queries.
    least = asked.groupBy("block").agg(F.min(F.when(F.col("length") > 0, F.col("floor") / F.col("length")).otherwise(lowest)))
    least = F.array(*[F.struct(F.lit(b).alias("block"), F.lit(x * (1 - 1e-9) if x > 0 else x).alias("least")) for b, x in least.collect()])
    met = placed.where("group > 0").withColumn("block", F.explode(F.transform(
        F.filter(least, lambda x: x.least <= F.col("length")), lambda x: x.block.cast("long"))))
    others = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(counts[0])))
    rest = searched(asked.withColumn("group", others), met)
    return _best(first.unionAll(rest), top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component times ``scale``, rounded down; a vector with one that is not finite becomes NULL."""
    x = F.col("embedding")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.select("vec_id", F.when(finite, F.transform(
        x, lambda v: F.floor(v.cast("double") * scale).cast("long"))).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
