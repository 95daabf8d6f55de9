"""Nearest neighbours of vectors by counting collisions in single-projection hash tables.

Each table is one random direction, held as the sorted projections of all vectors.  For a
query, a window centred on its own projection collects the vectors that collide with it.
Windows widen step by step (virtual rehashing, with no table built anew) until enough
vectors have collided in most tables; these are then verified by their exact distance.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.inputs import read
from ledgerlens.llm.steps import store

#: Vectors of one part of the tables, and queries that are sent to it together.
PART_ROWS, QUERY_ROWS = 10_000, 5_000
#: Share of the tables in which a vector must collide to be verified.
THRESHOLD = 0.8
#: Windows grow by this factor.
WIDER = 1.15


def directions(size: int, tables: int) -> np.ndarray:
    """Random directions, at right angles to each other as far as there is room, which makes counts steadier."""
    rng = np.random.default_rng(size)
    blocks = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-tables // size))]
    return np.concatenate(blocks, axis=1)[:, :tables]


class Tables:
    """Sorted projections of some vectors."""

    def __init__(self, vectors: np.ndarray, tables: int):
        self.vectors, self.directions = vectors, directions(vectors.shape[1], tables)
        projected = (vectors @ self.directions).T
        self.rows = np.argsort(projected, axis=1).astype(np.int32)
        self.values = np.take_along_axis(projected, self.rows, 1)

    def candidates(self, query: np.ndarray, enough: int) -> np.ndarray:
        """The vectors that collide with the query most often, at least ``enough`` of them if there are so many."""
        many, centre = len(self.vectors), query @ self.directions
        needed = int(np.ceil(THRESHOLD * len(centre)))
        if many <= enough:
            return np.arange(many)
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        counts = np.zeros(many, np.int64)
        # The first window holds half of all vectors in the middle table; narrower ones reach too few.
        width = np.median(np.abs(self.values - centre[:, None])[:, ::max(1, many // 256)])
        while True:
            left = np.array([np.searchsorted(v, c - width, side="left") for v, c in zip(self.values, centre)])
            right = np.array([np.searchsorted(v, c + width, side="right") for v, c in zip(self.values, centre)])
            new = [r[a:b] for r, a, b in zip(self.rows, left, low)] + [r[a:b] for r, a, b in zip(self.rows, high, right)]
            counts += np.bincount(np.concatenate(new), minlength=many)
            low, high = np.minimum(left, low), np.maximum(right, high)
            found = np.flatnonzero(counts >= needed)
            if len(found) >= enough:
                return found
            width = max(width * WIDER, 1e-300)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, tables: int = 64, verified: float = 0.05
) -> DataFrame:
    """The ``neighbours`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding), by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score (the distance, in double precision),
    ties to the smaller vec_id; a query's own row is no neighbour of it.  In each part of the tables, at least the share
    ``verified`` of the vectors and ten times ``neighbours`` more are compared exactly with each query.  Vectors that are null, empty, zero or
    hold a null or non-finite number, or have no vec_id, take no part, and only vectors of the same size are
    compared.  Queries go in blocks over parts of the vectors, so no task holds either table.
    """
    numbers = "transform(embedding, x -> CAST(x AS DOUBLE))"
    sound = f"aggregate({numbers}, true, (ok, x) -> ok AND x IS NOT NULL AND NOT isnan(x) AND abs(x) < DOUBLE('Infinity')) AND exists({numbers}, x -> x <> 0)"

    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(f"vec_id IS NOT NULL AND coalesce({sound}, false)").withColumn("size", F.size("embedding"))

    vectors, queries = usable(vectors), store(usable(queries), "queries")
    parts = max(1, -(-vectors.count() // PART_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return rows.column("vec_id").to_numpy(), flat.reshape(rows.num_rows, -1)

    def search(inside: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if inside.num_rows and asking.num_rows:
            (ids, points), (query_ids, centres) = matrix(inside), matrix(asking)
            index = Tables(points, tables)
            for query, centre in zip(query_ids, centres):
                near = index.candidates(centre, 10 * neighbours + 1 + int(verified * len(ids)))
                near = near[ids[near] != query]
                score = np.sqrt(((points[near] - centre) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:neighbours]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ["size", "part", "block"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
