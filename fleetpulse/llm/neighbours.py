"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions with a Gaussian matrix.  Squared
distances there, divided by the true ones, follow a chi-square
distribution, so projected distance tells how likely a vector can still
belong to the nearest.

The upper levels of a kd-tree over the projections split the table into
parts, and every vector is in one of them.  A query first searches the part
that it lies in.  How near its neighbours there are tells which other parts
the chi-square test still allows, and only those are searched next.  Each
part has the tree's lower levels to itself; a query visits their leaves by
increasing projected distance, verifies the true distances, and stops where
the test says that closer vectors are unlikely to follow.

Only the tree's upper levels and the bounds of the parts pass through the
driver.  A crowded part, as of equal vectors, is split further by hash.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.sources.tables import table_path

#: Even number of dimensions to project to, and the chance that a nearest vector passes the stopping test.
DIMENSIONS, CONFIDENCE = 8, 0.95
#: Vectors per part and per kd-tree leaf, and queries that a task searches a part for.
PART_ROWS, LEAF_ROWS, SLICE_ROWS = 8_192, 128, 8_192
#: Projected vectors that the tree's upper levels are fitted on, about, and how many of them a part needs.
SAMPLE_ROWS, SAMPLE_PER_PART = 200_000, 16


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        term = total = exp(-middle / 2)
        for k in range(1, dimensions // 2):
            term *= middle / 2 / k
            total += term
        low, high = (middle, high) if 1 - total < chance else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until no part has more than ``size``."""
    leaves, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            leaves.append(part)
            continue
        own = points[part]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return leaves


@lru_cache(maxsize=8)
def projection(length: int) -> np.ndarray:
    """The matrix that projects vectors of one length; the same in every process."""
    return np.random.default_rng(0).standard_normal((length, DIMENSIONS))


@dataclass
class UpperTree:
    """The upper levels of a kd-tree: inner nodes split at ``value`` of ``dimension``, other nodes are parts.

    The children of node ``i`` are ``child[i]``, for values below the split,
    and ``child[i] + 1``; a part has no children (-1).
    """

    dimension: np.ndarray
    value: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, parts: int) -> UpperTree:
        """Split a sample at medians of the widest dimension, the largest node first, until there are enough parts."""
        nodes: list[list[float]] = [[0, 0.0, -1]]
        largest = [(-len(points), 0, np.arange(len(points)))]
        settled = 0  # parts whose points are all equal
        while largest and len(largest) + settled < parts:
            _, node, members = heapq.heappop(largest)
            own = points[members]
            spread = np.ptp(own, axis=0) if len(own) else np.zeros(DIMENSIONS)
            if not spread.any():
                settled += 1
                continue
            dimension = int(spread.argmax())
            own = own[:, dimension]
            value = max(float(np.median(own)), float(own[own > own.min()].min()))
            nodes[node] = [dimension, value, len(nodes)]
            for side in (own < value, own >= value):
                heapq.heappush(largest, (-int(side.sum()), len(nodes), members[side]))
                nodes.append([0, 0.0, -1])
        dimension, value, child = zip(*nodes)
        return cls(np.array(dimension), np.array(value), np.array(child))

    def part(self, points: np.ndarray) -> np.ndarray:
        """The part that each point lies in."""
        node = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(self.child[node] >= 0)).size:
            at = node[inner]
            node[inner] = self.child[at] + (points[inner, self.dimension[at]] >= self.value[at])
        return node


def gaps(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each of several boxes; 0 inside."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


def allowed(gap: np.ndarray, distance: float, point: np.ndarray) -> np.ndarray:
    """Whether vectors at a squared projected distance may still be nearer than ``distance``."""
    # The small term covers rounding, so that equal vectors are never cut off.
    return gap <= chi_square_quantile(CONFIDENCE, DIMENSIONS) * distance**2 + 1e-9 * (1 + point @ point)


def search_part(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest found in one part for each query: query ids, vector ids, distances.

    ``bounds`` are distances within which each query already knows ``k`` others.
    """
    matrix = projection(vectors.shape[1])
    points, targets = vectors @ matrix, queries @ matrix
    leaves = kd_leaves(points, LEAF_ROWS)
    low = np.array([points[leaf].min(axis=0) for leaf in leaves])
    high = np.array([points[leaf].max(axis=0) for leaf in leaves])
    repeated = len(np.unique(ids)) < len(ids)
    out = []
    for query_id, query, target, bound in zip(query_ids, queries, targets, bounds):
        gap = gaps(low, high, target)
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        for i in np.argsort(gap):
            if len(best) == k:
                bound = min(bound, best[-1])
            if not allowed(gap[i], bound, target):
                break
            leaf = leaves[i][ids[leaves[i]] != query_id]
            found = np.concatenate((best, np.sqrt(((vectors[leaf] - query) ** 2).sum(axis=1))))
            found_ids = np.concatenate((best_ids, ids[leaf]))
            order = np.lexsort((found_ids, found))
            if repeated:
                order = order[np.sort(np.unique(found_ids[order], return_index=True)[1])]
            best_ids, best = found_ids[order[:k]], found[order[:k]]
        out.append((np.full(len(best), query_id), best_ids, best))
    return tuple(np.concatenate(columns) for columns in zip(*out))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, and every component a finite number."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, broken), F.lit(False))


def _search(parts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Search parts for the queries that ask them: ``query_id, near_id, score``.

    ``parts`` has ``length, part, sub, subs, id, vector``; ``asked`` has
    ``length, part, id, vector, bound``.
    """
    slices = (
        asked.groupBy("length", "part").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("slices"))
        .join(parts.groupBy("length", "part").agg(F.max("subs").alias("subs")), ["length", "part"])
    )  # a row per part
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = parts.drop("subs").join(F.broadcast(slices), ["length", "part"]).withColumn("slice", every("slices"))
    right = asked.join(F.broadcast(slices), ["length", "part"]).withColumn("sub", every("subs")).withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int")
    )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "near_id": [], "score": []})
        found = search_part(
            rows["id"].to_numpy(), np.stack(rows["vector"]), queries["id"].to_numpy(), np.stack(queries["vector"]),
            queries["bound"].to_numpy(), k,
        )
        return pd.DataFrame(dict(zip(("query_id", "near_id", "score"), found)))

    by = ["length", "part", "sub", "slice"]
    return left.select(*by, "id", "vector").groupBy(*by).cogroup(
        right.select(*by, "id", "vector", "bound").groupBy(*by)
    ).applyInPandas(search, "query_id long, near_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy("score", "near_id")
    once = found.groupBy("query_id", "near_id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", part_rows: int = PART_ROWS
) -> DataFrame:
    """For each query its ``k`` nearest vectors: ``query_id, rank, id_col, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  A query does not find rows with its own id, and vectors of
    other lengths are not compared.  Vectors that are null, zero or hold a
    null or non-finite component take no part.  Repeated rows count once; of
    several vectors with one id the nearest counts, and one is asked for.
    Ids are whole numbers; other columns are ignored.
    """
    row = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        return pd.Series([v @ projection(len(v)) for v in batch], dtype=object)

    base = stored(
        vectors.select(*row).where(usable(F.col("vector"))).withColumn("length", F.size("vector")).withColumn("point", project("vector")), "vectors"
    )
    count = base.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(SAMPLE_ROWS / max(count, 1) * (1 << 20))
    sample = base.where(chosen).select("point").toPandas()["point"]
    points = np.stack(sample) if len(sample) else np.zeros((0, DIMENSIONS))
    tree = UpperTree.fit(points, min(count // part_rows + 1, len(points) // SAMPLE_PER_PART + 1))

    @F.pandas_udf("int")
    def part(batch: pd.Series) -> pd.Series:
        return pd.Series(tree.part(np.stack(batch)) if len(batch) else [])

    placed = base.withColumn("part", part("point"))
    bounds = [F.min(F.col("point")[i]).alias(f"low{i}") for i in range(DIMENSIONS)] + [F.max(F.col("point")[i]).alias(f"high{i}") for i in range(DIMENSIONS)]
    boxes = stored(placed.groupBy("length", "part").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("subs"), *bounds), "part-bounds")
    parts = placed.drop("point").join(F.broadcast(boxes.select("length", "part", "subs")), ["length", "part"]).withColumn(
        "sub", F.pmod(F.xxhash64("id"), F.col("subs")).cast("int")
    )
    known = {length: (own["part"].to_numpy(), own.filter(like="low").to_numpy(), own.filter(like="high").to_numpy())
             for length, own in boxes.toPandas().groupby("length")}  # a row per part

    @F.pandas_udf("array<int>")
    def wanted_parts(batch: pd.Series, distance: pd.Series) -> pd.Series:
        out = []
        for vector, near in zip(batch, distance):
            names, low, high = known.get(len(vector), (np.zeros(0, int), np.zeros((0, DIMENSIONS)), np.zeros((0, DIMENSIONS))))
            point = vector @ projection(len(vector))
            gap = gaps(low, high, point)
            home = gap.argmin() if len(gap) else 0
            # Without a distance yet, ask for the nearest part; with one, for all others that it allows.
            others = np.flatnonzero(allowed(gap, near, point)) if near >= 0 else [home]
            out.append(names[[i for i in others if near < 0 or i != home]] if len(gap) else [])
        return pd.Series(out, dtype=object)

    asked = stored(
        queries.select(*row).where(usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector")), "queries",
    )
    ask = lambda df, distance: stored(df.withColumn("part", F.explode(wanted_parts("vector", distance))), "asked-parts")
    unknown = F.lit(float("inf"))
    first = stored(_best(_search(parts, ask(asked.withColumn("bound", unknown), F.lit(-1.0)), k), k), "first-found")
    farthest = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    again = asked.join(farthest, "id", "left").withColumn("bound", F.coalesce("bound", unknown))
    more = _search(parts, ask(again, F.col("bound")), k)
    return _best(first.drop("rank").select("query_id", "near_id", "score").unionByName(more), k).select(
        "query_id", "rank", F.col("near_id").alias(id_col), "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth of them."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
