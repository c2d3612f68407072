"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Trees are grown on a bounded sample and every vector is filed under its leaf in
each tree. A query walks all trees through one priority queue, nearest
hyperplanes first, until the leaves it has opened hold a set share of the
vectors; those candidates are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import stored

# A task compares at most about this many filed points with this many queries.
STRETCH_POINTS = 25_000
PART_QUERIES = 20_000


@dataclass(frozen=True)
class Forest:
    """Hyperplanes of all trees; child entries below zero are leaves, -1 - number."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    roots: list[int]
    shares: np.ndarray  # of the sample, by leaf

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point in each tree."""
        found = np.empty((len(points), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(points), root)
            while (open_ := node >= 0).any():
                at = node[open_]
                side = np.einsum("ij,ij->i", points[open_], self.normals[at]) > self.cuts[at]
                node[open_] = self.children[at, side.astype(np.int64)]
            found[:, tree] = -1 - node
        return found

    def search(self, point: np.ndarray, share: float) -> list[int]:
        """Leaves worth opening for a point, best first over all trees, until they hold ``share`` of each tree."""
        distance = self.normals @ point - self.cuts
        queue, found, held = [(-np.inf, root) for root in self.roots], [], 0.0
        while queue and held < share * len(self.roots):
            margin, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                held += self.shares[-1 - node]
                continue
            side = int(distance[node] > 0)
            heapq.heappush(queue, (margin, int(self.children[node, side])))
            heapq.heappush(queue, (max(margin, abs(distance[node])), int(self.children[node, 1 - side])))
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 0) -> Forest:
    """Split the sample again and again at the median of a direction between two of its points."""
    random = np.random.default_rng(seed)
    normals, cuts, children, shares = [], [], [], []

    def split(rows: np.ndarray) -> int:
        if len(rows) > leaf_rows:
            a, b = sample[random.choice(rows, 2, replace=False)]
            normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            along = sample[rows] @ normal
            cut = float(np.median(along))
            if (above := along > cut).any():
                node = len(normals)
                normals.append(normal), cuts.append(cut), children.append([0, 0])
                children[node] = [split(rows[~above]), split(rows[above])]
                return node
        shares.append(len(rows) / max(1, len(sample)))
        return -len(shares)

    roots = [split(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(normals).reshape(-1, width), np.array(cuts), np.array(children, np.int64).reshape(-1, 2), roots,
                  np.array(shares))


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.values.to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 5, trees: int = 4, leaf_rows: int = 256,
                       sample_rows: int = 20_000, share: float = 0.35) -> DataFrame:
    """The ``k`` nearest other rows of each query row by cosine.

    ``vectors`` has vec_id and embedding (array of one length throughout);
    ``queries`` is an SQL condition on its columns. Returns query_id, rank
    (from 1), vec_id and score, the cosine in double precision; ties go to the
    smaller vec_id. Null, all-zero and non-finite vectors and rows with a null
    vec_id take no part. Rows repeated with id and vector count once. With
    fewer than ``k`` candidates all are returned; no usable rows give an empty
    result.

    Equal vectors are one point that carries its smallest ids, so any number
    of copies costs nothing. ``share`` of the points is opened per query:
    vectors without structure need a third of them for a recall above 0.9.
    """
    finite = "vec_id is not null and embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not " \
             "null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    usable = vectors.where(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                                          F.expr(queries).alias("asks")).distinct()
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = stored(usable.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.xxhash64("embedding")), "points")
    total = points.count()
    draw = F.pmod("point", F.lit(1_000_000)) < int(1_000_000 * sample_rows / max(1, total))
    drawn = points.where(draw).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(drawn):
        drawn = points.select("embedding").limit(sample_rows).toArrow()["embedding"].combine_chunks()
    schema = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = drawn.chunk(0) if isinstance(drawn, pa.ChunkedArray) else drawn
    forest = grow_forest(_unit(drawn), trees, max(8, leaf_rows * len(drawn) // total))

    # Neighbouring leaves are searched together, so a query brings k rows from each stretch of leaves, not from each leaf.
    leaves = len(forest.shares)
    stretches = -(-total * trees // STRETCH_POINTS)
    asking = usable.where("asks").select("vec_id", "embedding")
    parts = max(1, -(-asking.count() // PART_QUERIES))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.leaves(_unit(batch.column(0)))
            rows = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel() * stretches // leaves), pa.array(found.ravel()), batch.column(0).take(rows),
                 batch.column(1).take(rows)], ["stretch", "leaf", "embedding", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, opened = [], []
            for row, point in enumerate(_unit(batch.column(1))):
                best = np.sort(forest.search(point, share))
                for own in np.split(best, np.flatnonzero(np.diff(best * stretches // leaves)) + 1):
                    rows.append(row), opened.append(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(own[0]) * stretches // leaves for own in opened], pa.int64()), batch.column(0).take(pa.array(rows)),
                 batch.column(1).take(pa.array(rows)), pa.array(opened, pa.list_(pa.int64()))],
                ["stretch", "query_id", "embedding", "leaves"])

    def rank(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(asked) or not len(filed):
            return best
        filed = filed.sort_values("leaf", ignore_index=True)
        stack = [np.stack(side["embedding"].to_numpy()) for side in (asked, filed)]
        q, p = (rows / np.linalg.norm(rows, axis=1, keepdims=True) for rows in stack)
        opened = np.concatenate(asked["leaves"].to_numpy())
        asker = np.repeat(np.arange(len(asked)), asked["leaves"].str.len())[np.argsort(opened, kind="stable")]
        opened = np.sort(opened)
        for leaf in np.unique(opened):
            rows = asker[slice(*np.searchsorted(opened, [leaf, leaf + 1]))]
            lo, hi = np.searchsorted(filed["leaf"], [leaf, leaf + 1])
            if lo == hi:
                continue
            keep = min(k + 1, hi - lo)
            near = lo + np.argpartition(-(q[rows] @ p[lo:hi].T), keep - 1, axis=1)[:, :keep].ravel()
            row = np.repeat(rows, keep)
            a, b = stack[0][row], stack[1][near]
            score = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
            found = pd.DataFrame({"query_id": asked["query_id"].to_numpy()[row], "vec_id": filed["ids"].to_numpy()[near],
                                  "score": score}).explode("vec_id").query("vec_id != query_id")
            best = (pd.concat([best, found]) if len(best) else found).drop_duplicates(["query_id", "vec_id"]).sort_values(
                ["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        return best.astype({"query_id": "int64", "vec_id": "int64"})

    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    filed = points.select("embedding", "ids").mapInArrow(
        file, "stretch long, leaf long, embedding array<double>, ids array<long>").select("*", every_part)
    asked = asking.mapInArrow(ask, "stretch long, query_id long, embedding array<double>, leaves array<long>").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    candidates = asked.groupBy("stretch", "part").cogroup(filed.groupBy("stretch", "part")).applyInPandas(rank, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
