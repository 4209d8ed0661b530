"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample of bounded size and splits space by nearest centre, level by
level. Every vector then goes down the tree to a leaf. A query visits leaves best bin first:
a priority queue holds the branches not yet taken, nearest centre first. How many leaves it
visits is calibrated: for a bounded number of queries the true neighbours are found among all
vectors, and the visits widen until the leaves visited hold the wanted share of them.

Spark deals the vectors out by leaf, large leaves in several blocks, and sends each query to
the blocks of its leaves. A block is held in memory while its queries stream past, so each
vector is shuffled once, whatever the number of queries.

Distances are Euclidean, on the vectors as given. Vectors that are null, empty or zero or hold
null, NaN or infinite components take no part, nor do null ids. Only vectors of equal length are
compared. Rows that repeat an id are separate candidates, but none is a result of a query with
that id; of query rows that repeat an id, the smallest vector asks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fundmart import storage
from fundmart.llm.ranking import best_rows

EPS = np.finfo(np.float64).eps
#: Queries whose distances to a block are held at a time.
SLICE = 64


class Tree:
    """Centres of clusters within clusters; node 0 is the whole space."""

    def __init__(self, sample: np.ndarray, *, branches: int, leaf_sample: int, rounds: int = 8) -> None:
        self.centres, self.children, self.leaves = [sample.mean(0)], [()], {}
        rng = np.random.default_rng(0)
        ahead = [(0, sample)]
        while ahead:
            node, points = ahead.pop()
            groups = self._clusters(points, branches, rounds, rng) if len(points) > leaf_sample else []
            if len(groups) < 2:
                self.leaves[node] = len(self.leaves)
                continue
            self.children[node] = tuple(range(len(self.centres), len(self.centres) + len(groups)))
            for child, group in zip(self.children[node], groups):
                self.centres.append(group.mean(0))
                self.children.append(())
                ahead.append((child, group))
        self.centres = np.array(self.centres)

    @staticmethod
    def _clusters(points: np.ndarray, branches: int, rounds: int, rng: np.random.Generator) -> list[np.ndarray]:
        centres = points[rng.choice(len(points), branches, replace=False)] if len(points) > branches else points
        for _ in range(rounds):
            nearest = _squares(points, centres).argmin(1)
            groups = [g for k in range(len(centres)) if len(g := points[nearest == k])]
            centres = np.array([g.mean(0) for g in groups])
        return groups

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point reaches by taking the nearest centre at every level."""
        found, ahead = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while ahead:
            node, rows = ahead.pop()
            if node in self.leaves:
                found[rows] = self.leaves[node]
                continue
            children = self.children[node]
            nearest = _squares(points[rows], self.centres[list(children)]).argmin(1)
            ahead += [(child, part) for k, child in enumerate(children) if len(part := rows[nearest == k])]
        return found

    def visits(self, queries: np.ndarray, most: int) -> Iterator[list[int]]:
        """For each query the first ``most`` leaves, best bin first."""
        for far in _squares(queries, self.centres).tolist():
            order, ahead = [], [(0.0, 0)]
            while ahead and len(order) < most:
                node = heapq.heappop(ahead)[1]
                if node in self.leaves:
                    order.append(self.leaves[node])
                for child in self.children[node]:
                    heapq.heappush(ahead, (far[child], child))
            yield order


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, up to rounding."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def _nearest(queries: np.ndarray, own: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query the exact distances and the rows of its ``k`` nearest points, ties by id."""
    for at in range(0, len(queries), SLICE):
        asked = queries[at:at + SLICE]
        rough = _squares(asked, points)
        rough[own[at:at + SLICE, None] == ids] = np.inf
        slack = 8 * EPS * points.shape[1] * ((points * points).sum(1).max() + (asked * asked).sum(1))
        kth = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(points) > k else np.full(len(asked), np.inf)
        for q, row in enumerate(rough):
            near = np.flatnonzero(~(row > kth[q] + slack[q]) & (ids != own[at + q]))
            exact = np.sqrt(((points[near] - asked[q]) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            yield exact[best], near[best]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _true_neighbours(rows: DataFrame, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[int, int]]:
    """``(query, leaf)`` of the ``k`` nearest of all rows for a few queries."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for batch in batches:
            if batch.num_rows:
                ids, leaves, points = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
                for q, (far, near) in enumerate(_nearest(queries, own, points, ids, k)):
                    best[q] = heapq.nsmallest(k, best[q] + [*zip(far.tolist(), ids[near].tolist(), leaves[near].tolist())])
        found = [(q, *hit) for q, hits in enumerate(best) for hit in hits]
        if found:
            yield _batch("query far vec_id leaf", *map(np.array, zip(*found)))

    found = rows.select("vec_id", "leaf", "vector").mapInArrow(compare, "query long, far double, vec_id long, leaf long")
    return [(r["query"], r["leaf"]) for r in best_rows(found, "query", [F.asc("far"), F.asc("vec_id")], k).collect()]


def _calibrated_visits(tree: Tree, rows: DataFrame, asked: DataFrame, k: int, recall: float, sample: int) -> int:
    """The fewest leaves to visit so that they hold the wanted share of the true neighbours."""
    chosen = asked.orderBy(F.xxhash64("vec_id")).limit(sample).select("vec_id", "vector").collect()
    if not chosen:
        return 1
    queries, own = np.array([r["vector"] for r in chosen]), np.array([r["vec_id"] for r in chosen])
    place = [{leaf: at for at, leaf in enumerate(order)} for order in tree.visits(queries, len(tree.leaves))]
    reached = sorted(place[q][leaf] for q, leaf in _true_neighbours(rows, queries, own, k))
    return reached[min(len(reached) - 1, int(recall * len(reached)))] + 1 if reached else 1


def _search(rows: DataFrame, asked: DataFrame, tree: Tree, visits: int, k: int, block_rows: int) -> DataFrame:
    """The nearest vectors of each query in each block that it visits."""
    # One row for each leaf; their number is bounded by the sample.
    blocks = {r["leaf"]: -(-r["count"] // block_rows) for r in rows.groupBy("leaf").count().collect()}
    n_blocks = F.element_at(F.lit([blocks.get(leaf, 0) for leaf in range(len(tree.leaves))]), F.col("leaf") + 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array([*tree.visits(_matrix(batch.column(1)), visits)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=["vec_id", "vector", "leaves"])

    routed = (asked.select("vec_id", "vector").mapInArrow(route, "vec_id long, vector array<double>, leaves array<int>")
              .select("vec_id", "vector", F.explode("leaves").alias("leaf")).withColumn("blocks", n_blocks)
              .where("blocks > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    points = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
    columns = ["leaf", "block", "side", "vec_id", "vector"]
    units = (points.withColumn("side", F.lit(0)).select(columns)
             .unionByName(routed.withColumn("side", F.lit(1)).select(columns))
             .repartition("leaf", "block").sortWithinPartitions("leaf", "block", "side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, ids, points = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(3)])
            edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0), True]) if batch.num_rows else []
            for start, end in zip(edges[:-1], edges[1:]):
                leaf, block, side = keys[:, start]
                part = batch.slice(start, end - start)
                rows = part.column(3).to_numpy(), _matrix(part.column(4))
                if (leaf, block) != held:
                    held, parts, points = (leaf, block), [], None
                if side == 0:
                    parts.append(rows)
                elif parts:
                    if points is None:
                        ids, points = (np.concatenate(c) for c in zip(*parts))
                    for query, (far, near) in zip(rows[0].tolist(), _nearest(rows[1], rows[0], points, ids, k)):
                        if len(near):
                            yield _batch("query_id vec_id score", np.full(len(near), query), ids[near], far)

    return units.mapInArrow(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, k: int = 10, recall: float = 0.95,
                       sample_rows: int = 20_000, leaf_sample: int = 100, branches: int = 8, block_rows: int = 20_000,
                       calibration_queries: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows that ``is_query`` selects.

    The tree is fitted on at most ``sample_rows`` vectors, with about ``leaf_sample`` of them in a
    leaf, and the visits on at most ``calibration_queries`` queries. All vectors are indexed."""
    spark = vectors.sparkSession
    folder = storage.job_folder(spark, "nearest-neighbours")
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    (vectors.where(F.col(id_col).isNotNull() & usable)
     .select(F.col(id_col).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
             vector.cast("array<double>").alias("vector"), F.size(vector).alias("size"))
     .write.partitionBy("size").parquet(f"{folder}/vectors"))
    table = spark.read.schema("vec_id long, is_query boolean, vector array<double>, size int").parquet(f"{folder}/vectors")
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for size, in sorted(table.select("size").distinct().collect()):
        rows = table.where(F.col("size") == size)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
        tree = Tree(_matrix(sample.column(0).combine_chunks()), branches=branches, leaf_sample=leaf_sample)

        def place(batches: Iterator[pa.RecordBatch], tree: Tree = tree) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves = pa.array(tree.leaf_of(_matrix(batch.column(2))), pa.int32())
                    yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=["vec_id", "is_query", "vector", "leaf"])

        (rows.select("vec_id", "is_query", "vector")
         .mapInArrow(place, "vec_id long, is_query boolean, vector array<double>, leaf int")
         .write.parquet(f"{folder}/leaves/{size}"))
        placed = spark.read.parquet(f"{folder}/leaves/{size}")
        asked = placed.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        visits = _calibrated_visits(tree, placed, asked, k, recall, calibration_queries)
        found = found.unionByName(_search(placed, asked, tree, visits, k, block_rows))
    return best_rows(found, "query_id", [F.asc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")
