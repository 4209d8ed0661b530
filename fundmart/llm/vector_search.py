"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt to shards. A shard builds a KD-tree by median splits, with a tight box per
node, and queries then pass by it in batches, so a vector is shuffled once a pass however many
queries there are. A query visits nodes best first by the highest score its box allows and stops
when no box can beat its k-th score. In a first pass each query sees one shard, which gives it a
k-th score to start from, so that the other shards skip what cannot reach it.

Components are turned into integers ``floor(256 * x)``, so scores are exact. Vectors that
are null or empty or hold null, NaN or infinite components take no part, and only vectors of
equal length are compared. Ties go to the smaller id; rows that share the query's id are
never its result. A null id takes no part. Repeated rows are separate candidates."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fundmart import storage

HIT_SCHEMA = "query_id long, vec_id long, score long"
LEAF_ROWS = 256
LOWEST = -(1 << 63)
#: Up to here sums of integers are exact in double precision.
EXACT = float(1 << 53)


def quantised(vector: Column) -> Column:
    """Components as ``floor(256 * x)``; null where the vector takes no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


class Tree:
    """A KD-tree over integer vectors: rows in leaf order, and a tight box for each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order, self.nodes, low, high = np.lexsort((ids,)), [], [], []

        def grow(rows: np.ndarray, start: int) -> tuple[np.ndarray, int]:
            """Adds a node; returns its rows in leaf order and its number."""
            node, points = len(self.nodes), vectors[rows]
            low.append(points.min(0))
            high.append(points.max(0))
            self.nodes.append((start, start + len(rows), -1, -1))
            spread = high[node] - low[node]
            if len(rows) <= LEAF_ROWS or not spread.any():
                return rows, node
            half, axis = len(rows) // 2, int(spread.argmax())
            split = np.argpartition(points[:, axis], half)
            left, a = grow(rows[np.sort(split[:half])], start)
            right, b = grow(rows[np.sort(split[half:])], start + half)
            self.nodes[node] = (start, start + len(rows), a, b)
            return np.concatenate([left, right]), node

        order, _ = grow(order, 0)
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple[int, list]]:
        """The best ``k`` (score, id) of each query; ``floor`` is a score that k others reach."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, query in enumerate(queries):
            best, kth = [], floor[q]
            ahead = [(-bounds[q, 0], 0)]
            while ahead and -ahead[0][0] >= kth:
                start, end, a, b = self.nodes[heapq.heappop(ahead)[1]]
                if a >= 0:
                    heapq.heappush(ahead, (-bounds[q, a], a))
                    heapq.heappush(ahead, (-bounds[q, b], b))
                    continue
                for at in range(start, end, 1 << 16):  # a leaf of equal vectors can be large
                    part = slice(at, min(end, at + (1 << 16)))
                    scores, ids = self.vectors[part] @ query, self.ids[part]
                    good = np.flatnonzero((scores >= kth) & (ids != own[q]))
                    best += zip(scores[good].tolist(), ids[good].tolist())
                    best = heapq.nsmallest(k, best, key=lambda hit: (-hit[0], hit[1]))
                    if len(best) == k:
                        kth = max(kth, best[-1][0])
            yield q, best


def _searched(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A shard's vectors come first and then its queries, which pass by one batch at a time."""
        shard, points, ids, trees = None, [], [], {}
        for batch in batches:
            kinds = batch[["size", "shard", "asks"]]
            for _, part in batch.groupby((kinds != kinds.shift()).any(axis=1).cumsum(), sort=False):
                size, number, asks = part[["size", "shard", "asks"]].iloc[0]
                if (size, number) != shard:
                    shard, points, ids, trees = (size, number), [], [], {}
                vectors, own = np.stack(part["vector"].to_numpy()), part["vec_id"].to_numpy()
                if not asks:
                    points.append(vectors)
                    ids.append(own)
                elif points:
                    if len(points) > 1:
                        points, ids = [np.concatenate(points)], [np.concatenate(ids)]
                    reach = float(np.abs(points[0]).max()) * float(np.abs(vectors).max()) * size
                    kind = np.float64 if reach < EXACT else object  # Python integers never overflow
                    if kind not in trees:
                        trees[kind] = Tree(ids[0], points[0].astype(kind))
                    found = trees[kind].search(vectors.astype(kind), own, part["floor"].to_numpy().astype(kind), k)
                    rows = [(own[q], vec_id, int(score)) for q, best in found for score, vec_id in best]
                    yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_k(vectors: DataFrame, is_query: Column, *, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", shard_rows: int = 50_000) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows that ``is_query`` selects.

    ``shard_rows`` bounds what one task holds."""
    spark = vectors.sparkSession
    folder = storage.job_folder(spark, "vector-search")
    (vectors.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("is_query"),
                    quantised(F.col(vector_col)).alias("vector"))
     .where("vec_id is not null and vector is not null").write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors").withColumn("size", F.size("vector"))
    shards = -(-max(rows.count(), 1) // shard_rows)
    deal = lambda *of: F.pmod(F.xxhash64("vec_id", *of), F.lit(shards)).cast("int")
    # Rows that share an id are dealt to different shards too.
    rows.withColumn("shard", deal(F.monotonically_increasing_id())).write.parquet(f"{folder}/shards")
    dealt, asked = (spark.read.parquet(f"{folder}/shards") for _ in range(2))
    candidates = dealt.select("size", "shard", F.lit(False).alias("asks"), "vec_id", "vector", F.lit(LOWEST).alias("floor"))
    queries = asked.where("is_query").select("size", deal().alias("home"), F.lit(True).alias("asks"), "vec_id", "vector")

    def hits(wanted: DataFrame) -> DataFrame:
        order = ["size", "shard", "asks"]
        return (candidates.unionByName(wanted.select(candidates.columns)).repartition("size", "shard")
                .sortWithinPartitions(*order).mapInPandas(_searched(k), HIT_SCHEMA))

    hits(queries.withColumns({"floor": F.lit(LOWEST), "shard": F.col("home")})).write.parquet(f"{folder}/hits/pass=1")
    found = spark.read.parquet(f"{folder}/hits/pass=1")
    if shards > 1:
        kth = (found.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
               .where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "floor"))
        others = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        found = found.unionByName(hits(queries.join(kth, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
                                       .withColumn("shard", others).where("shard != home")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
