"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into partitions of equal size that
separate few neighbours.  A small classifier learns to tell the partition of a
vector.  Every vector is stored in its most probable partition, and a query
visits the several most probable ones, where all vectors are compared exactly.

How many partitions a query visits is set on the sample, whose neighbours are
known.  Partitions are split into cells of bounded size, so equal vectors in any
number never meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch

#: Vectors of a partition, or queries to it, that one task compares at once.
CELL = 1024
#: Vectors the index is fitted on for each partition, and at most in all.
SAMPLE_PER_PARTITION, LARGEST_SAMPLE = 256, 32_768
GRAPH_NEIGHBOURS = 10
#: Scores this near to each other are compared again, free of rounding by matrix products.
CLOSE = 1e-9


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, by cosine."""
    out = np.zeros((len(unit), k), np.int64)
    for low in range(0, len(unit), 1024):
        near = unit[low : low + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        out[low : low + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_partitions(unit: np.ndarray, graph: np.ndarray, count: int, sweeps: int = 15) -> np.ndarray:
    """A partition for each row, none above its share by more than a tenth, with few graph edges between them.

    Halving along the direction of most spread gives equal parts to start from.
    Then rows move to the partition that holds most of their neighbours, those
    that gain most first, as long as there is room.
    """
    parts = [np.arange(len(unit))]
    while len(parts) < count:
        parts.sort(key=len)
        own = parts.pop()
        centred = unit[own] - unit[own].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(along, kind="stable")
        parts += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
    label = np.zeros(len(unit), np.int64)
    for number, own in enumerate(parts):
        label[own] = number
    most, rows = int(np.ceil(1.1 * len(unit) / count)), np.arange(len(unit))
    edges = np.concatenate((np.repeat(rows, graph.shape[1]), graph.ravel()))
    other = np.concatenate((graph.ravel(), np.repeat(rows, graph.shape[1])))
    for _ in range(sweeps):
        votes = np.bincount(edges * count + label[other], minlength=len(unit) * count).reshape(-1, count)
        best = votes.argmax(1)
        gain = votes[rows, best] - votes[rows, label]
        size, moved = np.bincount(label, minlength=count), 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)].tolist():
            if size[best[row]] < most:
                size[best[row]] += 1
                size[label[row]] -= 1
                label[row] = best[row]
                moved += 1
        if not moved:
            break
    return label


def train_classifier(unit: np.ndarray, label: np.ndarray, count: int, steps: int = 200) -> np.ndarray:
    """Weights of a softmax classifier, the constant last, fitted by gradient steps of adapted size."""
    inputs = np.hstack((unit, np.ones((len(unit), 1), np.float32)))
    weights = np.zeros((inputs.shape[1], count), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        chance = np.exp((scores := inputs @ weights) - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(label)), label] -= 1
        slope = inputs.T @ chance / len(label) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class PartitionIndex:
    """A fitted classifier and the number of partitions that a query visits."""

    weights: np.ndarray
    visits: int

    def route(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, the most probable first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")[:, :count]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not NULL, not zero, all components finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, rows: int, k: int, recall: float = 0.95) -> PartitionIndex:
    """Learn the partitions of ``vectors`` (``id``, ``vector``) from at most ``LARGEST_SAMPLE`` of its ``rows``."""
    if not rows:
        return PartitionIndex(np.zeros((1, 1), np.float32), 1)
    count = int(np.clip(np.sqrt(rows) / 6, 1, LARGEST_SAMPLE // SAMPLE_PER_PARTITION))
    share = min(1.0, max(4096, count * SAMPLE_PER_PARTITION) / max(1, rows))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)
    sample = vectors.where(picked).select("vector").toArrow().column(0).combine_chunks()
    raw = sample.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(sample), -1)
    if count == 1 or len(raw) <= max(k, GRAPH_NEIGHBOURS):
        return PartitionIndex(np.zeros((raw.shape[1] + 1 if len(raw) else 1, 1), np.float32), 1)
    unit = (raw / np.linalg.norm(raw, axis=1, keepdims=True)).astype(np.float32)
    graph = neighbour_graph(unit, max(k, GRAPH_NEIGHBOURS))
    weights = train_classifier(unit, balanced_partitions(unit, graph, count), count)
    index = PartitionIndex(weights, count)
    ranked = index.route(unit, count)
    place = np.argsort(ranked, axis=1)  # of each partition in a row's ranking
    needed = np.sort(place[np.arange(len(unit))[:, None], ranked[:, 0][graph]].ravel())
    index.visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return index


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` other rows of largest cosine for each query, ties to the smaller id."""
    lengths = [np.sqrt((v * v).sum(1)) for v in (queries, vectors)]
    near = (queries / lengths[0][:, None]) @ (vectors / lengths[1][:, None]).T
    near[query_ids[:, None] == ids] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(near), -2.0)
    q, v = np.nonzero((near >= np.maximum(least, -2)[:, None] - CLOSE) & (near > -2))
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v]})
    found["score"] = np.concatenate([np.zeros(0)] + [
        (queries[a] * vectors[b]).sum(1) / (lengths[0][a] * lengths[1][b])
        for a, b in ((q[i : i + 100_000], v[i : i + 100_000]) for i in range(0, len(q), 100_000))
    ])
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _visit(queries: DataFrame, stored: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query in each cell; both tables have ``id``, ``vector`` and ``partition``."""
    # A cell holds up to CELL vectors and meets the partition's queries in groups of CELL.
    wanted = queries.groupBy("partition").agg(F.ceil(F.count("*") / CELL).cast("int").alias("groups"))
    sizes = Scratch(queries.sparkSession).save(sizes.join(wanted, "partition"))

    def rows(table: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), own).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        dealt = table.join(sizes, "partition").select("id", "vector", "partition", number, every)
        return dealt.select("partition", "cells", "groups", F.lit(is_query).alias("is_query"), "id", "vector")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["is_query"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, values = cell["id"].to_numpy(), np.stack(cell["vector"].to_numpy()).astype(np.float64)
        return nearest(ids[asks], values[asks], ids[~asks], values[~asks], k)

    both = rows(queries, "groups", "cells", True).union(rows(stored, "cells", "groups", False))
    found = both.groupBy("partition", "cells", "groups").applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest others of each row for which ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Vectors that are NULL, zero or not finite take no part, nor do rows without
    an id.  Vectors of different lengths have no cosine: each length is searched
    by itself.  Of repeated ids one row counts.  A query that finds fewer than
    ``k`` in its partitions searches all of them.
    """
    scratch = Scratch(vectors.sparkSession)
    own = vectors.withColumn("asks", is_query).where(usable(vector) & F.col(id).isNotNull())
    own = own.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), "asks").dropDuplicates(["id"])
    lengths = own.groupBy(F.size("vector").alias("n")).count().collect()  # a table has few different ones
    parts = [_search(own.where(F.size("vector") == row["n"]), row["count"], k, scratch) for row in lengths]
    return reduce(DataFrame.union, parts or [_search(own, 0, k, scratch)])


def _search(own: DataFrame, rows: int, k: int, scratch: Scratch) -> DataFrame:
    """``search`` among ``rows`` usable vectors of one length, with columns ``id``, ``vector`` and ``asks``."""
    index = fit(own, rows, k)

    def route(batches):
        for batch in batches:
            if len(batch):
                values = np.stack(batch["vector"].to_numpy()).astype(np.float64)
                yield batch.assign(partitions=list(index.route(values, index.visits).astype(np.int32)))

    kind = own.schema["vector"].dataType.simpleString()
    routed = own.mapInPandas(route, f"id long, vector {kind}, asks boolean, partitions array<int>")
    routed = scratch.save(routed)
    stored = routed.withColumn("partition", F.col("partitions")[0])
    sizes = scratch.save(stored.groupBy("partition").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells")))
    asking = routed.where("asks")
    found = scratch.save(_visit(asking.withColumn("partition", F.explode("partitions")), stored, sizes, k))
    enough = found.where(F.col("rank") == min(k, max(1, rows - 1))).select(F.col("query_id").alias("id"))
    short = scratch.save(asking.join(enough, "id", "left_anti"))
    if not short.isEmpty():
        every = short.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(index.weights.shape[1] - 1))))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
        found = found.unionByName(_visit(every, stored, sizes, k))
    return found.select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
