"""Nearest vectors by inner product, through balanced posting lists.

Every vector is stored in the list of its nearest centroid, and a vector near a
boundary also in the next ones. A query searches the lists whose distance is
within a ratio of the nearest. Which ratio reaches nearly all true neighbours
depends on the vectors, so it is measured: some queries are compared with every
row, and the ratio is set by where their neighbours are stored. The nearest
lists are searched first: what they hold sets the score that a vector of any
other list must reach, so few vectors leave those lists at any size of the table.
Long lists and the queries of popular ones are dealt into blocks, so no task
holds either whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Vectors on which centroids are fitted, at least; large tables take ``SAMPLE_PER_LIST`` for each list.
SAMPLE = 4096
SAMPLE_PER_LIST = 16
REPLICAS = 3
#: A vector is also stored in lists up to this much farther than its nearest.
BOUNDARY = 1.08
#: Queries that are compared with every row to set the ratio.
PROBES = 128
#: Share of the true neighbours of these queries that the chosen lists must hold.
REACH = 0.97
#: Lists of each query that are searched before the others.
FIRST_LISTS = 4
#: Vectors, and queries, that meet in one group.
BLOCK = 4096


@dataclass
class Index:
    """Centroids, about how many vectors each list holds, and the ratio of distances within which lists are searched."""

    centroids: np.ndarray
    held: np.ndarray
    longest: float
    ratio: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of equal length one dimension up, where the nearest is the one of largest inner product."""
        scaled = vectors / self.longest
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that store each vector."""
        lists = []
        for away in distances_in_parts(self.lifted(vectors), self.centroids):
            nearest = np.argsort(away, axis=1)[:, :REPLICAS]
            near = np.take_along_axis(away, nearest, 1)
            lists += [row[own <= own[0] * BOUNDARY + 1e-12] for row, own in zip(nearest, near, strict=True)]
        return lists

    def distances_from(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Distances of all centroids from the direction of each query, some queries at a time."""
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return distances_in_parts(np.hstack([units, np.zeros((len(units), 1))]), self.centroids)

    def search_lists(self, queries: np.ndarray, neighbours: int) -> list[np.ndarray]:
        """The lists that each query searches, nearest first: all within the ratio, and more if these hold few vectors."""
        # A vector is counted once in each of the lists that store it.
        enough = REPLICAS * (neighbours + 1)
        lists = []
        for away in self.distances_from(queries):
            for own, order in zip(away, np.argsort(away, axis=1, kind="stable"), strict=True):
                within = int(np.searchsorted(own[order], own[order[0]] * self.ratio + 1e-12, "right"))
                filled = int(np.searchsorted(np.cumsum(self.held[order]), enough)) + 1
                lists.append(order[: max(within, filled)])
        return lists


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T))


def distances_in_parts(a: np.ndarray, b: np.ndarray, rows: int = 1024) -> Iterator[np.ndarray]:
    """``distances`` for some rows of ``a`` at a time."""
    return (distances(a[k : k + rows], b) for k in range(0, len(a), rows))


def balanced_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 11) -> np.ndarray:
    """K-means in which a cluster above the mean size looks farther away."""
    centroids = points[np.random.default_rng(seed).permutation(len(points))[:count]].copy()
    weight = np.ones(len(centroids))
    for _ in range(rounds):
        nearest = np.concatenate([(away * weight).argmin(axis=1) for away in distances_in_parts(points, centroids)])
        size = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[size > 0] = sums[size > 0] / size[size > 0, None]
        weight *= np.clip((size + 1) / (size.mean() + 1), 0.5, 2.0) ** 0.1
    return centroids


def true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rows of a few ``queries`` among all ``vectors``: positions of the queries, and a found vector for each.

    Every task keeps only the best of its rows.
    """

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.zeros((len(queries), 0))
        kept = np.zeros((len(queries), 0, queries.shape[1]))
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(1))
                new = queries @ own.T
                new[ids[:, None] == batch.column(0).to_numpy()] = -np.inf
                top = np.argsort(-new, axis=1)[:, :neighbours]
                scores = np.hstack([scores, np.take_along_axis(new, top, 1)])
                kept = np.concatenate([kept, own[top]], axis=1)
                top = np.argsort(-scores, axis=1)[:, :neighbours]
                scores, kept = np.take_along_axis(scores, top, 1), np.take_along_axis(kept, top[:, :, None], 1)
        query, place = np.nonzero(scores > -np.inf)
        found = pa.array(list(kept[query, place]), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(scores[query, place]), found], ["query", "score", "vec"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = vectors.select("vec_id", "vec").mapInArrow(best_of_task, "query long, score double, vec array<double>")
    rows = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query", "vec").toArrow()
    return rows["query"].to_numpy(), _matrix(rows["vec"].combine_chunks()) if len(rows) else queries[:0]


def fit(vectors: DataFrame, queries: DataFrame, neighbours: int) -> Index | None:
    """Fit the index on samples drawn by hash; None for an empty table.

    The number of lists, and with it the sample, grows with the square root of
    the table: a billion vectors make 7,900 lists from a sample of 126,000.
    """
    total, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not total:
        return None
    lists = max(1, round(total**0.5 / 4))

    def sample(rows: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
        drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vec_id", "vec").toArrow()
        return drawn["vec_id"].to_numpy(), _matrix(drawn["vec"].combine_chunks()) if len(drawn) else np.zeros((0, 1))

    _, points = sample(vectors, max(SAMPLE, SAMPLE_PER_LIST * lists))
    index = Index(np.zeros((0, 1)), np.zeros(0), longest, 1.0)
    index.centroids = balanced_centroids(index.lifted(points), lists)
    stored = index.lists_of(points[:SAMPLE])
    index.held = np.bincount(np.concatenate(stored), minlength=len(index.centroids)) * (total / len(stored))

    # The ratio at which the true neighbours of some queries lie in the lists searched.
    ids, probes = sample(queries, PROBES)
    if len(probes):
        asked, near = true_neighbours(vectors, ids, probes, neighbours)
        away = np.concatenate(list(index.distances_from(probes)))
        needed = [away[q, own].min() / max(away[q].min(), 1e-12) for q, own in zip(asked, index.lists_of(near), strict=True)]
        index.ratio = float(np.quantile(needed, REACH, method="higher")) if needed else 1.0
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


PAIRS = "query_id long, vec_id long, score double"


def _compare(neighbours: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that finds, for each query of a group, the best of the group's vectors that reach the query's ``least`` score."""

    def compare(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(stored) and len(asked):
            ids, vectors = stored["vec_id"].to_numpy(), _matrix(stored["vec"].combine_chunks())
            names, queries, least = asked["query_id"].to_numpy(), _matrix(asked["vec"].combine_chunks()), asked["least"].to_numpy()
            longest = np.linalg.norm(vectors, axis=1).max()
            repeats = len(ids) - len(np.unique(ids))  # these may stand among the best without adding a vector
            for k in range(0, len(names), 32):
                part, own = queries[k : k + 32], names[k : k + 32]
                rough = part @ vectors.T
                rough[own[:, None] == ids] = -np.inf
                floor = least[k : k + 32]
                if len(ids) > neighbours + repeats:
                    floor = np.maximum(floor, np.partition(rough, -neighbours - repeats, axis=1)[:, -neighbours - repeats])
                slack = 1e-9 * np.linalg.norm(part, axis=1) * longest
                q, v = np.nonzero((rough >= (floor - slack)[:, None]) & (rough > -np.inf))
                score = np.einsum("nd,nd->n", part[q], vectors[v])  # the same for equal vectors, unlike a matrix product
                order = np.lexsort((ids[v], -score, q))
                if repeats:
                    _, at = np.unique(np.stack([q[order], ids[v[order]]]), axis=1, return_index=True)
                    order = order[np.sort(at)]
                q, v, score = q[order], v[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < neighbours
                found.append((own[q[best]], ids[v[best]], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    return compare


def _best(pairs: DataFrame, neighbours: int) -> DataFrame:
    """query_id, rank, vec_id, score of each query's best pairs; a vector found in several lists counts once."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: for each query the rows of largest inner product but its own, ties to the smaller vec_id.

    Both tables have vec_id and vec (doubles of equal length, finite, not all
    zero); other columns are ignored. Rows that share a vec_id count as one
    vector, at their best score. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    index = fit(vectors, queries, neighbours)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(index)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = shared.value.lists_of(_matrix(batch.column(1)))
                rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists)), batch.column(0).take(rows), batch.column(1).take(rows)], ["list", "vec_id", "vec"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = pa.array(shared.value.search_lists(_matrix(batch.column(1)), neighbours), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["query_id", "vec", "lists"])

    def blocks(lists: DataFrame) -> Column:
        """How many blocks the rows of each list make; one number per list comes to the driver."""
        counts = {r["list"]: r["count"] for r in lists.groupBy("list").count().collect()}
        numbers = F.array(*(F.lit(-(-counts.get(k, 1) // BLOCK)).cast("long") for k in range(len(index.centroids))))
        return F.element_at(numbers, F.col("list").cast("int") + 1)

    placed = vectors.select("vec_id", "vec").mapInArrow(store, "list long, vec_id long, vec array<double>")
    asked = materialize(queries.select("vec_id", "vec").mapInArrow(ask, "query_id long, vec array<double>, lists array<long>"), "queries")
    stored_blocks, asked_blocks = blocks(placed), blocks(asked.select(F.explode("lists").alias("list")))

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    # Each block of a list's vectors meets each block of its queries once.
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), stored_blocks)).withColumn("query_block", every(asked_blocks))

    def search(asked: DataFrame, lists: Column) -> DataFrame:
        dealt = asked.select("query_id", "vec", "least", F.explode(lists).alias("list"))
        dealt = dealt.withColumn("query_block", F.pmod(F.xxhash64("query_id"), asked_blocks)).withColumn("block", every(stored_blocks))
        key = ["list", "block", "query_block"]
        return placed.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(_compare(neighbours), PAIRS)

    first = search(asked.withColumn("least", F.lit(float("-inf"))), F.slice("lists", 1, FIRST_LISTS))
    first = materialize(_best(first, neighbours).drop("rank"), "first")
    # A query whose first lists hold too few vectors takes whatever the others have.
    least = first.groupBy("query_id").agg(F.when(F.count("*") == neighbours, F.min("score")).alias("least"))
    others = asked.join(least, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return _best(first.unionByName(search(others, F.slice("lists", FIRST_LISTS + 1, len(index.centroids)))), neighbours)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and vec of the rows that can be compared: not null, not all zero, every component finite."""
    vec = F.col(column).cast("array<double>")
    fine = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vec, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), vec.alias("vec"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
