"""Clusters of embedding vectors by Lloyd's algorithm, sharded by dimension.

The vectors are cut into blocks of columns, and each task holds one block of a few thousand
vectors with the matching slice of the centroids. It computes exact partial squared distances;
adding the blocks gives whole distances, whose smallest names the cluster. The clusters then go
back to the blocks, and each column block updates its own slice of the centroids. So neither
vectors nor centroids need to fit into one task as a whole, whatever their length, and a
cluster that holds most vectors adds one row of sums per chunk like any other.

Components are turned into whole numbers first, which makes sums, means and distances exact:
the result doesn't depend on how the rows are dealt out. Vectors of another length, with a null
or non-finite component, or so large that distances would pass 64 bits are left out. Fewer
vectors than clusters give as many clusters as vectors; repeated rows count repeatedly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus
from profilekit.session import fresh_path, materialize
from profilekit.sources.files import stored

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = "2"
COLUMN_BLOCKS = 2
CHUNK_ROWS = 4096


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (whole numbers) of all usable vectors."""
    limit = float((1 << 30) // math.isqrt(dimensions))
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    usable = (F.size("scaled") == dimensions) & F.forall("scaled", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), scaled.alias("scaled")).where(usable)
    return rows.select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def _column_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per chunk of vectors and column block; the first block also carries the ids."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for frame in frames:
            for start in range(0, len(frame), CHUNK_ROWS):
                part = frame.iloc[start : start + CHUNK_ROWS]
                columns = np.array_split(np.stack(part["vector"].to_numpy()).astype("<i4"), blocks, axis=1)
                yield pd.DataFrame({
                    "chunk": chunk, "block": range(blocks), "ids": [part["id"].tolist()] + [None] * (blocks - 1),
                    "vectors": [np.ascontiguousarray(c).tobytes() for c in columns]})
                chunk += 1

    id_type = vectors.schema["id"].dataType.simpleString()
    return materialize(vectors.mapInPandas(cut, f"chunk long, block int, ids array<{id_type}>, vectors binary"))


def partial_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances over the given columns, vectors x centroids."""
    reach = int(np.abs(vectors).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    # Doubles hold whole numbers below 2**53 exactly, and multiply much faster.
    exact = np.float64 if vectors.shape[1] * reach**2 < 1 << 53 else np.int64
    x, c = vectors.astype(exact), centroids.astype(exact)
    found = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    return found.astype(np.int32 if found.max(initial=0) < 1 << 31 else np.int64)


def _assign(chunks: RDD, slices: list[np.ndarray]) -> RDD:
    """Per chunk the nearest centroid of each vector (the first of equals) and its squared distance."""
    partial = chunks.map(lambda row: (row[0], partial_distances(row[1][1], slices[row[1][0]])))
    whole = partial.reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64))
    return whole.mapValues(lambda d: (d.argmin(axis=1), d.min(axis=1)))


def _update(chunks: RDD, assigned: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The centroid slices moved to the rounded-down means of their vectors; empty clusters stay."""

    def sums(row):
        _, ((block, vectors), (cluster, _)) = row
        total, count = np.zeros(slices[block].shape, np.int64), np.bincount(cluster, minlength=len(slices[block]))
        np.add.at(total, cluster, vectors)
        return block, (total, count)

    def moved(row):
        block, (total, count) = row
        return block, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], slices[block])

    totals = chunks.join(assigned).map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    return [centroids for _, centroids in sorted(totals.map(moved).collect(), key=lambda row: row[0])]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: str = SEED, blocks: int = COLUMN_BLOCKS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``.
    """
    rows = whole_vectors(vectors, dimensions, scale, id_col, vector_col)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = np.array([r["vector"] for r in rows.orderBy(drawn, "id", "vector").limit(clusters).collect()], np.int64)
    table = _column_blocks(rows, blocks)
    if not len(first):
        return rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), first
    slices = np.array_split(first, blocks, axis=1)
    widths = [s.shape[1] for s in slices]
    chunks = table.select("chunk", "block", "vectors").rdd.map(
        lambda r: (r[0], (r[1], np.frombuffer(r[2], "<i4").reshape(-1, widths[r[1]]))))
    for _ in range(rounds):
        slices = _update(chunks, _assign(chunks, slices), slices)
    nearest = _assign(chunks, slices).map(lambda row: (row[0], row[1][0].tolist(), row[1][1].tolist()))
    found = vectors.sparkSession.createDataFrame(nearest, "chunk long, cluster array<int>, distance array<long>")
    placed = table.where("block = 0").select("chunk", "ids").join(found, "chunk").select(
        F.inline(F.arrays_zip("ids", "cluster", "distance")))
    return placed.withColumnRenamed("ids", id_col), np.concatenate(slices, axis=1)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of clusters and a checksum of their centroids."""
    found, centroids = cluster_vectors(read_corpus(spark, data_dir, "embeddings"))
    found = stored(found, fresh_path(spark, "clusters"))
    texts = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(texts, "cluster int, centroid string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    inertia = found.select(F.sum("distance")).scalar()
    # One row per cluster.
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"),
        F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))
