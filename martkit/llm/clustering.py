"""k-means clustering of embeddings, using Orchard's algorithm for nearest-centroid search.

Components are quantized to integers, so sums are exact and results do not depend on partitioning or
task retries. The points are checkpointed once. Each iteration scans them and shuffles one partial
sum per task and centroid, regardless of cluster size; only centroids are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat,
    count,
    floor,
    forall,
    format_string,
    greatest,
    lit,
    posexplode,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from martkit.llm.batches import Columns, map_partitions
from martkit.llm.orchard import OrchardIndex
from martkit.llm.steps import store
from martkit.sources.scratch import IterationCheckpoint

# Each task keeps the neighbour lists in memory at 12 bytes per centroid pair: 200 MB at most.
MAX_CLUSTERS = 4096

_VECTOR_TYPE = pa.list_(pa.int64())
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, n_measured int"


class ClusteringResult(NamedTuple):
    """The result of ``cluster_embeddings``.

    ``assignments`` has one row per vector: ``vec_id``, ``cluster``, the squared ``distance`` and
    ``n_measured``, the number of centroid distances computed during its search. ``clusters`` has
    one row per centroid: ``cluster``, the scaled ``centroid``, ``n_vectors`` and
    ``cluster_inertia``, the within-cluster sum of squared distances.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    dimensions: int,
    n_clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
    start_from: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on ``(vec_id, embedding)`` rows, quantizing components to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    hash order; fewer vectors than ``n_clusters`` yield fewer centroids. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    non-empty cluster's centroid to the floor of its mean. Training stops after ``rounds``
    iterations, or earlier if no centroid changes, and is followed by a final assignment pass.

    To warm-start, pass the ``clusters`` of a previous run with the same scale as ``start_from``,
    which replaces ``n_clusters`` and ``seed``. This resumes training, or keeps cluster ids stable
    as the corpus grows.

    Rows are dropped if ``vec_id`` is null, or if the embedding is null, does not have exactly
    ``dimensions`` components, or contains a null or non-finite value. Duplicate rows are counted
    separately, other columns are ignored, and empty input yields no rows. Components large enough
    for a squared distance to overflow 64 bits (about 740,000 with 64 dimensions) raise an error;
    lower ``scale`` to avoid this.
    """
    if dimensions < 1 or rounds < 0 or not 1 <= n_clusters <= MAX_CLUSTERS:
        raise ValueError(
            f"need a dimension, 0 or more rounds and 1 to {MAX_CLUSTERS} clusters"
        )
    centroids = None if start_from is None else _collect_centroids(start_from)
    if centroids is not None and centroids.shape[1] != dimensions:
        raise ValueError(f"the earlier centroids have {centroids.shape[1]} dimensions")
    checkpoint = IterationCheckpoint()
    points = checkpoint.store(_quantize_embeddings(embeddings, dimensions, scale))
    if centroids is None:
        centroids = _init_centroids(points, n_clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        prev_centroids = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    assignments = store(
        map_partitions(points, partial(_assign_batches, centroids), _ASSIGNMENT_SCHEMA)
    )
    checkpoint.free()

    ids = np.arange(len(centroids), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": ids, "centroid": pa.array(list(centroids), _VECTOR_TYPE)}
    )
    stats = assignments.groupBy("cluster").agg(
        count("*").alias("n_vectors"), F.sum("distance").alias("cluster_inertia")
    )
    clusters = embeddings.sparkSession.createDataFrame(centroid_table).join(
        stats, "cluster", "left"
    )
    return ClusteringResult(assignments, store(clusters.fillna(0)))


def assign_to_clusters(
    embeddings: DataFrame, clusters: DataFrame, *, scale: int = 256
) -> DataFrame:
    """Assign new vectors to the ``clusters`` of a previous run and return their ``assignments``.

    Runs as a single scan with no shuffle and does not update the centroids. ``scale`` must match
    the previous run, and ``clusters`` must include every cluster. Invalid rows are dropped or
    rejected as in ``cluster_embeddings``.
    """
    centroids = _collect_centroids(clusters)
    points = _quantize_embeddings(embeddings, centroids.shape[1], scale)
    return map_partitions(
        points, partial(_assign_batches, centroids), _ASSIGNMENT_SCHEMA
    )


def _collect_centroids(clusters: DataFrame) -> np.ndarray:
    sorted_df = clusters.select("cluster", "centroid").orderBy("cluster")
    ids, centroids = sorted_df.limit(MAX_CLUSTERS + 1).toArrow().to_pydict().values()
    if not 1 <= len(ids) <= MAX_CLUSTERS or ids != list(range(len(ids))):
        raise ValueError(
            f"need 1 to {MAX_CLUSTERS} clusters, numbered from 0 without a gap"
        )
    return np.array(centroids, np.int64)


def _quantize_embeddings(df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    max_magnitude = isqrt((2**63 - 1) // dimensions) // 2 - 1
    error_message = format_string(
        "vector %s is too large for exact distances", "vec_id"
    )
    point = when(
        greatest(array_max(vector), -array_min(vector)) * scale <= max_magnitude,
        transform(vector, lambda x: floor(x * scale)),
    ).otherwise(raise_error(error_message))
    valid_df = df.where(
        col("vec_id").isNotNull() & (size(vector) == dimensions) & is_finite
    )
    return valid_df.select(col("vec_id").cast("long"), point.alias("point"))


def _init_centroids(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        points.select(id_hash.alias("lot"), "point")
        .orderBy("lot", "point")
        .limit(n_clusters)
    )
    return np.array([row["point"] for row in sample.collect()], np.int64)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = "cluster int, n long, sums array<long>"
    totals = (
        map_partitions(points, partial(_compute_partial_sums, centroids), schema)
        .select("cluster", "n", posexplode("sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(F.sum("sum"), F.sum("n"))
        .toArrow()
    )
    cluster, axis, sums, counts = (column.to_numpy() for column in totals.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = sums // counts
    return new_centroids


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = OrchardIndex(centroids)
    sums = np.zeros_like(centroids)
    counts = np.zeros(len(centroids), np.int64)
    for points in map(_to_point_matrix, batches):
        nearest = index.nearest(points).cluster
        np.add.at(sums, nearest, points)
        np.add.at(counts, nearest, 1)
    non_empty = np.flatnonzero(counts)
    yield {"cluster": non_empty, "n": counts[non_empty], "sums": list(sums[non_empty])}


def _assign_batches(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = OrchardIndex(centroids) if len(centroids) else None
    for batch in batches:
        yield {
            "vec_id": batch["vec_id"],
            **index.nearest(_to_point_matrix(batch))._asdict(),
        }


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)
