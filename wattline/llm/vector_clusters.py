"""Clusters of vectors around centroids, with an incremental distance matrix.

The distance of a vector to a centroid follows from their dot product and
their lengths. Each vector keeps its exact integer dot products with all
centroids. When centroids move, a few components of them change by small whole
numbers; only these changes are multiplied and added to the kept products, and
the nearest centroid is read off again. Sums per cluster follow the vectors
that changed their cluster in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import Rewritten, store_stage
from wattline.llm.vectors import as_lists, as_matrix, means, moved_sums, products, whole_components

_STATE = "vec_id long, x array<int>, dots array<long>, codes array<int>, before array<int>, distance long"


def add_changes(dots: np.ndarray, x: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Dot products after the centroids changed by ``change`` (one row per centroid).

    Centroids that changed in the same components are updated together;
    components that did not change are not read.
    """
    dots = dots.copy()
    patterns, which = np.unique(change != 0, axis=0, return_inverse=True)
    for i, changed in enumerate(patterns):
        if changed.any():
            centroids = np.flatnonzero(which.ravel() == i)
            dots[:, centroids] += products(x[:, changed], change[centroids][:, changed].T)
    return dots


def _advance(centroids: np.ndarray, change: np.ndarray):
    """Update every vector's dot products by ``change`` and assign it to the nearest of ``centroids``."""
    clusters, length = centroids.shape
    sizes = (centroids**2).sum(axis=1)

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), length)
            dots = add_changes(as_matrix(batch.column("dots"), clusters), x, change)
            # The vector's own length is the same for all centroids.
            relative = sizes - 2 * dots
            codes = relative.argmin(axis=1)
            distance = (x**2).sum(axis=1) + relative[np.arange(len(x)), codes]
            columns = [batch.column("vec_id"), batch.column("x"), as_lists(dots, pa.int64()), as_lists(codes[:, None], pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("codes"), pa.array(distance)], ["vec_id", "x", "dots", "codes", "before", "distance"]
            )

    return advance


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids, moved ``rounds`` times to their members' mean.

    ``vectors`` needs ``vec_id`` (long) and ``embedding``; other columns are
    ignored. Components are rounded down to multiples of 1 / ``scale``; all
    distances are between these whole numbers. Centroids start at the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``. Of equally near
    centroids, the smaller number wins.

    Returns one row per usable vector (``vec_id``, ``cluster``, ``distance``
    squared) and the centroids. Left out are vectors that are null, have
    another length or hold null or non-finite components. A vector without an
    id is assigned but never a start; rows that repeat an id count each. With
    fewer vectors than clusters there is a centroid per vector, and none for
    an empty table.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), whole_components(F.col("embedding"), scale, length).alias("x"))
    state = store_stage(usable.where("x is not null"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = state.where("vec_id is not null").orderBy(order, "x").limit(clusters).collect()
    centroids = np.array([row.x for row in starts], np.int64).reshape(-1, length)
    if not starts:
        return state.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance")), centroids

    found = len(centroids)
    state = state.withColumns({"dots": F.array_repeat(F.lit(0), found), "codes": F.array(F.lit(-1))})
    versions = Rewritten(spark, "distances")
    members = np.zeros((1, found, length + 1), np.int64)
    change = centroids
    for _ in range(rounds):
        state = versions.store(state.mapInArrow(_advance(centroids, change), _STATE))
        members += moved_sums(state, 1, found, length)
        moved = means(members[0], centroids)
        centroids, change = moved, moved - centroids
    last = state.mapInArrow(_advance(centroids, change), _STATE)
    return store_stage(last.select("vec_id", F.col("codes")[0].alias("cluster"), "distance"), "clusters"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the vectors in ``folder``, with each cluster's centroid digest and summed distances.

    A sum that does not fit 64 bits is null.
    """
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    # One row per centroid, whatever the number of vectors.
    exact = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    sums = {row.cluster: int(row.sum) for row in exact}
    described = [
        (i, _long(total), _long(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest())
        for i, total in sums.items()
    ]
    summary = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _long(value: int) -> int | None:
    return value if value < 1 << 63 else None
