"""Cluster vectors by direction and compute an upper bound on the inner product for each cluster.

Each vector is assigned to the ``cell`` of its nearest pivot by angle. Any subset of a cell lies in a cone around that
pivot, so the angle from a query to any of its vectors is at least the angle to the cone's boundary. The bound holds
for any pivots, so sampling them affects only how much a search can prune, never its results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import lengths_to_offsets
from termlake.llm.vectors import to_padded_matrices

# Limit the sample to 32 MB and the pivots to 8 MB. Pivot coordinates beyond PIVOT_COORDINATES are treated as zero.
MAX_CELLS = 1024
PIVOT_COORDINATES = 1024
PIVOT_SAMPLE = 4096

# Margin added to bounds so that floating-point error never prunes a valid result.
TOLERANCE = 1e-6


def _leading_coordinates() -> Column:
    return F.slice("embedding", 1, PIVOT_COORDINATES).cast("array<double>")


def choose_pivots(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Select up to ``num_cells`` unit-length pivots from a sample of the vectors by farthest-first traversal."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(PIVOT_SAMPLE)
        .select(_leading_coordinates())
    )
    (points,) = to_padded_matrices(sample.toArrow().column(0))
    points = points[points.any(axis=1)] if points.any() else np.ones((1, 1))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pivot_indices = []
    max_similarity = np.full(len(points), -np.inf)
    while (
        len(pivot_indices) < min(num_cells, MAX_CELLS)
        and max_similarity.min() < 1 - TOLERANCE
    ):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[pivot_indices[-1]])
    return points[pivot_indices]


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the ``angles`` to all pivots and the nearest ``cell`` and ``angle`` to integer vectors with a ``length``."""

    @F.arrow_udf("array<double>")
    def compute_angles(coordinates: pa.Array, norms: pa.Array) -> pa.Array:
        (points,) = to_padded_matrices(coordinates)
        products = points[:, : pivots.shape[1]] @ pivots[:, : points.shape[1]].T
        angles = np.arccos(
            (products / np.maximum(norms.to_numpy(), 1)[:, None]).clip(-1, 1)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.full(len(points), len(pivots))), angles.ravel()
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    with_angles = vectors.withColumn(
        "angles", compute_angles.asNondeterministic()(_leading_coordinates(), "length")
    )
    return with_angles.selectExpr(
        "*",
        "array_min(angles) AS angle",
        "int(array_position(angles, angle) - 1) AS cell",
    )


def compute_cones(vectors: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the bounding cone's ``radius`` and the maximum vector norm (``longest``) per group and ``cell``."""
    return vectors.groupBy(*group_cols, "cell").agg(
        F.max("angle").alias("radius"), F.max("length").alias("longest")
    )


def inner_product_upper_bound() -> Column:
    """Bound the inner product of any vector in a cone with a query, given its ``length`` and ``angle`` to the pivot."""
    return F.expr(
        f"length * longest * (greatest(cos(greatest(angle - radius, 0)), 0) + {TOLERANCE})"
    )
