"""All-pairs cosine similarity search over tiles of embeddings, pruning on the leading principal components first."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import quoted_col
from tallyhouse.llm.links import (
    assign_row_components,
    compare_tiles,
    connected_components,
    with_components,
    with_link_counts,
)
from tallyhouse.llm.workers import add_library_to_worker_path
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.storage.scratch import keep, materialize, work_folder

BLOCK_ROWS = 512
PRUNING_STAGES = 4
SLABS_PER_RADIUS = 3
MIN_RADIUS = 0.01
ELEMENTS_PER_TILE = 4 << 20


@dataclass(frozen=True)
class _Tile:
    """Vectors prepared for comparison. Each stage holds a slice of coordinates, then the norm of all later ones."""

    vectors: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, axes: np.ndarray) -> "_Tile":
        vectors = _to_scaled_matrix(table["vector"].combine_chunks())
        norms = np.linalg.norm(vectors, axis=1)
        rotated = (
            vectors @ axes if len(axes) == vectors.shape[1] else vectors
        ) / norms[:, None]
        width = math.ceil(vectors.shape[1] / PRUNING_STAGES)
        stages = [
            np.column_stack(
                [
                    rotated[:, start : start + width],
                    np.linalg.norm(rotated[:, start + width :], axis=1),
                ]
            )
            for start in range(0, vectors.shape[1], width)
        ]
        return cls(vectors, norms, [stage.astype(np.float32) for stage in stages])


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    tile_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster embeddings by cosine similarity, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with similarity at or above ``threshold``. ``component_id`` is the smallest id
    in the connected component, and ``kept`` is true when it equals the row's id. The result is exact: upper bounds
    only prune pairs that cannot reach the threshold, and the remaining candidates are verified in double precision.

    Identical vectors are deduplicated first. The distinct vectors are partitioned into slabs along the first principal
    component, then into tiles of about ``tile_rows`` rows; slabs too far apart are never compared. For each tile pair,
    dot products are accumulated in stages in principal component order, and a pair is pruned once its partial sum plus
    the product of the residual norms is below the threshold. Memory per task is bounded, but runtime is quadratic in
    the number of vectors in nearby slabs.

    Vectors that are null, empty, all zero or contain a null or non-finite element have no links, and vectors of
    different dimensions are never linked. Duplicate rows link to each other and get identical results. A null id is
    never used as ``component_id`` if the component has a non-null id. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1 or tile_rows < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and tile_rows positive"
        )
    add_library_to_worker_path(embeddings.sparkSession)
    vector = quoted_col(vector_col).cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    key = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
        ),
    )
    keyed_df = embeddings.select(
        quoted_col(id_col).alias("id"), key.alias("key"), vector.alias("vector")
    )

    with work_folder(embeddings.sparkSession):
        agg_exprs = (
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        distinct_df = (
            keyed_df.where(F.col("key").isNotNull()).groupBy("key").agg(*agg_exprs)
        )
        nodes = materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
        )
        axes = principal_axes(nodes.select("vector"))
        tile_assignments = _assign_tile_pairs(nodes, axes, threshold, tile_rows)
        links = compare_tiles(
            tile_assignments,
            lambda left, right: find_similar_pairs(left, right, axes, threshold),
        )
        link_counts = with_link_counts(nodes.drop("vector"), links)
        node_components = keep(
            with_components(link_counts, connected_components(links)), "vector-classes"
        )

    clustered_df = assign_row_components(
        keyed_df.drop("vector"), node_components
    ).fillna(0, "n_links")
    is_representative = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return clustered_df.select(
        F.col("id").alias(id_col), "n_links", "component_id", is_representative
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors, as columns in descending eigenvalue order.

    Only vectors of the most common dimension are used. They are not centered, so rotating them onto the axes
    preserves cosine similarity.
    """
    most_common = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.eye(1)
    dim = most_common.length

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"])
            total += unit_vectors.T @ unit_vectors
        if total.any():
            yield pa.record_batch(
                {"cell": np.arange(total.size), "moment": total.ravel()}
            )

    partial_sums = vectors.where(F.size("vector") == dim).mapInArrow(
        compute_second_moments, "cell long, moment double"
    )
    moments = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(moments["moment"].to_numpy().reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    )


def find_similar_pairs(
    left: pa.Table, right: pa.Table, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare two tiles block by block, yielding the row indices of pairs that meet the cosine similarity threshold."""
    left_tile = _Tile.of(left, axes)
    right_tile = left_tile if right is left else _Tile.of(right, axes)
    for row_start in range(0, len(left), BLOCK_ROWS):
        for col_start in range(
            row_start if right is left else 0, len(right), BLOCK_ROWS
        ):
            rows = np.arange(row_start, min(row_start + BLOCK_ROWS, len(left)))
            columns = np.arange(col_start, min(col_start + BLOCK_ROWS, len(right)))
            yield _block_pairs(left_tile, right_tile, rows, columns, threshold)


def _block_pairs(
    left: _Tile, right: _Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs in one block, pruning rows and columns with no candidates after each stage of dimensions."""
    # The bounds are float32, so lower the cutoff by more than their worst-case rounding error.
    cutoff = threshold - 4 * np.finfo(np.float32).eps * (
        left.vectors.shape[1] + PRUNING_STAGES
    )
    partial_dots = None
    for left_stage, right_stage in zip(left.stages, right.stages):
        a, b = left_stage[rows], right_stage[columns]
        upper_bound = a @ b.T if partial_dots is None else partial_dots + a @ b.T
        is_candidate = upper_bound >= cutoff
        if left is right and rows[-1] >= columns[0]:
            is_candidate &= rows[:, None] < columns
        active_rows = np.flatnonzero(is_candidate.any(axis=1))
        active_cols = np.flatnonzero(is_candidate.any(axis=0))
        rows = rows[active_rows]
        columns = columns[active_cols]
        if not len(rows):
            return rows, columns
        partial_dots = upper_bound[np.ix_(active_rows, active_cols)] - np.outer(
            a[active_rows, -1], b[active_cols, -1]
        )

    cosines = (
        left.vectors[rows]
        @ right.vectors[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    i, j = np.nonzero(
        (cosines >= threshold) & is_candidate[np.ix_(active_rows, active_cols)]
    )
    return rows[i], columns[j]


def _assign_tile_pairs(
    nodes: DataFrame, axes: np.ndarray, threshold: float, tile_rows: int
) -> DataFrame:
    """Assign each node to a ``tile`` and replicate it for every ``partner`` tile within the search radius."""

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        matching_indices = np.flatnonzero(
            vectors.value_lengths().to_numpy() == len(axes)
        )
        projections = np.zeros(len(vectors))
        if len(matching_indices):
            projections[matching_indices] = (
                _to_unit_vectors(vectors.take(matching_indices)) @ axes[:, 0]
            )
        return pa.array(projections)

    # The Euclidean distance between two linked unit vectors bounds their difference along any axis.
    radius = max(math.sqrt(2 - 2 * threshold), MIN_RADIUS) + 1e-6
    slab = F.floor(
        project_onto_first_axis("vector") / (radius / SLABS_PER_RADIUS)
    ).alias("slab")
    bucketed = materialize(
        nodes.select(
            "node", "copies", "vector", F.size("vector").alias("length"), slab
        ),
        "slabs",
    )
    n_tiles = F.ceil(
        F.count("*")
        / F.least(F.lit(tile_rows), F.ceil(ELEMENTS_PER_TILE / F.col("length")))
    )
    slabs = broadcast_if_small(
        materialize(
            bucketed.groupBy("length", "slab").agg(n_tiles.alias("parts")), "slab-sizes"
        )
    )

    tile = F.xxhash64("length", "slab", F.pmod(F.xxhash64("node"), "parts")).alias(
        "tile"
    )
    neighbor = F.explode(
        F.sequence(F.col("slab") - SLABS_PER_RADIUS, F.col("slab") + SLABS_PER_RADIUS)
    ).alias("slab")
    tiled = bucketed.join(slabs, ["length", "slab"]).select(
        "node", "copies", "vector", "length", tile, neighbor
    )
    pairs = tiled.join(slabs, ["length", "slab"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return pairs.select(
        "node",
        "copies",
        "vector",
        "tile",
        F.xxhash64("length", "slab", "part").alias("partner"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
