"""Partition vectors into cells around k-means centroids, so that each probe scans only a subset of them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.sources.workspace import materialize
from porchlight.vectors.options import CellSearchOptions
from porchlight.vectors.scoring import to_column, to_matrix, normalize_rows
from porchlight.vectors.tiles import MAX_BROADCAST_BYTES

_KMEANS_ITERATIONS = 3
_POWER_ITERATIONS = 8
_ROUTING_BATCH_SIZE = 256


@dataclass(frozen=True)
class Cells:
    """The unit-length centroid and the vector count of each cell."""

    centers: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def route(
        self, probes: DataFrame, search_options: CellSearchOptions, min_members: int = 1
    ) -> DataFrame:
        """Materialize the probes with a ``visits`` column that lists the cells to search.

        These are the nearest cells, extended as needed to cover at least ``min_members`` vectors.
        """
        if not len(self):
            return materialize(
                probes.withColumn("visits", F.array().cast("array<int>"))
            )
        broadcast_centroids = probes.sparkSession.sparkContext.broadcast(self.centers)
        cell_sizes = self.sizes
        nprobe = search_options.visits(len(self))

        def select_cells(similarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ranked_cells = np.argsort(-similarities, axis=1)
            ranked_sizes = cell_sizes[ranked_cells]
            below_minimum = ranked_sizes.cumsum(axis=1) - ranked_sizes < min_members
            is_selected = ((np.arange(len(cell_sizes)) < nprobe) | below_minimum) & (
                ranked_sizes > 0
            )
            return is_selected.sum(axis=1), ranked_cells[is_selected]

        @F.arrow_udf("array<int>")
        def find_probed_cells(embeddings: pa.Array) -> pa.Array:
            selections = map(
                select_cells,
                _iter_centroid_similarities(
                    normalize_rows(to_matrix(embeddings)), broadcast_centroids.value
                ),
            )
            lengths, cell_ids = map(np.concatenate, zip(*selections))
            return pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()).astype(np.int32),
                cell_ids.astype(np.int32),
            )

        return materialize(probes.withColumn("visits", find_probed_cells("embedding")))


EMPTY_CELLS = Cells(np.empty((0, 0), np.float32), np.empty(0, np.int64))


def partition_into_cells(
    vectors: DataFrame, search_options: CellSearchOptions
) -> tuple[Cells, DataFrame]:
    """Fit cells on all rows of a materialized DataFrame, and return the cells and the rows with their ``cell``.

    Cells only need to be compact, not optimal, so a few iterations of spherical k-means are enough.
    """
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not num_vectors:
        return EMPTY_CELLS, vectors.withColumn("cell", F.lit(0))
    if 4 * dimensions * search_options.cells(num_vectors) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"the centers of {search_options.cells(num_vectors)} cells are too large to broadcast; lower cell_factor"
        )
    seeds = (
        _sample_initial_centroids(
            vectors, search_options.cells(num_vectors), num_vectors
        )
        .select("embedding")
        .toArrow()
    )
    centroids = normalize_rows(to_matrix(seeds["embedding"]))
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _update_centroids(vectors, centroids)
    centroids = _order_centroids_by_locality(centroids)
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                normalize_rows(to_matrix(embeddings)), broadcast_centroids.value
            )
        )

    assigned_vectors = materialize(vectors.withColumn("cell", assign_cell("embedding")))
    cell_sizes = np.zeros(len(centroids), np.int64)
    for cell_id, size in assigned_vectors.groupBy("cell").count().collect():
        cell_sizes[cell_id] = size
    return Cells(centroids, cell_sizes), assigned_vectors


def scope_to_assigned_cell(assigned_vectors: DataFrame) -> DataFrame:
    """Prefix ``space`` with ``cell``, so that vectors are only compared within a cell."""
    return assigned_vectors.withColumn("space", F.concat_ws("/", "cell", "space")).drop(
        "cell", "visits"
    )


def explode_probed_cells(routed_probes: DataFrame) -> DataFrame:
    """Return one row per probe and cell in ``visits``, with ``space`` scoped to that cell."""
    return scope_to_assigned_cell(routed_probes.withColumn("cell", F.explode("visits")))


def _sample_initial_centroids(
    vectors: DataFrame, count: int, num_vectors: int
) -> DataFrame:
    """Deterministically sample ``count`` of the ``num_vectors`` rows by hashing their space and position.

    Rows are filtered before the sort, so that no single task has to process the rows of every partition.
    """
    uniform_hash = F.xxhash64("space", "position") / float(2**64) + 0.5
    return (
        vectors.filter(uniform_hash <= (2 * count + 50) / max(num_vectors, 1))
        .orderBy(uniform_hash)
        .limit(count)
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean direction of its assigned vectors, dropping empty clusters."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            assignments = _find_nearest_centroids(
                unit_vectors, broadcast_centroids.value
            )
            order = assignments.argsort()
            cell_ids, offsets = np.unique(assignments[order], return_index=True)
            yield pa.record_batch(
                {
                    "cell": cell_ids,
                    "total": to_column(np.add.reduceat(unit_vectors[order], offsets)),
                }
            )

    cell_sums = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, "cell int, total array<float>")
        .groupBy("cell")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    )
    return normalize_rows(to_matrix(cell_sums.toArrow().sort_by("cell")["total"]))


def _order_centroids_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection along their principal component, so nearby cells get nearby IDs."""
    if len(centroids) <= 2:
        return centroids
    centered = centroids - centroids.mean(axis=0)
    principal_axis = centered[:1]
    for _ in range(_POWER_ITERATIONS):
        principal_axis = normalize_rows(principal_axis @ centered.T @ centered)
    halves = np.array_split(
        centroids[np.argsort(centered @ principal_axis[0], kind="stable")], 2
    )
    return np.concatenate([_order_centroids_by_locality(half) for half in halves])


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for similarities in _iter_centroid_similarities(unit_vectors, centroids)
        ]
    ).astype(np.int32)


def _iter_centroid_similarities(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        chunk @ centroids.T
        for chunk in np.split(
            unit_vectors,
            range(_ROUTING_BATCH_SIZE, len(unit_vectors), _ROUTING_BATCH_SIZE),
        )
    )
