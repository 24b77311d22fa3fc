"""Radius and nearest-neighbour self-joins that avoid a cross join.

*Points* are materialized rows with the array column ``features`` and an integer ``doc_id``. A bounded sample
determines the cell boundaries. Spark shuffles each point to its home cell and replicates it as a query to the
cells within its search radius. The sample affects only load balancing, never the result of an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, size, xxhash64
from pyspark.sql.types import StructType

from footfall.functions.vectors import round_distance
from footfall.operators.blocks import (
    DISTANCE_TOLERANCE,
    QUERY_BATCH_SIZE,
    find_k_nearest,
    neighbour_bounds,
    find_pairs_within_radius,
)
from footfall.operators.cells import KDTree, as_matrix
from footfall.session import get_shuffle_partitions

MIN_CELL_POINTS = 256
MAX_CELL_VALUES = 250_000
CELLS_PER_TASK = 4
SAMPLE_PER_CELL = 32
MIN_SAMPLE_POINTS = 256
MAX_SAMPLE_VALUES = 8_000_000
CANDIDATE_SCHEMA = "doc_id BIGINT, neighbour_id BIGINT, distance DOUBLE"

ArrowData = pa.Table | pa.RecordBatch


@dataclass(frozen=True)
class SpatialIndex:
    """A k-d tree that partitions points into cells by their coordinates on the given axes.

    A bounded sample limits the number of splits. If the resulting leaves are too large, each is hash-partitioned
    into ``parts`` cells, and queries are replicated to all of them.
    """

    cells: KDTree
    axes: np.ndarray
    parts: int

    @classmethod
    def fit(
        cls, points: DataFrame, rotate: bool, cell_points: int | None = None
    ) -> SpatialIndex | None:
        """Build the index, or return None if there are no points; ``rotate`` uses the data's principal axes."""
        n, dimensions = points.agg(count("*"), F.max(size("features"))).first()
        if not n:
            return None
        if cell_points is None:
            balanced_size = n / (
                CELLS_PER_TASK * get_shuffle_partitions(points.sparkSession)
            )
            cell_points = min(
                max(balanced_size, MIN_CELL_POINTS), MAX_CELL_VALUES / dimensions
            )
        sample_size = min(
            max(SAMPLE_PER_CELL * n / cell_points, MIN_SAMPLE_POINTS),
            MAX_SAMPLE_VALUES / dimensions,
        )
        is_sampled = (
            pmod(xxhash64("features", "doc_id"), math.ceil(n / sample_size)) == 0
        )
        sample = (
            points.filter(is_sampled)
            .select("doc_id", "features")
            .toArrow()
            .sort_by("doc_id")
        )

        features = as_matrix(sample["features"])
        centred = features - features.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred)[1] if rotate else np.eye(dimensions)
        leaf_size = max(
            cell_points * len(sample) / n, min(cell_points, SAMPLE_PER_CELL / 2)
        )
        parts = max(round(leaf_size * n / len(sample) / cell_points), 1)
        return cls(KDTree.fit(_coordinates(sample, axes), leaf_size), axes, parts)

    def vectors(self, points: ArrowData) -> np.ndarray:
        """Project the points' features onto the index axes. Rotation preserves Euclidean distances."""
        return _rotate_features(points, self.axes)

    def home(self, points: ArrowData) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        part = (_hash_ids(points) * self.parts).astype(np.int64) % self.parts
        return (
            self.cells.home(_coordinates(points, self.axes)) * self.parts + part
        ).astype(np.int32)

    def visits(
        self, points: ArrowData, radii: np.ndarray, norm: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the cells within each row's search radius."""
        rows, cells = self.cells.within(
            _coordinates(points, self.axes), radii + DISTANCE_TOLERANCE, norm
        )
        cells = cells[:, None] * self.parts + np.arange(self.parts)
        return rows.repeat(self.parts), cells.ravel().astype(np.int32)

    def settle(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each point's home cell."""

        def add_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("cell", pa.array(self.home(batch)))
                for batch in batches
            )

        return points.mapInArrow(add_cell, _extend_schema(points.schema, "cell INT"))


def pairs_within(
    points: DataFrame,
    radius: float,
    cell_points: int | None = None,
    shared_ids: bool = False,
) -> DataFrame:
    """Find all pairs of points within a Manhattan radius: the structs ``a`` and ``b``, and ``distance``.

    ``a`` has the lower ``doc_id``; points with the same id are not paired. If many points share ids, pass
    ``shared_ids`` to avoid replicating a point to cells that contain no higher id.
    """
    point_schema = points.drop("features").schema
    schema = (
        StructType()
        .add("a", point_schema)
        .add("b", point_schema)
        .add("distance", "double")
    )
    index = SpatialIndex.fit(points, rotate=False, cell_points=cell_points)
    if index is None:
        return points.sparkSession.createDataFrame([], schema)
    max_id_by_cell = np.full(len(index.cells.cut) * index.parts, np.iinfo(np.int64).max)
    if shared_ids:
        for cell, doc_id in (
            index.settle(points).groupBy("cell").agg(F.max("doc_id")).collect()
        ):
            max_id_by_cell[cell] = doc_id

    def replicate_to_cells(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = index.visits(batch, np.full(len(batch), radius), norm=1)
            is_home_cell = cells == index.home(batch)[rows]
            keep_mask = is_home_cell | (
                batch["doc_id"].to_numpy()[rows] < max_id_by_cell[cells]
            )
            replicas = batch.take(rows[keep_mask]).append_column(
                "cell", pa.array(cells[keep_mask])
            )
            yield replicas.append_column("at_home", pa.array(is_home_cell[keep_mask]))

    def find_pairs_in_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_table = pa.Table.from_batches(batches)
        point_structs = (
            cell_table.select(point_schema.names).to_struct_array().combine_chunks()
        )
        home_rows = np.flatnonzero(cell_table["at_home"].to_numpy())
        for a, b, distances in find_pairs_within_radius(
            index.vectors(cell_table),
            cell_table["doc_id"].to_numpy(),
            home_rows,
            radius,
        ):
            yield pa.record_batch(
                [point_structs.take(a), point_structs.take(b), distances],
                names=schema.names,
            )

    replicated = points.mapInArrow(
        replicate_to_cells, _extend_schema(points.schema, "cell INT, at_home BOOLEAN")
    )
    return (
        _group_by_cell(replicated)
        .applyInArrow(find_pairs_in_cell, schema)
        .filter(round_distance("distance") <= radius)
    )


def nearest_candidates(
    points: DataFrame, k: int, thoroughness: float = 1.0, cell_points: int | None = None
) -> DataFrame:
    """Return candidates ``doc_id, neighbour_id, distance`` that include each query's ``k`` nearest neighbours.

    Queries are the points with ``asks`` set. Distances are Euclidean, and a point is its own neighbour.
    The ``k`` nearest neighbours in a query's home cell give an upper bound on the search radius, and every
    cell within that bound is then searched. ``thoroughness`` below 1 scales the radius down and may miss neighbours.
    """
    index = SpatialIndex.fit(points, rotate=True, cell_points=cell_points)
    if index is None:
        return points.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_table = (
            pa.Table.from_batches(batches).drop_columns("cell").sort_by("doc_id")
        )
        with_bounds = cell_table.append_column(
            "bound", [neighbour_bounds(index.vectors(cell_table), k)]
        )
        for queries in with_bounds.filter(with_bounds["asks"]).to_batches(
            QUERY_BATCH_SIZE
        ):
            if len(queries):
                rows, cells = index.visits(
                    queries, thoroughness * queries["bound"].to_numpy(), norm=2
                )
                yield queries.take(rows).append_column("cell", pa.array(cells))

    def search_cell(queries: pa.Table, cell_table: pa.Table) -> pa.Table:
        if not len(queries) or not len(cell_table):
            return pa.table({})
        cell_table = cell_table.sort_by("doc_id")
        bounds = queries["bound"].to_numpy()
        a, b, _ = find_k_nearest(
            index.vectors(queries), bounds, index.vectors(cell_table), k, thoroughness
        )
        distances = np.linalg.norm(
            as_matrix(queries["features"])[a] - as_matrix(cell_table["features"])[b],
            axis=1,
        )
        ids = {
            "doc_id": queries["doc_id"].take(a),
            "neighbour_id": cell_table["doc_id"].take(b),
        }
        return pa.table({**ids, "distance": distances})

    indexed_points = index.settle(points)
    routed_queries = _group_by_cell(indexed_points).applyInArrow(
        route_queries, _extend_schema(points.schema, "bound DOUBLE, cell INT")
    )
    return (
        _group_by_cell(routed_queries)
        .cogroup(_group_by_cell(indexed_points))
        .applyInArrow(search_cell, CANDIDATE_SCHEMA)
    )


def _rotate_features(points: ArrowData, axes: np.ndarray) -> np.ndarray:
    """Project features onto ``axes``. Unlike BLAS, einsum ignores row position, so equal vectors stay equal."""
    return np.einsum("ij,jk->ik", as_matrix(points["features"]), axes)


def _coordinates(points: ArrowData, axes: np.ndarray) -> np.ndarray:
    """Return the rotated features plus a tiny coordinate hashed from the id, so the tree can split equal vectors."""
    return np.column_stack(
        [_rotate_features(points, axes), _hash_ids(points) * DISTANCE_TOLERANCE / 100]
    )


def _hash_ids(points: ArrowData) -> np.ndarray:
    """Hash each id to a float between 0 and 1, using Fibonacci hashing to spread out consecutive ids."""
    return (
        points["doc_id"].to_numpy().astype(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
        / 2.0**64
    )


def _extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def _group_by_cell(df: DataFrame) -> GroupedData:
    """Group by cell, assigning cells to partitions round-robin; hashing so few keys would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "cell").groupBy(
        "cell"
    )
