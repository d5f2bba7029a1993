"""Compute medians and edges among points within a radius, without shuffling neighbour pairs.

Space is partitioned into cubic *tiles* a few radii wide. Each point has one home tile and is replicated to the
adjacent tiles within its radius, so a task that receives a tile has every neighbour of the tile's *home points*.
A tile with many home points splits them across *shards*, each of which receives all of the tile's points.

Within a task, home points are processed in grid *cells* much smaller than the radius. Points within range of a
cell's entire bounding box are its *core*, shared by all members. Only *boundary* points are tested per member.

A tile with too many points for one task is a *dense region*, which ``operators.crowds`` handles with joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import AXES, cartesian, chord_km
from stationlake.operators.components import union_components
from stationlake.operators.crowds import DenseRegion, build_dense_region
from stationlake.sources.scratch import materialize

POINTS_PER_TASK = 50_000
HOME_POINTS_PER_TASK = 2_000

_RADII_PER_TILE = 4
_CELLS_PER_RADIUS = 10
_CHUNKS_PER_SHARD = 16
_ROWS_PER_BATCH = 256
# Work grows with a tile's point pairs, so its dates are salted across one task per this many pairs.
_PAIRS_PER_TASK = 1_000_000
_TILE_KEY = [f"tile_{axis}" for axis in AXES]
TASK_KEY = [*_TILE_KEY, "share", "salt"]


class _Tile:
    """One task's data as a matrix, with a row per ``by`` group and a column per point."""

    def __init__(self, rows: pd.DataFrame, by: list[str], reach: float) -> None:
        self.points = pd.factorize(rows.point)[0]
        self.groups = rows.groupby(by).ngroup().to_numpy()
        self.residents = np.flatnonzero(rows.at_home)
        self.reach = reach
        # Store one row per axis, which NumPy processes much faster than one row per point.
        self.places = np.zeros((len(AXES), self.points.max() + 1))
        self.places[:, self.points] = [rows[axis] for axis in AXES]

    def grid(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        grid = np.full((self.groups.max() + 1, self.points.max() + 1), fill_value)
        grid[self.groups, self.points] = values
        return grid

    def _is_within(self, offsets: Iterator[np.ndarray] | np.ndarray) -> np.ndarray:
        return sum(offset**2 for offset in offsets) <= self.reach**2

    def patches(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches per cell: home row indices, core points, boundary points and a row-by-boundary in-range mask."""
        cells = self.places[:, self.points[self.residents]] // (
            self.reach / _CELLS_PER_RADIUS
        )
        order = np.lexsort(cells)
        cell_starts = np.flatnonzero(
            np.diff(cells[:, order], prepend=np.nan).any(axis=0)
        )
        for cell_rows in np.split(self.residents[order], cell_starts)[1:]:
            members, member_idx = np.unique(self.points[cell_rows], return_inverse=True)
            coords = self.places[:, members]
            below = coords.min(axis=1)[:, None] - self.places
            above = self.places - coords.max(axis=1)[:, None]
            in_core = self._is_within(np.minimum(below, above))
            boundary = np.flatnonzero(
                self._is_within(np.maximum(below, above).clip(0)) & ~in_core
            )
            in_range = self._is_within(
                src[:, None] - dst[boundary] for src, dst in zip(coords, self.places)
            )
            for start in range(0, len(cell_rows), _ROWS_PER_BATCH):
                batch = slice(start, start + _ROWS_PER_BATCH)
                yield cell_rows[batch], np.flatnonzero(in_core), boundary, in_range[
                    member_idx[batch]
                ]


def _medians_in_tile(rows: pd.DataFrame, by: list[str], reach: float) -> pd.DataFrame:
    """Compute the neighbour count and median for each home row that has neighbours.

    Core values are sorted once per batch, then trimmed to those that could still be the median
    after the boundary values are added.
    """
    tile = _Tile(rows, by, reach)
    own_values = rows.value.to_numpy()
    values = tile.grid(own_values, np.inf)
    counts = np.zeros(len(rows), np.int64)
    medians = np.zeros(len(rows))
    for batch, core, boundary, in_range in tile.patches():
        groups, group_idx = np.unique(tile.groups[batch], return_inverse=True)
        core_values = np.sort(values[np.ix_(groups, core)])
        core_counts = np.isfinite(core_values).sum(axis=1)[group_idx]
        offset = np.maximum((core_counts - len(boundary)) // 2 - 1, 0)
        trimmed_core = core_values[
            group_idx[:, None],
            offset[:, None]
            + np.arange(min(len(boundary) + 3, len(core) - offset.max())),
        ]
        boundary_values = np.where(
            in_range, values[np.ix_(groups, boundary)][group_idx], np.inf
        )
        candidates = np.sort(np.hstack([trimmed_core, boundary_values]))
        row_idx = np.arange(len(batch))
        counts[batch] = num_neighbours = (
            core_counts + np.isfinite(boundary_values).sum(axis=1) - 1
        )
        for middle in ((num_neighbours - 1) // 2, num_neighbours // 2):
            skip_self = candidates[row_idx, middle - offset] >= own_values[batch]
            medians[batch] += (
                candidates[
                    row_idx, np.minimum(middle + skip_self, num_neighbours) - offset
                ]
                / 2
            )
    return rows[["point", *by, "value"]].assign(neighbours=counts, median=medians)[
        counts > 0
    ]


def _edges_in_tile(rows: pd.DataFrame, by: list[str], reach: float) -> pd.DataFrame:
    """Return edges that connect the neighbouring rows of a tile.

    A cell's members are all within range of each other, so one representative per group is linked
    to every neighbour of any member.
    """
    rows = rows.sort_values("value")
    tile = _Tile(rows, by, reach)
    nodes = rows.value.to_numpy()
    roots = np.arange(len(rows))
    row_lookup = tile.grid(roots, -1)
    for batch, core, boundary, in_range in tile.patches():
        groups, first_idx, group_idx = np.unique(
            tile.groups[batch], return_index=True, return_inverse=True
        )
        reachable = (np.arange(len(groups))[:, None] == group_idx).astype(
            "f4"
        ) @ in_range > 0
        targets = np.hstack(
            [
                row_lookup[np.ix_(groups, core)],
                np.where(reachable, row_lookup[np.ix_(groups, boundary)], -1),
            ]
        )
        roots = union_components(
            roots,
            np.column_stack(
                [batch[first_idx][np.nonzero(targets >= 0)[0]], targets[targets >= 0]]
            ),
        )
    return pd.DataFrame({"one": nodes, "another": nodes[roots]})[nodes != nodes[roots]]


@dataclass(frozen=True)
class Neighbourhoods:
    """Spatial index for fixed-radius neighbour queries, created by ``build_neighbourhoods``.

    The methods expect at most one row per point and ``by`` group. The ``by`` columns must have low
    cardinality, such as dates.
    """

    name: str
    reach: float
    visits: DataFrame
    crowd: DenseRegion | None

    def medians(self, rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
        """Return each row's value with the count and ``median`` of its neighbours in the same ``by`` group.

        Values must be finite. Rows without neighbours are omitted.
        """
        values = rows.selectExpr(f"{self.name} AS point", *by, f"{value_col} AS value")
        schema = f"{values.schema.toDDL()}, neighbours long, median double"
        medians = self._per_tile(values, by, _medians_in_tile, schema)
        if self.crowd:
            medians = medians.unionByName(self.crowd.medians(values, by))
        return medians.withColumnsRenamed({"point": self.name, "value": value_col})

    def links(self, rows: DataFrame, by: Sequence[str], node_col: str) -> DataFrame:
        """Return enough edges between ``node_col`` IDs to connect all neighbouring rows in the same ``by`` group."""
        nodes = rows.selectExpr(f"{self.name} AS point", *by, f"{node_col} AS value")
        edges = self._per_tile(nodes, by, _edges_in_tile, "one long, another long")
        return edges.unionByName(self.crowd.links(nodes, by)) if self.crowd else edges

    def dealt(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Replicate rows, keyed by ``point``, to every task that needs them. ``TASK_KEY`` identifies the task."""
        return rows.join(self.visits, "point").withColumn(
            "salt", F.pmod(F.xxhash64(*by), "salts")
        )

    def _per_tile(
        self, rows: DataFrame, by: Sequence[str], func: Callable, schema: str
    ) -> DataFrame:
        by, reach = list(by), self.reach
        return (
            self.dealt(rows, by)
            .groupBy(*TASK_KEY)
            .applyInPandas(lambda pdf: func(pdf, by, reach), schema)
        )


def _replicate_to_tiles(points: DataFrame, reach: float) -> DataFrame:
    """Replicate each point to every tile within ``reach``, at most two per axis."""
    tile_size = _RADII_PER_TILE * reach
    is_home = F.lit(True)
    for axis, tile_col in zip(AXES, _TILE_KEY):
        first, home, last = (
            F.floor((F.col(axis) + shift) / tile_size) for shift in (-reach, 0, reach)
        )
        points = points.withColumn(tile_col, F.explode(F.sequence(first, last)))
        is_home &= F.col(tile_col) == home
    return points.withColumn("at_home", is_home)


def _replicate_to_shards(
    tile_points: DataFrame, reach: float, residents_per_task: int
) -> DataFrame:
    """Replicate each row to every shard of its tile, assigning each home point to exactly one shard.

    Points in the same cell get the same home shard unless the cell is large.
    """
    cell_key = [F.floor(F.col(axis) / (reach / _CELLS_PER_RADIUS)) for axis in AXES]
    num_chunks = F.ceil(
        F.count("*").over(Window.partitionBy(*_TILE_KEY, *cell_key))
        * _CHUNKS_PER_SHARD
        / residents_per_task
    )
    return (
        tile_points.withColumn(
            "home",
            F.pmod(
                F.xxhash64(*cell_key, F.pmod(F.xxhash64("point"), num_chunks)), "shares"
            ),
        )
        .withColumn("share", F.expr("explode(sequence(0L, shares - 1))"))
        .withColumn("at_home", F.expr("at_home AND share = home"))
        .drop("home", "shares")
    )


def build_neighbourhoods(
    points: DataFrame,
    id_col: str,
    radius_km: float,
    points_per_task: int = POINTS_PER_TASK,
    residents_per_task: int = HOME_POINTS_PER_TASK,
) -> Neighbourhoods:
    """Build neighbourhoods by great-circle distance for points with ``lat``, ``lon`` and a unique ``id_col``."""
    reach = chord_km(radius_km)
    positions = points.select(
        F.col(id_col).alias("point"),
        cartesian(F.col("lat"), F.col("lon")).alias("place"),
    )
    tile_points = materialize(
        _replicate_to_tiles(positions.select("point", "place.*"), reach), "visits"
    )
    tiles = tile_points.groupBy(*_TILE_KEY).agg(
        F.count("*").alias("points"), F.count_if("at_home").alias("residents")
    )
    tiles = tiles.where("residents > 0")
    is_dense = F.col("points") > points_per_task
    dense_region = (
        None
        if tiles.where(is_dense).isEmpty()
        else build_dense_region(
            tile_points.join(tiles.where(is_dense), _TILE_KEY), reach
        )
    )
    num_salts = F.ceil(F.col("points") ** 2 / _PAIRS_PER_TASK).alias("salts")
    num_shards = F.ceil(F.col("residents") / residents_per_task).alias("shares")
    sparse_points = tile_points.join(
        tiles.where(~is_dense).select(*_TILE_KEY, num_salts, num_shards), _TILE_KEY
    )
    return Neighbourhoods(
        id_col,
        reach,
        materialize(
            _replicate_to_shards(sparse_points, reach, residents_per_task), "visits"
        ),
        dense_region,
    )
