"""Neighbour medians and edges for regions too dense for one task to hold all points within the search radius.

Points are bucketed into grid cells (``patch``) much smaller than the radius. Points within the radius of a
cell's entire bounding box form its *core*, which is computed once and shared by all its members. Only
*boundary* points (``rim``), which may be in range of just some members, are tested against each member.

The number of cells within the radius is geometrically bounded, so the cost is linear for points that are
co-located or within one radius of each other. Only the thin boundary regions cost more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import AXES, EARTH_RADIUS_KM
from stationlake.operators.merge import salted_join
from stationlake.operators.sequences import with_ranks
from stationlake.sources.scratch import materialize

CELLS_PER_RADIUS = 20


def _cell_id(cell_size: float) -> Column:
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cell_size) + 2
    return F.expr(
        " + ".join(
            f"floor(place.{axis} / {cell_size}D) * {cells_per_axis**n}L"
            for n, axis in enumerate(AXES)
        )
    )


def _is_within(offset_template: str, radius: float) -> Column:
    """Test whether the vector given by ``offset_template`` for each ``{axis}`` has length at most ``radius``."""
    offsets = [offset_template.format(axis=axis) for axis in AXES]
    return (
        F.expr(" + ".join(f"({offset}) * ({offset})" for offset in offsets))
        <= radius**2
    )


def _bounding_box_corner(agg_name: str) -> Column:
    return F.struct(*(F.expr(f"{agg_name}(place.{axis}) AS {axis}") for axis in AXES))


def _find_candidate_points(
    members_df: DataFrame, points_df: DataFrame, radius: float
) -> DataFrame:
    """Pair each cell with the points within ``radius`` of any part of its bounding box, joining on a coarser grid."""
    block_cols = [f"block_{axis}" for axis in AXES]
    block_size = f"{2 * radius}D"
    boxes_df = members_df.groupBy("patch").agg(
        _bounding_box_corner("min").alias("low"),
        _bounding_box_corner("max").alias("high"),
    )
    for axis, block_col in zip(AXES, block_cols):
        block_range = f"sequence(floor((low.{axis} - {radius}D) / {block_size}), floor((high.{axis} + {radius}D) / {block_size}))"
        boxes_df = boxes_df.withColumn(block_col, F.explode(F.expr(block_range)))
        points_df = points_df.withColumn(
            block_col, F.expr(f"floor(there.{axis} / {block_size})")
        )
    is_candidate = _is_within(
        "greatest(low.{axis} - there.{axis}, there.{axis} - high.{axis}, 0)", radius
    )
    is_core = _is_within(
        "greatest(there.{axis} - low.{axis}, high.{axis} - there.{axis})", radius
    )
    candidates_df = salted_join(points_df, boxes_df, block_cols).filter(is_candidate)
    return candidates_df.select("patch", "other", "there", is_core.alias("in_core"))


@dataclass(frozen=True)
class DenseRegion:
    """Grid cells and their candidate neighbours. Methods take rows of ``point``, ``group_cols`` and ``value``."""

    reach: float
    members: DataFrame
    reached: DataFrame

    def medians(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the neighbour count (``neighbours``) and ``median`` value for each member row that has neighbours.

        Trimming the same number of values from both tails preserves the median. Each core is therefore
        trimmed to the few middle values that could still be the median once boundary points are added,
        and only those are joined to the members. Each member then excludes its own value.
        """
        member_values_df = df.withColumnRenamed("value", "own").join(
            self.members, "point"
        )
        neighbours_df = df.withColumnsRenamed({"point": "other", "value": "theirs"})
        counts_df = materialize(
            self._cores()
            .join(neighbours_df, "other")
            .groupBy("patch", *group_cols, "theirs")
            .count(),
            "cores",
        )
        boundary_sizes_df = self.reached.groupBy("patch").agg(
            F.count_if(~F.col("in_core")).alias("rim")
        )
        trimmed_df = (
            with_ranks(
                counts_df,
                ["patch", *group_cols],
                "theirs",
                F.floor(F.asinh("theirs") * 16),
            )
            .join(boundary_sizes_df, "patch")
            .withColumn("cut", F.expr("greatest((size - rim) div 2 - 1, 0)"))
            .withColumn(
                "weight",
                F.expr("least(below + count, size - cut) - greatest(below, cut)"),
            )
            .filter("weight > 0")
        )
        is_own_value = "(own >= theirs OR below <= cut) AND (own <= theirs OR below + count >= size - cut)"
        common_cols = ["point", *group_cols, "own AS value", "theirs"]
        joined_df = salted_join(member_values_df, trimmed_df, ["patch", *group_cols])
        core_df = joined_df.selectExpr(
            *common_cols, f"weight - int({is_own_value}) AS weight", "cut"
        )
        boundary_df = (
            self._rim_pairs()
            .join(neighbours_df, "other")
            .join(member_values_df, ["point", *group_cols])
        )
        return (
            core_df.unionByName(
                boundary_df.selectExpr(*common_cols, "1 AS weight", "0 AS cut")
            )
            .filter("weight > 0")
            .groupBy("point", *group_cols, "value")
            .agg(
                F.expr("sum(weight) + 2 * max(cut) AS neighbours"),
                F.expr("percentile(theirs, 0.5, weight) AS median"),
            )
        )

    def links(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return enough edges between values (``one``, ``another``) to connect each member's rows to its neighbours.

        All members of a cell are within the radius of each other, so the core is linked to one representative.
        """
        src_df = df.withColumnRenamed("value", "one")
        dst_df = df.withColumnsRenamed({"point": "other", "value": "another"})
        representatives_df = (
            src_df.join(self.members, "point")
            .groupBy("patch", *group_cols)
            .agg(F.min("one").alias("one"))
        )
        core_edges_df = (
            self._cores()
            .join(dst_df, "other")
            .join(representatives_df, ["patch", *group_cols])
        )
        boundary_edges_df = (
            self._rim_pairs().join(dst_df, "other").join(src_df, ["point", *group_cols])
        )
        return core_edges_df.select("one", "another").union(
            boundary_edges_df.select("one", "another")
        )

    def _cores(self) -> DataFrame:
        return self.reached.filter("in_core").select("patch", "other")

    def _rim_pairs(self) -> DataFrame:
        pairs_df = salted_join(
            self.members, self.reached.filter("NOT in_core"), ["patch"]
        )
        return pairs_df.filter(
            _is_within("place.{axis} - there.{axis}", self.reach)
        ).select("point", "other")


def build_dense_region(points_df: DataFrame, radius: float) -> DenseRegion:
    """Build a dense region from the ``at_home`` points. ``points_df`` must also include all their neighbours."""
    positions_df = points_df.withColumn("place", F.struct(*AXES))
    local_points_df = positions_df.filter("at_home").select("point", "place")
    members_df = materialize(
        local_points_df.withColumn("patch", _cell_id(radius / CELLS_PER_RADIUS)),
        "members",
    )
    distinct_points_df = positions_df.selectExpr(
        "point AS other", "place AS there"
    ).distinct()
    # A small input has few partitions but fans out to many rows here, so rebalance before the next join.
    return DenseRegion(
        radius,
        members_df,
        materialize(
            _find_candidate_points(members_df, distinct_points_df, radius).hint(
                "rebalance"
            ),
            "reached",
        ),
    )
