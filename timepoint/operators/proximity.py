"""Connect points within a distance threshold, avoiding all-pairs comparisons in dense areas.

Space is divided into cubic grid cells whose diagonal equals the threshold, so all points in a cell are connected.
Connecting two nearby cells then takes just one pair of points within the threshold. Bounding boxes prune most cell
pairs, and anchor points confirm most of the rest. Sparse pairs are compared point by point, and the remaining dense
pairs are subdivided until one of those cases applies.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    shiftright,
    struct,
)

from timepoint.functions.geo import to_cartesian, chord_length
from timepoint.operators.reshape import union_tables
from timepoint.sources.scratch import materialize

_AXES = ("x", "y", "z")

# Matching points are at most two cells apart on each axis. That five-cell range spans two four-cell blocks.
_MAX_CELL_OFFSET = 2
_BLOCK_BITS = 2


def build_proximity_edges(
    locations: DataFrame,
    key: str,
    lat: str,
    lon: str,
    radius_metres: float,
    max_comparisons: int = 4096,
) -> DataFrame:
    """Build edges (a, b) with the same connected components as linking all points within ``radius_metres``.

    Every key appears in the result. Two boxes are compared point by point only if that takes at most
    ``max_comparisons`` comparisons.
    """
    max_distance = chord_length(radius_metres)
    cell_size = max_distance / math.sqrt(3) * (1 - 1e-9)
    points = _assign_boxes(
        locations.select(col(key).alias("id"), *to_cartesian(lat, lon)), cell_size
    )
    cells = materialize(_summarize_boxes(points))
    edge_dfs = [
        points.join(cells, "box").select(
            col("id").alias("a"), col("anchor.id").alias("b")
        )
    ]

    is_anchor_match = (
        _distance_squared("left.anchor", "right.anchor") <= max_distance**2
    )
    is_sparse = col("left.n").cast("double") * col("right.n") <= max_comparisons
    pairs = _find_nearby_cell_pairs(cells)
    for depth in count(1):
        pairs = materialize(pairs.filter(_gap_squared() <= max_distance**2))
        point_matches = _compare_points(
            pairs.filter(~is_anchor_match & is_sparse), points, max_distance
        )
        matched_pairs = (
            pairs.filter(is_anchor_match).select("a", "b").unionByName(point_matches)
        )
        edge_dfs.append(matched_pairs)
        dense_pairs = pairs.filter(~is_anchor_match & ~is_sparse)
        if dense_pairs.isEmpty():
            break
        dense_pairs = dense_pairs.join(matched_pairs, ["a", "b"], "anti")
        unresolved_boxes = dense_pairs.select(
            explode(array("left.box", "right.box")).alias("box")
        ).distinct()
        points = materialize(
            _assign_boxes(
                points.join(unresolved_boxes, "box", "semi"), cell_size / 2**depth
            )
        )
        pairs = _split_box_pairs(dense_pairs, _summarize_boxes(points))
    return union_tables(edge_dfs)


def _assign_boxes(points: DataFrame, box_size: float) -> DataFrame:
    return points.withColumn(
        "box", struct(*(floor(col(axis) / box_size).alias(axis) for axis in _AXES))
    )


def _summarize_boxes(points: DataFrame) -> DataFrame:
    return points.groupBy("box").agg(
        F.count("*").alias("n"),
        F.min(struct("id", *_AXES)).alias("anchor"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )


def _parent_box(bits: int) -> Column:
    return struct(*(shiftright(f"box.{axis}", bits).alias(axis) for axis in _AXES))


def _find_nearby_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return candidate cell pairs, keyed by anchor ID. A block has at most 64 cells, regardless of point density."""
    left = cells.select("box", struct("*").alias("left"))
    for axis in _AXES:
        first_block = shiftright(col(f"box.{axis}") - _MAX_CELL_OFFSET, _BLOCK_BITS)
        left = left.withColumn(axis, explode(array(first_block, first_block + 1)))
    right = cells.select(
        _parent_box(_BLOCK_BITS).alias("block"), struct("*").alias("right")
    ).select("block.*", "right")
    return (
        left.join(right, list(_AXES))
        .select(
            col("left.anchor.id").alias("a"),
            col("right.anchor.id").alias("b"),
            "left",
            "right",
        )
        .filter(col("a") < col("b"))
    )


def _split_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace each pair of boxes with all pairs of their non-empty child boxes."""
    for side in ("left", "right"):
        children = child_boxes.select(
            _parent_box(1).alias("whole"), struct("*").alias(side)
        )
        pairs = (
            pairs.withColumn("whole", col(f"{side}.box"))
            .drop(side)
            .join(children, "whole")
            .drop("whole")
        )
    return pairs


def _compare_points(
    pairs: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    for side in ("left", "right"):
        box_points = points.select("box", struct(*_AXES).alias(f"{side}_point"))
        pairs = pairs.withColumn("box", col(f"{side}.box")).join(box_points, "box")
    return (
        pairs.filter(_distance_squared("left_point", "right_point") <= max_distance**2)
        .select("a", "b")
        .distinct()
    )


def _distance_squared(left_col: str, right_col: str) -> Column:
    deltas = [col(f"{left_col}.{axis}") - col(f"{right_col}.{axis}") for axis in _AXES]
    return sum(delta * delta for delta in deltas)


def _gap_squared() -> Column:
    gaps = [
        greatest(
            col(f"left.low.{axis}") - col(f"right.high.{axis}"),
            col(f"right.low.{axis}") - col(f"left.high.{axis}"),
            lit(0.0),
        )
        for axis in _AXES
    ]
    return sum(gap * gap for gap in gaps)
