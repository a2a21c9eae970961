"""Route shape segments, spatial joins and point-to-shape distances.

Points are rows with `shape_id`, `latitude` and `longitude` columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    struct,
)

from stopclock.functions.geo import (
    METRES_PER_DEGREE,
    Point,
    Projection,
    haversine_distance_m,
    is_valid_point,
    point,
    project_on_segment,
)
from stopclock.operators.keys import prevent_broadcast
from stopclock.operators.series import (
    Series,
    build_sequence_series,
    previous_non_null,
    sum_before,
)
from stopclock.scratch import stash

ON_ROUTE_TOLERANCE_M = 150

_CELL_DEGREES = 0.005
_CELLS_PER_BOX = 4


def _build_shape_series(shapes: DataFrame) -> Series:
    return build_sequence_series(shapes, "shape_id", "shape_pt_sequence")


def build_shape_segments(shapes: DataFrame) -> DataFrame:
    """Build the line segment ending at each shape point. The first segment of a shape has zero length."""
    endpoints = shapes.selectExpr(
        "shape_id",
        "shape_pt_sequence",
        "shape_pt_lat AS to_lat",
        "shape_pt_lon AS to_lon",
    )
    segments = _build_shape_series(shapes).annotate(
        endpoints,
        from_lat=previous_non_null("to_lat"),
        from_lon=previous_non_null("to_lon"),
    )
    return segments.withColumns(
        {
            f"from_{axis}": coalesce(f"from_{axis}", f"to_{axis}")
            for axis in ("lat", "lon")
        }
    )


def build_measured_segments(shapes: DataFrame) -> DataFrame:
    """Build shape segments with their `length_m` and the cumulative length of preceding segments as `start_m`."""
    length_m = haversine_distance_m(
        point("from_lat", "from_lon"), point("to_lat", "to_lon")
    )
    segments = build_shape_segments(shapes).withColumn("length_m", length_m)
    return _build_shape_series(shapes).annotate(
        segments, start_m=sum_before("length_m")
    )


def project_onto_segment() -> Projection:
    """Project each row's point onto its joined segment."""
    return project_on_segment(
        point("latitude", "longitude"),
        point("from_lat", "from_lon"),
        point("to_lat", "to_lon"),
    )


def _grid_cell_index(degrees: Column) -> Column:
    return floor(degrees / _CELL_DEGREES)


def _explode_to_grid_cells(segments: DataFrame, buffer_m: float) -> DataFrame:
    """Explode each segment to every grid cell within `buffer_m` of it. The result may contain duplicates.

    Segments are split into cell-sized steps, so the cell count scales with length rather than bounding box area.
    """

    def interpolate_step_endpoints(axis: str) -> list[Column]:
        return [
            expr(
                f"from_{axis} + (to_{axis} - from_{axis}) * (step + {offset}) / nb_steps"
            )
            for offset in (0, 1)
        ]

    def explode_cell_indices(axis: str, buffer_degrees: Column | float) -> Column:
        endpoints = interpolate_step_endpoints(axis)
        return explode(
            sequence(
                _grid_cell_index(least(*endpoints) - buffer_degrees),
                _grid_cell_index(greatest(*endpoints) + buffer_degrees),
            )
        )

    lat_buffer = buffer_m / METRES_PER_DEGREE
    max_abs_lat = least(
        F.abs(interpolate_step_endpoints("lat")[0]) + _CELL_DEGREES + lat_buffer,
        lit(90),
    )
    lon_buffer = least(lat_buffer / cos(radians(max_abs_lat)), lit(360))
    return (
        segments.withColumn(
            "nb_steps",
            _grid_cell_index(
                expr("greatest(abs(to_lat - from_lat), abs(to_lon - from_lon))")
            )
            + 1,
        )
        .withColumn("step", expr("explode(sequence(0, nb_steps - 1))"))
        .withColumn("lat_cell", explode_cell_indices("lat", lat_buffer))
        .withColumn("lon_cell", explode_cell_indices("lon", lon_buffer))
        .drop("step", "nb_steps")
    )


def join_within_distance(
    points: DataFrame, segments: DataFrame, max_distance_m: float, how: str = "inner"
) -> DataFrame:
    """Join points to the segments of their shape within `max_distance_m`, using a grid index.

    Segments with an invalid endpoint never match.
    """
    valid_segments = segments.where(
        is_valid_point(point("from_lat", "from_lon"))
        & is_valid_point(point("to_lat", "to_lon"))
    )
    grid_index = _explode_to_grid_cells(
        valid_segments, max_distance_m
    ).withColumnRenamed("shape_id", "line_id")
    is_same_cell = (col("lat_cell") == _grid_cell_index(col("latitude"))) & (
        col("lon_cell") == _grid_cell_index(col("longitude"))
    )
    join_condition = (
        expr("line_id = shape_id")
        & is_same_cell
        & (project_onto_segment().distance_m <= max_distance_m)
    )
    # Without the hint, Spark might broadcast the index: it estimates the size from the much smaller unexploded input.
    return points.join(grid_index.hint("merge"), join_condition, how).drop(
        "line_id", "lat_cell", "lon_cell"
    )


def join_nearest_candidates(
    points: DataFrame, key: str, segments: DataFrame
) -> DataFrame:
    """Join each point, identified by `key`, to a few candidate segments of its shape, including the nearest.

    Segments are grouped into bounding boxes on a coarse grid. A box is pruned if it is farther from
    the point than the representative shape vertex of another box.
    """
    box_key = struct(
        *(
            _grid_cell_index(col(f"from_{axis}") / _CELLS_PER_BOX).alias(axis)
            for axis in ("lat", "lon")
        )
    )
    segments_with_box = segments.withColumn("box", box_key)
    bounding_boxes = segments_with_box.groupBy("shape_id", "box").agg(
        F.min(struct("from_lat", "from_lon")).alias("corner"),
        *(
            expr(f"min(least(from_{axis}, to_{axis})) AS least_{axis}")
            for axis in ("lat", "lon")
        ),
        *(
            expr(f"max(greatest(from_{axis}, to_{axis})) AS greatest_{axis}")
            for axis in ("lat", "lon")
        ),
    )
    query_point = point("latitude", "longitude")
    vertex = point("corner.from_lat", "corner.from_lon")
    nearest_box_point = Point(
        *(
            least(greatest(coord, f"least_{axis}"), f"greatest_{axis}")
            for axis, coord in query_point._asdict().items()
        )
    )
    lower_bound_m, upper_bound_m = (
        project_on_segment(query_point, target, target).distance_m
        for target in (nearest_box_point, vertex)
    )
    return (
        points.join(prevent_broadcast(bounding_boxes), "shape_id")
        .withColumn(
            "may_be_nearest",
            lower_bound_m <= F.min(upper_bound_m).over(Window.partitionBy(key)),
        )
        .where("may_be_nearest")
        .select(*points.columns, "box")
        .join(prevent_broadcast(segments_with_box), ["shape_id", "box"])
    )


def find_off_route_positions(
    positions: DataFrame,
    trips: DataFrame,
    shapes: DataFrame,
    tolerance_m: float = ON_ROUTE_TOLERANCE_M,
) -> DataFrame:
    """Return positions more than `tolerance_m` from their trip's shape.

    A grid anti-join removes on-route positions, so the nearest-segment search runs only on the few that remain.
    """
    valid_positions = positions.where(is_valid_point(point("latitude", "longitude")))
    segments = stash(build_shape_segments(shapes))
    off_route_candidates = join_within_distance(
        valid_positions.join(trips.select("trip_id", "shape_id"), "trip_id"),
        segments,
        tolerance_m,
        "left_anti",
    )
    return (
        join_nearest_candidates(off_route_candidates, "record_id", segments)
        .groupBy("record_id", "run_ts", "vehicle_id", "trip_id", "shape_id")
        .agg(F.min(project_onto_segment().distance_m).alias("distance_m"))
        .where(col("distance_m") > tolerance_m)
    )
