"""Column wrappers over the ``geo_*`` SQL functions (see ``clearance.session``).

All take and return Spark Columns; geometry values are WKB ``BINARY`` in planar metres. Each call stays a JVM
expression, so it runs next to Spark's own operators without any Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(x: ColumnLike) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _lit(x) -> Column:
    """A Column as is, a string as a column name, a number as a literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def bbox(g: ColumnLike) -> Column:
    """struct(xmin, ymin, xmax, ymax); null for null or empty geometry."""
    return F.call_function("geo_bbox", _c(g))


def area(g: ColumnLike) -> Column:
    return F.call_function("geo_area", _c(g))


def length(g: ColumnLike) -> Column:
    return F.call_function("geo_length", _c(g))


def is_empty(g: ColumnLike) -> Column:
    return F.call_function("geo_is_empty", _c(g))


def is_valid(g: ColumnLike) -> Column:
    return F.call_function("geo_is_valid", _c(g))


def geom_type(g: ColumnLike) -> Column:
    return F.call_function("geo_type", _c(g))


def force_2d(g: ColumnLike) -> Column:
    return F.call_function("geo_force2d", _c(g))


def make_valid(g: ColumnLike) -> Column:
    return F.call_function("geo_make_valid", _c(g))


def polygonal(g: ColumnLike) -> Column:
    return F.call_function("geo_polygonal", _c(g))


def buffer(g: ColumnLike, radius) -> Column:
    return F.call_function("geo_buffer", _c(g), _lit(radius).cast("double"))


def union_all(geoms: ColumnLike) -> Column:
    """Union of an ``ARRAY<BINARY>`` of geometries (nulls skipped)."""
    return F.call_function("geo_union_all", _c(geoms))


def intersects(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_intersects", _c(a), _c(b))


def within(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_within", _c(a), _c(b))


def disjoint(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_disjoint", _c(a), _c(b))


def intersection(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_intersection", _c(a), _c(b))


def intersection_polygonal(a: ColumnLike, b: ColumnLike) -> Column:
    """Polygonal part of ``a ∩ b`` as a MultiPolygon (empty when they only touch)."""
    return F.call_function("geo_intersection_polygonal", _c(a), _c(b))


def intersection_area(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_intersection_area", _c(a), _c(b))


def intersection_length(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_intersection_length", _c(a), _c(b))


def difference(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_difference", _c(a), _c(b))


def distance(a: ColumnLike, b: ColumnLike) -> Column:
    return F.call_function("geo_distance", _c(a), _c(b))


def clip_rect(g: ColumnLike, xmin, ymin, xmax, ymax) -> Column:
    return F.call_function(
        "geo_clip_rect", _c(g), _lit(xmin).cast("double"), _lit(ymin).cast("double"),
        _lit(xmax).cast("double"), _lit(ymax).cast("double"),
    )


def rect(xmin, ymin, xmax, ymax) -> Column:
    return F.call_function(
        "geo_rect", _lit(xmin).cast("double"), _lit(ymin).cast("double"),
        _lit(xmax).cast("double"), _lit(ymax).cast("double"),
    )


def point(x, y) -> Column:
    return F.call_function("geo_point", _lit(x).cast("double"), _lit(y).cast("double"))


def covers_point(g: ColumnLike, x, y) -> Column:
    return F.call_function("geo_covers_point", _c(g), _lit(x).cast("double"), _lit(y).cast("double"))


def polygons(g: ColumnLike) -> Column:
    """ARRAY<BINARY> of the polygons of a geometry; pieces that only meet in points are separate."""
    return F.call_function("geo_polygons", _c(g))


def ends(g: ColumnLike) -> Column:
    """struct(x1, y1, x2, y2): first and last point of a line; null for other geometries."""
    return F.call_function("geo_ends", _c(g))


def merge_lines(lines: ColumnLike) -> Column:
    """The lines of an ``ARRAY<BINARY>`` put together where exactly two of them end."""
    return F.call_function("geo_merge_lines", _c(lines))


def raster_runs(g: ColumnLike, cell) -> Column:
    """ARRAY<STRUCT<j, first, last>>: per raster row ``j``, runs of the columns whose ``cell``-metre square has its centre
    in a polygonal geometry."""
    return F.call_function("geo_raster_runs", _c(g), _lit(cell).cast("double"))


def with_columns_once(df, cols: dict[str, Column]):
    """Add columns evaluated exactly once per row, even when later filters refer to them.

    Catalyst pushes a filter on a computed column down into the join below it by copying the column's expression,
    so an overlay filtered on its area would run once in the join condition and again in the projection. Producing
    the columns from a one-element ``inline`` (a generator) keeps the filter above them: the geometry work runs once.
    """
    packed = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return df.select("*", packed)
