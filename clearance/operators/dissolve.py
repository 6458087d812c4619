"""Dissolves: unions of geometries per key, and exact union areas computed cell by cell.

``union_area`` never builds a large union: it cuts every geometry along a grid, unions the parts per (key, cell) --
a group bounded by one cell's area -- and adds the cell areas up. ``dissolve`` builds the union geometry itself in
two levels (per key and anchor cell, then per key), for outputs that need the shape. ``cut_by_union`` cuts lines by
a union of areas of which it only builds the part near each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.spatial import pieces_in_cells, spatial_join, with_bbox

#: Metres around a shape's box within which areas are kept whole, so that no cut runs along the shape.
BOX_MARGIN_M = 1.0


def part_around(area: str, box: Column) -> Column:
    """The part of an area in and just around a bounding box; the whole area where the cut fails."""
    m = BOX_MARGIN_M
    return F.coalesce(G.clip_rect(area, box.xmin - m, box.ymin - m, box.xmax + m, box.ymax + m), F.col(area))


def union_area(df: DataFrame, keys: Sequence[str], geom: str = "geom", cell: float = 1000.0,
               out: str = "area_m2") -> DataFrame:
    """Area of the union of ``geom`` per key, overlaps counted once.

    Keys with only null or empty geometry are absent.
    """
    keys = list(keys)
    parts = pieces_in_cells(df.select(*keys, geom), geom, cell)
    per_cell = parts.groupBy(*keys, "gx", "gy").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list(geom).alias("_parts")
    )
    cell_area = F.when(F.col("_n") == 1, G.area(F.get("_parts", F.lit(0)))).otherwise(G.area(G.union_all("_parts")))
    return per_cell.select(*keys, cell_area.alias("_a")).groupBy(*keys).agg(F.sum("_a").alias(out))


def cut_by_union(lines: DataFrame, areas: DataFrame, keys: Sequence[str], line: str, area: str, cell: float,
                 on: Sequence[tuple[str, str]] = (), out: str = "clipped") -> DataFrame:
    """(*keys, out): every line that meets an area, cut once by the union of the areas.

    ``keys`` identify a row of ``lines``. Cutting by each area and joining the pieces would count overlaps twice:
    the cut ends of sloped pieces are rounded, so the pieces no longer lie on each other. Only the parts of the areas
    around the line's box are gathered, so a row holds no more than the line's surroundings. A line that only touches
    the areas gives the points where it does.
    """
    pairs = spatial_join(lines, areas, cell=cell, left_geom=line, right_geom=area, on=on)
    pairs = with_bbox(pairs, line, "_box").select(*keys, line, part_around(area, F.col("_box")).alias("_near"))
    per_line = pairs.groupBy(*keys).agg(F.first(line).alias("_line"), F.collect_list("_near").alias("_areas"))
    return per_line.select(*keys, G.intersection("_line", G.union_all("_areas")).alias(out))


def dissolve(df: DataFrame, keys: Sequence[str], geom: str = "geom", cell: float = 2000.0,
             out: str = "geom") -> DataFrame:
    """Union of ``geom`` per key, as one geometry; null geometries are ignored."""
    keys = list(keys)
    b = "_ds_bb"
    t = with_bbox(df.select(*keys, geom), geom, b)
    t = t.withColumn("_ax", F.floor(F.col(b).xmin / cell)).withColumn("_ay", F.floor(F.col(b).ymin / cell))
    partial = t.groupBy(*keys, "_ax", "_ay").agg(G.union_all(F.collect_list(geom)).alias("_u"))
    return partial.groupBy(*keys).agg(G.union_all(F.collect_list("_u")).alias(out))
