"""Spatial joins on a regular grid of square cells.

Spark has no spatial index, so a spatial join becomes an equi-join: each side lists the grid cells its bounding box
covers (``explode(sequence(...))`` on plain bbox columns), the two sides are joined on the cell coordinates (plus any
extra equality keys, such as a commune code, which keep partitions local), candidate pairs are filtered on their
bounding boxes, and each pair is kept only in one *reference cell* -- the cell holding the lower-left corner of the
intersection of the two boxes -- so no pair is produced twice and no global ``distinct`` is needed. The exact
geometric test runs last, on the few candidates left.

This is a hash join, so it shuffles like any other join and benefits from adaptive execution: skewed cells (a dense
town centre) are split by the skew-join rule, and a side that turns out small is broadcast by Spark's own size check.
The cell side is a parameter: about the typical extent of the larger features keeps the replication low.

A shape of many cells, such as a commune or a zone, would be copied whole into each of them. Sides named as ``large``
therefore enter the cells with their boxes and a digest of the shape alone; the shapes come back to the pairs whose
boxes meet.

Where shapes of very different size meet, the grid can have several ``levels`` of ever larger cells. A shape belongs to the
level at which it covers few cells, however large it is, and also enters the levels above, where larger shapes look for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearance.functions import geometry as G

PREDICATES = ("intersects", "within", "contains", "bbox")
#: How much larger cells are from one level to the next, and how many cells of its own level a shape may span.
LEVEL_FACTOR, SPAN = 4.0, 2.0


def _cell_index(v: Column, cell: float | Column) -> Column:
    return F.floor(v / (cell if isinstance(cell, Column) else F.lit(float(cell)))).cast("long")


def with_bbox(df: DataFrame, geom: str, name: str) -> DataFrame:
    """Rows with a non-empty geometry, with its bounding box in column ``name``.

    The box is produced through a generator so that filters on it are never copied below it: ``geom`` may itself
    be the output of an overlay or buffer, which must not be re-run inside an earlier join condition.
    """
    return G.with_columns_once(df, {name: G.bbox(geom)}).where(F.col(name).isNotNull())


def explode_cells(df: DataFrame, bbox_col: str, cell: float | Column, cx: str, cy: str, pad: float = 0.0) -> DataFrame:
    """One row per grid cell touched by the (optionally padded) bounding box."""
    b = F.col(bbox_col)
    return df.withColumn(
        cx, F.explode(F.sequence(_cell_index(b.xmin - pad, cell), _cell_index(b.xmax + pad, cell)))
    ).withColumn(cy, F.explode(F.sequence(_cell_index(b.ymin - pad, cell), _cell_index(b.ymax + pad, cell))))


def _level_cell(level: str, cell: float) -> Column:
    return F.lit(float(cell)) * F.pow(F.lit(LEVEL_FACTOR), F.col(level))


def explode_levels(df: DataFrame, bbox_col: str, cell: float, levels: int, prefix: str, pad: float = 0.0) -> DataFrame:
    """One row per cell that the box touches at its own level and at each level above.

    Adds the columns ``own``, ``level``, ``cx`` and ``cy`` behind ``prefix``.
    """
    b = F.col(bbox_col)
    extent = F.greatest(b.xmax - b.xmin, b.ymax - b.ymin) + 2 * pad
    own = sum(((extent > SPAN * cell * LEVEL_FACTOR**k).cast("int") for k in range(levels - 1)), F.lit(0))
    df = df.withColumn(f"{prefix}own", own)
    df = df.withColumn(f"{prefix}level", F.explode(F.sequence(F.col(f"{prefix}own"), F.lit(levels - 1))))
    return explode_cells(df, bbox_col, _level_cell(f"{prefix}level", cell), f"{prefix}cx", f"{prefix}cy", pad)


def _without_shape(side: DataFrame, geom: str) -> tuple[DataFrame, DataFrame]:
    """``side`` with a digest in place of its shapes, and the distinct shapes by digest."""
    key = f"_sj_key_{geom}"
    keyed = side.withColumn(key, F.unhex(F.md5(geom)))
    return keyed.drop(geom), keyed.groupBy(key).agg(F.first(geom).alias(geom))


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    *,
    cell: float,
    left_geom: str = "geom",
    right_geom: str = "r_geom",
    predicate: str = "intersects",
    on: Sequence[tuple[str, str]] = (),
    within_distance: float = 0.0,
    large: Sequence[str] = (),
    levels: int = 1,
) -> DataFrame:
    """Pairs of rows whose geometries satisfy ``predicate`` (left ``predicate`` right).

    ``left`` and ``right`` must have disjoint column names. ``predicate`` is ``intersects`` (touching counts),
    ``within`` (left lies within right), ``contains`` (right lies within left) or ``bbox`` (bounding boxes within
    ``within_distance`` of each other; the caller applies its own exact test). ``on`` lists extra equality keys as
    (left column, right column). Rows with null or empty geometry never pair. ``large`` names the geometry columns whose
    shapes cover many cells; they must give the same bytes when computed twice, as columns of a stored table do. With more
    than one of the ``levels``, ``cell`` is the side of the smallest cells.
    """
    if predicate not in PREDICATES:
        raise ValueError(f"unknown predicate {predicate!r}")
    pad = float(within_distance)
    lb, rb = "_sj_lbb", "_sj_rbb"
    lt = with_bbox(left, left_geom, lb)
    rt = with_bbox(right, right_geom, rb)
    shapes = []
    if left_geom in large:
        lt, found = _without_shape(lt, left_geom)
        shapes.append(found)
    if right_geom in large:
        rt, found = _without_shape(rt, right_geom)
        shapes.append(found)
    # only the left box is padded: a pair within distance d has boxes within d of each other
    if levels > 1:
        lt, rt = explode_levels(lt, lb, cell, levels, "_sj_l", pad), explode_levels(rt, rb, cell, levels, "_sj_r")
        # a pair meets at the level of its larger shape only
        cond = [F.col("_sj_llevel") == F.col("_sj_rlevel"), F.col("_sj_llevel") == F.greatest("_sj_lown", "_sj_rown")]
        cell = _level_cell("_sj_llevel", cell)
    else:
        lt, rt = explode_cells(lt, lb, cell, "_sj_lcx", "_sj_lcy", pad), explode_cells(rt, rb, cell, "_sj_rcx", "_sj_rcy")
        cond = []
    cond += [F.col("_sj_lcx") == F.col("_sj_rcx"), F.col("_sj_lcy") == F.col("_sj_rcy")]
    cond += [F.col(a) == F.col(b) for a, b in on]
    j = lt.join(rt, cond, "inner")
    L, R = F.col(lb), F.col(rb)
    # one conjunction, cheapest tests first, so the exact geometric test only sees true candidates
    keep = (L.xmin - pad <= R.xmax) & (R.xmin <= L.xmax + pad) & (L.ymin - pad <= R.ymax) & (R.ymin <= L.ymax + pad)
    # reference cell: lower-left corner of the overlap of the (padded) boxes
    keep = keep & (F.col("_sj_lcx") == F.greatest(_cell_index(L.xmin - pad, cell), _cell_index(R.xmin, cell)))
    keep = keep & (F.col("_sj_lcy") == F.greatest(_cell_index(L.ymin - pad, cell), _cell_index(R.ymin, cell)))
    if shapes:
        j, keep = j.where(keep), F.lit(True)
        for found in shapes:
            j = j.join(found, found.columns[0]).drop(found.columns[0])
    if predicate == "within":
        keep = keep & (R.xmin <= L.xmin) & (L.xmax <= R.xmax) & (R.ymin <= L.ymin) & (L.ymax <= R.ymax)
        keep = keep & G.within(left_geom, right_geom)
    elif predicate == "contains":
        keep = keep & (L.xmin <= R.xmin) & (R.xmax <= L.xmax) & (L.ymin <= R.ymin) & (R.ymax <= L.ymax)
        keep = keep & G.within(right_geom, left_geom)
    elif predicate == "intersects":
        keep = keep & G.intersects(left_geom, right_geom)
    j = j.where(keep)
    return j.drop(lb, rb, *(f"_sj_{side}{c}" for side in "lr" for c in ("cx", "cy", "own", "level")))


def pieces_in_cells(df: DataFrame, geom: str, cell: float, cx: str = "gx", cy: str = "gy") -> DataFrame:
    """Cut each geometry along the grid: one row per touched cell with the part of ``geom`` inside it.

    Areas and lengths add up exactly over the cells (cell borders have no area), so per-cell work -- unions,
    sums -- stays bounded by the cell size however large a feature or a group is.
    """
    b = "_pc_bb"
    c = float(cell)
    out = explode_cells(with_bbox(df, geom, b), b, c, cx, cy)
    out = out.withColumn(
        geom,
        G.clip_rect(geom, F.col(cx) * c, F.col(cy) * c, (F.col(cx) + 1) * c, (F.col(cy) + 1) * c),
    )
    return out.drop(b)
