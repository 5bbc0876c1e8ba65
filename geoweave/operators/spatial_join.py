"""Spatial joins as equi-joins on grid cells.

Each side's bounding box is expanded into the grid cells it covers, the two
sides are joined on the cell (a plain equi-join, so Spark picks a sort-merge
or hash join and AQE can broadcast a side that turns out small, or split
skewed cells), boxes are tested for overlap, and each candidate pair is kept
only in the cell that holds the lower-left corner of the two boxes' overlap,
so no pair is produced twice and no ``distinct`` is needed. Only surviving
candidates reach the exact JTS predicate.

Inputs are layers (``geometry`` and ``bbox`` columns). Their other columns
must not clash; rename before joining. Rows with NULL ``bbox`` (NULL or empty
shapes) never match. Repeated input rows give repeated pairs.

Semi and left joins must return each left input row once (or once per
partner). When the left layer carries the scan's ``_row_id``, pairs are
reduced by that id; otherwise the distinct matched shapes are joined back
by their bytes, which is exact because whether a row matches depends only on
its shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.sources.layers import BBOX, GEOMETRY, ROW_ID

L_GEOM, R_GEOM = "l_geometry", "r_geometry"
_LB, _RB = "_l_bbox", "_r_bbox"
MIN_CELL = 1.0
# Quantile of box extents used to size cells when no size is given.
CELL_QUANTILE = 0.75
# How much coarser the second grid is for features over the per-feature cell limit.
COARSE_FACTOR = 32


def estimate_cell_size(*layers: DataFrame, quantile: float = CELL_QUANTILE) -> float:
    """Cell edge from the box extents of the inputs: the largest of their quantiles.

    One small aggregation per input over the ``bbox`` column only.
    """
    best = MIN_CELL
    for layer in layers:
        b = F.col(BBOX)
        extent = F.greatest(b.xmax - b.xmin, b.ymax - b.ymin)
        row = layer.select(F.percentile_approx(extent, quantile, 1000).alias("q")).first()
        if row is not None and row.q is not None:
            best = max(best, float(row.q))
    return best


def _cells(df: DataFrame, box: str, cell: float, expand: float, prefix: str) -> DataFrame:
    b = F.col(box)
    x0 = F.floor((b.xmin - F.lit(expand)) / cell)
    x1 = F.floor((b.xmax + F.lit(expand)) / cell)
    y0 = F.floor((b.ymin - F.lit(expand)) / cell)
    y1 = F.floor((b.ymax + F.lit(expand)) / cell)
    return df.withColumn(f"{prefix}cx", F.explode(F.sequence(x0, x1))).withColumn(
        f"{prefix}cy", F.explode(F.sequence(y0, y1))
    )


def layer_srid(layer: DataFrame) -> int | None:
    """SRID recorded in the geometry field's metadata, if any."""
    if GEOMETRY not in layer.columns:
        return None
    return layer.schema[GEOMETRY].metadata.get("srid")


def check_same_srid(left: DataFrame, right: DataFrame) -> None:
    """Raises when both layers carry known SRIDs that differ (coordinates would not compare)."""
    a, b = layer_srid(left), layer_srid(right)
    if a is not None and b is not None and a != b:
        raise ValueError(f"layers are in different coordinate systems: SRID {a} and SRID {b}")


def _prepare(layer: DataFrame, geom: str, box: str) -> DataFrame:
    return (
        layer.filter(F.col(BBOX).isNotNull())
        .withColumnRenamed(GEOMETRY, geom)
        .withColumnRenamed(BBOX, box)
    )


def _cell_count(box: str, cell: float, expand: float):
    b = F.col(box)
    nx = F.floor((b.xmax + F.lit(expand)) / cell) - F.floor((b.xmin - F.lit(expand)) / cell) + 1
    ny = F.floor((b.ymax + F.lit(expand)) / cell) - F.floor((b.ymin - F.lit(expand)) / cell) + 1
    return nx * ny


def _grid_pairs(lp: DataFrame, rp: DataFrame, cell: float, d: float) -> DataFrame:
    """Box-overlap pairs of two prepared sides on one grid, each pair in exactly one cell."""
    lp = _cells(lp, _LB, cell, d, "_l")
    rp = _cells(rp, _RB, cell, 0.0, "_r")
    lb, rb = F.col(_LB), F.col(_RB)
    lxmin, lymin = lb.xmin - F.lit(d), lb.ymin - F.lit(d)
    lxmax, lymax = lb.xmax + F.lit(d), lb.ymax + F.lit(d)
    overlap = (lxmin <= rb.xmax) & (rb.xmin <= lxmax) & (lymin <= rb.ymax) & (rb.ymin <= lymax)
    # The overlap's lower-left corner lies in exactly one cell; keep the pair there only.
    ref_cell = (F.floor(F.greatest(lxmin, rb.xmin) / cell) == F.col("_lcx")) & (
        F.floor(F.greatest(lymin, rb.ymin) / cell) == F.col("_lcy")
    )
    cond = (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy")) & overlap & ref_cell
    return lp.join(rp, cond, "inner").drop("_lcx", "_lcy", "_rcx", "_rcy")


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    cell_size: float | None = None,
    distance: float = 0.0,
    max_cells: int | None = None,
) -> DataFrame:
    """Pairs whose boxes overlap once the left box is widened by ``distance``.

    Output: left attributes, right attributes, ``l_geometry``, ``r_geometry``.
    Each pair appears exactly once.

    With ``max_cells``, features covering more cells than that (a
    province-sized area, a long river) are matched on a second grid
    ``COARSE_FACTOR`` times coarser, so no feature is copied into an
    unbounded number of cells: small-small pairs meet on the fine grid and
    every pair with a large member meets on the coarse grid, exactly once.
    It costs two more joins, so it is off by default.
    """
    check_same_srid(left, right)
    if cell_size is None:
        cell_size = estimate_cell_size(left, right) + 2.0 * distance
    cell = float(cell_size)
    coarse = cell * COARSE_FACTOR
    d = float(distance)
    if max_cells is None:
        return _grid_pairs(_prepare(left, L_GEOM, _LB), _prepare(right, R_GEOM, _RB), cell, d).drop(_LB, _RB)
    lp = _prepare(left, L_GEOM, _LB).withColumn("_big", _cell_count(_LB, cell, d) > max_cells)
    rp = _prepare(right, R_GEOM, _RB).withColumn("_big", _cell_count(_RB, cell, 0.0) > max_cells)
    small_l, big_l = lp.filter(~F.col("_big")).drop("_big"), lp.filter(F.col("_big")).drop("_big")
    small_r, big_r = rp.filter(~F.col("_big")).drop("_big"), rp.filter(F.col("_big")).drop("_big")
    pairs = (
        _grid_pairs(small_l, small_r, cell, d)
        .unionByName(_grid_pairs(big_l, rp.drop("_big"), coarse, d))
        .unionByName(_grid_pairs(small_l, big_r, coarse, d))
    )
    return pairs.drop(_LB, _RB)


def _once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds ``expr`` as ``name`` so that later filters cannot re-evaluate it.

    A generator output is a barrier for predicate push-down, so the geometry
    call runs once per row instead of once in the filter and again in the
    projection.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def intersects_join(left: DataFrame, right: DataFrame, cell_size: float | None = None,
                    max_cells: int | None = None) -> DataFrame:
    """Inner join on 'the shapes share at least one point' (touching counts)."""
    pairs = candidate_pairs(left, right, cell_size, max_cells=max_cells)
    return pairs.filter(G.intersects(L_GEOM, R_GEOM))


def overlap_join(
    left: DataFrame, right: DataFrame, name: str = "overlap_m2", cell_size: float | None = None
) -> DataFrame:
    """Inner join on intersection, with the shared area as ``name`` (0 for touching)."""
    pairs = candidate_pairs(left, right, cell_size)
    return _once(pairs, name, G.overlap_area(L_GEOM, R_GEOM)).filter(F.col(name).isNotNull())


def distance_join(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    name: str = "distance_m",
    cell_size: float | None = None,
) -> DataFrame:
    """Inner join on shortest planar distance <= ``distance``, with the distance."""
    pairs = candidate_pairs(left, right, cell_size, distance=distance)
    return _once(pairs, name, G.distance(L_GEOM, R_GEOM)).filter(F.col(name) <= F.lit(float(distance)))


def near_parts_join(left: DataFrame, right: DataFrame, distance: float, name: str, cell_size: float | None = None) -> DataFrame:
    """Inner join of lines on shortest planar distance <= ``distance``; ``name`` has the right line's near segments.

    These take the place of ``r_geometry``, so that long lines can be gathered by partner.
    """
    pairs = candidate_pairs(left, right, cell_size, distance=distance)
    return _once(pairs, name, G.near_part(L_GEOM, R_GEOM, distance)).filter(F.col(name).isNotNull()).drop(R_GEOM)


def _matched_shapes(pairs: DataFrame) -> DataFrame:
    """Distinct left shapes that found a partner, keyed by a hash and the bytes."""
    return (
        pairs.select(F.col(L_GEOM).alias("_mg"))
        .withColumn("_mh", F.xxhash64("_mg"))
        .dropDuplicates(["_mh", "_mg"])
    )


def _join_back(left: DataFrame, matched: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of whole left rows on their geometry bytes.

    Whether a row matches depends only on its shape, so equal shapes share
    the outcome and every repeated row keeps its own copy in the result.
    """
    keyed = left.withColumn("_lh", F.xxhash64(GEOMETRY))
    cond = (F.col("_lh") == F.col("_mh")) & (F.col(GEOMETRY) == F.col("_mg"))
    return keyed.join(matched, cond, how).drop("_lh")


def _pairs_by_row_id(left: DataFrame, right_geo: DataFrame, distance, cell_size) -> DataFrame:
    """Meeting pairs that carry the whole left row (with its box kept aside)."""
    keep = left.withColumn("_keep_bbox", F.col(BBOX))
    if distance is None:
        return intersects_join(keep, right_geo, cell_size)
    return distance_join(keep, right_geo, distance, "_d", cell_size=cell_size)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    distance: float | None = None,
    cell_size: float | None = None,
) -> DataFrame:
    """Left rows that meet (or lie within ``distance`` of) some right row, once per input row.

    When the left layer carries a ``_row_id`` (see ``read_source``), the
    meeting pairs are reduced to one per row id in a single aggregation
    (map-side first) and nothing is joined back. Otherwise the distinct
    matched shapes are joined back to the left rows by their bytes.
    """
    right_geo = right.select(GEOMETRY, BBOX)
    if ROW_ID in left.columns:
        pairs = _pairs_by_row_id(left, right_geo, distance, cell_size)
        once = pairs.dropDuplicates([ROW_ID]).withColumnRenamed(L_GEOM, GEOMETRY).withColumnRenamed("_keep_bbox", BBOX)
        return once.select(*left.columns)
    left_geo = left.select(GEOMETRY, BBOX)
    if distance is None:
        pairs = intersects_join(left_geo, right_geo, cell_size)
    else:
        pairs = distance_join(left_geo, right_geo, distance, cell_size=cell_size)
    return _join_back(left, _matched_shapes(pairs), "left_semi")


def left_join(
    left: DataFrame,
    right: DataFrame,
    name: str = "overlap_m2",
    cell_size: float | None = None,
) -> DataFrame:
    """Left overlap join: every meeting pair, plus each left row that meets nothing once.

    Unmatched rows carry NULL right attributes, NULL ``r_geometry`` and NULL
    ``name``. Rows with unusable geometry are unmatched.
    """
    pairs = overlap_join(left, right, name, cell_size)
    if ROW_ID in left.columns:
        # One pass: every pair and every left row meet in one window per row id
        # (as large as that row's partners); a bare row survives only alone.
        bare = left.drop(BBOX).withColumnRenamed(GEOMETRY, L_GEOM).withColumn("_real", F.lit(False))
        tagged = pairs.withColumn("_real", F.lit(True)).unionByName(bare, allowMissingColumns=True)
        real = F.sum(F.col("_real").cast("int")).over(Window.partitionBy(ROW_ID))
        return tagged.withColumn("_pairs", real).filter(F.col("_real") | (F.col("_pairs") == 0)).drop("_real", "_pairs")
    unmatched = _join_back(left.filter(F.col(BBOX).isNotNull()), _matched_shapes(pairs), "left_anti")
    never = left.filter(F.col(BBOX).isNull())
    lonely = unmatched.unionByName(never).drop(BBOX).withColumnRenamed(GEOMETRY, L_GEOM)
    return pairs.unionByName(lonely, allowMissingColumns=True)


def near_region(layer: DataFrame, region: DataFrame, distance: float) -> DataFrame:
    """Rows of ``layer`` within ``distance`` of a one-row ``region`` layer.

    The region is a single feature (for example the first AOI, taken with
    ``limit(1)``), so it is broadcast; the box test runs before the exact
    distance check.
    """
    d = float(distance)
    reg = region.select(F.col(GEOMETRY).alias("_rg"), F.col(BBOX).alias("_rbox")).limit(1)
    b, r = F.col(BBOX), F.col("_rbox")
    box_near = (
        (b.xmin - d <= r.xmax) & (r.xmin <= b.xmax + d) & (b.ymin - d <= r.ymax) & (r.ymin <= b.ymax + d)
    )
    cond = box_near & G.within_distance(F.col(GEOMETRY), F.col("_rg"), d)
    return layer.join(F.broadcast(reg), cond, "left_semi")
