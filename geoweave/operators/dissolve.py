"""Dissolve: one merged shape per group, overlaps counted once.

The union is an aggregate (``geo_union_agg``) that merges partial buffers,
so every map task folds its rows into one partial union per group before the
shuffle; a group holding a third of all rows is unioned in pieces across all
tasks and only the partial unions travel. With ``tile_size`` the union is
staged over a hierarchy of tiles, so the wide early stages run in parallel
even when there are only a few groups. When only the area is needed,
``dissolved_area`` never builds a group's union at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.sources.layers import BBOX, GEOMETRY


def dissolve(
    layer: DataFrame,
    keys: list[str],
    tile_size: float | None = None,
    name: str = GEOMETRY,
    fanout: int = 16,
    levels: int = 3,
    count_name: str | None = None,
) -> DataFrame:
    """Groups ``layer`` by ``keys`` (NULL is its own value) and unions each group.

    Unusable shapes are skipped; a group without a usable shape gets NULL.
    Output: the keys and ``name`` (2D WKB), plus the group's row count as
    ``count_name`` when given. With no keys the result is one row.

    With ``tile_size`` the union is built up a hierarchy of tiles: first per
    group and tile (the tile holding each shape's lower-left box corner), then
    ``levels`` times per group and a tile ``fanout`` times coarser in each
    direction, then per group. Every step merges a bounded number of pieces,
    so a group spanning a whole territory never folds thousands of pieces
    into one growing shape in a single task; only the last step, which makes
    the group's one output row, runs in one task per group.
    """
    counted = [F.sum("_n").alias("_n")] if count_name else []
    if not tile_size:
        out = layer.withColumn("_n", F.lit(1)).groupBy(*keys).agg(G.union_agg(GEOMETRY).alias(name), *counted)
        return out.withColumnRenamed("_n", count_name) if count_name else out
    t = float(tile_size)
    pieces = layer.select(
        *keys,
        F.col(GEOMETRY).alias("_piece"),
        F.floor(F.col(BBOX).xmin / t).alias("_tx"),
        F.floor(F.col(BBOX).ymin / t).alias("_ty"),
        F.lit(1).cast("long").alias("_n"),
    )
    for _ in range(levels):
        merged = pieces.groupBy(*keys, "_tx", "_ty").agg(G.union_agg("_piece").alias("_piece"), F.sum("_n").alias("_n"))
        pieces = merged.select(
            *keys, "_piece", "_n",
            F.floor(F.col("_tx") / fanout).alias("_tx"), F.floor(F.col("_ty") / fanout).alias("_ty"),
        )
    out = pieces.groupBy(*keys).agg(G.union_agg("_piece").alias(name), *counted)
    if count_name:
        return out.withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).withColumnRenamed("_n", count_name)
    return out


def tiled(layer: DataFrame, tile_size: float) -> DataFrame:
    """Each shape cut along the square map tiles its box covers: one row per tile ``_tx, _ty``, without ``bbox``.

    Tiles partition the plane and their shared edges have no area, so areas of the pieces add up.
    """
    t = float(tile_size)
    b = F.col(BBOX)
    attributes = [F.col(f"`{c}`") for c in layer.columns if c not in (GEOMETRY, BBOX)]
    columns = layer.filter(b.isNotNull()).select(
        *attributes, GEOMETRY, F.explode(F.sequence(F.floor(b.xmin / t), F.floor(b.xmax / t))).alias("_tx"),
        b.ymin.alias("_ymin"), b.ymax.alias("_ymax"),
    )
    tiles = columns.select(
        *attributes, GEOMETRY, "_tx", F.explode(F.sequence(F.floor(F.col("_ymin") / t), F.floor(F.col("_ymax") / t))).alias("_ty"),
    )
    piece = G.clip_to_box(GEOMETRY, F.col("_tx") * t, F.col("_ty") * t, (F.col("_tx") + 1) * t, (F.col("_ty") + 1) * t)
    return tiles.select(*attributes, "_tx", "_ty", piece.alias(GEOMETRY))


def dissolved_area(layer: DataFrame, keys: list[str], tile_size: float, name: str = "area") -> DataFrame:
    """Area of each group's union (overlaps counted once) without building the union whole.

    Every shape is clipped to the square tiles its box covers, each (group,
    tile) is unioned on its own, and the tile areas are added up: tiles
    partition the plane and their shared edges have no area, so the sum is
    the union's area. A group holding a third of all rows is spread over all
    of its tiles, and no task ever holds more than one tile of one group.
    Groups without a usable shape are absent.
    """
    pieces = tiled(layer.select(*keys, GEOMETRY, BBOX), tile_size)
    per_tile = pieces.groupBy(*keys, "_tx", "_ty").agg(G.area(G.union_agg(GEOMETRY)).alias("_a"))
    return per_tile.groupBy(*keys).agg(F.sum(F.coalesce("_a", F.lit(0.0))).alias(name))


def covered_area(left: DataFrame, right: DataFrame, keys: list[str], tile_size: float, name: str = "area") -> DataFrame:
    """Per ``keys`` of either layer: the area that both cover, overlaps on each side counted once.

    The union of the shared pieces of all pairs equals the union of the one side inside the union of the
    other. Its area is summed over map tiles, so no region is ever built whole. Groups without a
    shared area are absent.
    """
    pairs = SJ.overlap_join(left, right, "_m2", cell_size=tile_size).filter(F.col("_m2") > 0)
    pieces = pairs.select(*keys, F.explode(F.array(G.intersection(SJ.L_GEOM, SJ.R_GEOM))).alias(GEOMETRY))
    return dissolved_area(pieces.withColumn(BBOX, G.bbox(GEOMETRY)), keys, tile_size, name=name)
