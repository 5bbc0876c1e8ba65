"""Geometry column functions.

Every function takes and returns ``pyspark.sql.Column`` values and runs in
the JVM (see ``registry``), so it stays inside whole-stage code generation
next to Spark's own expressions. Geometry columns hold 2D WKB bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.functions.registry import BBOX_TYPE, register

__all__ = [
    "BBOX_TYPE",
    "register",
    "from_wkt",
    "from_wkb",
    "check_wkt",
    "check_wkb",
    "bbox",
    "is_empty",
    "usable",
    "area",
    "length",
    "perimeter",
    "num_polygons",
    "as_wkt",
    "shared_type",
    "intersects",
    "overlap_area",
    "intersection",
    "clipped_length",
    "distance",
    "within_distance",
    "union_all",
    "union_agg",
    "shared_points",
    "point",
    "clip_to_box",
    "near_length",
    "near_part",
    "split_by",
    "polygons",
    "same_points",
    "repair_wkt",
    "repair_wkb",
    "utm_to_albers",
    "row_groups",
    "junctions",
    "stretches_inside",
    "area_in",
    "round_half_up",
    "round_sum",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _call(name: str, *cols) -> Column:
    return F.call_function(name, *[_c(c) for c in cols])


def from_wkt(col) -> Column:
    """WKT text to 2D WKB. NULL when NULL or unparseable; empty stays empty."""
    return _call("geo_from_wkt", col)


def from_wkb(col) -> Column:
    """Any 2D or 3D WKB to 2D WKB. NULL when the bytes do not decode."""
    return _call("geo_from_wkb", col)


def check_wkt(col) -> Column:
    """Reason WKT is unusable: null, unparseable, empty, unclosed_ring, invalid; NULL if usable."""
    return _call("geo_check_wkt", col)


def check_wkb(col) -> Column:
    """Reason WKB is unusable, with the same reasons as ``check_wkt``."""
    return _call("geo_check_wkb", col)


def bbox(col) -> Column:
    """struct<xmin, ymin, xmax, ymax>; NULL for NULL or empty geometry."""
    return _call("geo_bbox", col)


def is_empty(col) -> Column:
    return _call("geo_is_empty", col)


def usable(col) -> Column:
    """Decoded, not empty and, for polygons, valid under OGC Simple Features."""
    return _call("geo_usable", col)


def area(col) -> Column:
    """Planar area; holes subtract, parts add, lines and points give 0."""
    return _call("geo_area", col)


def length(col) -> Column:
    """Planar length of the line components, summed over parts."""
    return _call("geo_length", col)


def perimeter(col) -> Column:
    """Total length of all polygon rings."""
    return _call("geo_perimeter", col)


def num_polygons(col) -> Column:
    return _call("geo_num_polygons", col)


def as_wkt(col) -> Column:
    """2D WKT whose coordinates parse back to the same doubles."""
    return _call("geo_as_wkt", col)


def shared_type(col) -> Column:
    """'polygon', 'line' or 'point' by the shape's dimension; NULL when empty."""
    return _call("geo_shared_type", col)


def intersects(a, b) -> Column:
    return _call("geo_intersects", a, b)


def overlap_area(a, b) -> Column:
    """Area of a ∩ b when the shapes share a point (0 when they only touch), else NULL."""
    return _call("geo_overlap_area", a, b)


def intersection(a, b) -> Column:
    return _call("geo_intersection", a, b)


def clipped_length(line, region) -> Column:
    """Length of the line inside the region, boundary included."""
    return _call("geo_clipped_length", line, region)


def distance(a, b) -> Column:
    return _call("geo_distance", a, b)


def within_distance(a, b, d) -> Column:
    return _call("geo_within_distance", a, b, F.lit(float(d)) if isinstance(d, (int, float)) else d)


def union_all(col) -> Column:
    """Union of an array of shapes; NULL when none is usable."""
    return _call("geo_union_all", col)


def union_agg(col) -> Column:
    """Aggregate union with map-side partial unions; NULL when no usable shape."""
    return _call("geo_union_agg", col)


def shared_points(a, b) -> Column:
    """array<struct<x, y>> of distinct points two line shapes share."""
    return _call("geo_shared_points", a, b)


def point(x, y) -> Column:
    """A 2D point as WKB."""
    return _call("geo_point", x, y)


def clip_to_box(col, xmin, ymin, xmax, ymax) -> Column:
    """The part of a shape inside a box, boundary included; NULL when nothing is inside."""
    bounds = [F.lit(float(v)) if isinstance(v, (int, float)) else v for v in (xmin, ymin, xmax, ymax)]
    return _call("geo_clip_to_box", col, *bounds)


def near_length(line, others, d) -> Column:
    """Length of ``line`` lying within ``d`` of any line or point in the array ``others`` (exact).

    Polygons in ``others`` count by their boundary only.
    """
    return _call("geo_near_length", line, others, F.lit(float(d)) if isinstance(d, (int, float)) else d)


def near_part(line, other, d) -> Column:
    """The segments of the line ``other`` that lie within ``d`` of ``line``; NULL when none does.

    They are as near to ``line`` as the whole shape and have the same ``near_length``. Other shapes stay whole.
    """
    return _call("geo_near_part", line, other, F.lit(float(d)) if isinstance(d, (int, float)) else d)


def split_by(land, cover) -> Column:
    """struct<inside, outside>: the parts of a polygon inside and outside a cover, NULL without area."""
    return _call("geo_split_by", land, cover)


def polygons(col) -> Column:
    """array<binary>: the separate polygons of a shape, none for NULL."""
    return _call("geo_polygons", col)


def same_points(a, b) -> Column:
    """Whether two shapes are the same point set; NULL and empty shapes equal each other."""
    return _call("geo_same_points", a, b)


def repair_wkt(col) -> Column:
    """Mends polygons in WKT text: open rings are closed, and crossing rings cover what a ray leaves by an odd number of crossings."""
    return _call("geo_repair_wkt", col)


def repair_wkb(col) -> Column:
    """Mends polygons in WKB bytes, by the same rules as ``repair_wkt``."""
    return _call("geo_repair_wkb", col)


def utm_to_albers(col, zone: int) -> Column:
    """A shape in a NAD83 / UTM zone, moved vertex by vertex to NAD83 / BC Albers (within a millimetre)."""
    return _call("geo_utm_to_albers", col, F.lit(zone))


def row_groups(path) -> Column:
    """array<struct<rows, xmin, ymin, xmax, ymax>>: row groups of a stored layer's file, read from its footer."""
    return _call("geo_row_groups", path)


def junctions(a, b) -> Column:
    """array<struct<l_part, l_at, r_part, r_at>>: where two lines meet, in metres from the start of a part of each.

    A shared stretch gives its two ends. A line meets itself everywhere: leave out what has the same place twice.
    """
    return _call("geo_junctions", a, b)


def stretches_inside(polygon, line) -> Column:
    """array<struct<part, begin, end>>: stretches of a line inside a polygon or on its boundary, possibly overlapping.

    Empty when the shapes share no point.
    """
    return _call("geo_stretches_inside", polygon, line)


# Square metres per named area unit.
AREA_UNITS = {"sqm": 1.0, "hectare": 10_000.0, "sqkm": 1_000_000.0}


def area_in(col, unit: str = "hectare") -> Column:
    """Planar area in a named unit: 'sqm', 'hectare' or 'sqkm' (coordinates in metres)."""
    return area(col) / F.lit(AREA_UNITS[unit.lower()])


def round_half_up(col, digits: int = 2) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(_c(col), digits)


def round_sum(col, digits: int = 2) -> Column:
    """Sum of values rounded to ``digits`` decimals, added as exact integers.

    Summing rounded doubles directly depends on the order of addition; adding
    whole hundredths as ``long`` and dividing once gives one answer.
    """
    scale = 10**digits
    cents = F.round(F.round(_c(col), digits) * scale, 0).cast("long")
    return F.sum(cents) / F.lit(float(scale))
