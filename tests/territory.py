"""A small made-up territory for tests: every shape is a rectangle or a straight line on a 100 m grid.

Shapes are ``(x0, y0, x1, y1)`` in grid steps, lines having no width, so that areas, overlaps and unions
can be told by counting grid cells. One cell is a hectare. ``None`` and text stand for missing and odd geometry.
"""

import datetime as dt
import struct
from decimal import Decimal

STEP = 100.0
BOW_TIE = "POLYGON ((0 0, 1000 1000, 1000 0, 0 1000, 0 0))"
MOORAGE = ("PRIVATE MOORAGE", "APPLICATION", "VI - LAND MGMNT - VANCOUVER ISLAND SERVICE REGION")


def day(n):
    return dt.datetime(2020, 1, n)


# id, tag, notes, shape. The first row is repeated.
HABITAT = [
    (1, "4-282", "by the creek", (5, 5, 15, 15)), (1, "4-282", "by the creek", (5, 5, 15, 15)), (2, "4-282", None, (10, 5, 25, 15)),
    (3, "4-306", "touches the next watershed", (30, 10, 40, 20)), (4, "4-307 ", "a stray space", (130, 5, 140, 15)),
    (5, "9-001", "not selected", (90, 5, 100, 15)), (6, "4-281", "lost", None), (7, "4-281", None, "POLYGON EMPTY"),
]
WATERSHEDS = [(1, (0, 0, 40, 40)), (2, (40, 0, 80, 40)), (3, (80, 0, 120, 40)), (4, (120, 0, 160, 40))]
# id, year, day of update, shape. Block 11 was delivered twice, 12 is repeated.
BLOCKS = [
    (11, 2020, 5, (12, 8, 20, 18)), (11, 2018, 1, (10, 0, 12, 2)), (12, 2016, 2, (40, 0, 50, 10)), (12, 2016, 2, (40, 0, 50, 10)),
    (13, 2010, 2, (14, 8, 22, 18)), (14, None, 2, (60, 20, 70, 30)), (15, 2021, 2, (90, 4, 100, 14)), (16, 2022, 3, BOW_TIE), (17, 2020, 4, None),
]
AUTHORITIES = [
    (21, "L-1", "PENDING", (5, 10, 12, 16)), (22, "L-1", "PENDING", (45, 5, 50, 10)), (23, "L-2", "pending", (5, 5, 9, 9)),
    (24, "L-3", "PENDING", (100, 0, 110, 10)), (25, "L-4", "PENDING", (0, 0, 5, 10)),
]
STREAMS = [(31, 3, (0, 12, 60, 12)), (32, 3, (85, 20, 95, 20)), (33, 1, (20, 0, 20, 40))]
# id, class, licensee, map tile, stored length, shape. Road 45 runs along a shared boundary.
ROADS = [
    (41, "resource", "00190001", "114P021", 2800.5, (2, 8, 30, 8)), (41, "resource", "00190001", "114P021", 2800.5, (2, 8, 30, 8)),
    (42, "resource", None, "114P021", None, (45, 0, 45, 20)), (43, "highway", "00190001", "113A001", 999.0, (100, 25, 110, 25)),
    (44, "trail", "00000002", "113A001", 5.0, None), (45, "resource", "00190001", "113A001", 3000.0, (40, 0, 40, 30)),
]
# id, class, class number, full and half width, map tile, shape.
BUFFERS = [
    (51, "resource", 2, 20.0, 10.0, "114P021", (2, 7, 20, 9)), (52, "resource", 2, 20.0, 10.0, "114P021", (18, 7, 30, 9)),
    (52, "resource", 2, 20.0, 10.0, "114P021", (18, 7, 30, 9)), (53, "highway", 1, 40.0, 20.0, "114P021", (44, 0, 46, 20)),
    (54, "resource", 2, 20.0, 10.0, "113A001", (100, 24, 110, 26)), (55, "resource", 2, 20.0, 10.0, None, (0, 0, 1, 1)),
]
AREAS_OF_INTEREST = [(1, "first", (0, 0, 30, 20)), (2, "second", (50, 0, 80, 40))]
# id, label, status, class, shape. Woodlot 61 is exactly 500 m from the first area of interest.
WOODLOTS = [
    (61, "W1", "ACTIVE", 865, (5, 25, 15, 35)), (62, "W2", "ACTIVE", 865, (5, 26, 15, 35)), (63, "W3", "RETIRED", 865, (0, 0, 5, 5)),
    (64, "W4", "PENDING", 867, (0, 0, 5, 5)), (65, "W5", "ACTIVE", 866, (10, 10, 20, 20)), (66, "W6", None, 865, (0, 0, 5, 5)),
]
DEFERRALS = [
    (71, (12, 12, 18, 18)), (71, (12, 12, 18, 18)), (72, (15, 15, 25, 25)), (73, (15, 15, 25, 25)), (74, (200, 0, 210, 10)), (75, (80, 0, 90, 10)),
]
RETENTION = [(81, (0, 30, 10, 40)), (82, (20, 20, 22, 22))]
# id, file, status, kind, hectares, day of update, shape.
TENURES = [
    (91, "0000001", "OLD", MOORAGE, "12.3450", 1, (5, 5, 10, 10)), (91, "0000001", "NEW", MOORAGE, "12.3450", 9, (6, 6, 10, 10)),
    (92, "0000002", "NEW", ("PRIVATE MOORAGE", "TENURE", MOORAGE[2]), None, 1, (28, 12, 32, 14)), (93, "0000002", "NEW", MOORAGE, None, 1, "POLYGON EMPTY"),
    (94, "0000003", "NEW", ("RESORT", *MOORAGE[1:]), "1.0000", 1, (50, 50, 60, 60)),
]


def points(shape):
    x0, y0, x1, y1 = (v * STEP for v in shape)
    return [(x0, y0), (x1, y1)] if x0 == x1 or y0 == y1 else [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def wkt(shape):
    if shape is None or isinstance(shape, str):
        return shape
    inner = ", ".join(f"{x} {y}" for x, y in points(shape))
    return f"LINESTRING ({inner})" if len(points(shape)) == 2 else f"POLYGON (({inner}))"


def wkb(shape):
    if shape is None:
        return None
    ring = points(shape)
    head = struct.pack("<BI", 1, 2) if len(ring) == 2 else struct.pack("<BII", 1, 3, 1)
    return bytearray(head + struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring))


def tables():
    """Schema and rows of every table."""
    return {
        "habitat_areas": ("OBJECTID long, WHA_TAG string, FEATURE_NOTES string, SPECIES_CODE string, GEOMETRY string", [(i, t, n, "M-X", wkt(s)) for i, t, n, s in HABITAT]),
        "watersheds": ("WATERSHED_FEATURE_ID long, WATERSHED_GROUP_CODE string, GEOMETRY string", [(i, "G", wkt(s)) for i, s in WATERSHEDS]),
        "cut_blocks": (
            "VEG_CONSOLIDATED_CUT_BLOCK_ID long, OPENING_ID long, HARVEST_YEAR int, DATA_SOURCE string, WHEN_UPDATED timestamp, GEOMETRY string",
            [(i, i, year, "survey", day(when), wkt(s)) for i, year, when, s in BLOCKS],
        ),
        "harvest_auths": (
            "HARVEST_AUTH_ID long, MAP_LABEL string, LIFE_CYCLE_STATUS_CODE string, FEATURE_CLASS_SKEY int, GEOMETRY string",
            [(i, label, status, 1, wkt(s)) for i, label, status, s in AUTHORITIES],
        ),
        "stream_lines": (
            "LINEAR_FEATURE_ID long, BLUE_LINE_KEY long, STREAM_ORDER int, GNIS_NAME string, GEOMETRY string", [(i, i, order, None, wkt(s)) for i, order, s in STREAMS],
        ),
        "roads": (
            "INTEGRATED_ROADS_ID long, ROAD_CLASS string, ROAD_SURFACE string, CLIENT_NUMBER string, MAP_TILE string, FEATURE_LENGTH_M double, SHAPE binary",
            [(i, kind, "loose", client, tile, length, wkb(s)) for i, kind, client, tile, length, s in ROADS],
        ),
        "road_buffers": (
            "OBJECTID long, INTEGRATED_ROADS_ID long, Integrated_Road_Class_Descr string, Integrated_Road_Class_Num int,"
            " CEF_Full_Buffer_Width_Metres double, CEF_Half_Buffer_Width_Metres double, MAP_TILE string, SHAPE binary",
            [(i, None, kind, number, full, half, tile, wkb(s)) for i, kind, number, full, half, tile, s in BUFFERS],
        ),
        "woodlots": (
            "FEATURE_ID long, FOREST_FILE_ID string, MAP_BLOCK_ID string, ML_TYPE_CODE string, MAP_LABEL string, LIFE_CYCLE_STATUS_CODE string, CLIENT_NUMBER string,"
            " CLIENT_NAME string, ADMIN_DISTRICT_CODE string, FEATURE_CLASS_SKEY int, FEATURE_AREA_SQM double, GEOMETRY string",
            [(i, "F", "1", "B", label, status, "1", "Ada", "D", kind, None, wkt(s)) for i, label, status, kind, s in WOODLOTS],
        ),
        "deferrals": ("CURRENT_PRIORITY_DEFERRAL_ID long, DEFERRAL_CATEGORY string, GEOMETRY string", [(i, "old", wkt(s)) for i, s in DEFERRALS]),
        "fisher_retention": ("OBJECTID long, RETENTION_TYPE string, SHAPE binary", [(i, "den", wkb(s)) for i, s in RETENTION]),
        "tenures": (
            "INTRID_SID long, CROWN_LANDS_FILE string, TENURE_STATUS string, TENURE_SUBPURPOSE string, TENURE_STAGE string, RESPONSIBLE_BUSINESS_UNIT string,"
            " TENURE_AREA_IN_HECTARES decimal(19,4), WHEN_UPDATED timestamp, GEOMETRY string",
            [(i, file, status, *kind, ha and Decimal(ha), day(when), wkt(s)) for i, file, status, kind, ha, when, s in TENURES],
        ),
        "aoi_areas": ("AOI_ID long, AOI_NAME string, SRID int, SHAPE binary", [(i, name, 3005, wkb(s)) for i, name, s in AREAS_OF_INTEREST]),
    }


def write(spark, folder):
    for name, (schema, rows) in tables().items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# --- what shapes have in common, by counting --------------------------------------


def solid(shape):
    """Whether this is a shape that overlays can use."""
    return isinstance(shape, tuple)


def cells(*shapes):
    """The grid cells that the shapes cover together: their union, in hectares."""
    return {(x, y) for x0, y0, x1, y1 in filter(solid, shapes) for x in range(x0, x1) for y in range(y0, y1)}


def ha(shape):
    return float(len(cells(shape)))


def meet(a, b):
    """Whether two closed shapes share a point."""
    return solid(a) and solid(b) and a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def shared(a, b):
    return (max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), min(a[3], b[3]))


def overlap(a, b):
    """Shared hectares."""
    return ha(shared(a, b)) if meet(a, b) else 0.0


def km(line):
    return max(line[2] - line[0], line[3] - line[1]) * STEP / 1000


def apart(a, b):
    """Distance in metres."""
    dx, dy = max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
    return (dx * dx + dy * dy) ** 0.5 * STEP


def current(rows, when):
    """The latest row of each id; ``when`` is the place of the update day."""
    latest = {}
    for row in rows:
        if row[0] not in latest or row[when] > latest[row[0]][when]:
            latest[row[0]] = row
    return [*latest.values()]
