"""Import of delivered shapefiles and the report on their boundaries, from files built byte by byte."""

import struct

import pytest
import territory as t

from geoweave import functions as G
from geoweave.plans import boundaries
from geoweave.sources.shapefile import read_shapefile

ALBERS = 'PROJCS["NAD83 / BC Albers",GEOGCS["NAD83",AUTHORITY["EPSG","4269"]],UNIT["metre",1],AUTHORITY["EPSG","3005"]]'
UTM = ALBERS.replace("3005", "26909")


def ring(shape, hole=False):
    corners = t.points(shape)
    return corners if hole else corners[::-1]


def shp(shapes):
    """Polygon records; each shape is a list of rings in the order given, or None for a null shape."""
    body = b""
    for number, rings in enumerate(shapes, 1):
        content = struct.pack("<i", 0)
        if rings:
            points = [p for r in rings for p in r]
            starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
            content = struct.pack("<i4dii", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(rings)}i", *starts)
            content += b"".join(struct.pack("<dd", *p) for p in points)
        body += struct.pack(">ii", number, len(content) // 2) + content
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + struct.pack("<ii8d", 1000, 5, *[0.0] * 8) + body


def dbf(rows, encoding="latin-1"):
    head = b"".join(struct.pack("<11sc4xBB14x", name, kind, size, 0) for name, kind, size in ((b"FEAT_ID", b"N", 18), (b"NAME", b"C", 12))) + b"\r"
    body = b"".join(b" " + (b"" if i is None else str(i).encode()).rjust(18) + (name or "").encode(encoding).ljust(12) for i, name in rows)
    return struct.pack("<4BIHH20x", 3, 126, 1, 1, len(rows), 32 + len(head), 31) + head + body + b"\x1a"


# Two outer rings, listed before the two holes; the first hole lies in the second ring.
TWO_RINGS = [ring((0, 0, 10, 10)), ring((20, 0, 30, 10)), ring((22, 2, 24, 4), True), ring((1, 1, 2, 2), True)]
BIG = 2**53 + 1
FILES = {
    "in/a/north.shp": shp([TWO_RINGS, None]), "in/a/north.shx": b"index", "in/a/north.dbf": dbf([(BIG, "Été"), (None, None)]), "in/a/north.prj": ALBERS.encode(),
    "in/a/utf.shp": shp([[ring((0, 0, 4, 4))], [ring((2, 0, 6, 4))]]), "in/a/utf.shx": b"index", "in/a/utf.dbf": dbf([(1, "Été"), (2, "b")], "utf-8"), "in/a/utf.cpg": b"UTF-8",
    "in/a/far.shp": shp([[ring((0, 0, 4, 4))]]), "in/a/far.shx": b"index", "in/a/far.dbf": dbf([(1, "a")]), "in/a/far.prj": UTM.encode(),
    "in/a/Twice.shp": shp([]), "in/b/twice.shp": shp([]), "in/b/twice.shx": b"index", "in/b/twice.dbf": dbf([]),
    "in/b/bare.shp": shp([]), "in/b/bare.shx": b"index", "in/b/lost.shp": None, "in/b/lost.shx": b"index", "in/b/lost.dbf": dbf([]),
    "in/b/cut.shp": shp([TWO_RINGS])[:-9], "in/b/cut.shx": b"index", "in/b/cut.dbf": dbf([(1, "a")]),
    "in/b/007.shp": shp([]), "in/b/007.shx": b"index", "in/b/007.dbf": dbf([]), "in/b/notes.SHP": b"not a shapefile", "in/b/alone.dbf": dbf([]),
}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    rows = [(i, path, content and bytearray(content)) for i, (path, content) in enumerate(FILES.items())]
    spark.createDataFrame([*rows, rows[0]], "FILE_ID long, FILE_PATH string, CONTENT binary").write.parquet(f"{folder}/delivered_files.parquet")
    for name in ("habitat_areas", "deferrals"):
        schema, shapes = t.tables()[name]
        spark.createDataFrame(shapes, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_import_log_explains_each_file(spark, delivered):
    log = {r.FILE_PATH: tuple(r)[1:] for r in boundaries.shapefile_import_run(spark, delivered).collect()}
    left_out = {"Twice": "clash", "twice": "clash", "bare": "incomplete", "lost": "incomplete", "cut": "unreadable"}
    assert log == {
        "in/a/north.shp": ("north", "imported", 2, 3, 3005), "in/a/utf.shp": ("utf", "imported", 2, 3, None),
        "in/a/far.shp": ("far", "imported", 1, 3, 26909), "in/b/007.shp": ("007", "imported", 0, 3, None),
        **{f"in/{'a' if name == 'Twice' else 'b'}/{name}.shp": (name, status, None, None, None) for name, status in left_out.items()},
    }


def test_imported_tables_hold_every_record(spark, delivered):
    boundaries.shapefile_import_run(spark, delivered)
    prefix = boundaries._prefix(delivered)
    north = boundaries.imported_layer(spark, prefix, "north")
    assert north.columns == ["FEAT_ID", "NAME", "geometry"] and north.schema["geometry"].metadata["srid"] == 3005
    found = {r[0]: tuple(r)[1:] for r in north.select("FEAT_ID", "NAME", G.area("geometry") / 10_000, G.usable("geometry"), G.num_polygons("geometry")).collect()}
    assert found == {BIG: ("Été", 195.0, True, 2), None: (None, None, False, None)}
    assert {r.NAME for r in boundaries.imported_layer(spark, prefix, "utf").collect()} == {"Été", "b"}
    assert boundaries.imported_layer(spark, prefix, "007").count() == 0
    with pytest.raises(FileNotFoundError):
        boundaries.imported_layer(spark, prefix, "cut")


def test_boundary_report_counts_each_point_once(spark, delivered):
    rows = {r.TABLE_NAME: tuple(r)[2:] for r in boundaries.delivered_boundary_report(spark, delivered).collect()}
    habitat, deferral = t.cells(*(s for *_, s in t.HABITAT)), t.cells(*(s for _, s in t.DEFERRALS))
    north = t.cells((0, 0, 10, 10), (20, 0, 30, 10)) - t.cells((22, 2, 24, 4), (1, 1, 2, 2))
    utf = t.cells((0, 0, 6, 4))
    assert rows.pop("far") == (26909, "other_srid", None, None, None, None)
    assert rows.pop("007") == (None, "checked", 0, 0.0, 0.0, 0.0)
    for name, srid, land in (("north", 3005, north), ("utf", None, utf)):
        assert rows.pop(name) == (srid, "checked", 2, *(pytest.approx(float(len(land & c))) for c in (land, habitat, deferral)))
    assert not rows


def test_merged_layer_is_in_one_coordinate_system(spark, delivered):
    merged = boundaries.delivered_boundary_merge_run(spark, delivered)
    assert merged.schema["geometry"].metadata["srid"] == 3005
    rows = {}
    for r in merged.collect():
        rows.setdefault(r.TABLE_NAME, []).append(r)
    assert {name: len(found) for name, found in rows.items()} == {"north": 2, "utf": 2, "far": 1}
    shape, null = sorted(rows["north"], key=lambda r: r.geometry is None)
    assert (shape.FEAT_ID, shape.NAME, shape.CREW, shape.SOURCE_SRID, shape.AREA_HA) == (BIG, "Été", None, 3005, 195.0)
    assert (shape.XMIN, shape.XMAX) == tuple(f(x for s in ((0, 0, 10, 10), (20, 0, 30, 10)) for x, _ in t.points(s)) for f in (min, max))
    assert null.SOURCE_SRID == 3005 and set(tuple(null)[7:]) == {None}
    far = rows["far"][0]
    assert far.SOURCE_SRID == 26909 and far.XMIN != min(x for x, _ in t.points((0, 0, 4, 4)))
    assert far.AREA_HA > 0


def test_reading_by_path_cuts_large_files(spark, tmp_path):
    for path, content in FILES.items():
        if path.startswith("in/a/north"):
            (tmp_path / path.rsplit("/", 1)[1]).write_bytes(content)
    layer = read_shapefile(spark, str(tmp_path / "north.shp"), recordsPerPartition=1)
    assert layer.schema["geometry"].metadata["srid"] == 3005
    assert {(r.FEAT_ID, r.geometry is None) for r in layer.collect()} == {(BIG, False), (None, True)}
    (tmp_path / "north.shp").write_bytes(FILES["in/b/cut.shp"])
    with pytest.raises(ValueError, match="unreadable"):
        read_shapefile(spark, str(tmp_path))
