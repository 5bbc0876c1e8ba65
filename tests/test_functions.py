"""Hand cases for the geometry column functions."""

import pytest
from pyspark.sql import functions as F

from geoweave import functions as G

SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"
WITH_HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))"
TOUCHING = "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"
CORNER = "POLYGON ((10 10, 20 10, 20 20, 10 20, 10 10))"
FAR = "POLYGON ((30 30, 40 30, 40 40, 30 40, 30 30))"
OVERLAP = "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))"
BOWTIE = "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"
UNCLOSED = "POLYGON ((0 0, 10 0, 10 10, 0 10))"


def one(spark, expr, *values):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    return df.select(expr(*[G.from_wkt(c) for c in cols]).alias("r")).first().r


def test_area_subtracts_holes_and_adds_parts(spark):
    assert one(spark, G.area, WITH_HOLE) == pytest.approx(96.0)
    assert one(spark, G.area, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5)))") == pytest.approx(5.0)
    assert one(spark, G.area, "LINESTRING (0 0, 3 4)") == 0.0


def test_length_sums_line_parts_and_ignores_z(spark):
    assert one(spark, G.length, "MULTILINESTRING Z ((0 0 5, 3 4 9), (0 0 1, 0 2 100))") == pytest.approx(7.0)
    assert one(spark, G.perimeter, WITH_HOLE) == pytest.approx(48.0)


def test_overlap_area_touching_is_zero_and_disjoint_is_null(spark):
    assert one(spark, G.overlap_area, SQUARE, TOUCHING) == 0.0
    assert one(spark, G.overlap_area, SQUARE, CORNER) == 0.0
    assert one(spark, G.overlap_area, SQUARE, FAR) is None
    assert one(spark, G.overlap_area, SQUARE, OVERLAP) == pytest.approx(25.0)
    # Holes count as outside: a square inside the hole does not meet.
    assert one(spark, G.overlap_area, WITH_HOLE, "POLYGON ((2.5 2.5, 3.5 2.5, 3.5 3.5, 2.5 3.5, 2.5 2.5))") is None


def test_check_reasons(spark):
    df = spark.createDataFrame(
        [(None,), ("garbage",), ("POLYGON EMPTY",), (UNCLOSED,), (BOWTIE,), (SQUARE,), ("POLYGON ((0 0, 10 0, 10",)],
        "w string",
    )
    reasons = [r.r for r in df.select(G.check_wkt("w").alias("r")).collect()]
    assert reasons == ["null", "unparseable", "empty", "unclosed_ring", "invalid", None, "unparseable"]


def test_wkt_becomes_2d_wkb_and_round_trips(spark):
    df = spark.createDataFrame([("polygon z ((0 0 1, 10 0 2, 10 10 3, 0 10 4, 0 0 1))",)], "w string")
    row = df.select(G.as_wkt(G.from_wkt("w")).alias("t"), G.bbox(G.from_wkt("w")).alias("b")).first()
    assert row.t == "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"
    assert (row.b.xmin, row.b.ymin, row.b.xmax, row.b.ymax) == (0.0, 0.0, 10.0, 10.0)
    odd = "POLYGON ((1003956.123456789 400000.1, 1003957.5 400000.1, 1003957.5 400001.7, 1003956.123456789 400000.1))"
    df = spark.createDataFrame([(odd,)], "w string")
    back = df.select(G.as_wkt(G.from_wkt("w")).alias("t")).first().t
    assert one(spark, G.area, back) == one(spark, G.area, odd)


def test_empty_and_null_have_no_box(spark):
    df = spark.createDataFrame([("POLYGON EMPTY",), (None,), ("nonsense",)], "w string")
    rows = df.select(G.from_wkt("w").alias("g"), G.bbox(G.from_wkt("w")).alias("b")).collect()
    assert rows[0].g is not None and rows[0].b is None
    assert rows[1].g is None and rows[2].g is None


def test_distance_and_within_distance(spark):
    assert one(spark, G.distance, SQUARE, FAR) == pytest.approx((20**2 + 20**2) ** 0.5)
    d = spark.createDataFrame([(SQUARE, "POINT (10 15)")], "a string, b string")
    row = d.select(G.within_distance(G.from_wkt("a"), G.from_wkt("b"), 5.0).alias("r")).first()
    assert row.r is True


def test_union_agg_counts_overlaps_once(spark):
    df = spark.createDataFrame([("a", SQUARE), ("a", OVERLAP), ("a", SQUARE), ("b", BOWTIE), ("c", None)], "k string, w string")
    out = {r.k: r.a for r in df.groupBy("k").agg(G.area(G.union_agg(G.from_wkt("w"))).alias("a")).collect()}
    assert out["a"] == pytest.approx(175.0)
    assert out["b"] is None and out["c"] is None


def test_clipped_length_keeps_boundary_pieces(spark):
    assert one(spark, G.clipped_length, "LINESTRING (-5 5, 15 5)", SQUARE) == pytest.approx(10.0)
    assert one(spark, G.clipped_length, "LINESTRING (0 -5, 0 15)", SQUARE) == pytest.approx(10.0)


def test_shared_points_of_crossing_and_shared_stretch(spark):
    df = spark.createDataFrame([("LINESTRING (0 0, 10 10)", "LINESTRING (0 10, 10 0)"),
                                ("LINESTRING (0 0, 10 0)", "LINESTRING (5 0, 20 0)")], "a string, b string")
    rows = df.select(G.shared_points(G.from_wkt("a"), G.from_wkt("b")).alias("p")).collect()
    assert [(p.x, p.y) for p in rows[0].p] == [(5.0, 5.0)]
    assert len(rows[1].p) == 1 and rows[1].p[0].y == 0.0


def test_near_length_is_exact_for_parallel_and_crossing_lines(spark):
    df = spark.createDataFrame([("LINESTRING (0 0, 100 0)",)], "r string")
    streams = F.array(G.from_wkt(F.lit("LINESTRING (20 50, 60 50)")))
    got = df.select(G.near_length(G.from_wkt("r"), streams, 100.0).alias("n")).first().n
    # Points of the road within 100 of the segment: x in [20 - sqrt(100^2 - 50^2), 60 + same], clipped to [0, 100].
    assert got == pytest.approx(100.0)
    streams = F.array(G.from_wkt(F.lit("POINT (50 90)")))
    got = df.select(G.near_length(G.from_wkt("r"), streams, 100.0).alias("n")).first().n
    assert got == pytest.approx(2 * (100**2 - 90**2) ** 0.5)


def test_shared_stretch_split_at_vertices_counts_once_at_its_first_point(spark):
    df = spark.createDataFrame(
        [("LINESTRING (10 0, 5 0, 0 0)", "LINESTRING (2 0, 3 0, 8 0)"),
         ("LINESTRING (0 0, 10 0)", "MULTILINESTRING ((2 0, 4 0), (6 0, 8 0), (9 -1, 9 1))")],
        "a string, b string",
    )
    rows = df.select(G.shared_points(G.from_wkt("a"), G.from_wkt("b")).alias("p")).collect()
    assert [(p.x, p.y) for p in rows[0].p] == [(8.0, 0.0)]
    assert sorted((p.x, p.y) for p in rows[1].p) == [(2.0, 0.0), (6.0, 0.0), (9.0, 0.0)]


def test_iso_wkb_with_z_becomes_2d(spark):
    import struct

    ring = [(0.0, 0.0, 7.0), (4.0, 0.0, 7.0), (4.0, 3.0, 7.0), (0.0, 0.0, 7.0)]
    # ISO WKB polygon Z (type 1003), little-endian, one ring.
    wkb = struct.pack("<BII", 1, 1003, 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<ddd", *p) for p in ring)
    df = spark.createDataFrame([(bytearray(wkb),), (bytearray(b"\x01\x03\x00"),)], "s binary")
    rows = df.select(G.from_wkb("s").alias("g")).select(G.area("g").alias("a"), G.as_wkt("g").alias("t")).collect()
    assert rows[0].a == pytest.approx(6.0) and rows[0].t == "POLYGON ((0 0, 4 0, 4 3, 0 0))"
    assert rows[1].a is None and rows[1].t is None


def test_utm_to_albers_agrees_with_integrals_and_series(spark):
    """The expected points follow from latitude and longitude by other formulas than the function's."""
    import math

    a, f = 6378137.0, 1 / 298.257222101
    e2 = f * (2 - f)

    def integral(g, lat, steps=2000):
        h = lat / steps
        return h / 3 * sum(g(i * h) * (1 if i in (0, steps) else 4 if i % 2 else 2) for i in range(steps + 1))

    def utm(lat, lon, meridian=math.radians(-129)):
        s, c, second = math.sin(lat), math.cos(lat), e2 / (1 - e2)
        n, t, k, w = a / math.sqrt(1 - e2 * s * s), math.tan(lat) ** 2, second * c * c, (lon - meridian) * c
        arc = integral(lambda x: a * (1 - e2) / (1 - e2 * math.sin(x) ** 2) ** 1.5, lat)
        x = n * (w + (1 - t + k) * w**3 / 6 + (5 - 18 * t + t * t + 72 * k - 58 * second) * w**5 / 120)
        y = arc + n * math.tan(lat) * (w**2 / 2 + (5 - t + 9 * k + 4 * k * k) * w**4 / 24 + (61 - 58 * t + t * t + 600 * k - 330 * second) * w**6 / 720)
        return 500000 + 0.9996 * x, 0.9996 * y

    def albers(lat, lon):
        def q(x):
            return integral(lambda v: 2 * (1 - e2) * math.cos(v) / (1 - e2 * math.sin(v) ** 2) ** 2, x)

        m = [math.cos(x) ** 2 / (1 - e2 * math.sin(x) ** 2) for x in map(math.radians, (50, 58.5))]
        n = (m[0] - m[1]) / (q(math.radians(58.5)) - q(math.radians(50)))
        r, r0 = (a * math.sqrt(m[0] + n * (q(math.radians(50)) - q(x))) / n for x in (lat, math.radians(45)))
        return 1000000 + r * math.sin(n * (lon + math.radians(126))), r0 - r * math.cos(n * (lon + math.radians(126)))

    places = [(math.radians(lat), math.radians(lon)) for lat in (48.5, 54, 59.9) for lon in (-132, -129, -126.5)]
    df = spark.createDataFrame([(i, *utm(*p)) for i, p in enumerate(places)], "i int, x double, y double")
    found = df.select("i", G.bbox(G.utm_to_albers(G.point("x", "y"), 9)).alias("b")).collect()
    assert len(found) == len(places)
    for r in found:
        assert (r.b.xmin, r.b.ymin) == pytest.approx(albers(*places[r.i]), abs=0.01)


def test_near_segments_tell_as_much_as_the_whole_line(spark):
    road = "LINESTRING (0 0, 100 0, 200 50)"
    lines = [("LINESTRING (0 900, 0 300, 50 8, 90 400, 900 900)", 2), ("MULTILINESTRING ((10 5, 20 5), (500 0, 600 0))", 1), ("LINESTRING (0 12, 100 12)", None)]
    df = spark.createDataFrame([(road, *row) for row in lines], "r string, s string, n int").select(G.from_wkt("r").alias("r"), G.from_wkt("s").alias("s"), "n")
    df = df.withColumn("part", G.near_part("r", "s", 10.0))
    for row in df.select("n", "part", G.as_wkt("part").alias("t"), *(f(F.col(c)).alias(f"{k}_{c}") for c in ("s", "part") for k, f in (
            ("d", lambda c: G.distance("r", c)), ("l", lambda c: G.near_length("r", F.array(c), 10.0))))).collect():
        assert (row.part is None) == (row.n is None)
        if row.n:
            assert row.t.count("(") - 1 == row.n and (row.d_part, row.l_part) == (row.d_s, row.l_s)
