"""Shapefile round trips, path dispatch and partitioned JDBC reads (embedded Derby)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.sources.jdbc import box_subquery, read_jdbc
from geoweave.sources.layers import to_layer
from geoweave.sources.paths import scan_by_path
from geoweave.sources.shapefile import longest_text, read_shapefile, write_shapefiles

SHAPES = [
    (1, "a", 1.5, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))"),
    (2, "b", None, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((5 5, 7 5, 7 7, 5 7, 5 5), (5.5 5.5, 6 5.5, 6 6, 5.5 6, 5.5 5.5)))"),
    (3, None, 2.0, None),
    (4, "ünï", 3.25, "POLYGON Z ((0 0 5, 0 3 5, 3 3 5, 0 0 5))"),
]


def test_shapefile_round_trip_keeps_rows_areas_and_holes(spark, tmp_path):
    df = to_layer(spark.createDataFrame(SHAPES, "id bigint, name string, val double, GEOMETRY string"), with_bbox=False)
    written = write_shapefiles(df.repartition(2), str(tmp_path / "layer")).collect()
    assert sum(r.records for r in written) == 4
    back = read_shapefile(spark, str(tmp_path / "layer"), recordsPerPartition=1)
    got = {r.id: (r.name, r.val, r.a) for r in back.select("id", "name", "val", G.area("geometry").alias("a")).collect()}
    assert got[1] == ("a", 1.5, pytest.approx(96.0))
    assert got[2][2] == pytest.approx(1 + 4 - 0.25)
    assert got[3] == (None, 2.0, None)
    assert got[4] == ("ünï", 3.25, pytest.approx(4.5))


def test_lines_round_trip(spark, tmp_path):
    lines = [(1, "LINESTRING (0 0, 3 4)"), (2, "MULTILINESTRING Z ((0 0 1, 0 2 1), (5 5 0, 8 9 0))")]
    df = to_layer(spark.createDataFrame(lines, "id bigint, GEOMETRY string"), with_bbox=False)
    write_shapefiles(df, str(tmp_path / "lines")).collect()
    back = scan_by_path(spark, str(tmp_path / "lines" / "part-*.shp"))
    assert {r.id: r.l for r in back.select("id", G.length("geometry").alias("l")).collect()} == {1: 5.0, 2: 7.0}


def test_path_dispatch(spark):
    with pytest.raises(NotImplementedError):
        scan_by_path(spark, "/data/forest.gdb/roads")
    with pytest.raises(ValueError):
        scan_by_path(spark, "/data/roads.csv")


def test_partitioned_jdbc_read_matches_source(spark):
    url = "jdbc:derby:memory:geoweave_test;create=true"
    # Made-up rows for an in-process database that only this test's JVM sees.
    rows = [(i, f"T{i % 7}", f"POINT ({i} {i * 2})") for i in range(500)]
    src = spark.createDataFrame(rows, "ID int, TAG string, WKT string")
    src.write.mode("overwrite").option("createTableColumnTypes", "TAG VARCHAR(16), WKT VARCHAR(200)").jdbc(url, "TENURE_SRC")
    df = read_jdbc(spark, url, "TENURE_SRC", "ID", 0, 500, 4).filter(F.col("TAG") == "T3")
    assert df.rdd.getNumPartitions() == 4
    assert "PushedFilters: [*IsNotNull(TAG), *EqualTo(TAG,T3)]" in df._jdf.queryExecution().executedPlan().toString()
    assert Counter(tuple(r) for r in df.collect()) == Counter(r for r in rows if r[1] == "T3")
    sub = box_subquery("(SELECT * FROM TENURE_SRC WHERE ID BETWEEN {xmin} AND {xmax}) t", 10, 0, 20, 0, 5)
    assert read_jdbc(spark, url, sub).count() == 21


def test_remote_extract_near_region(spark):
    from geoweave.sources.jdbc import read_near_region

    url = "jdbc:derby:memory:geoweave_near;create=true"
    # Made-up squares on a line, with their boxes stored as columns as a remote spatial table would.
    rows = [(i, f"POLYGON (({i * 100} 0, {i * 100 + 10} 0, {i * 100 + 10} 10, {i * 100} 10, {i * 100} 0))",
             float(i * 100), 0.0, float(i * 100 + 10), 10.0) for i in range(50)]
    spark.createDataFrame(rows, "ID int, WKT string, X0 double, Y0 double, X1 double, Y1 double").write.mode(
        "overwrite").option("createTableColumnTypes", "WKT VARCHAR(200)").jdbc(url, "FEATURES")
    region = to_layer(spark.createDataFrame([(1, "POLYGON ((1000 0, 1010 0, 1010 10, 1000 10, 1000 0))")], "r int, GEOMETRY string"))
    template = "(SELECT * FROM FEATURES WHERE X1 >= {xmin} AND X0 <= {xmax} AND Y1 >= {ymin} AND Y0 <= {ymax}) f"
    got = sorted(r.ID for r in read_near_region(spark, url, template, region, 250.0, geometry_col="WKT").collect())
    # Squares 8..12 are within 250 m of square 10 (gaps of 90 m between neighbours).
    assert got == [8, 9, 10, 11, 12]


def test_wkt_files_round_trip_through_csv(spark, tmp_path):
    from geoweave.sources.layers import write_wkt_files

    df = spark.createDataFrame([(1, 'say "hi", ok', "POLYGON ((0 0, 1 0, 1 1, 0 0))"), (2, None, None)], "id bigint, note string, GEOMETRY string")
    write_wkt_files(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).option("escape", '"').schema("id bigint, note string, geometry_wkt string").csv(str(tmp_path / "out"))
    got = {r.id: (r.note, r.geometry_wkt) for r in back.collect()}
    assert got == {1: ('say "hi", ok', "POLYGON ((0 0, 1 0, 1 1, 0 0))"), 2: (None, None)}


def test_shapefile_values_are_never_cut(spark, tmp_path):
    df = to_layer(spark.createDataFrame([(0.1234567890123, "POINT (0 0)", "x" * 300)], "long_column_a double, GEOMETRY string, long_column_b string"), with_bbox=False)
    with pytest.raises(Exception, match="needs 300 bytes"):
        write_shapefiles(df, str(tmp_path / "wide")).collect()
    short = df.withColumn("long_column_b", F.lit("y"))
    write_shapefiles(short, str(tmp_path / "names")).collect()
    row = read_shapefile(spark, str(tmp_path / "names")).first()
    assert (row["long_colum"], row["long_col_2"]) == (0.1234567890123, "y")


def test_shapefile_parts_hold_one_batch_of_rows_each(spark, tmp_path):
    rows = spark.range(25_000).select("id", F.lit("ünï").alias("name"), F.lit(None).cast("binary").alias("geometry")).coalesce(1)
    written = write_shapefiles(rows, str(tmp_path / "parts"), text_width=longest_text(rows)).collect()
    assert len(written) > 1 and max(r.records for r in written) <= 10_000
    back = read_shapefile(spark, str(tmp_path / "parts"))
    assert back.agg(F.count("*"), F.countDistinct("id"), F.max("name")).first()[:] == (25_000, 25_000, "ünï")


def test_text_width_follows_the_longest_value(spark):
    assert [longest_text(spark.createDataFrame([("x" * n, 1)], "a string, b int")) for n in (1, 90, 300)] == [32, 90, 254]
