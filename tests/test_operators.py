"""Latest-version merge, dissolve, totals row and clustered storage."""

import datetime as dt
from collections import Counter

import pytest

from geoweave import functions as G
from geoweave.operators.dissolve import dissolve
from geoweave.operators.latest import latest_by_key, merge_latest
from geoweave.operators.report import with_totals_row
from geoweave.sources.clustered import cluster, region_filter
from geoweave.sources.layers import drop_geometry, to_layer

T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
SCHEMA = "id bigint, year int, src string, ts timestamp, GEOMETRY string"


def test_latest_prefers_newest_then_greatest_remaining_columns(spark):
    rows = [
        (1, 2000, "a", T1, "POINT (0 0)"),
        (1, 2001, "a", T2, "POINT (1 1)"),   # newest wins
        (1, 1999, "z", None, "POINT (2 2)"),  # NULL time is oldest
        (2, 2005, "b", T1, "POINT (0 0)"),
        (2, 2006, "a", T1, "POINT (0 0)"),   # tie on time: greater year wins
        (3, None, "c", None, None),
        (3, None, "c", None, None),          # exact repeat counts once
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r for r in latest_by_key(df, "id", "ts").collect()}
    assert got[1].year == 2001 and got[2].year == 2006 and got[3].src == "c"
    assert len(got) == 3


def test_merge_is_order_free_and_idempotent(spark):
    rows = [(1, 2000, "a", T2, "x"), (1, 1990, "a", T1, "y"), (2, 2010, "b", None, "z")]
    early = spark.createDataFrame(rows[:1], SCHEMA)
    late = spark.createDataFrame(rows[1:], SCHEMA)
    once = merge_latest(merge_latest(None, early, "id", "ts"), late, "id", "ts")
    twice = merge_latest(once, once, "id", "ts")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.year for r in once.collect()} == {1: 2000, 2: 2010}


def test_dissolve_counts_overlaps_once_for_any_tile(spark):
    rows = [("a", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), ("a", "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))"),
            ("b", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"), ("b", "POLYGON ((1 1, 2 1, 2 2, 1 2, 1 1))"),
            (None, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"), ("c", None)]
    layer = to_layer(spark.createDataFrame(rows, "k string, GEOMETRY string"))
    for tile in (None, 3.0, 100.0):
        out = {r.k: (r.a, r.n) for r in dissolve(layer, ["k"], tile).select(
            "k", G.area("geometry").alias("a"), G.num_polygons("geometry").alias("n")).collect()}
        assert out["a"][0] == pytest.approx(175.0)
        assert out["b"] == (pytest.approx(2.0), 2)  # corner touch stays two polygons
        assert out[None][0] == pytest.approx(1.0)
        assert out["c"] == (None, None)


def test_totals_row(spark):
    df = spark.createDataFrame([("x", 1.0, 2.5), ("y", 2.0, None), ("x", 1.0, 2.5)], "label string, area double, ov double")
    rows = with_totals_row(df).collect()
    total = [r for r in rows if r.IS_TOTAL]
    assert len(rows) == 4 and len(total) == 1
    assert total[0].label == "Total" and total[0].area is None and total[0].ov == 5.0
    text_last = spark.createDataFrame([(1, "a")], "n int, code string")
    assert [r for r in with_totals_row(text_last).collect() if r.IS_TOTAL][0].code is None


def test_drop_geometry_matches_any_case(spark):
    df = spark.createDataFrame([(1, "POINT (0 0)")], "id int, GeOmEtRy string")
    assert drop_geometry(df).columns == ["id"]


def test_clustered_write_round_trips_and_pushes_box_filters(spark, tmp_path):
    rows = [(i, f"LINESTRING ({i * 10} {i * 7}, {i * 10 + 5} {i * 7 + 5})") for i in range(200)] + [(999, None), (1, "LINESTRING (10 7, 15 12)")]
    layer = to_layer(spark.createDataFrame(rows, "id int, GEOMETRY string"))
    path = str(tmp_path / "clustered")
    cluster(layer, cell_size=50.0).write.parquet(path)
    back = spark.read.parquet(path)
    assert Counter(r.id for r in back.collect()) == Counter(r[0] for r in rows)
    plan = back.filter(region_filter(0, 0, 100, 100))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bbox.xmin" in plan


def test_partial_table_is_not_taken_as_stored(spark, tmp_path):
    from geoweave.sources.store import table_exists, table_path, write_table

    write_table(spark.range(5), "complete_table")
    assert table_exists(spark, "complete_table")
    # A folder with data files but no commit marker, as left by a stopped write.
    spark.range(3).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        table_path(spark, "partial_table"))
    assert not table_exists(spark, "partial_table")


def test_tiled_area_equals_union_area(spark):
    from geoweave.operators.dissolve import dissolved_area

    rows = [("a", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), ("a", "POLYGON ((5 5, 15 5, 15 15, 5 15, 5 5))"),
            ("a", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), ("b", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"),
            ("b", "POLYGON ((0.5 0, 3 0, 3 1, 0.5 1, 0.5 0), (1 0.25, 2 0.25, 2 0.75, 1 0.75, 1 0.25))"), ("c", None)]
    layer = to_layer(spark.createDataFrame(rows, "k string, GEOMETRY string"))
    whole = {r.k: r.a for r in dissolve(layer, ["k"]).select("k", G.area("geometry").alias("a")).collect()}
    for tile in (0.7, 3.0, 1000.0):
        tiled = {r.k: r.area for r in dissolved_area(layer, ["k"], tile).collect()}
        assert tiled.keys() == {"a", "b"}
        assert tiled["a"] == pytest.approx(whole["a"]) and tiled["b"] == pytest.approx(whole["b"])


def test_union_aggregate_merges_partial_buffers(spark):
    # 2,000 overlapping unit squares along a line in 16 partitions: partial unions are
    # folded every few hundred rows and merged across partitions.
    rows = [("k", f"POLYGON (({i * 0.5} 0, {i * 0.5 + 1} 0, {i * 0.5 + 1} 1, {i * 0.5} 1, {i * 0.5} 0))") for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, w string").repartition(16)
    out = df.groupBy("k").agg(G.area(G.union_agg(G.from_wkt("w"))).alias("a")).first()
    assert out.a == pytest.approx(0.5 * 1999 + 1)


def test_dissolve_without_keys_gives_one_row_with_count(spark):
    rows = [(1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0))"), (2, "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"), (3, None)]
    layer = to_layer(spark.createDataFrame(rows, "id int, GEOMETRY string"))
    for tile in (None, 4.0):
        out = dissolve(layer, [], tile, count_name="n").collect()
        assert len(out) == 1 and out[0].n == 3
        area = spark.createDataFrame([(out[0].geometry,)], "g binary").select(G.area("g")).first()[0]
        assert area == pytest.approx(200.0)
    empty = dissolve(layer.limit(0), [], 4.0, count_name="n").collect()
    assert len(empty) == 1 and empty[0].n == 0 and empty[0].geometry is None
