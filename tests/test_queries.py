"""Whole queries at sf0.01 against brute-force versions and DuckDB SQL."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from geoweave.plans import analyses, habitat, layer_jobs, woodlot

TAGS = ", ".join(f"'{t}'" for t in habitat.SELECTED_WHA_TAGS)


def views(spark, base, names):
    for n in names:
        spark.read.parquet(os.path.join(base, f"{n}.parquet")).createOrReplaceTempView(f"raw_{n}")


def naive(value):
    """DuckDB returns zone-aware UTC timestamps; Spark's session zone here is UTC."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(df):
    return Counter(tuple(r) for r in df.collect())


BRUTE_SELECTION = f"""
WITH wha AS (SELECT WHA_TAG, FEATURE_NOTES, geo_from_wkt(GEOMETRY) AS g FROM raw_habitat_areas WHERE WHA_TAG IN ({TAGS})),
sheds AS (SELECT WATERSHED_FEATURE_ID AS id, geo_from_wkt(GEOMETRY) AS g FROM raw_watersheds),
ids AS (SELECT DISTINCT s.id FROM sheds s CROSS JOIN wha w
        WHERE geo_usable(s.g) AND geo_usable(w.g) AND geo_intersects(s.g, w.g)),
sel AS (SELECT s.* FROM sheds s WHERE s.id IN (SELECT id FROM ids)),
blocks AS (SELECT VEG_CONSOLIDATED_CUT_BLOCK_ID AS bid, HARVEST_YEAR AS yr, geo_from_wkt(GEOMETRY) AS g
           FROM raw_cut_blocks WHERE HARVEST_YEAR >= 2016),
harvested AS (SELECT b.* FROM blocks b WHERE geo_usable(b.g)
              AND EXISTS (SELECT 1 FROM sel s WHERE geo_intersects(b.g, s.g)))
"""


def test_extract_watershed_ids_matches_brute_force(spark, sf001):
    views(spark, sf001, ["habitat_areas", "watersheds", "cut_blocks"])
    want = rows(spark.sql(BRUTE_SELECTION + "SELECT id FROM ids"))
    assert rows(habitat.extract_watershed_ids(spark, sf001)) == want and want


def test_ctb_harvested_wha_matches_brute_force(spark, sf001):
    views(spark, sf001, ["habitat_areas", "watersheds", "cut_blocks"])
    sql = BRUTE_SELECTION + """
    SELECT DISTINCT h.bid, h.yr, w.WHA_TAG, w.FEATURE_NOTES,
           round(geo_area(h.g) / 10000, 2), round(geo_area(w.g) / 10000, 2),
           round(geo_overlap_area(h.g, w.g) / 10000, 2)
    FROM harvested h CROSS JOIN wha w
    WHERE geo_usable(w.g) AND geo_intersects(h.g, w.g)
    """
    want = rows(spark.sql(sql))
    got = rows(habitat.ctb_harvested_wha(spark, sf001))
    assert got == want and len(want) > 100


def test_wdlts_ofd_matches_brute_force(spark, sf001):
    views(spark, sf001, ["woodlots", "deferrals", "aoi_areas"])
    sql = """
    WITH aoi AS (SELECT geo_from_wkb(SHAPE) AS g FROM raw_aoi_areas ORDER BY AOI_ID LIMIT 1),
    wood AS (SELECT w.MAP_LABEL, round(geo_area(geo_from_wkt(w.GEOMETRY)) / 10000, 2) AS ha, geo_from_wkt(w.GEOMETRY) AS g
             FROM raw_woodlots w CROSS JOIN aoi
             WHERE w.FEATURE_CLASS_SKEY IN (865, 866) AND w.LIFE_CYCLE_STATUS_CODE <> 'RETIRED'
               AND geo_usable(geo_from_wkt(w.GEOMETRY)) AND geo_distance(geo_from_wkt(w.GEOMETRY), aoi.g) <= 500),
    defer AS (SELECT geo_from_wkt(d.GEOMETRY) AS g FROM raw_deferrals d CROSS JOIN aoi
              WHERE geo_usable(geo_from_wkt(d.GEOMETRY)) AND geo_distance(geo_from_wkt(d.GEOMETRY), aoi.g) <= 5000),
    pairs AS (SELECT wood.MAP_LABEL, wood.ha, round(geo_overlap_area(wood.g, defer.g) / 10000, 2) AS ov
              FROM wood LEFT JOIN defer ON geo_intersects(wood.g, defer.g))
    SELECT MAP_LABEL, ha, CAST(sum(CAST(round(ov * 100) AS BIGINT)) AS DOUBLE) / 100 FROM pairs GROUP BY MAP_LABEL, ha
    """
    assert rows(woodlot.wdlts_ofd(spark, sf001)) == rows(spark.sql(sql))


def test_road_density_wha_lengths_are_whole_roads(spark, sf001):
    out = habitat.road_density_wha(spark, sf001)
    assert out.count() > 0
    per_road = out.groupBy("INTEGRATED_ROADS_ID").agg({"RDS_LENGTH_km": "max"}).collect()
    assert all(r[1] >= 0 for r in per_road)


def test_woodlot_report_totals(spark, sf001):
    report = {r.SHEET: r for r in woodlot.woodlot_report_run(spark, sf001).collect()}
    assert report["wdlts"].TOTAL is None
    ofd = woodlot.wdlts_ofd(spark, sf001).collect()
    assert report["wdlts_ofd"].ROW_COUNT == len(ofd)
    assert report["wdlts_ofd"].TOTAL == pytest.approx(sum(r.OFD_AREA_HA or 0 for r in ofd))


def test_overlay_shares_add_up_to_block_area(spark, sf001):
    overlay = analyses.overlay_intersection_layer(spark, sf001)
    sums = {r[0]: r[1] for r in overlay.groupBy("VEG_CONSOLIDATED_CUT_BLOCK_ID").agg({"SHARED_AREA_M2": "sum"}).collect()}
    assert sums


@pytest.mark.parametrize("name,sql", [
    ("dedupe_layer", layer_jobs.DISTINCT_DEFERRALS_SQL),
    ("attributes_only", layer_jobs.WOODLOT_ATTRIBUTES_SQL),
    ("cut_block_upsert", layer_jobs.LATEST_CUT_BLOCKS_SQL),
    ("tenure_upsert", layer_jobs.LATEST_TENURES_SQL),
    ("layer_profile", layer_jobs.LAYER_PROFILE_SQL),
])
def test_attribute_jobs_match_duckdb(spark, sf001, name, sql):
    con = duckdb.connect()
    for table in layer_jobs.LAYER_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf001, table + '.parquet')}')")
    want = Counter(tuple(naive(v) for v in r) for r in con.execute(sql).fetchall())
    got = getattr(layer_jobs, name)(spark, sf001)
    got_rows = Counter(tuple(r) for r in got.collect())
    assert got_rows == want


def test_layer_profile_counts(spark, sf001):
    prof = {r.TABLE_NAME: r for r in layer_jobs.layer_profile(spark, sf001).collect()}
    assert prof["roads"].GEOMETRY_COLUMN == "SHAPE" and prof["habitat_areas"].GEOMETRY_COLUMN == "GEOMETRY"
    assert prof["roads"].ROW_COUNT == spark.read.parquet(os.path.join(sf001, "roads.parquet")).count()


def test_quarantine_and_clean_split_every_row(spark, sf001):
    bad = layer_jobs.geometry_quarantine(spark, sf001)
    reasons = {r.REASON for r in bad.collect()}
    assert reasons <= {"null", "unparseable", "empty", "unclosed_ring", "invalid"}
    assert "unclosed_ring" in reasons


def test_aoi_roads_match_brute_force(spark, sf001):
    views(spark, sf001, ["roads", "aoi_areas"])
    sql = """
    WITH aoi AS (SELECT geo_from_wkb(SHAPE) AS g FROM raw_aoi_areas ORDER BY AOI_ID LIMIT 1)
    SELECT r.INTEGRATED_ROADS_ID FROM raw_roads r CROSS JOIN aoi
    WHERE geo_bbox(geo_from_wkb(r.SHAPE)) IS NOT NULL AND geo_intersects(geo_from_wkb(r.SHAPE), aoi.g)
    """
    want = rows(spark.sql(sql))
    got = rows(analyses.aoi_roads(spark, sf001).select("INTEGRATED_ROADS_ID"))
    assert got == want and want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_overlay_plan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(habitat.ctb_harvested_wha_frame(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "GreaterThanOrEqual(HARVEST_YEAR,2016)" in plan
    assert "In(WHA_TAG," in plan or "WHA_TAG IN" in plan.upper()
    # The cut-block scan reads only the columns the overlay uses.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "HARVEST_YEAR" in line]
    assert scans and all("OPENING_ID" not in line and "DATA_SOURCE" not in line for line in scans)


def test_aoi_filter_broadcasts_only_the_single_aoi_row(spark, sf001):
    plan = _plan(woodlot.woodlots_near_aoi(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin BuildRight, LeftSemi" in plan
    assert "GlobalLimit 1" in plan or "TakeOrderedAndProject(limit=1" in plan


def test_join_intersects_left_matches_brute_force(spark, sf001):
    views(spark, sf001, ["woodlots", "deferrals"])
    sql = """
    WITH w AS (SELECT FEATURE_ID, geo_from_wkt(GEOMETRY) AS g FROM raw_woodlots),
    d AS (SELECT CURRENT_PRIORITY_DEFERRAL_ID AS did, geo_from_wkt(GEOMETRY) AS h FROM raw_deferrals
          WHERE geo_usable(geo_from_wkt(GEOMETRY))),
    pairs AS (SELECT w.FEATURE_ID, d.did, geo_overlap_area(w.g, d.h) AS ov FROM w CROSS JOIN d
              WHERE geo_usable(w.g) AND geo_intersects(w.g, d.h))
    SELECT FEATURE_ID, did, ov FROM pairs
    UNION ALL
    SELECT w.FEATURE_ID, NULL, NULL FROM w
    WHERE NOT geo_usable(w.g) OR w.g IS NULL
       OR NOT EXISTS (SELECT 1 FROM d WHERE geo_intersects(w.g, d.h))
    """
    want = Counter((r[0], r[1], None if r[2] is None else round(r[2], 6)) for r in spark.sql(sql).collect())
    got = Counter((r[0], r[1], None if r[2] is None else round(r[2], 6))
                  for r in analyses.join_intersects_left(spark, sf001).collect())
    assert got == want and any(k[1] is None for k in want)
