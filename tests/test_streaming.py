"""Streaming jobs end equal to their batch versions, and a rerun changes nothing."""

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoweave.operators import quarantine as Q
from geoweave.plans import analyses, layer_jobs
from geoweave.sources.layers import read_source
from geoweave.streaming import jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_upsert_equals_batch_and_survives_rerun(spark, sf001):
    first = rows(jobs.cut_block_stream_upsert(spark, sf001))
    again = rows(jobs.cut_block_stream_upsert(spark, sf001))
    batch = rows(layer_jobs.cut_block_upsert(spark, sf001))
    assert first == batch == again


def test_stream_overlay_equals_batch_join(spark, sf001):
    streamed = rows(jobs.cut_block_stream_habitat_overlay(spark, sf001))
    assert streamed == rows(jobs.cut_block_stream_habitat_overlay(spark, sf001))
    assert streamed == rows(analyses.join_intersects_pairs(spark, sf001))


def test_tile_counts_equal_distinct_roads(spark, sf001):
    counts = jobs.road_tile_stream_counts(spark, sf001)
    roads = read_source(spark, sf001, "roads").dropDuplicates(["INTEGRATED_ROADS_ID"])
    want = {r.MAP_TILE: r[1] for r in roads.groupBy("MAP_TILE").agg(F.count(F.lit(1))).collect()}
    assert {r.MAP_TILE: r.ROADS for r in counts.collect()} == want


def test_stream_quarantine_equals_batch_split(spark, sf001):
    streamed = rows(jobs.stream_geometry_quarantine(spark, sf001))
    _, bad = Q.split(read_source(spark, sf001, "tenures"))
    assert streamed == rows(bad.select("INTRID_SID", "WHEN_UPDATED", Q.REASON))


def test_stream_jobs_on_an_empty_delivery(spark, tmp_path):
    # A delivery folder holding empty tables with the real schemas.
    import os

    base = str(tmp_path / "empty")
    os.makedirs(base)
    src = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    for name in ("cut_blocks", "roads", "tenures", "habitat_areas"):
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{base}/{name}.parquet.d")
        os.rename(next(f for f in (tmp_path / "empty" / f"{name}.parquet.d").iterdir() if f.name.endswith(".parquet")),
                  f"{base}/{name}.parquet")
    assert jobs.cut_block_stream_upsert(spark, base).count() == 0
    assert jobs.road_tile_stream_counts(spark, base).count() == 0
    assert jobs.stream_geometry_quarantine(spark, base).count() == 0
    assert jobs.cut_block_stream_habitat_overlay(spark, base).count() == 0


def test_deliveries_arriving_over_time_end_like_one_batch(spark, sf001, tmp_path):
    # Deliveries in three parts, the last part holding the earliest rows (late arrivals).
    base = tmp_path / "feed"
    rows = read_source(spark, sf001, "cut_blocks").orderBy("WHEN_UPDATED", "VEG_CONSOLIDATED_CUT_BLOCK_ID")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=5)
    folder = str(base / "cut_blocks.parquet")
    habitat = read_source(spark, sf001, "habitat_areas")
    habitat.write.parquet(str(base / "habitat_areas.parquet"))
    for part in reversed(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
        current = jobs.cut_block_stream_upsert(spark, str(base))
        overlay = jobs.cut_block_stream_habitat_overlay(spark, str(base))
    assert rows_of(current) == rows_of(layer_jobs.cut_block_upsert(spark, sf001))
    assert rows_of(overlay) == rows_of(analyses.join_intersects_pairs(spark, sf001))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_missing_tables_read_as_empty(spark, tmp_path):
    assert jobs._read_or_empty(spark, str(tmp_path / "missing"), "id long").isEmpty()
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "part-0.parquet").write_text("made up for the test: no Parquet file")
    with pytest.raises(Exception, match="part-0"):
        jobs._read_or_empty(spark, str(damaged), "id long").collect()


def test_batches_do_not_grow_with_the_number_of_files(spark, tmp_path):
    folder = str(tmp_path / "feed" / "cut_blocks.parquet")
    rows = [(i % 30, i, 2000, "made up", None, "POLYGON ((0 0, 1 0, 1 1, 0 0))") for i in range(90)]
    columns = "VEG_CONSOLIDATED_CUT_BLOCK_ID long, OPENING_ID long, HARVEST_YEAR int, DATA_SOURCE string, WHEN_UPDATED timestamp, GEOMETRY string"
    spark.createDataFrame(rows, columns).repartition(18).write.parquet(folder)
    seen = []
    stream = jobs.stream_source(spark, str(tmp_path / "feed"), "cut_blocks")
    jobs._run(stream.writeStream.foreachBatch(lambda batch, number: seen.append(batch.count())), str(tmp_path / "progress"))
    assert sum(seen) == 90 and len(seen) <= jobs.BATCHES
    current = jobs.cut_block_stream_upsert(spark, str(tmp_path / "feed"))
    assert {r[0]: r.OPENING_ID for r in current.collect()} == {i: i + 60 for i in range(30)}


def test_tables_of_many_files_stream_to_the_same_rows(spark, sf001, tmp_path):
    base = str(tmp_path / "parts")
    for name in ("cut_blocks", "roads", "habitat_areas"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(9).write.parquet(f"{base}/{name}.parquet")
    tiles = {r.MAP_TILE: (r.ROADS, round(r.KM, 6), r.HOT_CLIENT_ROADS) for r in jobs.road_tile_stream_counts(spark, base).collect()}
    assert tiles == {r.MAP_TILE: (r.ROADS, round(r.KM, 6), r.HOT_CLIENT_ROADS) for r in jobs.road_tile_stream_counts(spark, sf001).collect()}
    assert rows(jobs.cut_block_stream_habitat_overlay(spark, base)) == rows(analyses.join_intersects_pairs(spark, sf001))
    assert max(int(p.rsplit("/", 1)[1]) for p in glob.glob(jobs._folder(spark, base, "*") + "/_checkpoint*/commits/[0-9]*")) < jobs.BATCHES


def test_tile_counts_ignore_roads_delivered_before(spark, sf001, tmp_path):
    base = str(tmp_path / "feed")
    roads = spark.read.parquet(f"{sf001}/roads.parquet")
    want = {r.MAP_TILE: (r.ROADS, round(r.KM, 6), r.HOT_CLIENT_ROADS) for r in jobs.road_tile_stream_counts(spark, sf001).collect()}
    for part in (roads.where("INTEGRATED_ROADS_ID % 3 = 0"), roads, roads.where("INTEGRATED_ROADS_ID % 2 = 0")):
        part.coalesce(1).write.mode("append").parquet(f"{base}/roads.parquet")
        counts = jobs.road_tile_stream_counts(spark, base)
    assert {r.MAP_TILE: (r.ROADS, round(r.KM, 6), r.HOT_CLIENT_ROADS) for r in counts.collect()} == want
    # Tasks of a state store report on all its partitions, so what the driver gets would grow with their square.
    assert not glob.glob(jobs._folder(spark, base, "road_tiles") + "/_checkpoint*/state")
