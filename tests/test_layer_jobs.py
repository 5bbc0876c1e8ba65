"""Import with restart, refresh decisions and the dissolve table write."""

import pytest
from pyspark.sql import functions as F

from geoweave.plans import layer_jobs
from geoweave.sources.layers import read_source
from geoweave.sources.store import read_table, table_path, write_table


def test_import_restart_finishes_partial_state(spark, sf001):
    layers = {n: read_source(spark, sf001, n) for n in ("roads", "aoi_areas", "fisher_retention")}
    clean = {r.TABLE_NAME: tuple(r) for r in layer_jobs.import_layers(spark, layers, prefix="imp_clean").collect()}
    # Stand-in for a stopped run: one table complete with its log entry, one
    # half written without a commit marker, one never started.
    layer_jobs.import_layers(spark, {"roads": layers["roads"]}, prefix="imp_stop")
    layers["aoi_areas"].limit(1).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table_path(spark, "imp_stop/aoi_areas"))
    resumed = layer_jobs.import_layers(spark, layers, prefix="imp_stop", resume=True)
    assert {r.TABLE_NAME: tuple(r) for r in resumed.collect()} == clean
    again = layer_jobs.import_layers(spark, layers, prefix="imp_stop", resume=True)
    assert {r.TABLE_NAME: tuple(r) for r in again.collect()} == clean
    assert read_table(spark, "imp_stop/aoi_areas").count() == layers["aoi_areas"].count()


def test_import_refuses_clashing_names_and_missing_geometry(spark, sf001):
    roads = read_source(spark, sf001, "roads")
    with pytest.raises(ValueError, match="same table"):
        layer_jobs.import_layers(spark, {"Roads": roads, "roads": roads}, prefix="imp_clash")
    with pytest.raises(ValueError, match="no geometry"):
        layer_jobs.import_layers(spark, {"plain": roads.drop("SHAPE")}, prefix="imp_clash")


def test_refresh_writes_only_changed_copies(spark, sf001):
    src = read_source(spark, sf001, "deferrals")
    from geoweave.sources.layers import to_layer

    write_table(to_layer(src), "rf/same")
    write_table(to_layer(src.limit(5)), "rf/fewer")
    write_table(to_layer(src.withColumnRenamed("DEFERRAL_CATEGORY", "CATEGORY")), "rf/renamed")
    write_table(to_layer(src.withColumn("DEFERRAL_CATEGORY", F.lit("edited"))), "rf/edited")
    sources = {n: src for n in ("same", "fewer", "renamed", "edited", "missing")}
    got = {r.LAYER: (r.ACTION, r.ROW_COUNT) for r in layer_jobs.refresh(spark, sources, prefix="rf").collect()}
    n = src.count()
    assert got == {"same": ("skipped", n), "fewer": ("written", n), "renamed": ("written", n),
                   "edited": ("skipped", n), "missing": ("written", n)}
    forced = layer_jobs.refresh(spark, {"same": src}, prefix="rf", force=True).first()
    assert forced.ACTION == "written"


def test_dissolved_table_must_be_new(spark, sf001):
    layer_jobs.roads_dissolved(spark, sf001, table="dissolved_once")
    with pytest.raises(Exception):
        layer_jobs.roads_dissolved(spark, sf001, table="dissolved_once")


def test_load_sources_hands_back_attribute_tables(spark, sf001):
    out = layer_jobs.load_sources(spark, {"deferrals": read_source(spark, sf001, "deferrals")}, prefix="ls")
    assert out["deferrals"].columns == ["CURRENT_PRIORITY_DEFERRAL_ID", "DEFERRAL_CATEGORY"]
    assert out["deferrals"].count() == read_source(spark, sf001, "deferrals").count()


def test_run_analyses_stores_each_result(spark, sf001):
    from geoweave.plans import analyses, run_analyses

    out = run_analyses(spark, sf001, {"measure": analyses.measure_layer, "profile": layer_jobs.layer_profile}, prefix="ra")
    assert set(out) == {"measure", "profile"} and out["profile"].count() == len(layer_jobs.LAYER_TABLES)


def _row_group_spans(path):
    import glob

    import pyarrow.parquet as pq

    spans, all_x = [], []
    for f in sorted(glob.glob(path + "/*.parquet")):
        meta = pq.ParquetFile(f).metadata
        names = [meta.schema.column(i).path for i in range(meta.num_columns)]
        xmin_col, xmax_col = names.index("bbox.xmin"), names.index("bbox.xmax")
        for g in range(meta.num_row_groups):
            lo, hi = meta.row_group(g).column(xmin_col).statistics, meta.row_group(g).column(xmax_col).statistics
            assert lo is not None and lo.has_min_max and hi is not None and hi.has_min_max
            spans.append(hi.max - lo.min)
            all_x += [lo.min, hi.max]
    return spans, max(all_x) - min(all_x)


def test_clustered_roads_keep_box_statistics_per_row_group(spark, sf001):
    from geoweave.sources.store import stored_path

    stored = layer_jobs.write_clustered_layer(spark, sf001)
    assert stored.count() == read_source(spark, sf001, "roads").count()
    spans, whole = _row_group_spans(stored_path(spark, layer_jobs.clustered_roads(sf001)).removeprefix("file:"))
    assert spans and whole > 0


def test_clustering_puts_nearby_rows_in_the_same_row_groups(spark, sf001, tmp_path):
    from geoweave.sources.clustered import cluster
    from geoweave.sources.layers import to_layer

    roads = to_layer(read_source(spark, sf001, "roads"))
    small_groups = {"parquet.block.size": 16 * 1024}
    cluster(roads).write.options(**small_groups).parquet(str(tmp_path / "clustered"))
    roads.write.options(**small_groups).parquet(str(tmp_path / "plain"))
    clustered, whole = _row_group_spans(str(tmp_path / "clustered"))
    plain, _ = _row_group_spans(str(tmp_path / "plain"))
    assert len(clustered) > 4
    median = sorted(clustered)[len(clustered) // 2]
    # A clustered row group covers a small strip; unclustered ones span nearly everything.
    assert median < 0.5 * whole and median < 0.5 * sorted(plain)[len(plain) // 2]
