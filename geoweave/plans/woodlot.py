"""Woodlot report job.

Takes the first area of interest (AOI), extracts woodlots of two classes
within 500 m of it and old-growth deferrals within 5,000 m, and computes
three sheets: the woodlot list with areas, and per woodlot label and rounded
area the summed overlaps with deferrals and with habitat retention polygons.
Sheets are written under a run-date name, each followed by a totals row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.operators.report import last_column_total, with_totals_row
from geoweave.plans.layer_jobs import source_tag
from geoweave.sources.layers import BBOX, GEOMETRY, ROW_ID, read_source, to_layer, usable
from geoweave.sources.store import write_table

WOODLOT_CLASSES = (865, 866)
RETIRED = "RETIRED"
WOODLOT_DISTANCE_M = 500.0
DEFERRAL_DISTANCE_M = 5_000.0
HA = 10_000.0
REPORT_DATE = dt.date(2026, 6, 30)
# Grid cell edge for the overlap joins (a tuning knob; answers do not depend on it).
CELL_M = 2_000.0
WOODLOT_COLUMNS = [
    "FOREST_FILE_ID", "MAP_BLOCK_ID", "ML_TYPE_CODE", "MAP_LABEL", "WDLT_AREA_HA",
    "LIFE_CYCLE_STATUS_CODE", "CLIENT_NUMBER", "CLIENT_NAME", "ADMIN_DISTRICT_CODE",
]


def first_aoi(spark: SparkSession, base_dir: str, order_col: str = "AOI_ID") -> DataFrame:
    """The first AOI by ``order_col`` (smallest AOI_ID by default), as a one-row layer.

    ``orderBy(...).limit(1)`` plans as a top-1 per partition and one merge,
    so the pick never sorts the whole table. Further AOI rows are ignored.
    """
    aoi = read_source(spark, base_dir, "aoi_areas").orderBy(order_col).limit(1)
    return to_layer(aoi)


def select_aoi(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first AOI: id, SRID, planar area in m² and its 2D shape."""
    aoi = first_aoi(spark, base_dir)
    return aoi.select("AOI_ID", "SRID", G.area(GEOMETRY).alias("AREA_M2"), GEOMETRY)


def woodlots_near_aoi(spark: SparkSession, base_dir: str) -> DataFrame:
    wood = to_layer(read_source(spark, base_dir, "woodlots", row_id=True))
    wood = wood.filter(F.col("FEATURE_CLASS_SKEY").isin(*WOODLOT_CLASSES) & (F.col("LIFE_CYCLE_STATUS_CODE") != RETIRED))
    near = SJ.near_region(usable(wood), first_aoi(spark, base_dir), WOODLOT_DISTANCE_M)
    near = near.withColumn("WDLT_AREA_HA", G.round_half_up(G.area(GEOMETRY) / HA))
    return near.select(*WOODLOT_COLUMNS, ROW_ID, GEOMETRY, BBOX)


def deferrals_near_aoi(spark: SparkSession, base_dir: str) -> DataFrame:
    defer = usable(to_layer(read_source(spark, base_dir, "deferrals")))
    near = SJ.near_region(defer, first_aoi(spark, base_dir), DEFERRAL_DISTANCE_M)
    return near.select("CURRENT_PRIORITY_DEFERRAL_ID", GEOMETRY, BBOX)


def extract_woodlots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Woodlots of classes 865/866, not retired, within 500 m of the first AOI, with ha."""
    return write_table(woodlots_near_aoi(spark, base_dir).drop(BBOX, ROW_ID), "extract_woodlots")


def extract_deferrals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deferral areas within 5,000 m of the first AOI."""
    return write_table(deferrals_near_aoi(spark, base_dir).drop(BBOX), "extract_deferrals")


def wdlts_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return woodlots_near_aoi(spark, base_dir).select(*WOODLOT_COLUMNS)


def _summed_overlaps(woodlots: DataFrame, partners: DataFrame, name: str) -> DataFrame:
    """Left overlay, per-pair overlap rounded to 0.01 ha, summed per (label, rounded area).

    Unmatched woodlots keep one pair with a NULL overlap, so a group whose
    pairs are all unmatched sums to NULL; touch-only pairs give 0.00.
    """
    left = woodlots.select("MAP_LABEL", "WDLT_AREA_HA", ROW_ID, GEOMETRY, BBOX)
    pairs = SJ.left_join(left, partners.select(GEOMETRY, BBOX), "_overlap", cell_size=CELL_M)
    per_pair = pairs.select("MAP_LABEL", "WDLT_AREA_HA", G.round_half_up(F.col("_overlap") / HA).alias("_ha"))
    return per_pair.groupBy("MAP_LABEL", "WDLT_AREA_HA").agg(G.round_sum("_ha").alias(name))


def wdlts_ofd_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return _summed_overlaps(woodlots_near_aoi(spark, base_dir), deferrals_near_aoi(spark, base_dir), "OFD_AREA_HA")


def wdlts_fhrw_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    retention = usable(to_layer(read_source(spark, base_dir, "fisher_retention")))
    return _summed_overlaps(woodlots_near_aoi(spark, base_dir), retention, "FHRW_AREA_HA")


def wdlts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report sheet of the woodlots near the AOI (repeated rows stay)."""
    return wdlts_frame(spark, base_dir)


def wdlts_ofd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per woodlot label and rounded ha: summed rounded overlaps with nearby deferrals."""
    return wdlts_ofd_frame(spark, base_dir)


def wdlts_fhrw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per woodlot label and rounded ha: summed rounded overlaps with retention polygons."""
    return wdlts_fhrw_frame(spark, base_dir)


def totals_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deferral overlap sheet with a flagged totals row appended.

    The sheet is stored first, so that it is computed once for its rows and their total.
    """
    return with_totals_row(write_table(wdlts_ofd_frame(spark, base_dir), f"wdlts_ofd_{source_tag(base_dir)}"))


SHEETS = {"wdlts": wdlts_frame, "wdlts_ofd": wdlts_ofd_frame, "wdlts_fhrw": wdlts_fhrw_frame}


def run_report(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Runs the whole report: writes both extracts and the three dated sheets.

    Each sheet is stored as table ``<YYYYMMDD>_<sheet>`` holding the sheet's
    rows followed by its totals row. Returns one row per sheet with its row
    count and the total of its last column (NULL for text).
    """
    run_date = run_date or dt.date.today()
    stamp = run_date.strftime("%Y%m%d")
    extract_woodlots(spark, base_dir)
    extract_deferrals(spark, base_dir)
    rows = []
    for sheet, build in SHEETS.items():
        frame = build(spark, base_dir).persist()
        write_table(with_totals_row(frame, flag=False), f"{stamp}_{sheet}")
        stats = frame.agg(F.count(F.lit(1)).alias("n"), last_column_total(frame).alias("TOTAL")).first()
        rows.append((sheet, stats.n, stats.TOTAL))
        frame.unpersist()
    return spark.createDataFrame(rows, "SHEET string, ROW_COUNT bigint, TOTAL double")


def woodlot_report_run_dated(spark: SparkSession, base_dir: str, run_date: dt.date = REPORT_DATE) -> DataFrame:
    """The woodlot report for a given date. A rerun replaces that date's sheets and no others."""
    return run_report(spark, base_dir, run_date).select(F.lit(run_date).alias("RUN_DATE"), "SHEET", "ROW_COUNT", "TOTAL")


RUN_DATE_CONF = "spark.geoweave.runDate"


def woodlot_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The woodlot report for the session's run date (``spark.geoweave.runDate``, YYYY-MM-DD), else today."""
    configured = spark.conf.get(RUN_DATE_CONF, None)
    run_date = dt.date.fromisoformat(configured) if configured else None
    return run_report(spark, base_dir, run_date)
