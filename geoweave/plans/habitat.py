"""Habitat overlay job.

Chooses the assessment watersheds that meet a fixed set of wildlife habitat
areas, extracts recent cut blocks, pending harvest authorities and streams
meeting those watersheds, and overlays blocks and roads with habitat areas
and watersheds. Every overlay reports per meeting pair; touching pairs give
an overlap of 0.00, and rows equal after rounding are kept once.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds the
delivered tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.sources.layers import BBOX, GEOMETRY, ROW_ID, read_source, to_layer, usable
from geoweave.sources.store import write_table

# Habitat area tags selected for the overlay, matched exactly (case and spaces count).
SELECTED_WHA_TAGS = (
    "4-282", "4-287", "4-283", "4-312", "4-281", "4-288",
    "4-307", "4-286", "4-284", "4-285", "4-306",
)
HARVEST_FROM_YEAR = 2016
APPROVED_STATUS = "PENDING"
SRID = 3005
HA = 10_000.0
KM2 = 1_000_000.0
KM = 1_000.0
# Grid cell edge for the spatial joins: a tuning knob sized to the larger
# features (watersheds are a few km across); answers do not depend on it.
CELL_M = 2_500.0


def _layer(spark, base_dir, name, row_id: bool = False, **kw) -> DataFrame:
    return to_layer(read_source(spark, base_dir, name, row_id=row_id), srid=SRID, **kw)


def selected_habitat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Habitat rows carrying a selected tag, as a layer (empty shapes are NULL)."""
    src = read_source(spark, base_dir, "habitat_areas").filter(F.col("WHA_TAG").isin(*SELECTED_WHA_TAGS))
    return to_layer(src, srid=SRID, empty_as_null=True)


def watershed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of watersheds meeting at least one selected habitat area."""
    sheds = usable(_layer(spark, base_dir, "watersheds", row_id=True)).select("WATERSHED_FEATURE_ID", ROW_ID, GEOMETRY, BBOX)
    wha = usable(selected_habitat(spark, base_dir)).select(GEOMETRY, BBOX)
    return SJ.semi_join(sheds, wha, cell_size=CELL_M).select("WATERSHED_FEATURE_ID").distinct()


def selected_watersheds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watershed layer restricted to the ids of ``watershed_ids``."""
    sheds = _layer(spark, base_dir, "watersheds").select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    return sheds.join(watershed_ids(spark, base_dir), "WATERSHED_FEATURE_ID", "left_semi")


def harvested_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    blocks = _layer(spark, base_dir, "cut_blocks", row_id=True).filter(F.col("HARVEST_YEAR") >= HARVEST_FROM_YEAR)
    blocks = usable(blocks).select("VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", ROW_ID, GEOMETRY, BBOX)
    return SJ.semi_join(blocks, usable(selected_watersheds(spark, base_dir)), cell_size=CELL_M)


def approved_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    auths = _layer(spark, base_dir, "harvest_auths", row_id=True).filter(F.col("LIFE_CYCLE_STATUS_CODE") == APPROVED_STATUS)
    auths = usable(auths).select("MAP_LABEL", ROW_ID, GEOMETRY, BBOX)
    return SJ.semi_join(auths, usable(selected_watersheds(spark, base_dir)), cell_size=CELL_M)


def streams_meeting(spark: SparkSession, base_dir: str) -> DataFrame:
    streams = usable(_layer(spark, base_dir, "stream_lines", row_id=True)).select("LINEAR_FEATURE_ID", ROW_ID, GEOMETRY, BBOX)
    return SJ.semi_join(streams, usable(selected_watersheds(spark, base_dir)), cell_size=CELL_M)


# --- extracts, as stored layers -------------------------------------------


def extract_watershed_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the watersheds meeting any habitat area with one of the selected tags (touching counts)."""
    return watershed_ids(spark, base_dir)


def extract_wha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Habitat areas with a selected tag: tag, notes and 2D geometry (NULL when empty or unreadable), stored."""
    out = selected_habitat(spark, base_dir).select("WHA_TAG", "FEATURE_NOTES", GEOMETRY)
    return write_table(out, "extract_wha")


def extract_watersheds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watersheds found by ``extract_watershed_ids`` with 2D geometry, stored as a layer."""
    out = selected_watersheds(spark, base_dir).select("WATERSHED_FEATURE_ID", GEOMETRY)
    return write_table(out, "extract_watersheds")


def extract_harvested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut blocks harvested in 2016 or later meeting a selected watershed, one row per input row, stored."""
    out = harvested_blocks(spark, base_dir).select("VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", GEOMETRY)
    return write_table(out, "extract_harvested")


def extract_approved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvest authorities with status exactly PENDING meeting a selected watershed, stored."""
    return write_table(approved_blocks(spark, base_dir).select("MAP_LABEL", GEOMETRY), "extract_approved")


def extract_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream lines meeting a selected watershed, flattened to 2D, stored."""
    return write_table(streams_meeting(spark, base_dir).select("LINEAR_FEATURE_ID", GEOMETRY), "extract_streams")


# --- overlays ---------------------------------------------------------------


def _with_area(layer: DataFrame, name: str, divisor: float) -> DataFrame:
    """Measures each shape once, before any join multiplies the rows."""
    return layer.withColumn(name, G.round_half_up(G.area(GEOMETRY) / divisor))


def _overlay(blocks: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    pairs = SJ.overlap_join(blocks, zones, "_overlap", cell_size=CELL_M)
    pairs = pairs.withColumn("INTRSCT_AREA_HA", G.round_half_up(F.col("_overlap") / HA))
    return pairs.select(*columns).dropDuplicates()


def _blocks_and_zones(blocks, zones, zone_cols, zone_area):
    b = _with_area(usable(blocks), "CTB_AREA_HA", HA)
    z = _with_area(usable(zones).select(*zone_cols, GEOMETRY, BBOX), zone_area, HA)
    return b, z


def ctb_harvested_wha_frame(spark, base_dir) -> DataFrame:
    b, z = _blocks_and_zones(
        harvested_blocks(spark, base_dir), selected_habitat(spark, base_dir), ["WHA_TAG", "FEATURE_NOTES"], "WHA_AREA_HA"
    )
    cols = ["VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", "WHA_TAG", "FEATURE_NOTES",
            "CTB_AREA_HA", "WHA_AREA_HA", "INTRSCT_AREA_HA"]
    return _overlay(b, z, cols)


def ctb_harvested_wshd_frame(spark, base_dir) -> DataFrame:
    b, z = _blocks_and_zones(
        harvested_blocks(spark, base_dir), selected_watersheds(spark, base_dir), ["WATERSHED_FEATURE_ID"], "WSH_AREA_HA"
    )
    cols = ["VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", "WATERSHED_FEATURE_ID",
            "CTB_AREA_HA", "WSH_AREA_HA", "INTRSCT_AREA_HA"]
    return _overlay(b, z, cols)


def ctb_approved_wha_frame(spark, base_dir) -> DataFrame:
    b, z = _blocks_and_zones(
        approved_blocks(spark, base_dir), selected_habitat(spark, base_dir), ["WHA_TAG", "FEATURE_NOTES"], "WHA_AREA_HA"
    )
    cols = ["MAP_LABEL", "WHA_TAG", "FEATURE_NOTES", "CTB_AREA_HA", "WHA_AREA_HA", "INTRSCT_AREA_HA"]
    return _overlay(b, z, cols)


def ctb_approved_wshd_frame(spark, base_dir) -> DataFrame:
    b, z = _blocks_and_zones(
        approved_blocks(spark, base_dir), selected_watersheds(spark, base_dir), ["WATERSHED_FEATURE_ID"], "WSH_AREA_HA"
    )
    cols = ["MAP_LABEL", "WATERSHED_FEATURE_ID", "CTB_AREA_HA", "WSH_AREA_HA", "INTRSCT_AREA_HA"]
    return _overlay(b, z, cols)


def usable_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road lines that decode and are not empty, with whole 2D length in km."""
    roads = _layer(spark, base_dir, "roads").filter(F.col(BBOX).isNotNull())
    return roads.select(
        "INTEGRATED_ROADS_ID", GEOMETRY, BBOX,
        G.round_half_up(G.length(GEOMETRY) / KM).alias("RDS_LENGTH_km"),
    )


def _road_density(zones: DataFrame, zone_cols: list[str], roads: DataFrame) -> DataFrame:
    z = usable(zones).select(*zone_cols, GEOMETRY, BBOX)
    z = z.withColumn("WSH_AREA_sqKM", G.round_half_up(G.area(GEOMETRY) / KM2))
    pairs = SJ.intersects_join(roads, z, cell_size=CELL_M)
    cols = [*zone_cols, "INTEGRATED_ROADS_ID", "WSH_AREA_sqKM", "RDS_LENGTH_km"]
    return pairs.select(*cols).dropDuplicates()


def road_density_wshd_frame(spark, base_dir) -> DataFrame:
    return _road_density(selected_watersheds(spark, base_dir), ["WATERSHED_FEATURE_ID"], usable_roads(spark, base_dir))


def road_density_wha_frame(spark, base_dir) -> DataFrame:
    return _road_density(selected_habitat(spark, base_dir), ["WHA_TAG", "FEATURE_NOTES"], usable_roads(spark, base_dir))


OVERLAYS = {
    "ctb_harvested_wha": ctb_harvested_wha_frame,
    "ctb_harvested_wshd": ctb_harvested_wshd_frame,
    "ctb_approved_wha": ctb_approved_wha_frame,
    "ctb_approved_wshd": ctb_approved_wshd_frame,
    "road_density_wshd": road_density_wshd_frame,
    "road_density_wha": road_density_wha_frame,
}


def ctb_harvested_wha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent cut blocks against selected habitat areas: both areas and the overlap, in ha."""
    return write_table(ctb_harvested_wha_frame(spark, base_dir), "ctb_harvested_wha")


def ctb_harvested_wshd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent cut blocks against selected watersheds: both areas and the overlap, in ha."""
    return write_table(ctb_harvested_wshd_frame(spark, base_dir), "ctb_harvested_wshd")


def ctb_approved_wha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending harvest authorities against selected habitat areas."""
    return write_table(ctb_approved_wha_frame(spark, base_dir), "ctb_approved_wha")


def ctb_approved_wshd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending harvest authorities against selected watersheds."""
    return write_table(ctb_approved_wshd_frame(spark, base_dir), "ctb_approved_wshd")


def road_density_wshd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every road meeting a selected watershed: watershed km² and whole road km (not clipped)."""
    return write_table(road_density_wshd_frame(spark, base_dir), "road_density_wshd")


def road_density_wha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every road meeting a selected habitat area: its km² (as WSH_AREA_sqKM) and whole road km."""
    return write_table(road_density_wha_frame(spark, base_dir), "road_density_wha")


def _stored_layer(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Writes an extract and reads it back as a layer (with its box) for later steps."""
    stored = write_table(df, name)
    return stored.withColumn(BBOX, G.bbox(GEOMETRY))


def run_habitat_overlay(spark: SparkSession, base_dir: str, prefix: str = "habitat_run") -> DataFrame:
    """Runs the whole habitat overlay job from the delivered tables.

    Selects watershed ids, writes the five extract layers, computes the six
    overlays from the stored extracts (so each source is read and filtered
    once), writes them de-duplicated, and returns OUTPUT_NAME and ROW_COUNT per
    result. The elapsed time is logged. An empty id set gives empty extracts
    and zero counts.
    """
    log = logging.getLogger(__name__)
    start = time.time()
    sheds = _stored_layer(spark, f"{prefix}/extract_watersheds",
                          selected_watersheds(spark, base_dir).select("WATERSHED_FEATURE_ID", GEOMETRY))
    wha = _stored_layer(spark, f"{prefix}/extract_wha",
                        selected_habitat(spark, base_dir).select("WHA_TAG", "FEATURE_NOTES", GEOMETRY))
    blocks = _layer(spark, base_dir, "cut_blocks", row_id=True).filter(F.col("HARVEST_YEAR") >= HARVEST_FROM_YEAR)
    blocks = usable(blocks).select("VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", ROW_ID, GEOMETRY, BBOX)
    harvested = _stored_layer(spark, f"{prefix}/extract_harvested",
                              SJ.semi_join(blocks, usable(sheds), cell_size=CELL_M).drop(BBOX, ROW_ID))
    auths = _layer(spark, base_dir, "harvest_auths", row_id=True).filter(F.col("LIFE_CYCLE_STATUS_CODE") == APPROVED_STATUS)
    auths = usable(auths).select("MAP_LABEL", ROW_ID, GEOMETRY, BBOX)
    approved = _stored_layer(spark, f"{prefix}/extract_approved",
                             SJ.semi_join(auths, usable(sheds), cell_size=CELL_M).drop(BBOX, ROW_ID))
    streams = usable(_layer(spark, base_dir, "stream_lines", row_id=True)).select("LINEAR_FEATURE_ID", ROW_ID, GEOMETRY, BBOX)
    write_table(SJ.semi_join(streams, usable(sheds), cell_size=CELL_M).drop(BBOX, ROW_ID), f"{prefix}/extract_streams")

    wha_cols, shed_cols = ["WHA_TAG", "FEATURE_NOTES"], ["WATERSHED_FEATURE_ID"]
    roads = usable_roads(spark, base_dir)
    frames = {}
    for name, blk, zones, zcols, zarea, cols in [
        ("ctb_harvested_wha", harvested, wha, wha_cols, "WHA_AREA_HA",
         ["VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", *wha_cols, "CTB_AREA_HA", "WHA_AREA_HA", "INTRSCT_AREA_HA"]),
        ("ctb_harvested_wshd", harvested, sheds, shed_cols, "WSH_AREA_HA",
         ["VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", *shed_cols, "CTB_AREA_HA", "WSH_AREA_HA", "INTRSCT_AREA_HA"]),
        ("ctb_approved_wha", approved, wha, wha_cols, "WHA_AREA_HA",
         ["MAP_LABEL", *wha_cols, "CTB_AREA_HA", "WHA_AREA_HA", "INTRSCT_AREA_HA"]),
        ("ctb_approved_wshd", approved, sheds, shed_cols, "WSH_AREA_HA",
         ["MAP_LABEL", *shed_cols, "CTB_AREA_HA", "WSH_AREA_HA", "INTRSCT_AREA_HA"]),
    ]:
        b, z = _blocks_and_zones(blk, zones, zcols, zarea)
        frames[name] = _overlay(b, z, cols)
    frames["road_density_wshd"] = _road_density(sheds, shed_cols, roads)
    frames["road_density_wha"] = _road_density(wha, wha_cols, roads)
    counts = []
    for name, frame in frames.items():
        stored = write_table(frame, f"{prefix}/{name}")
        counts.append((name, stored.count()))
    log.info("habitat overlay finished in %.0f s", time.time() - start)
    return spark.createDataFrame(counts, "OUTPUT_NAME string, ROW_COUNT bigint")


def habitat_overlay_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The habitat overlay job end to end; one row per written overlay result."""
    return run_habitat_overlay(spark, base_dir)
