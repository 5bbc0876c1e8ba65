"""Overlay analyses over whole layers.

Pair reports (meeting, overlapping or nearby features), clipped measures per
watershed, true covered areas (overlaps counted once), quality checks and
summaries. Inputs are the delivered tables under ``base_dir``; current
layers (latest version per id) come from ``operators.latest``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.operators.components import connected_components
from geoweave.operators.nearest import nearest
from geoweave.operators.dissolve import covered_area, dissolve, dissolved_area
from geoweave.operators.latest import latest_by_key
from geoweave.plans import habitat
from geoweave.sources.layers import BBOX, GEOMETRY, ROW_ID, read_source, to_layer, usable
from geoweave.sources.store import write_table

SRID = 3005
HA = 10_000.0
KM = 1_000.0
KM2 = 1_000_000.0
# Grid cell edge for the spatial joins (tuning only; answers do not depend on it).
CELL_M = 2_500.0
BUSY_CLIENT = "00190001"
NEAR_WOODLOT_M = 500.0
DISTURBANCE_FROM_YEAR = 2007
NEAR_STREAM_M = 100.0
DENSITY_CELL_M = 1_000.0
# Square used to group meeting pairs for the local union-find pre-pass.
LOCAL_GROUP_M = 10_000.0
SAMPLE_PER_TILE = 50
SAMPLE_SEED = 42
SAMPLE_SALTS = 64
BLOCK_ID = "VEG_CONSOLIDATED_CUT_BLOCK_ID"


def _layer(spark, base_dir, name, row_id: bool = False, **kw) -> DataFrame:
    return to_layer(read_source(spark, base_dir, name, row_id=row_id), srid=SRID, **kw)


def current_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each cut block, as a layer."""
    latest = latest_by_key(read_source(spark, base_dir, "cut_blocks"), BLOCK_ID, "WHEN_UPDATED")
    return to_layer(latest, srid=SRID)


def current_tenures(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_by_key(read_source(spark, base_dir, "tenures"), "INTRID_SID", "WHEN_UPDATED")
    return to_layer(latest, srid=SRID)


def distinct_by(layer: DataFrame, key: str) -> DataFrame:
    """One row per id, for tables whose rows equal in the id are copies."""
    return layer.dropDuplicates([key])


def road_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct roads whose WKB decodes and is not empty."""
    roads = distinct_by(_layer(spark, base_dir, "roads"), "INTEGRATED_ROADS_ID")
    return roads.filter(F.col(BBOX).isNotNull())


def stream_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    streams = distinct_by(_layer(spark, base_dir, "stream_lines"), "LINEAR_FEATURE_ID")
    return streams.filter(F.col(BBOX).isNotNull())


# --- pair joins ---------------------------------------------------------------


def join_intersects_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cut-block row paired with every habitat row it meets, with the shared area in m²."""
    blocks = usable(_layer(spark, base_dir, "cut_blocks")).select(BLOCK_ID, "WHEN_UPDATED", GEOMETRY, BBOX)
    wha = usable(_layer(spark, base_dir, "habitat_areas")).select("OBJECTID", GEOMETRY, BBOX)
    pairs = SJ.overlap_join(blocks, wha, "OVERLAP_M2", cell_size=CELL_M)
    return pairs.select(BLOCK_ID, "WHEN_UPDATED", "OBJECTID", "OVERLAP_M2")


def join_intersects_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every woodlot with each deferral it meets; woodlots meeting none once with NULLs."""
    wood = _layer(spark, base_dir, "woodlots", row_id=True).select("FEATURE_ID", ROW_ID, GEOMETRY, BBOX)
    wood = wood.withColumn(BBOX, F.when(G.usable(GEOMETRY), F.col(BBOX)))
    defer = usable(_layer(spark, base_dir, "deferrals")).select("CURRENT_PRIORITY_DEFERRAL_ID", GEOMETRY, BBOX)
    pairs = SJ.left_join(wood, defer, "OVERLAP_M2", cell_size=CELL_M)
    return pairs.select("FEATURE_ID", "CURRENT_PRIORITY_DEFERRAL_ID", "OVERLAP_M2")


def zones_meeting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watersheds meeting a road of the busiest licensee, with the number of such roads."""
    roads = _layer(spark, base_dir, "roads").filter(F.col("CLIENT_NUMBER") == BUSY_CLIENT)
    roads = roads.filter(F.col(BBOX).isNotNull()).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX)
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    pairs = SJ.intersects_join(sheds, roads, cell_size=CELL_M)
    return pairs.groupBy("WATERSHED_FEATURE_ID").agg(F.countDistinct("INTEGRATED_ROADS_ID").alias("ROAD_COUNT"))


def filter_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole tenure rows meeting the union of all habitat areas (no union is built:
    meeting a union is meeting one of its members)."""
    raw = read_source(spark, base_dir, "tenures", row_id=True)
    columns = [c for c in raw.columns if c != ROW_ID]
    keyed = raw.withColumn("_wkt", F.col("GEOMETRY"))
    tenures = usable(to_layer(keyed, geometry_col="GEOMETRY", srid=SRID))
    wha = usable(_layer(spark, base_dir, "habitat_areas")).select(GEOMETRY, BBOX)
    kept = SJ.semi_join(tenures, wha, cell_size=CELL_M)
    return kept.withColumnRenamed("_wkt", "_GEOMETRY_TEXT").drop(GEOMETRY, BBOX).withColumnRenamed(
        "_GEOMETRY_TEXT", "GEOMETRY"
    ).select(*columns)


def within_distance_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Woodlot and deferral rows within 500 m of each other, with the distance."""
    wood = usable(_layer(spark, base_dir, "woodlots")).select("FEATURE_ID", GEOMETRY, BBOX)
    defer = usable(_layer(spark, base_dir, "deferrals")).select("CURRENT_PRIORITY_DEFERRAL_ID", GEOMETRY, BBOX)
    pairs = SJ.distance_join(wood, defer, NEAR_WOODLOT_M, "DISTANCE_M", cell_size=CELL_M)
    return pairs.select("FEATURE_ID", "CURRENT_PRIORITY_DEFERRAL_ID", "DISTANCE_M")


def overlay_intersection_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared geometry of every meeting cut-block and watershed pair, stored as a layer."""
    blocks = usable(_layer(spark, base_dir, "cut_blocks")).select(BLOCK_ID, GEOMETRY, BBOX)
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    pairs = SJ.intersects_join(blocks, sheds, cell_size=CELL_M)
    shared = pairs.select(BLOCK_ID, "WATERSHED_FEATURE_ID", F.explode(F.array(G.intersection(SJ.L_GEOM, SJ.R_GEOM))).alias(GEOMETRY))
    out = shared.select(
        BLOCK_ID, "WATERSHED_FEATURE_ID", GEOMETRY,
        G.shared_type(GEOMETRY).alias("SHARED_TYPE"), G.area(GEOMETRY).alias("SHARED_AREA_M2"),
    )
    return write_table(out, "overlay_blocks_watersheds")


def cut_block_self_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of different current blocks overlapping with positive area (BLOCK_A < BLOCK_B)."""
    blocks = usable(current_blocks(spark, base_dir))
    blocks = blocks.select(BLOCK_ID, "HARVEST_YEAR", G.area(GEOMETRY).alias("_area"), GEOMETRY, BBOX)
    a = blocks.select(F.col(BLOCK_ID).alias("BLOCK_A"), F.col("HARVEST_YEAR").alias("YEAR_A"), F.col("_area").alias("_area_a"), GEOMETRY, BBOX)
    b = blocks.select(F.col(BLOCK_ID).alias("BLOCK_B"), F.col("HARVEST_YEAR").alias("YEAR_B"), F.col("_area").alias("_area_b"), GEOMETRY, BBOX)
    cands = SJ.candidate_pairs(a, b, CELL_M).filter(F.col("BLOCK_A") < F.col("BLOCK_B"))
    pairs = cands.select("*", F.explode(F.array(G.overlap_area(SJ.L_GEOM, SJ.R_GEOM))).alias("OVERLAP_M2"))
    # Rounding can put the overlap of equal shapes just above their area.
    pairs = pairs.filter(F.col("OVERLAP_M2") > 0).withColumn("OVERLAP_M2", F.least("OVERLAP_M2", "_area_a", "_area_b"))
    return pairs.select(
        "BLOCK_A", "BLOCK_B", "YEAR_A", "YEAR_B", "OVERLAP_M2",
        (F.col("OVERLAP_M2") / F.least("_area_a", "_area_b")).alias("SHARE_OF_SMALLER"),
    )


# --- measures -----------------------------------------------------------------


def measure_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area of every usable woodlot in ha and km², stored ha and ring length."""
    wood = usable(_layer(spark, base_dir, "woodlots"))
    return wood.select(
        "FEATURE_ID",
        G.round_half_up(G.area(GEOMETRY) / HA).alias("AREA_HA"),
        G.round_half_up(G.area(GEOMETRY) / KM2).alias("AREA_KM2"),
        (F.col("FEATURE_AREA_SQM") / HA).alias("STORED_HA"),
        G.perimeter(GEOMETRY).alias("PERIMETER_M"),
    )


def licensee_road_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road count, measured and stored km, and stale stored lengths per licensee and class."""
    roads = distinct_by(_layer(spark, base_dir, "roads"), "INTEGRATED_ROADS_ID")
    roads = roads.withColumn("_len", F.coalesce(F.when(F.col(BBOX).isNotNull(), G.length(GEOMETRY)), F.lit(0.0)))
    stale = F.col("FEATURE_LENGTH_M").isNull() | (F.abs(F.col("FEATURE_LENGTH_M") - F.col("_len")) > 1.0)
    return roads.groupBy("CLIENT_NUMBER", "ROAD_CLASS").agg(
        F.count(F.lit(1)).alias("ROADS"),
        (F.sum("_len") / KM).alias("MEASURED_KM"),
        (F.sum("FEATURE_LENGTH_M") / KM).alias("STORED_KM"),
        F.sum(F.when(stale, 1).otherwise(0)).cast("bigint").alias("STALE_ROADS"),
    )


def grid_feature_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cut blocks and distinct roads per 1 km cell of their box's lower-left corner."""
    def cells(layer, name):
        b = F.col(BBOX)
        return layer.filter(b.isNotNull()).groupBy(
            F.floor(b.xmin / DENSITY_CELL_M).alias("CELL_X"), F.floor(b.ymin / DENSITY_CELL_M).alias("CELL_Y")
        ).agg(F.count(F.lit(1)).alias(name))

    blocks = cells(current_blocks(spark, base_dir), "BLOCKS")
    roads = cells(road_lines(spark, base_dir), "ROADS")
    joined = blocks.join(roads, ["CELL_X", "CELL_Y"], "full_outer")
    return joined.select(
        "CELL_X", "CELL_Y", F.coalesce("BLOCKS", F.lit(0)).alias("BLOCKS"), F.coalesce("ROADS", F.lit(0)).alias("ROADS")
    )


def _clipped_length_by(lines: DataFrame, zones: DataFrame, line_id: str, keys: list[str]) -> DataFrame:
    pairs = SJ.intersects_join(lines, zones, cell_size=CELL_M)
    pairs = pairs.select("*", F.explode(F.array(G.clipped_length(SJ.L_GEOM, SJ.R_GEOM))).alias("_len"))
    return pairs.filter(F.col("_len") > 0).groupBy(*keys).agg(
        (F.sum("_len") / KM).alias("_km"), F.countDistinct(line_id).alias("_n")
    )


def watershed_road_density_clipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road km inside each watershed (clipped, boundary included) per km² of watershed."""
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    roads = road_lines(spark, base_dir).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX)
    km = _clipped_length_by(roads, sheds, "INTEGRATED_ROADS_ID", ["WATERSHED_FEATURE_ID"])
    areas = sheds.select("WATERSHED_FEATURE_ID", (G.area(GEOMETRY) / KM2).alias("WSHD_KM2"))
    out = areas.join(km, "WATERSHED_FEATURE_ID", "left").select(
        "WATERSHED_FEATURE_ID", F.coalesce("_km", F.lit(0.0)).alias("ROAD_KM"), "WSHD_KM2"
    )
    return out.withColumn("DENSITY_KM_PER_KM2", F.col("ROAD_KM") / F.col("WSHD_KM2"))


def stream_length_per_watershed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream km inside each watershed by stream order, clipped at the boundary, in 2D."""
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    streams = stream_lines(spark, base_dir).select("LINEAR_FEATURE_ID", "STREAM_ORDER", GEOMETRY, BBOX)
    out = _clipped_length_by(streams, sheds, "LINEAR_FEATURE_ID", ["WATERSHED_FEATURE_ID", "STREAM_ORDER"])
    return out.select("WATERSHED_FEATURE_ID", "STREAM_ORDER", F.col("_km").alias("LENGTH_KM"), F.col("_n").alias("STREAMS"))


def harvest_by_year(blocks: DataFrame, sheds: DataFrame) -> DataFrame:
    """Shared area of blocks and watersheds, summed per watershed and harvest year (both are layers of usable shapes)."""
    blocks = blocks.select(BLOCK_ID, "HARVEST_YEAR", GEOMETRY, BBOX)
    pairs = SJ.overlap_join(blocks, sheds.select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX), "_m2", cell_size=CELL_M).filter(F.col("_m2") > 0)
    return pairs.groupBy("WATERSHED_FEATURE_ID", "HARVEST_YEAR").agg(
        (F.sum("_m2") / HA).alias("AREA_HA"), F.countDistinct(BLOCK_ID).alias("BLOCK_COUNT")
    )


def watershed_harvest_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvested hectares of the current blocks in each watershed, by harvest year."""
    return harvest_by_year(usable(current_blocks(spark, base_dir)), usable(_layer(spark, base_dir, "watersheds")))


# --- covered areas (overlaps counted once) --------------------------------------


def _covered_by(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return covered_area(left, right, keys, CELL_M, name="_covered")


def watershed_harvest_disturbance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each watershed covered by blocks harvested since 2007, overlaps counted once."""
    blocks = _layer(spark, base_dir, "cut_blocks").filter(F.col("HARVEST_YEAR") >= DISTURBANCE_FROM_YEAR)
    blocks = usable(blocks).select(GEOMETRY, BBOX)
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    covered = _covered_by(sheds, blocks, ["WATERSHED_FEATURE_ID"])
    areas = sheds.select("WATERSHED_FEATURE_ID", G.area(GEOMETRY).alias("WSHD_AREA_M2"))
    out = areas.join(covered, "WATERSHED_FEATURE_ID", "left").select(
        "WATERSHED_FEATURE_ID", "WSHD_AREA_M2", F.coalesce("_covered", F.lit(0.0)).alias("HARVESTED_M2")
    )
    return out.withColumn("DISTURBED_PCT", 100.0 * F.col("HARVESTED_M2") / F.col("WSHD_AREA_M2"))


def woodlot_deferral_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each woodlot under deferral, overlapping deferrals counted once."""
    wood = usable(distinct_by(_layer(spark, base_dir, "woodlots"), "FEATURE_ID"))
    wood = wood.select("FEATURE_ID", "MAP_LABEL", GEOMETRY, BBOX)
    defer = usable(_layer(spark, base_dir, "deferrals")).select(GEOMETRY, BBOX)
    covered = _covered_by(wood.select("FEATURE_ID", GEOMETRY, BBOX), defer, ["FEATURE_ID"])
    areas = wood.select("FEATURE_ID", "MAP_LABEL", (G.area(GEOMETRY) / HA).alias("WDLT_HA"))
    out = areas.join(covered, "FEATURE_ID", "left").select(
        "FEATURE_ID", "MAP_LABEL", "WDLT_HA", F.least(F.coalesce("_covered", F.lit(0.0)) / HA, F.col("WDLT_HA")).alias("DEFERRED_HA")
    )
    return out.withColumn("COVERED_PCT", 100.0 * F.col("DEFERRED_HA") / F.col("WDLT_HA"))


def _trimmed_habitat(spark, base_dir) -> DataFrame:
    wha = usable(_layer(spark, base_dir, "habitat_areas"))
    return wha.select(F.trim(F.col("WHA_TAG")).alias("WHA_TAG"), GEOMETRY, BBOX)


def tenure_habitat_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tenures overlapping a habitat tag's region with positive area, and the share."""
    tenures = usable(current_tenures(spark, base_dir))
    tenures = tenures.select("INTRID_SID", "CROWN_LANDS_FILE", "TENURE_STATUS", G.area(GEOMETRY).alias("_tenure_m2"), GEOMETRY, BBOX)
    covered = _covered_by(tenures.select("INTRID_SID", GEOMETRY, BBOX), _trimmed_habitat(spark, base_dir), ["INTRID_SID", "WHA_TAG"])
    covered = covered.filter(F.col("_covered") > 0)
    joined = covered.join(tenures.select("INTRID_SID", "CROWN_LANDS_FILE", "TENURE_STATUS", "_tenure_m2"), "INTRID_SID")
    joined = joined.withColumn("_covered", F.least("_covered", "_tenure_m2"))
    return joined.select(
        "INTRID_SID", "WHA_TAG", "CROWN_LANDS_FILE", "TENURE_STATUS",
        (F.col("_covered") / HA).alias("OVERLAP_HA"), (F.col("_covered") / F.col("_tenure_m2")).alias("TENURE_SHARE"),
    )


def habitat_harvest_by_tag_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvested area inside each habitat tag per year, overlaps on both sides counted once."""
    blocks = usable(current_blocks(spark, base_dir)).select(BLOCK_ID, "HARVEST_YEAR", GEOMETRY, BBOX)
    wha = _trimmed_habitat(spark, base_dir)
    covered = _covered_by(blocks.select("HARVEST_YEAR", GEOMETRY, BBOX), wha, ["HARVEST_YEAR", "WHA_TAG"])
    pairs = SJ.overlap_join(blocks, wha, "_m2", cell_size=CELL_M).filter(F.col("_m2") > 0)
    counts = pairs.groupBy("WHA_TAG", "HARVEST_YEAR").agg(F.countDistinct(BLOCK_ID).alias("BLOCK_COUNT"))
    covered = covered.filter(F.col("_covered") > 0).alias("c")
    counts = counts.alias("n")
    # HARVEST_YEAR may be NULL, which is a group of its own: join null-safe.
    cond = (F.col("c.WHA_TAG") == F.col("n.WHA_TAG")) & F.col("c.HARVEST_YEAR").eqNullSafe(F.col("n.HARVEST_YEAR"))
    out = covered.join(counts, cond, "left")
    return out.select(
        F.col("c.WHA_TAG").alias("WHA_TAG"), F.col("c.HARVEST_YEAR").alias("HARVEST_YEAR"),
        (F.col("c._covered") / HA).alias("HARVEST_HA"), F.coalesce(F.col("n.BLOCK_COUNT"), F.lit(0)).alias("BLOCK_COUNT"),
    )


# --- dissolves ------------------------------------------------------------------


def dissolve_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """One merged habitat shape per tag as stored, with its covered area and polygon count."""
    wha = _layer(spark, base_dir, "habitat_areas").select("WHA_TAG", GEOMETRY, BBOX)
    merged = dissolve(wha, ["WHA_TAG"])
    return merged.select(
        "WHA_TAG", GEOMETRY,
        F.coalesce(G.area(GEOMETRY), F.lit(0.0)).alias("AREA_M2"),
        F.coalesce(G.num_polygons(GEOMETRY), F.lit(0)).alias("PART_COUNT"),
    )


def dissolve_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selected watersheds merged into one region, with area, member count and bounds."""
    sheds = habitat.selected_watersheds(spark, base_dir)
    merged = dissolve(sheds, [], tile_size=CELL_M, count_name="MEMBER_COUNT")
    box = G.bbox(GEOMETRY)
    return merged.select(
        GEOMETRY, G.area(GEOMETRY).alias("AREA_M2"), "MEMBER_COUNT",
        box.xmin.alias("XMIN"), box.ymin.alias("YMIN"), box.xmax.alias("XMAX"), box.ymax.alias("YMAX"),
    )


def road_buffer_area_by_tile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dissolved buffered-road footprint per map tile and class, with raw summed area."""
    buffers = _layer(spark, base_dir, "road_buffers")
    keys = ["MAP_TILE", "Integrated_Road_Class_Num"]
    ok = G.usable(GEOMETRY)
    return buffers.groupBy(*keys).agg(
        G.union_agg(GEOMETRY).alias("_u"),
        F.count(F.lit(1)).alias("SEGMENTS"),
        F.sum(F.when(ok, G.area(GEOMETRY)).otherwise(0.0)).alias("_raw"),
    ).select(
        *keys,
        (F.coalesce(G.area("_u"), F.lit(0.0)) / HA).alias("FOOTPRINT_HA"),
        "SEGMENTS",
        (F.col("_raw") / HA).alias("RAW_HA"),
    )


def approx_habitat_union_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered area per trimmed tag (computed exactly, within any stated bound) and polygon count."""
    wha = _trimmed_habitat(spark, base_dir)
    areas = dissolved_area(wha, ["WHA_TAG"], CELL_M, name="_m2")
    counts = wha.groupBy("WHA_TAG").agg(F.count(F.lit(1)).alias("POLYGONS"))
    return counts.join(areas, "WHA_TAG").select("WHA_TAG", (F.col("_m2") / HA).alias("AREA_EST_HA"), "POLYGONS")


# --- summaries ------------------------------------------------------------------


def approx_cut_block_area_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact block counts and approximate 10/50/90 % area quantiles per harvest year."""
    blocks = usable(current_blocks(spark, base_dir)).withColumn("_ha", G.area(GEOMETRY) / HA)
    q = F.percentile_approx("_ha", [0.1, 0.5, 0.9], 10_000)
    agg = blocks.groupBy("HARVEST_YEAR").agg(F.count(F.lit(1)).alias("BLOCKS"), q.alias("_q"))
    return agg.select(
        "HARVEST_YEAR", "BLOCKS", F.col("_q")[0].alias("P10_HA"), F.col("_q")[1].alias("P50_HA"), F.col("_q")[2].alias("P90_HA")
    )


def approx_distinct_roads_per_tile(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct roads and licensees per map tile."""
    roads = read_source(spark, base_dir, "roads")
    return roads.groupBy("MAP_TILE").agg(
        F.approx_count_distinct("INTEGRATED_ROADS_ID", 0.01).alias("ROADS_EST"),
        F.approx_count_distinct("CLIENT_NUMBER", 0.01).alias("CLIENTS_EST"),
    )


def sample_roads_per_tile(spark: SparkSession, base_dir: str, k: int = SAMPLE_PER_TILE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``k`` distinct roads per map tile, drawn uniformly with a seeded hash.

    Each id gets a pseudo-random rank from a seeded hash; the ``k`` smallest
    ranks per tile are kept. The top-k runs in two steps, first per tile and
    salt bucket and then per tile over at most ``k`` rows per bucket, so a
    tile holding a third of all roads is never ranked in one task.
    """
    from pyspark.sql import Window

    roads = read_source(spark, base_dir, "roads").dropDuplicates(["INTEGRATED_ROADS_ID"])
    ranked = roads.withColumn("_r", F.xxhash64("INTEGRATED_ROADS_ID", F.lit(seed)))
    ranked = ranked.withColumn("_salt", F.pmod(F.hash("INTEGRATED_ROADS_ID"), F.lit(SAMPLE_SALTS)))
    w1 = Window.partitionBy("MAP_TILE", "_salt").orderBy("_r", "INTEGRATED_ROADS_ID")
    step1 = ranked.withColumn("_n", F.row_number().over(w1)).filter(F.col("_n") <= k)
    w2 = Window.partitionBy("MAP_TILE").orderBy("_r", "INTEGRATED_ROADS_ID")
    step2 = step1.withColumn("_n", F.row_number().over(w2)).filter(F.col("_n") <= k)
    return step2.select(*roads.columns)


# --- nearest and near ---------------------------------------------------------


def roads_near_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roads within 100 m of a stream: least distance, length inside the corridor, stream count."""
    roads = road_lines(spark, base_dir).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX)
    streams = _layer(spark, base_dir, "stream_lines").filter(F.col(BBOX).isNotNull())
    streams = streams.select("LINEAR_FEATURE_ID", GEOMETRY, BBOX)
    pairs = SJ.near_parts_join(roads, streams, NEAR_STREAM_M, "_part", cell_size=CELL_M)
    per_road = pairs.groupBy("INTEGRATED_ROADS_ID").agg(
        F.min(G.distance(SJ.L_GEOM, "_part")).alias("MIN_DISTANCE_M"),
        F.size(F.collect_set("LINEAR_FEATURE_ID")).cast("long").alias("STREAM_COUNT"),
        F.first(SJ.L_GEOM).alias("_road"),
        F.collect_set("_part").alias("_near"),
    )
    return per_road.select(
        "INTEGRATED_ROADS_ID", "MIN_DISTANCE_M",
        G.near_length("_road", "_near", NEAR_STREAM_M).alias("NEAR_LENGTH_M"), "STREAM_COUNT",
    )


def road_stream_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct point a road shares with a stream, with the watershed holding it."""
    roads = road_lines(spark, base_dir).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX)
    streams = stream_lines(spark, base_dir).select("LINEAR_FEATURE_ID", GEOMETRY, BBOX)
    pairs = SJ.intersects_join(roads, streams, cell_size=CELL_M)
    points = pairs.select(
        "INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID", F.explode(G.shared_points(SJ.L_GEOM, SJ.R_GEOM)).alias("_p")
    ).select("INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID", F.col("_p.x").alias("X"), F.col("_p.y").alias("Y"))
    # Read twice below: kept, so that roads and streams are compared once.
    points = points.dropDuplicates(["INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID", "X", "Y"]).persist(StorageLevel.DISK_ONLY)
    located = points.withColumn(GEOMETRY, G.point("X", "Y")).withColumn(BBOX, G.bbox(GEOMETRY))
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    keys = ["INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID", "X", "Y"]
    # Watersheds come first: a shape that meets many partners is decoded and indexed once.
    inside = SJ.intersects_join(sheds, located.select(*keys, GEOMETRY, BBOX), cell_size=CELL_M)
    owner = inside.groupBy(*keys).agg(F.min("WATERSHED_FEATURE_ID").alias("WATERSHED_FEATURE_ID"))
    return points.join(owner, keys, "left").select(*keys, "WATERSHED_FEATURE_ID")


# --- networks and patches ---------------------------------------------------------


def _self_meeting_pairs(layer: DataFrame, key: str) -> DataFrame:
    """Pairs of different ids whose shapes share a point, each unordered pair once.

    ``cell`` is the square of ``LOCAL_GROUP_M`` holding the lower-left corner
    of the two boxes' overlap, used to group edges for the local pre-pass of
    the components (bounded by the square's area, not by component size).
    """
    a = layer.select(F.col(key).alias("src"), F.col(BBOX).alias("_abox"), GEOMETRY, BBOX)
    b = layer.select(F.col(key).alias("dst"), F.col(BBOX).alias("_bbox"), GEOMETRY, BBOX)
    cands = SJ.candidate_pairs(a, b, CELL_M).filter(F.col("src") < F.col("dst"))
    cell = F.struct(
        F.floor(F.greatest(F.col("_abox.xmin"), F.col("_bbox.xmin")) / LOCAL_GROUP_M).alias("x"),
        F.floor(F.greatest(F.col("_abox.ymin"), F.col("_bbox.ymin")) / LOCAL_GROUP_M).alias("y"),
    )
    return cands.filter(G.intersects(SJ.L_GEOM, SJ.R_GEOM)).select("src", "dst", cell.alias("cell"))


def road_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each road labelled with its connected network (roads sharing any point are linked)."""
    roads = road_lines(spark, base_dir).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX, G.length(GEOMETRY).alias("_len"))
    roads = roads.persist()
    labels = connected_components(roads.select("INTEGRATED_ROADS_ID"), _self_meeting_pairs(roads, "INTEGRATED_ROADS_ID"),
                                  "INTEGRATED_ROADS_ID", local_key="cell")
    sized = labels.join(roads.select("INTEGRATED_ROADS_ID", "_len"), "INTEGRATED_ROADS_ID")
    nets = sized.groupBy("component").agg(F.count(F.lit(1)).alias("NETWORK_SIZE"), (F.sum("_len") / KM).alias("NETWORK_KM"))
    out = sized.join(nets, "component").select(
        "INTEGRATED_ROADS_ID", F.col("component").alias("NETWORK_ID"), "NETWORK_SIZE", "NETWORK_KM"
    )
    return write_table(out, "road_networks")


def cut_block_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current blocks that touch or overlap merged into patches, with size and year range."""
    blocks = usable(current_blocks(spark, base_dir)).select(BLOCK_ID, "HARVEST_YEAR", GEOMETRY, BBOX).persist()
    labels = connected_components(blocks.select(BLOCK_ID), _self_meeting_pairs(blocks, BLOCK_ID), BLOCK_ID, local_key="cell")
    members = blocks.join(labels, BLOCK_ID)
    areas = dissolved_area(members.select("component", GEOMETRY, BBOX), ["component"], CELL_M, name="_m2")
    stats = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("BLOCKS"), F.min("HARVEST_YEAR").alias("MIN_YEAR"), F.max("HARVEST_YEAR").alias("MAX_YEAR")
    )
    out = stats.join(areas, "component").select(
        F.col("component").alias("PATCH_ID"), "BLOCKS", (F.col("_m2") / HA).alias("AREA_HA"), "MIN_YEAR", "MAX_YEAR"
    )
    return write_table(out, "cut_block_patches")


def nearest_road_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each current usable block, the nearest road and its distance (ties to the smallest id)."""
    blocks = usable(current_blocks(spark, base_dir)).select(BLOCK_ID, GEOMETRY, BBOX)
    roads = road_lines(spark, base_dir).select("INTEGRATED_ROADS_ID", GEOMETRY, BBOX)
    near = nearest(blocks, roads, BLOCK_ID, "INTEGRATED_ROADS_ID")
    return near.select(BLOCK_ID, F.col("NEAREST").alias("NEAREST_ROAD_ID"), F.col("DISTANCE").alias("DISTANCE_M"))


# --- region lookups on clustered storage -----------------------------------------


def aoi_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roads meeting the first area of interest, with whole and inside lengths in km.

    Reads the location-clustered road layer: the AOI's box becomes plain
    comparisons on ``bbox`` fields that Parquet uses to skip row groups,
    then the exact test runs against the broadcast one-row AOI.
    """
    from geoweave.plans.layer_jobs import stored_roads
    from geoweave.plans.woodlot import first_aoi
    from geoweave.sources.clustered import region_filter

    stored = stored_roads(spark, base_dir)
    aoi = first_aoi(spark, base_dir)
    box = aoi.select(BBOX).first()[0]
    if box is None:
        # No usable AOI shape: no road can meet it.
        return stored.limit(0).select("INTEGRATED_ROADS_ID", "ROAD_CLASS", "CLIENT_NUMBER",
                                      F.lit(0.0).alias("LENGTH_KM"), F.lit(0.0).alias("INSIDE_KM"))
    candidates = stored.filter(region_filter(box.xmin, box.ymin, box.xmax, box.ymax))
    inside = SJ.near_region(candidates, aoi, 0.0)
    # The AOI is one row by construction; its shape rides along as a literal.
    aoi_wkb = aoi.select(GEOMETRY).first()[0]
    return inside.select(
        "INTEGRATED_ROADS_ID", "ROAD_CLASS", "CLIENT_NUMBER",
        (G.length(GEOMETRY) / KM).alias("LENGTH_KM"),
        (G.clipped_length(GEOMETRY, F.lit(bytes(aoi_wkb))) / KM).alias("INSIDE_KM"),
    )


# --- further summaries ----------------------------------------------------------


def cut_block_habitat_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each current cut block lying inside any habitat area, overlaps counted once.

    For impact reporting: BLOCK_HA, HABITAT_HA (area of the block inside the
    union of all usable habitat shapes) and HABITAT_PCT; blocks outside every
    habitat area give 0.
    """
    blocks = usable(current_blocks(spark, base_dir)).select(BLOCK_ID, "HARVEST_YEAR", GEOMETRY, BBOX)
    wha = usable(_layer(spark, base_dir, "habitat_areas")).select(GEOMETRY, BBOX)
    covered = _covered_by(blocks.select(BLOCK_ID, GEOMETRY, BBOX), wha, [BLOCK_ID])
    areas = blocks.select(BLOCK_ID, "HARVEST_YEAR", (G.area(GEOMETRY) / HA).alias("BLOCK_HA"))
    out = areas.join(covered, BLOCK_ID, "left").select(
        # Rounding can put a fully covered block's share just above its area.
        BLOCK_ID, "HARVEST_YEAR", "BLOCK_HA", F.least(F.coalesce("_covered", F.lit(0.0)) / HA, F.col("BLOCK_HA")).alias("HABITAT_HA")
    )
    return out.withColumn("HABITAT_PCT", 100.0 * F.col("HABITAT_HA") / F.col("BLOCK_HA"))


def watershed_stream_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream km inside each watershed (clipped, 2D, each stream id once) per km² of watershed."""
    sheds = usable(_layer(spark, base_dir, "watersheds")).select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    streams = stream_lines(spark, base_dir).select("LINEAR_FEATURE_ID", GEOMETRY, BBOX)
    km = _clipped_length_by(streams, sheds, "LINEAR_FEATURE_ID", ["WATERSHED_FEATURE_ID"])
    areas = sheds.select("WATERSHED_FEATURE_ID", (G.area(GEOMETRY) / KM2).alias("WSHD_KM2"))
    out = areas.join(km, "WATERSHED_FEATURE_ID", "left").select(
        "WATERSHED_FEATURE_ID", F.coalesce("_km", F.lit(0.0)).alias("STREAM_KM"),
        F.coalesce("_n", F.lit(0)).alias("STREAMS"), "WSHD_KM2",
    )
    return out.withColumn("KM_PER_KM2", F.col("STREAM_KM") / F.col("WSHD_KM2"))
