"""Jobs that account for land: what covers it, what changed, and what each area of interest holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave import functions as G
from geoweave.operators import quarantine as Q
from geoweave.operators import spatial_join as SJ
from geoweave.operators.components import connected_components
from geoweave.operators.dissolve import dissolve, dissolved_area, tiled
from geoweave.plans.analyses import BLOCK_ID, CELL_M, HA, KM, current_blocks, current_tenures
from geoweave.plans.habitat import HARVEST_FROM_YEAR
from geoweave.plans.layer_jobs import SRID, source_tag, stored_roads
from geoweave.plans.woodlot import first_aoi
from geoweave.sources.clustered import region_filter
from geoweave.sources.layers import BBOX, GEOMETRY, geometry_column, read_source, to_layer, usable
from geoweave.sources.store import write_table

POLYGON_LAYERS = (
    "habitat_areas", "watersheds", "cut_blocks", "harvest_auths", "road_buffers",
    "woodlots", "deferrals", "fisher_retention", "tenures", "aoi_areas",
)
# Faults that leave a shape to mend; NULL, unparseable and empty ones have none.
MENDABLE = ("unclosed_ring", "invalid")
CHANGES_SINCE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
LEAST_PATCH_HA = 0.01
LINE_LAYERS = ("stream_lines", "roads")
STATUS_LAYERS = (
    "habitat_areas", "cut_blocks", "harvest_auths", *LINE_LAYERS, "woodlots", "deferrals", "fisher_retention", "tenures",
)


def _usable_layer(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return usable(to_layer(read_source(spark, base_dir, name), srid=SRID))


# --- land base ------------------------------------------------------------------


def split_by_themes(zones: DataFrame, themes: dict[str, DataFrame], tile_size: float = CELL_M) -> DataFrame:
    """Cuts every zone into pieces that each theme covers wholly or not at all.

    Zones and themes are layers of usable polygons. Returns the zones' attributes, one boolean per theme
    and ``geometry``. All themes are merged per map tile in one pass, and each zone's part of a tile is then
    cut by one theme after the other, so that no merged shape outgrows a tile and nothing is shuffled again.
    """
    covers = None
    for name, layer in themes.items():
        rows = layer.select(F.lit(name).alias("_theme"), GEOMETRY, BBOX)
        covers = rows if covers is None else covers.unionByName(rows)
    merged = tiled(covers, tile_size).groupBy("_tx", "_ty").agg(
        *(G.union_agg(F.when(F.col("_theme") == name, F.col(GEOMETRY))).alias(f"_{name}") for name in themes)
    )
    land = tiled(zones, tile_size).join(merged, ["_tx", "_ty"], "left")
    for name in themes:
        parts = land.withColumn("_parts", F.explode(F.array(G.split_by(GEOMETRY, f"_{name}")))).drop(GEOMETRY, f"_{name}")
        pieces = F.array(*(F.struct(F.lit(is_in).alias("is_in"), F.col(f"_parts.{side}").alias("land")) for is_in, side in ((True, "inside"), (False, "outside"))))
        land = parts.withColumn("_piece", F.explode(pieces)).where("_piece.land is not null").select(
            *(c for c in parts.columns if c != "_parts"), F.col("_piece.is_in").alias(name), F.col("_piece.land").alias(GEOMETRY),
        )
    return land.drop("_tx", "_ty")


def land_base_overlay_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hectares of each watershed by what covers them: habitat, deferral, harvest and road, each hectare once.

    The pieces themselves are stored as the layer ``land_base``.
    """
    themes = {
        "IN_HABITAT": _usable_layer(spark, base_dir, "habitat_areas"), "IN_DEFERRAL": _usable_layer(spark, base_dir, "deferrals"),
        "IN_HARVEST": usable(current_blocks(spark, base_dir)), "IN_ROAD": _usable_layer(spark, base_dir, "road_buffers"),
    }
    sheds = _usable_layer(spark, base_dir, "watersheds").select("WATERSHED_FEATURE_ID", GEOMETRY, BBOX)
    land = write_table(split_by_themes(sheds, themes), f"land_base_{source_tag(base_dir)}")
    area = F.sum(G.area(GEOMETRY)) / HA
    return land.groupBy("WATERSHED_FEATURE_ID", *themes).agg(area.alias("AREA_HA")).where("AREA_HA > 0")


def intact_habitat_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What roads and recent harvest leave of each habitat tag's land, and into how many patches they break it.

    Land is cut along map tiles, so pieces that share a stretch of border are joined into patches again.
    The patches are stored as the layer ``intact_habitat``.
    """
    habitat = _usable_layer(spark, base_dir, "habitat_areas").select(F.trim("WHA_TAG").alias("WHA_TAG"), GEOMETRY, BBOX)
    recent = usable(current_blocks(spark, base_dir).where(F.col("HARVEST_YEAR") >= HARVEST_FROM_YEAR)).select(GEOMETRY, BBOX)
    disturbed = _usable_layer(spark, base_dir, "road_buffers").select(GEOMETRY, BBOX).unionByName(recent)
    cover = tiled(disturbed, CELL_M).groupBy("_tx", "_ty").agg(G.union_agg(GEOMETRY).alias("_cover"))
    land = tiled(habitat, CELL_M).groupBy("WHA_TAG", "_tx", "_ty").agg(G.union_agg(GEOMETRY).alias("_land"))
    left = land.join(cover, ["_tx", "_ty"], "left").select("WHA_TAG", G.area("_land").alias("_m2"), F.explode(F.array(G.split_by("_land", "_cover").outside)).alias("_left"))
    tag = source_tag(base_dir)
    tiles = write_table(left, f"intact_tiles_{tag}")
    # Ids are given once and stored with the pieces.
    parts = tiles.select("WHA_TAG", F.explode(G.polygons("_left")).alias(GEOMETRY)).withColumn("_piece", F.monotonically_increasing_id())
    pieces = write_table(parts.withColumn(BBOX, G.bbox(GEOMETRY)), f"intact_pieces_{tag}")
    a, b = (pieces.select(F.col("WHA_TAG").alias(f"_tag_{x}"), F.col("_piece").alias(x), GEOMETRY, BBOX) for x in ("src", "dst"))
    near = SJ.candidate_pairs(a, b, CELL_M).where("src < dst and _tag_src = _tag_dst")
    links = near.where(G.shared_type(G.intersection(SJ.L_GEOM, SJ.R_GEOM)) != "point").select("src", "dst")
    members = pieces.join(connected_components(pieces.select("_piece"), links, "_piece"), "_piece")
    patches = write_table(dissolve(members, ["WHA_TAG", "component"]).drop("component"), f"intact_habitat_{tag}")
    sized = patches.select("WHA_TAG", (G.area(GEOMETRY) / HA).alias("ha"))
    counts = sized.groupBy("WHA_TAG").agg(
        F.sum("ha").alias("INTACT_HA"), F.count_if(F.col("ha") >= LEAST_PATCH_HA).alias("PATCHES"), F.max(F.when(F.col("ha") >= LEAST_PATCH_HA, F.col("ha"))).alias("LARGEST_HA"),
    )
    whole = tiles.groupBy("WHA_TAG").agg((F.sum("_m2") / HA).alias("HABITAT_HA"))
    zero = F.lit(0.0)
    return whole.join(counts, "WHA_TAG", "left").select(
        "WHA_TAG", "HABITAT_HA", F.coalesce("INTACT_HA", zero).alias("INTACT_HA"), F.coalesce("PATCHES", F.lit(0).cast("long")).alias("PATCHES"),
        F.coalesce("LARGEST_HA", zero).alias("LARGEST_HA"),
    )


# --- repair -----------------------------------------------------------------------


def repaired(raw: DataFrame) -> DataFrame:
    """A raw table as a layer with ``REASON``: usable shapes as they are, broken polygons mended.

    ``REASON`` is NULL for usable rows. Rows whose shape is NULL, unparseable or empty are left out; a mended
    shape without area is NULL.
    """
    source = geometry_column(raw)
    text = isinstance(raw.schema[source].dataType, T.StringType)
    read, mend = (G.from_wkt, G.repair_wkt) if text else (G.from_wkb, G.repair_wkb)
    checked = Q.with_reason(raw).where(F.col(Q.REASON).isNull() | F.col(Q.REASON).isin(*MENDABLE))
    shape = F.when(F.col(Q.REASON).isNull(), read(source)).otherwise(mend(source))
    return to_layer(checked.withColumn(source, F.explode(F.array(shape))), source, srid=SRID)


def geometry_repair_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mends the broken polygons of every layer and stores each layer as ``repaired/<name>``; returns the mended rows."""
    mended = None
    for name in POLYGON_LAYERS:
        raw = read_source(spark, base_dir, name)
        layer = write_table(repaired(raw), f"repaired_{source_tag(base_dir)}/{name}")
        rows = layer.where(F.col(Q.REASON).isNotNull()).select(
            F.lit(name).alias("LAYER"), F.col(raw.columns[0]).cast("bigint").alias("FEATURE_ID"), Q.REASON,
            F.coalesce(G.area(GEOMETRY), F.lit(0.0)).alias("AREA_M2"), GEOMETRY,
        )
        mended = rows if mended is None else mended.unionByName(rows)
    return mended


# --- changes ----------------------------------------------------------------------


def block_versions(blocks: DataFrame, since: dt.datetime) -> DataFrame:
    """Per block its ``new`` version and its ``old`` one before ``since``, NULL where it was not there; unchanged ones are left out.

    Both come from one aggregate over all deliveries. As in the current layer the newest row wins, then the
    one with the greatest values in table order.
    """
    version = F.struct("WHEN_UPDATED", *(c for c in blocks.columns if c not in (BLOCK_ID, "WHEN_UPDATED")))
    before = F.col("WHEN_UPDATED").isNull() | (F.col("WHEN_UPDATED") < F.lit(since))
    return blocks.groupBy(BLOCK_ID).agg(F.max(version).alias("new"), F.max(F.when(before, version)).alias("old")).where("not new <=> old")


def cut_block_change_report(spark: SparkSession, base_dir: str, since: dt.datetime = CHANGES_SINCE) -> DataFrame:
    """Blocks that are new or differ from their version before ``since``, with the land gained and lost.

    Shapes that can't be used hold no land.
    """
    attributes = ["OPENING_ID", "HARVEST_YEAR", "DATA_SOURCE"]
    both = block_versions(read_source(spark, base_dir, "cut_blocks"), since)

    def land(side: str):
        shape = G.from_wkt(F.col(f"{side}.GEOMETRY"))
        return F.explode(F.array(F.when(G.usable(shape), shape))).alias(f"{side}_land")

    shapes = both.select("*", land("new")).select("*", land("old"))
    differs = ~F.expr(" and ".join(f"new.{c} <=> old.{c}" for c in attributes))
    moved = F.explode(F.array(~G.same_points("new_land", "old_land")))
    compared = shapes.select("*", moved.alias("moved")).withColumn("differs", differs)
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("moved") & F.col("differs"), "both")
        .when(F.col("moved"), "shape").when(F.col("differs"), "attributes")
    )

    def outside(a: str, b: str):
        return F.when(F.col("moved"), F.coalesce(G.area(G.split_by(a, b).outside), F.lit(0.0)) / HA).otherwise(0.0)

    return compared.withColumn("CHANGE", change).where("CHANGE is not null").select(
        BLOCK_ID, "CHANGE", outside("new_land", "old_land").alias("GAINED_HA"), outside("old_land", "new_land").alias("LOST_HA"),
    )


# --- lookups and status -----------------------------------------------------------


def region_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roads stored by location whose box meets that of the first area of interest, and how many row groups were skipped.

    Executors read the footers of the layer's files. A row group is skipped when its bounds rule out a match,
    which is the test Spark's own Parquet reader makes with the same comparisons.
    """
    roads = stored_roads(spark, base_dir)
    box = first_aoi(spark, base_dir).select(BBOX).first()[0]
    files = spark.createDataFrame([(f,) for f in roads.inputFiles()], "path string")
    groups = files.repartition(F.xxhash64("path")).select(F.explode(G.row_groups("path")).alias(BBOX))
    read = F.coalesce(region_filter(*box), F.lit(True))
    stored = groups.agg(
        F.sum(F.col(f"{BBOX}.rows")).alias("ROWS_STORED"), F.count("*").alias("GROUPS_TOTAL"), F.count_if(~read).alias("GROUPS_SKIPPED"),
    )
    found = roads.where(region_filter(*box)).agg(F.count("*").alias("ROWS_FOUND"))
    return stored.crossJoin(found).select(F.coalesce("ROWS_STORED", F.lit(0).cast("long")).alias("ROWS_STORED"), "ROWS_FOUND", "GROUPS_TOTAL", "GROUPS_SKIPPED")


def aoi_status_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each source layer holds inside each area of interest, in features and hectares or kilometres.

    All layers go through one join with all areas, tagged with their name. The report is stored.
    """
    current = {"cut_blocks": current_blocks, "tenures": current_tenures}
    features = None
    for name in STATUS_LAYERS:
        layer = current[name](spark, base_dir) if name in current else to_layer(read_source(spark, base_dir, name), srid=SRID)
        rows = layer.select(F.lit(name).alias("LAYER"), F.col(layer.columns[0]).cast("bigint").alias("_id"), GEOMETRY, BBOX)
        features = rows if features is None else features.unionByName(rows)
    areas = to_layer(read_source(spark, base_dir, "aoi_areas"), srid=SRID).select("AOI_ID", "AOI_NAME", GEOMETRY, BBOX)
    # Rows that repeat an id are copies.
    once = usable(features).dropDuplicates(["LAYER", "_id"])
    pairs = SJ.intersects_join(areas.drop("AOI_NAME"), once, cell_size=CELL_M)
    shared = pairs.select("AOI_ID", "LAYER", "_id", F.explode(F.array(G.intersection(SJ.L_GEOM, SJ.R_GEOM))).alias(GEOMETRY)).persist()
    counts = shared.groupBy("AOI_ID", "LAYER").agg(F.count_distinct("_id").alias("FEATURES"), (F.sum(G.length(GEOMETRY)) / KM).alias("km"))
    covers = shared.where(~F.col("LAYER").isin(*LINE_LAYERS)).withColumn(BBOX, G.bbox(GEOMETRY))
    covered = dissolved_area(covers, ["AOI_ID", "LAYER"], CELL_M, name="m2")
    every = areas.select("AOI_ID", "AOI_NAME", F.explode(F.array(*map(F.lit, STATUS_LAYERS))).alias("LAYER"))
    lines = F.col("LAYER").isin(*LINE_LAYERS)
    report = every.join(counts, ["AOI_ID", "LAYER"], "left").join(covered, ["AOI_ID", "LAYER"], "left").select(
        "AOI_ID", "AOI_NAME", "LAYER", F.coalesce("FEATURES", F.lit(0).cast("long")).alias("FEATURES"),
        F.when(~lines, F.coalesce("m2", F.lit(0.0)) / HA).alias("AREA_HA"), F.when(lines, F.coalesce("km", F.lit(0.0))).alias("LENGTH_KM"),
    )
    stored = write_table(report, f"aoi_status_{source_tag(base_dir)}")
    shared.unpersist()
    return stored
