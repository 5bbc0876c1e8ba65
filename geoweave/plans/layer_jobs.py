"""Layer loading and housekeeping jobs.

Ingest raw tables into layers, validate geometry, profile and export stored
layers, store a layer clustered by location, remove repeated rows, and load
or import named sources into stored tables (refreshing only what changed,
and resuming an interrupted import).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave import functions as G
from geoweave.operators import quarantine as Q
from geoweave.operators.dissolve import dissolve
from geoweave.operators.latest import merge_latest
from geoweave.sources.clustered import cluster
from geoweave.sources.layers import (
    BBOX,
    GEOMETRY,
    drop_geometry,
    export_wkt,
    geometry_column,
    normalize_geometry,
    read_source,
    to_layer,
)
from geoweave.sources.store import read_table, table_exists, write_table

SRID = 3005
# All delivered vector layers, in the order they are profiled and validated.
LAYER_TABLES = (
    "habitat_areas", "watersheds", "cut_blocks", "harvest_auths", "stream_lines", "roads",
    "road_buffers", "woodlots", "deferrals", "fisher_retention", "tenures", "aoi_areas",
)
IMPORT_LAYERS = ("roads", "road_buffers", "fisher_retention", "aoi_areas")
REFRESH_LAYERS = ("cut_blocks", "harvest_auths", "habitat_areas", "woodlots", "deferrals")
# Private-moorage applications of one business unit, matched exactly.
TENURE_EXTRACT_FILTER = {
    "TENURE_SUBPURPOSE": "PRIVATE MOORAGE",
    "TENURE_STAGE": "APPLICATION",
    "RESPONSIBLE_BUSINESS_UNIT": "VI - LAND MGMNT - VANCOUVER ISLAND SERVICE REGION",
}
DISSOLVE_TILE_PREFIX = "114"
ROAD_BUFFER_KEYS = [
    "Integrated_Road_Class_Descr", "Integrated_Road_Class_Num",
    "CEF_Full_Buffer_Width_Metres", "CEF_Half_Buffer_Width_Metres",
]
DISSOLVE_TILE_M = 5_000.0

# The same answers written as SQL (DuckDB dialect), for the jobs that need no geometry; tests compare.
DISTINCT_DEFERRALS_SQL = "SELECT DISTINCT * FROM deferrals"
WOODLOT_ATTRIBUTES_SQL = "SELECT * EXCLUDE (GEOMETRY) FROM woodlots"
LAYER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS TABLE_NAME, (SELECT count(*) FROM {t}) AS ROW_COUNT,
  (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS COLUMN_COUNT,
  (SELECT column_name FROM information_schema.columns
   WHERE table_name = '{t}' AND upper(column_name) IN ('GEOMETRY', 'SHAPE')
   ORDER BY ordinal_position LIMIT 1) AS GEOMETRY_COLUMN"""
    for t in LAYER_TABLES
)
LATEST_CUT_BLOCKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY VEG_CONSOLIDATED_CUT_BLOCK_ID
    ORDER BY WHEN_UPDATED DESC NULLS LAST, OPENING_ID DESC NULLS LAST, HARVEST_YEAR DESC NULLS LAST,
             DATA_SOURCE DESC NULLS LAST, GEOMETRY DESC NULLS LAST) AS rn
  FROM cut_blocks) WHERE rn = 1
"""
LATEST_TENURES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY INTRID_SID
    ORDER BY WHEN_UPDATED DESC NULLS LAST, CROWN_LANDS_FILE DESC NULLS LAST, TENURE_STATUS DESC NULLS LAST,
             TENURE_SUBPURPOSE DESC NULLS LAST, TENURE_STAGE DESC NULLS LAST,
             RESPONSIBLE_BUSINESS_UNIT DESC NULLS LAST, TENURE_AREA_IN_HECTARES DESC NULLS LAST,
             GEOMETRY DESC NULLS LAST) AS rn
  FROM tenures) WHERE rn = 1
"""


def source_tag(base_dir: str) -> str:
    """Short stable tag of a source folder, so stored state never mixes two sources."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:8]


def ingest_wkt_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Habitat areas as a 2D layer: every attribute, WKB ``geometry`` tagged with its SRID, ``bbox``."""
    return write_table(to_layer(read_source(spark, base_dir, "habitat_areas"), srid=SRID), "habitat_areas_layer")


def ingest_wkb_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roads (WKB, some 3D) as a 2D layer with ``bbox``; stored lengths kept as delivered."""
    return write_table(to_layer(read_source(spark, base_dir, "roads"), srid=SRID), "roads_layer")


def geometry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates every layer; stores clean layers and the set-aside rows with a reason.

    Returns one row per bad input row: LAYER, FEATURE_ID (first column) and
    REASON (null, unparseable, empty, unclosed_ring or invalid).
    """
    bad_parts, held = [], []
    for name in LAYER_TABLES:
        src = read_source(spark, base_dir, name)
        checked = Q.with_reason(src).persist()
        write_table(to_layer(checked.filter(F.col(Q.REASON).isNull()).drop(Q.REASON), srid=SRID), f"clean/{name}")
        held.append(checked)
        first = src.columns[0]
        bad_parts.append(
            checked.filter(F.col(Q.REASON).isNotNull()).select(
                F.lit(name).alias("LAYER"), F.col(first).cast("bigint").alias("FEATURE_ID"), Q.REASON
            )
        )
    bad = bad_parts[0]
    for part in bad_parts[1:]:
        bad = bad.unionByName(part)
    stored = write_table(bad, "quarantine")
    for checked in held:
        checked.unpersist()
    return stored


def layer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and geometry column name of every delivered layer, in one job."""
    parts = []
    for name in LAYER_TABLES:
        df = read_source(spark, base_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(
                F.lit(name).alias("TABLE_NAME"),
                "ROW_COUNT",
                F.lit(len(df.columns)).alias("COLUMN_COUNT"),
                F.lit(geometry_column(df)).alias("GEOMETRY_COLUMN"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_layer_wkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road buffers exported with geometry as 2D WKT text, written as Parquet files."""
    return write_table(export_wkt(read_source(spark, base_dir, "road_buffers")), "road_buffers_wkt")


def clustered_roads(base_dir: str) -> str:
    """Name of the stored table that ``write_clustered_layer`` writes for a source folder."""
    return f"roads_clustered_{source_tag(base_dir)}"


def write_clustered_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roads stored as a 2D layer ordered by location, with small row groups for skipping."""
    layer = to_layer(read_source(spark, base_dir, "roads"), srid=SRID)
    return write_table(cluster(layer), clustered_roads(base_dir), **{"parquet.block.size": 8 * 1024 * 1024})


def stored_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The road layer that ``write_clustered_layer`` stored.

    It is written first if there is none yet, or if the source has another number of rows by now.
    """
    name = clustered_roads(base_dir)
    if table_exists(spark, name):
        stored = read_table(spark, name)
        if stored.count() == spark.read.parquet(f"{base_dir.rstrip('/')}/roads.parquet").count():
            return stored
    return write_clustered_layer(spark, base_dir)


def dedupe_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deferrals with exact repeated rows (NULLs equal) collapsed to one."""
    return read_source(spark, base_dir, "deferrals").dropDuplicates()


def attributes_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Woodlot attributes without the geometry column (matched ignoring case)."""
    return drop_geometry(read_source(spark, base_dir, "woodlots"))


def tenure_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    tenures = read_source(spark, base_dir, "tenures")
    for column, value in TENURE_EXTRACT_FILTER.items():
        tenures = tenures.filter(F.col(column) == value)
    return tenures.select(
        "CROWN_LANDS_FILE",
        "TENURE_STATUS",
        F.round(F.col("TENURE_AREA_IN_HECTARES"), 2).cast(T.DecimalType(18, 2)).alias("AREA_HA"),
        F.when(~G.is_empty(G.from_wkt("GEOMETRY")), G.from_wkt("GEOMETRY")).alias(
            GEOMETRY, metadata={"geometry": "wkb", "srid": SRID}
        ),
    )


def tenure_extract_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Private-moorage applications of one business unit, stored as a layer with rounded ha.

    The three equality filters are pushed into the source scan.
    """
    return write_table(tenure_extract(spark, base_dir), "tenure_moorage_applications")


def _comparable_columns(df: DataFrame) -> set[str]:
    """Column names as stored: the shape is called ``geometry``, whatever the source calls it."""
    shape = geometry_column(df)
    return {GEOMETRY if c == shape else c.lower() for c in df.columns if c.lower() != BBOX}


def refresh(spark: SparkSession, sources: dict[str, DataFrame], prefix: str = "loaded", force: bool = False) -> DataFrame:
    """Stores each source as a layer unless its stored copy has the same row count and column names.

    Values are not compared: an edit that keeps the count and the names is
    skipped unless ``force`` is set. Returns LAYER, ACTION and ROW_COUNT.
    """
    rows = []
    for name, src in sources.items():
        target = f"{prefix}/{name}"
        src_count = src.count()
        action = "written"
        if not force and table_exists(spark, target):
            stored = read_table(spark, target)
            same_cols = _comparable_columns(stored) == _comparable_columns(src)
            if same_cols and stored.count() == src_count:
                action = "skipped"
        if action == "written":
            write_table(to_layer(src, srid=SRID), target)
        rows.append((name, action, read_table(spark, target).count()))
    return spark.createDataFrame(rows, "LAYER string, ACTION string, ROW_COUNT bigint")


def load_sources(
    spark: SparkSession, sources: dict[str, "str | DataFrame"], prefix: str = "loaded", force: bool = False
) -> dict[str, DataFrame]:
    """Loads named sources into stored layers and hands back their attribute tables.

    A source is a DataFrame (for example from ``sources.jdbc.read_jdbc``) or a
    path read by ``sources.paths.scan_by_path``. Each is stored through
    ``refresh`` (written only when missing or changed, or with ``force``), and
    the stored layer comes back without its geometry, keyed by name.
    """
    from geoweave.sources.paths import scan_by_path

    frames = {name: scan_by_path(spark, src) if isinstance(src, str) else src for name, src in sources.items()}
    refresh(spark, frames, prefix=prefix, force=force)
    return {name: drop_geometry(read_table(spark, f"{prefix}/{name}")) for name in frames}


def source_refresh_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the five analysis sources, writing only missing or changed stored copies."""
    sources = {name: read_source(spark, base_dir, name) for name in REFRESH_LAYERS}
    return refresh(spark, sources, prefix=f"loaded_{source_tag(base_dir)}")


def _import_frame(df: DataFrame) -> DataFrame:
    """The layer with its geometry column named ``geometry`` (2D) in place, plus ``bbox``."""
    return normalize_geometry(df, srid=SRID).withColumn(BBOX, G.bbox(GEOMETRY))


def import_layers(spark: SparkSession, layers: dict[str, DataFrame], prefix: str = "imported",
                  resume: bool = False) -> DataFrame:
    """Imports named layers into stored tables named after them, clustered by location.

    Raises before writing anything when two names clash (ignoring case) or a
    layer has no geometry column. Each finished table gets a log entry written
    after the table itself, so with ``resume`` a table without its entry (never
    started, or stopped partway) is rewritten and finished ones are kept.
    Returns the import log: TABLE_NAME, ROW_COUNT, COLUMN_COUNT, GEOMETRY_COLUMN.
    """
    seen: dict[str, str] = {}
    for name, df in layers.items():
        key = name.lower()
        if key in seen:
            raise ValueError(f"layers {seen[key]!r} and {name!r} map to the same table name")
        seen[key] = name
        try:
            geometry_column(df)
        except ValueError as exc:
            raise ValueError(f"layer {name!r} has no geometry column") from exc
    logs = []
    for name, df in layers.items():
        table, log_table = f"{prefix}/{name.lower()}", f"{prefix}/_log/{name.lower()}"
        if resume and table_exists(spark, log_table) and table_exists(spark, table):
            logs.append(read_table(spark, log_table))
            continue
        stored = write_table(cluster(_import_frame(df)), table)
        columns = [c for c in stored.columns if c.lower() != BBOX]
        log = stored.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(
            F.lit(name.lower()).alias("TABLE_NAME"), "ROW_COUNT",
            F.lit(len(columns)).alias("COLUMN_COUNT"), F.lit(GEOMETRY).alias("GEOMETRY_COLUMN"),
        )
        logs.append(write_table(log, log_table))
    out = logs[0]
    for part in logs[1:]:
        out = out.unionByName(part)
    return out


def import_layers_with_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imports the four file layers, replacing existing tables, and returns the import log."""
    layers = {name: read_source(spark, base_dir, name) for name in IMPORT_LAYERS}
    return import_layers(spark, layers, prefix=f"imported_{source_tag(base_dir)}")


def import_layers_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resumes the four-layer import: finished tables are kept, missing or partial ones rewritten."""
    layers = {name: read_source(spark, base_dir, name) for name in IMPORT_LAYERS}
    return import_layers(spark, layers, prefix=f"imported_{source_tag(base_dir)}", resume=True)


def roads_dissolved(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Buffered road segments on map tiles starting 114, dissolved per class and widths.

    Stored as a new table that must not exist yet; by default the name carries
    the run's timestamp, so each run creates its own table.
    """
    buffers = to_layer(read_source(spark, base_dir, "road_buffers"), srid=SRID)
    buffers = buffers.filter(F.col("MAP_TILE").startswith(DISSOLVE_TILE_PREFIX))
    merged = dissolve(buffers, ROAD_BUFFER_KEYS, tile_size=DISSOLVE_TILE_M)
    if table is None:
        stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
        table = f"roads_dissolved_{stamp}_{uuid.uuid4().hex[:6]}"
    return write_table(merged, table, mode="errorifexists")


def _upsert(spark: SparkSession, base_dir: str, name: str, key: str, order_col: str) -> DataFrame:
    """Merges all delivered rows into the stored current layer for this source."""
    target = f"current_{source_tag(base_dir)}/{name}"
    delivery = read_source(spark, base_dir, name)
    current = read_table(spark, target) if table_exists(spark, target) else None
    return write_table(merge_latest(current, delivery, key, order_col), target)


def cut_block_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cut-block layer: latest version of each block id; late older rows never win."""
    return _upsert(spark, base_dir, "cut_blocks", "VEG_CONSOLIDATED_CUT_BLOCK_ID", "WHEN_UPDATED")


def tenure_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current tenure layer: latest version of each disposition id."""
    return _upsert(spark, base_dir, "tenures", "INTRID_SID", "WHEN_UPDATED")
