"""Jobs on boundary shapefiles that others deliver, held as rows of file path and content.

The import stores one table per shapefile, named after its file, and logs each file left out with the
reason. Shapefiles with the same fields are written together, in one distributed job that gives
each its own folder, so the number of jobs grows with the kinds of files, not with the files.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave import functions as G
from geoweave.operators.dissolve import covered_area, dissolved_area
from geoweave.plans.layer_jobs import SRID, source_tag
from geoweave.sources.layers import BBOX, GEOMETRY, geometry_field_metadata, read_source, to_layer, usable
from geoweave.sources.shapefile import described, file_sets, layer_schema, records
from geoweave.sources.store import read_table, write_table

IMPORTED = "imported"
# Columns that name a record's table and coordinate system. No attribute has such a long name.
TABLE, CODE = "imported_table", "imported_srid"
HA = 10_000.0
# Coordinate systems other than the layers' own that can be brought into it: code and zone of NAD83 / UTM.
UTM_ZONES = {26909: 9}
# Attributes of the merged boundary layer, by the names that delivered files give them.
MERGED_FIELDS = {"FEAT_ID": "bigint", "NAME": "string", "STORED_HA": "decimal(19,4)", "SURVEYED": "date", "CREW": "string"}
# Square in which areas are merged (tuning only; answers do not depend on it).
TILE_M = 2_500.0


def _log_table(prefix: str) -> str:
    return f"{prefix}/import_log"


def _fields_table(prefix: str, fields) -> str:
    return f"{prefix}/fields-{hashlib.sha1(repr([tuple(f) for f in fields]).encode()).hexdigest()[:12]}"


def _stored_schema(fields) -> T.StructType:
    return T.StructType([*layer_schema(fields).fields, T.StructField(CODE, T.IntegerType()), T.StructField(TABLE, T.StringType())])


def import_shapefiles(files: DataFrame, prefix: str, path: str = "path", content: str = "content") -> DataFrame:
    """Stores every sound shapefile among ``files`` as a table named after it; returns the import log.

    Log: ``FILE_PATH, TABLE_NAME, STATUS, ROW_COUNT, COLUMN_COUNT, SRID, fields``. ``STATUS`` is ``clash`` where
    several shapefiles would get one name (ignoring case), ``incomplete``, ``unreadable`` or ``imported``.
    Clashes are settled before anything is written. A table replaces the one of an earlier import, and
    all become visible together, once the log is written.
    """
    spark = files.sparkSession
    sets = file_sets(files, path, content).withColumn(TABLE, F.regexp_extract("path", r"([^/]*)\.shp$", 1)).persist()
    names = sets.groupBy(F.lower(TABLE).alias("_name")).agg((F.count("*") > 1).alias("clash"))
    found = described(sets).withColumn("TABLE_NAME", F.regexp_extract("path", r"([^/]*)\.shp$", 1))
    status = F.when(F.col("clash"), "clash").otherwise(F.coalesce("problem", F.lit(IMPORTED)))
    log = found.join(names, F.lower("TABLE_NAME") == F.col("_name")).withColumn("STATUS", status)
    known = [F.when(F.col("STATUS") == IMPORTED, c).alias(name) for c, name in (
        (F.col("records"), "ROW_COUNT"), ((F.size("fields") + 1).cast("int"), "COLUMN_COUNT"), (F.col("srid"), "SRID"), (F.col("fields"), "fields"),
    )]
    log = log.select(F.col("path").alias("FILE_PATH"), "TABLE_NAME", "STATUS", *known).persist()
    layout = F.to_json("fields")
    for name, fields in log.where(F.col("STATUS") == IMPORTED).select(layout, "fields").distinct().collect():
        same = log.where(layout == name)
        chosen = sets.join(same.select(F.col("FILE_PATH").alias("path"), F.col("SRID").alias(CODE)), "path")
        write_table(records(chosen, fields, keep=(CODE, TABLE)), _fields_table(prefix, fields), partition_by=(CODE, TABLE))
    stored = write_table(log, _log_table(prefix))
    log.unpersist()
    sets.unpersist()
    return stored


def imported_layer(spark: SparkSession, prefix: str, table: str) -> DataFrame:
    """The stored table of one shapefile: its attributes, and ``geometry`` tagged with its coordinate system's code."""
    entry = read_table(spark, _log_table(prefix)).where((F.col("TABLE_NAME") == table) & (F.col("STATUS") == IMPORTED)).first()
    if entry is None:
        raise FileNotFoundError(f"no shapefile was imported as {table}")
    stored = _stored(spark, prefix, entry.fields).where(F.col(TABLE) == table).drop(TABLE, CODE) if entry.ROW_COUNT else (
        spark.createDataFrame([], layer_schema(entry.fields))
    )
    return stored.withColumn(GEOMETRY, F.col(GEOMETRY).alias(GEOMETRY, metadata=geometry_field_metadata(entry.SRID)))


def _stored(spark: SparkSession, prefix: str, fields) -> DataFrame:
    return read_table(spark, _fields_table(prefix, fields), _stored_schema(fields))


def _prefix(base_dir: str) -> str:
    return f"shapefiles_{source_tag(base_dir)}"


def _import_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_shapefiles(read_source(spark, base_dir, "delivered_files"), _prefix(base_dir), "FILE_PATH", "CONTENT")


def shapefile_import_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imports every delivered shapefile into a table of its own; returns the log, files left out included."""
    return _import_log(spark, base_dir).drop("fields")


def delivered_boundary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Habitat and old-growth deferral inside each delivered boundary file, in hectares, each point counted once.

    Files in a coordinate system other than that of the layers are reported as ``other_srid`` and never
    overlaid; those without a known one are taken to be in the layers' own.
    """
    prefix = _prefix(base_dir)
    log = _import_log(spark, base_dir).where(F.col("STATUS") == IMPORTED)
    same = F.coalesce(F.col("SRID") == SRID, F.lit(True))
    shapes = None
    for (fields,) in log.where(same & (F.col("ROW_COUNT") > 0)).select("fields").distinct().collect():
        rows = _stored(spark, prefix, fields).where(F.coalesce(F.col(CODE) == SRID, F.lit(True))).select(TABLE, GEOMETRY)
        shapes = rows if shapes is None else shapes.unionByName(rows)
    report = log.select("FILE_PATH", "TABLE_NAME", "SRID", F.when(same, "checked").otherwise("other_srid").alias("STATUS"), F.when(same, F.col("ROW_COUNT")).alias("FEATURES"))
    names = ("AREA_HA", "HABITAT_HA", "DEFERRAL_HA")
    if shapes is None:
        return report.select("*", *(F.lit(None).cast("double").alias(name) for name in names))
    boundaries = usable(to_layer(shapes, GEOMETRY, srid=SRID)).where(G.area(GEOMETRY) > 0).persist()
    areas = [dissolved_area(boundaries, [TABLE], TILE_M, name="AREA_HA")]
    for name, table in (("HABITAT_HA", "habitat_areas"), ("DEFERRAL_HA", "deferrals")):
        cover = usable(to_layer(read_source(spark, base_dir, table), srid=SRID)).select(GEOMETRY, BBOX)
        areas.append(covered_area(boundaries, cover, [TABLE], TILE_M, name=name))
    for area in areas:
        report = report.join(area.withColumnRenamed(TABLE, "TABLE_NAME"), "TABLE_NAME", "left")
    whole = F.coalesce(F.col("AREA_HA"), F.lit(0.0)) / HA
    checked = F.col("STATUS") == "checked"
    out = report.select(
        "FILE_PATH", "TABLE_NAME", "SRID", "STATUS", "FEATURES",
        # Rounding can put a fully covered boundary's share just above its area.
        *(F.when(checked, F.least(F.coalesce(F.col(name), F.lit(0.0)) / HA, whole)).alias(name) for name in names),
    )
    stored = write_table(out, f"{prefix}/boundary_report")
    boundaries.unpersist()
    return stored


def merged_boundaries(records: DataFrame) -> DataFrame:
    """Records of one kind of imported file, with ``MERGED_FIELDS`` and their shape in the layers' coordinate system.

    Fields that the files lack are NULL. Shapes without a known system are taken to be in the layers' own;
    those in a system that can't be converted lose their geometry and keep their row.
    """
    held = {c.upper(): c for c in records.columns}
    fields = [(F.col(f"`{held[c]}`") if c in held else F.lit(None)).try_cast(kind).alias(c) for c, kind in MERGED_FIELDS.items()]
    shape = F.when(F.coalesce(F.col(CODE) == SRID, F.lit(True)), F.col(GEOMETRY))
    for code, zone in UTM_ZONES.items():
        shape = shape.when(F.col(CODE) == code, G.utm_to_albers(GEOMETRY, zone))
    return records.select(F.col(TABLE).alias("TABLE_NAME"), *fields, F.col(CODE).alias("SOURCE_SRID"), shape.alias(GEOMETRY))


def delivered_boundary_merge_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the delivered boundary files in one stored layer and one coordinate system.

    ``AREA_HA`` is NULL for broken shapes and 0 for lines.
    """
    prefix = _prefix(base_dir)
    log = _import_log(spark, base_dir).where((F.col("STATUS") == IMPORTED) & (F.col("ROW_COUNT") > 0))
    kinds = [merged_boundaries(_stored(spark, prefix, fields)) for (fields,) in log.select("fields").distinct().collect()]
    nothing = spark.createDataFrame([], _stored_schema([]))
    merged = reduce(DataFrame.unionByName, kinds or [merged_boundaries(nothing)])
    sound = F.coalesce(G.check_wkb(GEOMETRY), F.lit("empty")) == "empty"
    box = G.bbox(GEOMETRY)
    out = merged.select(
        "TABLE_NAME", *MERGED_FIELDS, "SOURCE_SRID", F.when(sound, G.area(GEOMETRY) / HA).alias("AREA_HA"),
        *(box[c].alias(c.upper()) for c in ("xmin", "ymin", "xmax", "ymax")),
        F.col(GEOMETRY).alias(GEOMETRY, metadata=geometry_field_metadata(SRID)),
    )
    return write_table(out, f"{prefix}/merged_boundaries")
