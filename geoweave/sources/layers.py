"""Layers: attribute tables with one 2D WKB ``geometry`` column and a ``bbox``.

Raw sources deliver geometry as WKT text or as WKB bytes (2D or 3D) in a
column such as ``GEOMETRY`` or ``SHAPE``. ``to_layer`` turns any of them into
the layer form every operator works on: attributes unchanged, ``geometry`` as
2D little-endian WKB tagged with its SRID in the field metadata, and ``bbox``
as a struct of doubles that Parquet can keep min/max statistics for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave import functions as G

GEOMETRY = "geometry"
BBOX = "bbox"
GEOMETRY_NAMES = ("geometry", "shape", "geom", "wkt", "wkb", "the_geom")


# Rows one task should parse and test before it is worth spreading a source.
ROWS_PER_TASK = 4_000


ROW_ID = "_row_id"


def read_source(spark: SparkSession, base_dir: str, name: str, row_id: bool = False) -> DataFrame:
    """Reads one delivered table ``<base_dir>/<name>.parquet``.

    Geometry parsing and exact tests are CPU-heavy per row. A source stored
    as fewer splits than the cluster has cores (one big row group, say) but
    holding many rows is spread round-robin over the cores first; the row
    count comes from the Parquet footers. Sources with enough splits, the
    normal case for large data, are read as they are.

    With ``row_id`` a ``_row_id`` column (file path and row index within the
    file, from the scan's metadata) names every stored row, repeated rows
    included, and stays the same however often the scan is recomputed. Semi
    and left spatial joins use it to drop repeated pairs without joining
    shapes back.
    """
    G.register(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if row_id:
        df = df.withColumn(ROW_ID, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    cores = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        rows = df.count()
        if rows > ROWS_PER_TASK * splits:
            df = df.repartition(min(cores, -(-rows // ROWS_PER_TASK)))
    return df


def geometry_column(df: DataFrame) -> str:
    """Name of the first geometry column: tagged in metadata, else by name.

    Raises ``ValueError`` naming the columns when the table has none.
    """
    for field in df.schema.fields:
        if field.metadata.get("geometry"):
            return field.name
    for field in df.schema.fields:
        if field.name.lower() in GEOMETRY_NAMES and isinstance(
            field.dataType, (T.StringType, T.BinaryType)
        ):
            return field.name
    raise ValueError(f"no geometry column among {df.columns}")


def geometry_field_metadata(srid: int | None) -> dict:
    meta = {"geometry": "wkb"}
    if srid is not None:
        meta["srid"] = int(srid)
    return meta


def parse_geometry(df: DataFrame, column: str) -> Column:
    """2D WKB from a WKT (string) or WKB (binary) column."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return G.from_wkt(column)
    if isinstance(dtype, T.BinaryType):
        return G.from_wkb(column)
    raise TypeError(f"column {column} holds {dtype.simpleString()}, not WKT or WKB")


def to_layer(
    df: DataFrame,
    geometry_col: str | None = None,
    srid: int | None = None,
    empty_as_null: bool = False,
    with_bbox: bool = True,
) -> DataFrame:
    """Converts a raw table into a layer.

    Every attribute is kept in order; the raw geometry column is replaced by
    ``geometry`` (2D WKB, NULL when it does not parse) placed after them, then
    ``bbox`` (NULL for NULL or empty shapes). With ``empty_as_null`` empty
    shapes also become NULL.
    """
    src = geometry_col or geometry_column(df)
    geom = parse_geometry(df, src)
    if empty_as_null:
        geom = F.when(~G.is_empty(geom), geom)
    attrs = [F.col(f"`{c}`") for c in df.columns if c != src and c.lower() not in (GEOMETRY, BBOX)]
    # The generator keeps later filters from inlining (and re-running) the parse.
    out = df.select(*attrs, F.explode(F.array(geom)).alias(GEOMETRY))
    out = out.withColumn(GEOMETRY, F.col(GEOMETRY).alias(GEOMETRY, metadata=geometry_field_metadata(srid)))
    if with_bbox:
        out = out.select("*", F.explode(F.array(G.bbox(GEOMETRY))).alias(BBOX))
    return out


def replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """All other columns in order, then ``expr`` as ``name`` (the replaced column moves last)."""
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() != name.lower()]
    return df.select(*others, expr.alias(name))


def normalize_geometry(df: DataFrame, srid: int | None = None) -> DataFrame:
    """Renames the first geometry column to ``geometry`` in place, as 2D WKB.

    Unreadable shapes become NULL; other columns keep their order. Raises
    ``ValueError`` when the table has no geometry column.
    """
    src = geometry_column(df)
    cols = []
    for c in df.columns:
        if c == src:
            cols.append(parse_geometry(df, c).alias(GEOMETRY, metadata=geometry_field_metadata(srid)))
        elif c.lower() not in (GEOMETRY, BBOX):
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def usable(layer: DataFrame) -> DataFrame:
    """Keeps rows whose geometry decodes, is not empty and (polygons) is valid."""
    return layer.filter(F.col(BBOX).isNotNull() & G.usable(GEOMETRY))


def drop_geometry(df: DataFrame) -> DataFrame:
    """Attribute table of a layer: drops ``geometry`` in any letter case, ``bbox`` and any row id."""
    keep = [c for c in df.columns if c.lower() not in (GEOMETRY, BBOX, ROW_ID)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def export_wkt(df: DataFrame, geometry_col: str | None = None) -> DataFrame:
    """Attributes plus ``geometry_wkt``: the shape as 2D WKT, NULL when unreadable."""
    src = geometry_col or geometry_column(df)
    dtype = df.schema[src].dataType
    wkb = G.from_wkt(src) if isinstance(dtype, T.StringType) else F.col(src)
    attrs = [F.col(f"`{c}`") for c in df.columns if c != src and c.lower() != BBOX]
    return df.select(*attrs, G.as_wkt(wkb).alias("geometry_wkt"))


def write_wkt_files(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Writes attributes plus ``geometry_wkt`` as files for other tools: csv (with a header), json or parquet."""
    writer = export_wkt(df).write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)
