"""Choose a layer reader from a path's suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoweave.sources.shapefile import read_shapefile


def scan_by_path(spark: SparkSession, path: str, **options) -> DataFrame:
    """Reads the layer a path names.

    A last component ending in ``.shp`` (a file or a glob of files) is read
    as shapefiles. A component ending in ``.gdb`` names a file geodatabase and
    the rest of the path the layer inside it; reading those needs GDAL, which
    this installation lacks, so it raises ``NotImplementedError``. Any other
    path raises ``ValueError``.
    """
    parts = path.rstrip("/").split("/")
    if parts[-1].lower().endswith(".shp"):
        return read_shapefile(spark, path, **options)
    for i, part in enumerate(parts):
        if part.lower().endswith(".gdb"):
            container, layer = "/".join(parts[: i + 1]), "/".join(parts[i + 1 :])
            if not layer:
                raise ValueError(f"{path} names a file geodatabase but no layer inside it")
            raise NotImplementedError(
                f"layer {layer!r} of {container}: file geodatabases need GDAL, which is not installed"
            )
    raise ValueError(f"{path} is neither a shapefile nor a layer of a file geodatabase")
