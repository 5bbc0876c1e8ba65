"""Remote tables through Spark's JDBC reader.

Reads are partitioned on a numeric column so that many executors fetch
ranges in parallel, and simple attribute filters applied afterwards are
pushed into the remote query by Spark. For region extracts, the region's
box widened by the search distance is written into the remote subquery as
numeric literals (JDBC has no bind variables for geometry); the exact
distance test then runs in Spark on the returned shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    **properties,
) -> DataFrame:
    """Reads a table or a ``(subquery) alias`` through JDBC, optionally range-partitioned."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def box_subquery(template: str, xmin: float, ymin: float, xmax: float, ymax: float, distance: float = 0.0) -> str:
    """Fills ``{xmin} {ymin} {xmax} {ymax}`` in a remote SQL template with the widened box."""
    return template.format(
        xmin=repr(float(xmin) - distance), ymin=repr(float(ymin) - distance),
        xmax=repr(float(xmax) + distance), ymax=repr(float(ymax) + distance),
    )


def read_near_region(
    spark: SparkSession,
    url: str,
    template: str,
    region: DataFrame,
    distance: float,
    geometry_col: str = "GEOMETRY",
    **properties,
) -> DataFrame:
    """Remote rows within ``distance`` of a one-row region layer, as a layer.

    The region's box is read once (one row), widened by ``distance`` and
    written into ``template`` (a ``(subquery) alias`` with ``{xmin}``,
    ``{ymin}``, ``{xmax}`` and ``{ymax}`` placeholders) so the remote database
    returns only rows near the box; the exact shortest-distance test then
    runs in Spark against the broadcast region.
    """
    from geoweave.operators.spatial_join import near_region
    from geoweave.sources.layers import BBOX, to_layer, usable

    box = region.select(BBOX).limit(1).first()
    if box is None or box[0] is None:
        raise ValueError("the region has no usable shape")
    b = box[0]
    table = box_subquery(template, b.xmin, b.ymin, b.xmax, b.ymax, distance)
    remote = to_layer(read_jdbc(spark, url, table, **properties), geometry_col=geometry_col)
    return near_region(usable(remote), region, distance)
