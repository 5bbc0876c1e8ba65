"""Clustered layer storage: rows stored in Z-order of their location.

Rows are ordered by a Z-order (Morton) key of the grid cell holding their
bounding-box centre, range-partitioned on that key (Spark samples the key to
find balanced ranges, so a crowded district is split across many files) and
sorted within each file. Nearby shapes then share files and Parquet row
groups, whose min/max statistics on ``bbox`` fields let a region query skip
most of the data. The key is computed with bit operations in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.sources.layers import BBOX

ZKEY = "_zkey"
BITS = 21  # 2^21 cells per axis


def morton_key(cell_size: float = 1_000.0) -> Column:
    """Interleaves the bits of the centre cell's x and y indices into one long."""
    b = F.col(BBOX)
    mask = (1 << BITS) - 1
    cx = F.floor(((b.xmin + b.xmax) / 2) / cell_size).bitwiseAND(F.lit(mask))
    cy = F.floor(((b.ymin + b.ymax) / 2) / cell_size).bitwiseAND(F.lit(mask))
    key = F.lit(0).cast("long")
    for i in range(BITS):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cx, i).bitwiseAND(F.lit(1)), 2 * i))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cy, i).bitwiseAND(F.lit(1)), 2 * i + 1))
    return key


def cluster(layer: DataFrame, cell_size: float = 1_000.0, partitions: int | None = None) -> DataFrame:
    """Range-partitions and sorts a layer by location; rows without a box go last."""
    keyed = layer.withColumn(ZKEY, F.coalesce(morton_key(cell_size), F.lit(-1).cast("long")))
    parts = [partitions] if partitions else []
    return keyed.repartitionByRange(*parts, F.col(ZKEY)).sortWithinPartitions(ZKEY).drop(ZKEY)


def write_clustered(layer: DataFrame, path: str, mode: str = "overwrite", cell_size: float = 1_000.0,
                    row_group_bytes: int = 8 * 1024 * 1024) -> None:
    """Writes a layer clustered by location with small row groups for skipping."""
    (
        cluster(layer, cell_size)
        .write.mode(mode)
        .option("parquet.block.size", row_group_bytes)
        .parquet(path)
    )


def region_filter(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Box-overlap predicate on ``bbox`` fields; plain comparisons reach the Parquet scan."""
    b = F.col(BBOX)
    return (b.xmin <= xmax) & (b.xmax >= xmin) & (b.ymin <= ymax) & (b.ymax >= ymin)
