"""Nearest neighbour without a distance limit, by widening search rings.

Round k joins the still-unanswered left rows with the right rows within
radius r_k (a grid distance join) and keeps, per left row, the closest
candidate (ties to the smallest id). Any left row with a candidate inside the
radius is answered exactly, because every right shape nearer than the
radius was a candidate. The radius grows until every row is answered or it
exceeds the extent of both layers together, after which no row can lack a
candidate unless the right side is empty. Answered rows are written aside
each round (checkpointed), so the driver only counts the remaining rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators import spatial_join as SJ
from geoweave.sources.layers import BBOX, GEOMETRY
from geoweave.sources.store import checkpoint_dir

#: Smaller grid cells copy right shapes into more cells than they save comparisons.
LEAST_CELL = 2_500.0
#: Each round searches so many times as far as the last, and shuffles the right side once.
GROWTH = 4


def nearest(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
            start_radius: float = 250.0, cell_size: float | None = None) -> DataFrame:
    """Per distinct ``left_key``: the nearest ``right_key`` and ``distance`` (NULL when right is empty).

    ``left`` rows are distinct by ``left_key``; both inputs are layers with
    usable shapes.
    """
    spark = left.sparkSession
    checkpoint_dir(spark)
    extent = left.select(BBOX).unionByName(right.select(BBOX)).agg(
        F.min(F.col(BBOX).xmin).alias("x0"), F.min(F.col(BBOX).ymin).alias("y0"),
        F.max(F.col(BBOX).xmax).alias("x1"), F.max(F.col(BBOX).ymax).alias("y1"),
    ).first()
    todo = left.select(left_key, GEOMETRY, BBOX).checkpoint()
    keys = todo.select(left_key)
    # Every round reads the right side, which may be costly to derive.
    rights = right.select(F.col(right_key).alias("_rid"), GEOMETRY, BBOX).persist(StorageLevel.DISK_ONLY)
    answered = []
    if extent.x0 is not None and rights.limit(1).count() > 0:
        diag = ((extent.x1 - extent.x0) ** 2 + (extent.y1 - extent.y0) ** 2) ** 0.5
        radius = float(start_radius)
        while True:
            pairs = SJ.distance_join(todo, rights, radius, "_d", cell_size=cell_size or max(radius, LEAST_CELL))
            best = pairs.groupBy(left_key).agg(F.min(F.struct("_d", "_rid")).alias("_best"))
            best = best.select(left_key, F.col("_best._rid").alias("NEAREST"), F.col("_best._d").alias("DISTANCE")).checkpoint()
            answered.append(best)
            todo = todo.join(best.select(left_key), left_key, "left_anti").checkpoint()
            if todo.limit(1).count() == 0 or radius > 2 * diag + 1:
                break
            radius *= GROWTH
    rights.unpersist()
    done = answered[0] if answered else None
    for part in answered[1:]:
        done = done.unionByName(part)
    if done is None:
        return keys.select(left_key, F.lit(None).cast(right.schema[right_key].dataType).alias("NEAREST"),
                           F.lit(None).cast("double").alias("DISTANCE"))
    return keys.join(done, left_key, "left")
