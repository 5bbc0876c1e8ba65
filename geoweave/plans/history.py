"""Jobs over time: every version of a delivered layer, and stored totals brought up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.operators import spatial_join as SJ
from geoweave.operators.latest import latest_by_key
from geoweave.plans.analyses import BLOCK_ID, CELL_M, current_blocks, harvest_by_year
from geoweave.plans.land import block_versions
from geoweave.plans.layer_jobs import SRID, source_tag
from geoweave.sources.layers import BBOX, GEOMETRY, ROW_ID, read_source, to_layer, usable
from geoweave.sources.store import write_table

VERSIONED = {"cut_blocks": BLOCK_ID, "tenures": "INTRID_SID"}
WHEN = "WHEN_UPDATED"
HARVEST_SINCE = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
# Hectares by which totals differ through rounding alone.
SAME_HA = 0.0001


def versions(deliveries: DataFrame, key: str, when: str = WHEN) -> DataFrame:
    """Every version of every feature with ``VALID_FROM``, ``VALID_TO`` and the names of ``CHANGED`` columns.

    A version is a distinct time of update, NULL being the oldest. Of rows that share it the one with the
    greatest values in table order counts, as in the current layer. ``CHANGED`` is NULL for a first version.
    """
    rest = [c for c in deliveries.columns if c not in (key, when)]
    # Copies and clashing rows collapse before the shuffle, so a feature's window holds its versions only.
    once = deliveries.groupBy(key, when).agg(F.max(F.struct(*rest)).alias("_v"))
    in_order = Window.partitionBy(key).orderBy(F.col(when).asc_nulls_first())
    spans = once.select(
        "*", F.lead(when).over(in_order).alias("VALID_TO"), F.lag("_v").over(in_order).alias("_before"), (F.row_number().over(in_order) == 1).alias("_first"),
    )
    changed = F.concat_ws(",", *(F.when(~F.col(f"_v.{c}").eqNullSafe(F.col(f"_before.{c}")), c) for c in rest))
    return spans.select(key, F.col(when).alias("VALID_FROM"), "VALID_TO", F.when(~F.col("_first"), changed).alias("CHANGED"), "_v.*")


def layer_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores all versions of cut blocks and tenures with the span in which each was current; returns the spans."""
    spans = None
    for name, key in VERSIONED.items():
        stored = write_table(versions(read_source(spark, base_dir, name), key), f"history_{source_tag(base_dir)}/{name}")
        rows = stored.select(F.lit(name).alias("LAYER"), F.col(key).alias("FEATURE_ID"), "VALID_FROM", "VALID_TO", "CHANGED")
        spans = rows if spans is None else spans.unionByName(rows)
    return spans


def watershed_harvest_refresh_run(spark: SparkSession, base_dir: str, since: dt.datetime = HARVEST_SINCE) -> DataFrame:
    """Brings the harvest totals as of ``since`` up to date with later deliveries; returns the totals that changed.

    Only watersheds that meet a changed block, as it was or as it is, are computed anew. The others stay as
    stored. Applying a delivery twice changes nothing.
    """
    deliveries = read_source(spark, base_dir, "cut_blocks")
    table = f"watershed_harvest_{source_tag(base_dir)}"
    sheds = usable(to_layer(read_source(spark, base_dir, "watersheds", row_id=True), srid=SRID)).select("WATERSHED_FEATURE_ID", ROW_ID, GEOMETRY, BBOX)
    earlier = latest_by_key(deliveries.where(F.col(WHEN).isNull() | (F.col(WHEN) < F.lit(since))), BLOCK_ID, WHEN)
    before = write_table(harvest_by_year(usable(to_layer(earlier, srid=SRID)), sheds), table)

    moved = block_versions(deliveries, since).where("not (new.HARVEST_YEAR <=> old.HARVEST_YEAR and new.GEOMETRY <=> old.GEOMETRY)")
    shapes = usable(to_layer(moved.select(F.explode(F.array("new.GEOMETRY", "old.GEOMETRY")).alias("GEOMETRY")), srid=SRID))
    met = write_table(SJ.semi_join(sheds, shapes, cell_size=CELL_M), f"{table}_met")
    fresh = harvest_by_year(usable(current_blocks(spark, base_dir)), met)
    kept = before.join(met.select("WATERSHED_FEATURE_ID"), "WATERSHED_FEATURE_ID", "left_anti")
    after = write_table(kept.unionByName(fresh), table)

    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    compared = both.groupBy("WATERSHED_FEATURE_ID", "HARVEST_YEAR").agg(
        F.sum(F.when(F.col("_new"), 0.0).otherwise(F.col("AREA_HA"))).alias("OLD_HA"), F.sum(F.when(F.col("_new"), F.col("AREA_HA")).otherwise(0.0)).alias("NEW_HA"),
    )
    return compared.where(F.abs(F.col("OLD_HA") - F.col("NEW_HA")) >= SAME_HA)
