"""Structured Streaming jobs over delivered layers.

Each job reads a delivered table as a stream of files, in a few micro-batches
(``maxFilesPerTrigger``) however many files there are, keeps its progress in a checkpoint folder, and writes
its sink so that a stop and restart neither loses nor repeats a row:

* the current cut-block layer is a stored table into which every micro-batch is merged;
* running counts (roads per tile) keep the keys seen so far and what each
  micro-batch adds in folders named by batch id, overwritten when a batch is
  replayed; the current counts are the sums. Spark's state store is not used:
  each of its tasks reports on all state partitions, so that traffic to the driver grows with their square;
* append jobs write through the file sink, which commits each micro-batch
  exactly once;
* jobs writing two outputs per batch use ``foreachBatch`` into folders named
  by batch id, overwritten when a batch is replayed.

Every job here runs with ``trigger(availableNow=True)``: it processes what
has been delivered and stops; running it again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import quarantine as Q
from geoweave.operators import spatial_join as SJ
from geoweave.operators.latest import merge_latest
from geoweave.sources.layers import BBOX, GEOMETRY, read_source, to_layer, usable
from geoweave.sources.store import discard_version, read_table, stored_path, table_exists, table_path, write_table

BLOCK_ID = "VEG_CONSOLIDATED_CUT_BLOCK_ID"
BUSY_CLIENT = "00190001"
CELL_M = 2_500.0
# A run takes what has been delivered in at most so many micro-batches. Each one reads and writes the stored
# table or state that it changes, so their number must not grow with the number of files.
BATCHES = 4


def stream_source(spark: SparkSession, base_dir: str, name: str, batches: int = BATCHES) -> DataFrame:
    """Streams table ``name`` from ``base_dir``: the single file ``<name>.parquet``, or every
    Parquet file that arrives in the folder of that name (a table delivered in parts).

    The schema is taken from what is there when the stream starts, and so is the size of its at most ``batches`` micro-batches.
    """
    G.register(spark)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    delivered = spark.read.parquet(path)
    reader = spark.readStream.schema(delivered.schema).option("maxFilesPerTrigger", max(1, -(-len(delivered.inputFiles()) // batches)))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding Parquet files, False for a single file.

    Lists file names only (the content column is never read).
    """
    try:
        return bool(spark.read.format("binaryFile").load(f"{path}/*.parquet").select("path").limit(1).collect())
    except Exception:
        return False


def _folder(spark: SparkSession, base_dir: str, job: str) -> str:
    from geoweave.plans.layer_jobs import source_tag

    return table_path(spark, f"streams_{source_tag(base_dir)}/{job}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


BATCH = "_batch"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows stored at ``path``, or no rows of ``schema`` when nothing was ever written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def cut_block_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cut-block layer kept up to date from streamed deliveries.

    Each micro-batch is merged into the stored layer, which becomes a new version of the table. Merging a
    batch again changes nothing, so a stop and restart neither loses nor repeats a delivery. Rows whose geometry is
    unusable also go to a quarantine table with the reason; they still count as versions of their block.
    """
    folder = _folder(spark, base_dir, "cut_blocks")
    table = f"{folder.removeprefix(table_path(spark, ''))}/current"
    stream = stream_source(spark, base_dir, "cut_blocks")
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = Q.with_reason(batch).persist()
        bad = rows.filter(F.col(Q.REASON).isNotNull()).select(BLOCK_ID, "WHEN_UPDATED", Q.REASON)
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/{BATCH}={batch_id}")
        current = read_table(session, table) if table_exists(session, table) else None
        write_table(merge_latest(current, rows.drop(Q.REASON), BLOCK_ID, "WHEN_UPDATED"), table)
        rows.unpersist()
        written.append(stored_path(session, table))
        if len(written) > 1:
            discard_version(session, written.pop(0))

    _run(stream.writeStream.foreachBatch(merge), f"{folder}/_checkpoint_current")
    return read_table(spark, table) if table_exists(spark, table) else spark.createDataFrame([], stream.schema)


def cut_block_stream_habitat_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlaps of streamed cut-block rows with the static habitat layer, appended exactly once."""
    folder = _folder(spark, base_dir, "block_habitat_overlay")
    blocks = usable(to_layer(stream_source(spark, base_dir, "cut_blocks"))).select(BLOCK_ID, "WHEN_UPDATED", GEOMETRY, BBOX)
    wha = usable(to_layer(read_source(spark, base_dir, "habitat_areas"))).select("OBJECTID", GEOMETRY, BBOX)
    pairs = SJ.overlap_join(blocks, wha, "OVERLAP_M2", cell_size=CELL_M)
    out = pairs.select(BLOCK_ID, "WHEN_UPDATED", "OBJECTID", "OVERLAP_M2")
    _run(out.writeStream.format("parquet").option("path", f"{folder}/pairs"), f"{folder}/_checkpoint")
    return _read_or_empty(spark, f"{folder}/pairs", out.schema)


def road_tile_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-tile counts of distinct roads, their km and the busiest licensee's roads.

    Each micro-batch stores the roads that no earlier one had, and what these add to their tiles.
    """
    folder = _folder(spark, base_dir, "road_tiles")
    seen_schema = "ROAD long, MAP_TILE string, METRES double, HOT boolean, _batch int"
    added_schema = "MAP_TILE string, ROADS long, METRES double, HOT_CLIENT_ROADS long, _batch int"

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        roads = batch.dropDuplicates(["INTEGRATED_ROADS_ID"]).withColumnRenamed("INTEGRATED_ROADS_ID", "ROAD")
        if batch_id:
            seen = _read_or_empty(session, f"{folder}/seen", seen_schema).where(F.col(BATCH) < batch_id).select(F.col("ROAD").alias("_seen"))
            roads = roads.join(seen, F.col("ROAD").eqNullSafe(F.col("_seen")), "left_anti")
        length = F.coalesce(G.length(G.from_wkb("SHAPE")), F.lit(0.0))
        new = f"{folder}/seen/{BATCH}={batch_id}"
        roads.select("ROAD", "MAP_TILE", length.alias("METRES"), (F.col("CLIENT_NUMBER") == BUSY_CLIENT).alias("HOT")).write.mode("overwrite").parquet(new)
        added = session.read.parquet(new).groupBy("MAP_TILE").agg(
            F.count(F.lit(1)).alias("ROADS"), F.sum("METRES").alias("METRES"), F.count_if("HOT").alias("HOT_CLIENT_ROADS"))
        added.write.mode("overwrite").parquet(f"{folder}/added/{BATCH}={batch_id}")

    _run(stream_source(spark, base_dir, "roads").writeStream.foreachBatch(count), f"{folder}/_checkpoint_added")
    return _read_or_empty(spark, f"{folder}/added", added_schema).groupBy("MAP_TILE").agg(
        F.sum("ROADS").alias("ROADS"), (F.sum("METRES") / 1_000.0).alias("KM"), F.sum("HOT_CLIENT_ROADS").alias("HOT_CLIENT_ROADS"))


def stream_geometry_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits streamed tenure deliveries into clean rows and set-aside rows with a reason."""
    folder = _folder(spark, base_dir, "tenure_quarantine")

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = Q.with_reason(batch).persist()
        checked.filter(F.col(Q.REASON).isNull()).drop(Q.REASON).write.mode("overwrite").parquet(
            f"{folder}/clean/batch={batch_id}")
        checked.filter(F.col(Q.REASON).isNotNull()).select("INTRID_SID", "WHEN_UPDATED", Q.REASON).write.mode(
            "overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")
        checked.unpersist()

    source = stream_source(spark, base_dir, "tenures")
    _run(source.writeStream.foreachBatch(split), f"{folder}/_checkpoint")
    schema = source.select("INTRID_SID", "WHEN_UPDATED", F.lit("").alias(Q.REASON)).schema
    return _read_or_empty(spark, f"{folder}/quarantine", schema).select("INTRID_SID", "WHEN_UPDATED", Q.REASON)
