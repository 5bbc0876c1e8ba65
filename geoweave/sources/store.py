"""Stored tables and the shared working folders.

Results are stored as Parquet tables under a workspace folder: the session
setting ``spark.geoweave.workspace`` when given, else ``geoweave`` under the
SQL warehouse, which on a cluster is shared storage. Each stored table is
also registered as a temporary view of the same name (non-word characters
as ``_``) for SQL use.

Lineage is cut with ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset (local runs and tests) is a
folder under the workspace used instead.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORKSPACE_CONF = "spark.geoweave.workspace"


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def workspace(spark: SparkSession) -> str:
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{_strip_scheme(spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/geoweave"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the workspace only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or f"{workspace(spark)}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def _versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of the table's completely written versions, oldest first."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, name)}/version-*/_SUCCESS")
    found = markers.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(markers)
    return sorted(status.getPath().getParent().toString() for status in found or ())


def stored_path(spark: SparkSession, name: str) -> str:
    """Folder of the table's current version."""
    versions = _versions(spark, name)
    if not versions:
        raise FileNotFoundError(f"no stored table {name} under {workspace(spark)}")
    return versions[-1]


def write_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: tuple[str, ...] = (), **options) -> DataFrame:
    """Stores ``df`` as the current version of table ``name`` and returns the stored rows.

    Every write goes to a folder of its own, which becomes the current version when it is complete.
    A write that stops partway therefore loses nothing, ``df`` may read the table that it replaces,
    and rows returned earlier stay readable. Old versions are kept; remove them when no job reads
    them any more. ``mode='errorifexists'`` fails when the table is already there. With
    ``partition_by`` each value of these columns gets a folder of its own.
    """
    spark = df.sparkSession
    if mode == "errorifexists" and table_exists(spark, name):
        raise FileExistsError(f"stored table {name} exists already")
    df.write.options(**options).partitionBy(*partition_by).parquet(f"{table_path(spark, name)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    return read_table(spark, name, df.schema if partition_by else None)


def read_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """The table's current version. ``schema`` keeps the types of partition columns, which folder names lack."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    stored = reader.parquet(stored_path(spark, name))
    stored.createOrReplaceTempView(re.sub(r"\W", "_", name))
    return stored


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when some version of the table was completely written (its ``_SUCCESS`` marker exists)."""
    return bool(_versions(spark, name))


def discard_version(spark: SparkSession, path: str) -> None:
    """Removes a table version that this same run has written and since replaced, given its ``stored_path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's checkpoint folder, unused so far."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that nothing needs after the ``with`` block, which removes it."""
    path = new_folder(spark, name)
    try:
        yield path
    finally:
        discard_version(spark, path)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared folder, or in ``folder``, and returns the written rows."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder else new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
