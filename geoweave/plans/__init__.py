"""The jobs, each a function of ``(spark, base_dir)`` returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_analyses(
    spark: SparkSession,
    base_dir: str,
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]],
    prefix: str = "analyses",
) -> dict[str, DataFrame]:
    """Runs named jobs in order, stores each result as ``<prefix>/<name>`` and returns the stored rows."""
    from geoweave.sources.store import write_table

    return {name: write_table(job(spark, base_dir), f"{prefix}/{name}") for name, job in jobs.items()}
