"""Geometry validation: split a layer into usable rows and set-aside rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave import functions as G
from geoweave.sources.layers import geometry_column

REASON = "REASON"
# Reasons a raw geometry is unusable, in the order they are tested.
REASONS = ("null", "unparseable", "empty", "unclosed_ring", "invalid")


def with_reason(df: DataFrame, geometry_col: str | None = None) -> DataFrame:
    """Adds ``REASON``: the first reason the raw geometry is unusable, NULL when usable."""
    src = geometry_col or geometry_column(df)
    dtype = df.schema[src].dataType
    check = G.check_wkt(src) if isinstance(dtype, T.StringType) else G.check_wkb(src)
    return df.select("*", F.explode(F.array(check)).alias(REASON))


def split(df: DataFrame, geometry_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, bad rows with ``REASON``); together exactly the input rows."""
    checked = with_reason(df, geometry_col)
    clean = checked.filter(F.col(REASON).isNull()).drop(REASON)
    bad = checked.filter(F.col(REASON).isNotNull())
    return clean, bad
