"""Latest version per key, for merging deliveries into a current layer.

The winner per key is the row with the greatest order column (NULL oldest);
ties are broken by the remaining columns in table order, NULL lowest, text by
code point. That is the maximum of one struct per row, computed by a hash or
sort aggregate with map-side partial maxima, so a key delivered very many
times never gathers its rows in one place. The rule depends only on the set
of rows, so input order, batching and late rows do not change the result,
and merging a result into itself changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the latest version, columns in the input's order."""
    rest = [c for c in df.columns if c not in (key, order_col)]
    version = F.struct(*[F.col(f"`{c}`") for c in [order_col, *rest]])
    best = df.groupBy(key).agg(F.max(version).alias("_v"))
    return best.select(key, *[F.col("_v").getField(c).alias(c) for c in [order_col, *rest]]).select(*df.columns)


def merge_latest(current: DataFrame | None, delivery: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merges a delivery into the current layer, keeping the latest version of each key."""
    rows = delivery if current is None else current.select(*delivery.columns).unionByName(delivery)
    return latest_by_key(rows, key, order_col)
