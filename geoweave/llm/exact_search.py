"""Exact top-k search by vector-approximation files.

Each component is quantised to a cell. A scan of the cells bounds every inner product from above;
exact vectors are then read in the order of their bounds until the k-th result is certain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import vectors as V

#: Bits of a cell number: each dimension of a block is cut into ``2 ** CELL_BITS`` cells.
CELL_BITS = 6


def approximate(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers of whole-number vectors, and each dimension's lowest value and cell width."""
    low = x.min(axis=0)
    width = np.maximum(1, np.ceil((x.max(axis=0) - low + 1) / 2**CELL_BITS))
    return ((x - low) // width).astype(np.uint8), low, width


def inner_products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors as 64-bit integers.

    A product beyond that range counts as the largest or smallest such number.
    """
    most = np.abs(q).max() * np.abs(x).max(initial=0) * len(q)
    if most < 2.0**53:
        return (x @ q).astype(np.int64)
    if most < 2.0**63:
        return x.astype(np.int64) @ q.astype(np.int64)
    limit = 2**63 - 1
    return np.array([max(-limit, min(limit, sum(int(a) * int(b) for a, b in zip(row, q, strict=True)))) for row in x], dtype=np.int64)


def search_block(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    top = np.finfo(np.float64).max / 1e200  # keeps every bound finite
    q, x = (np.clip(np.floor(256.0 * np.clip(v, -top, top)), -top, top) for v in (q, x))
    cells, low, width = approximate(x)
    # The upper edge of a cell, within its width less one, is where a positive factor counts most.
    upper = q @ (cells * width + low).T + (np.maximum(q, 0) @ (width - 1))[:, None]
    upper += np.abs(q).sum(axis=1)[:, None] * np.abs(x).max() * 1e-12  # rounding of very large sums
    upper[query_ids[:, None] == ids[None, :]] = -np.inf
    return [V.best_first(upper[i], lambda at, i=i: inner_products(x[at], q[i]), ids, k) for i in range(len(q))]


def nearest_exact(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product for each of ``queries``.

    Components count as ``floor(256 * x)``. NULL vectors and vectors with NULL or non-finite
    components take no part; neither do empty ones. Equal scores are ranked by the smaller id.
    """
    return V.search(V.usable(vectors, id_col, vector_col), V.usable(queries, id_col, vector_col), k, search_block, "long")


def top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_exact(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
