"""Approximate nearest neighbours by randomly rotated one-bit codes.

A vector is turned by a random rotation and kept as the signs of its components, its length, and
the inner product of the code with the vector it stands for. The signs give an unbiased estimate
of any inner product with a known error; only vectors whose estimate plus error could still reach
a query's results are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import vectors as V

#: Width of the error bound, in standard deviations of the estimate.
ERROR_WIDTH = 3.0


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and the inner products of code and unit vector."""
    length = np.linalg.norm(x, axis=1)
    turned = (x / length[:, None]) @ turn
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1])


def estimate(codes: np.ndarray, length: np.ndarray, match: np.ndarray, q: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries and coded vectors, and their error bounds."""
    width = q.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    products = (q @ turn).astype(np.float32) @ signs.T / np.sqrt(width)
    error = np.sqrt(np.maximum(0, 1 - match**2)) / match / np.sqrt(max(1, width - 1))
    return products * (length / match), ERROR_WIDTH * np.linalg.norm(q, axis=1)[:, None] * (length * error)


def search_block(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    turn = rotation(x.shape[1])
    near, error = estimate(*encode(x, turn), q, turn)
    upper = near + error
    upper[query_ids[:, None] == ids[None, :]] = -np.inf
    # Row-wise sums, so that equal vectors get equal scores wherever they stand.
    return [V.best_first(upper[i], lambda at, i=i: (x[at] * q[i]).sum(axis=1), ids, k) for i in range(len(q))]


def nearest_by_codes(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Scores are exact; a true neighbour is missed only when its estimate is off by more than the
    error bound. NULL and zero vectors and those with NULL or non-finite components take no part.
    """
    def nonzero(df: DataFrame) -> DataFrame:
        return V.usable(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    return V.search(nonzero(vectors), nonzero(queries), k, search_block, "double")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest found for every 20th embedding among all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_by_codes(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
