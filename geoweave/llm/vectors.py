"""Block-wise nearest-neighbour search: every query block meets every data block once.

Queries and candidates are dealt by a hash of their id into blocks of bounded size; the pairs of
blocks are the groups of one co-grouped Spark operation, so no task holds more than one block of
each side, and each pair returns only its best few rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of a block of candidates, on average.
QUERY_ROWS, DATA_ROWS = 1024, 4096

#: (queries, candidates, k) -> for every query the candidates' positions and scores, best first.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part.

    Rows with a NULL id, a NULL or empty vector, or any NULL, NaN or infinite component are left out.
    """
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size(v) > 0) & ~bad)
    )


def best_first(upper: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best candidates, reading exact scores in order of their ``upper`` bounds.

    Reading stops once the ``k``-th exact score is above every bound still unread. Ties go to the
    smaller id. Candidates with a bound of minus infinity are never read.
    """
    order = np.argsort(-upper, kind="stable")
    order = order[: np.count_nonzero(upper > -np.inf)]
    step = max(4 * k, 32)
    scores = exact(order[:step])
    while len(scores) < len(order):
        seen = len(scores)
        if seen >= k and np.partition(scores, seen - k)[seen - k] > upper[order[seen]]:
            break
        step *= 2
        scores = np.concatenate([scores, exact(order[seen : seen + step])])
    top = np.lexsort((ids[order[: len(scores)]], -scores))[:k]
    return order[top], scores[top]


def search(vectors: DataFrame, queries: DataFrame, k: int, block_search: BlockSearch, score_type: str) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``, both as returned by ``usable``.

    Only vectors of one length are compared. A query never matches a row of its own id. Returns
    ``query_id, rank, vec_id, score``; fewer rows where there are fewer candidates.
    """
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    data_blocks = max(1, math.ceil(vectors.count() / DATA_ROWS))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    keys = ["width", "query_block", "data_block"]
    width = F.size("vector").alias("width")
    left = queries.select("id", "vector", width, dealt(query_blocks).alias("query_block"), numbers(data_blocks).alias("data_block"))
    right = vectors.select("id", "vector", width, dealt(data_blocks).alias("data_block"), numbers(query_blocks).alias("query_block"))
    arrow_type = pa.int64() if score_type == "long" else pa.float64()

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids, flat.reshape(len(ids), -1) if len(ids) else flat.reshape(0, 0)

    def pair(query: pa.Table, data: pa.Table) -> pa.Table:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(query) and len(data):
            (query_ids, q), (ids, x) = unpack(query), unpack(data)
            found = block_search(query_ids, q, ids, x, k)
            parts = [(np.full(len(at), i), ids[at], s) for i, (at, s) in zip(query_ids, found, strict=True)]
        columns = [np.concatenate(c) if parts else [] for c in (list(zip(*parts, strict=True)) or [[], [], []])]
        return pa.table({
            "query_id": pa.array(columns[0], pa.int64()),
            "vec_id": pa.array(columns[1], pa.int64()),
            "score": pa.array(columns[2], arrow_type),
        })

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(pair, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
