"""Stupid-backoff language-model scores of documents, with counts from all other documents.

The counts of all n-grams, from single words to runs of ``order`` words, are partitioned by hash. Documents are taken in blocks: a block's
distinct n-grams are exploded to the partitions that count them, each partition adds up what all
blocks have and answers every block, and the answers meet the block's documents again, where they
are summed per document. A word that every document has is one row a block, so no key is hot.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import words

#: Words of the longest n-grams: each word is judged by up to one less before it.
ORDER = 3
#: Factor for every step down to a shorter n-gram.
BACKOFF = 0.4
#: Characters of text in a block of documents and in what one partition counts, on average.
BLOCK_CHARS, PART_CHARS = 12_000_000, 8_000_000

#: N-grams are told apart by so many bits of their hash.
HASH_BITS = 56

_U = np.uint64


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, and how many words each text has."""
    found = [words.word_hashes(group) for _, group in words.in_groups(texts)]
    return np.concatenate([np.zeros(0, dtype=_U), *(h for h, _ in found)]), np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(b) for _, b in found)])


def _grams(ones: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-grams of texts with ``sizes`` words each, and where each text's begin.

    One length is hashed at a time, as a block's n-grams take much more memory than its texts.
    """
    bounds = np.concatenate([[0], np.cumsum(np.maximum(sizes - n + 1, 0))])
    if n == 1:
        return ones >> _U(64 - HASH_BITS), bounds
    if not bounds[-1]:
        return np.zeros(0, dtype=_U), bounds
    # Left out are those that would run on into the next text.
    last = np.repeat(np.cumsum(sizes), sizes)[: len(ones) - n + 1]
    whole = np.arange(len(last)) + n <= last
    return words.shingle_hashes(ones, n)[whole] >> _U(64 - HASH_BITS), bounds


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as their lowest bytes, then the next ones and so on, as far as any is not zero; how many bytes a number has comes first."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    lanes = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
    numbers = np.zeros((lanes.shape[1], 8), dtype=np.uint8)
    numbers[:, : len(lanes)] = lanes.T
    return numbers.view("<u8").ravel()


def log_scores(others: list[np.ndarray], total: int) -> float:
    """Summed log10 scores of a text's words.

    ``others`` has, for every length from one, how often the text's n-grams occur elsewhere; ``total`` is the
    number of words of all texts. A word that no other text has counts as half an occurrence.
    """
    shorter = others[0]
    score = np.log10(np.minimum(np.maximum(shorter, 0.5) / max(total - len(shorter), 1), 1))
    for n, runs in enumerate(others[1:], 2):
        if not len(runs):
            break
        before, seen = shorter[:-1], runs > 0
        judged = score[n - 1 :] + math.log10(BACKOFF)
        judged[seen] = np.log10(runs[seen] / np.maximum(before[seen], runs[seen]))
        score[n - 1 :], shorter = judged, runs
    return float(score.sum())


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``id_col``, ``n_tokens``, ``log10_score`` (summed) and ``mean_score`` of every row.

    Words are runs between ASCII white space, A to Z lower-cased. A text that is NULL or has no words
    scores 0 with a NULL mean. Repeated rows count, and are scored, like any other. A word is scored by
    the longest run of up to ``order`` words ending in it that another text has.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    lengths = range(1, order + 1)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    bits = math.ceil(math.log2(max(1, chars / PART_CHARS)))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).groupBy("block")

    def cut(grams: np.ndarray) -> np.ndarray:
        """Where each partition's range of hashes begins in sorted ``grams``, and the end."""
        edges = np.arange(1, 1 << bits, dtype=_U) << _U(HASH_BITS - bits) if bits else np.zeros(0, dtype=_U)
        return np.array([0, *np.searchsorted(grams, edges), len(grams)])

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        ones, sizes = _words(table.column("text").to_pylist())
        columns: dict[str, list] = {"block": [key[0].as_py()] * (1 << bits), "part": list(range(1 << bits))}
        for n in lengths:
            known, times = np.unique(_grams(ones, sizes, n)[0], return_counts=True)
            at = cut(known)
            columns[f"gaps{n}"] = [_pack(np.diff(known[a:b], prepend=_U(0))) for a, b in zip(at[:-1], at[1:], strict=True)]
            columns[f"times{n}"] = [_pack(times[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.table(columns, schema=pa.schema([("block", pa.int32()), ("part", pa.int32()), *((f"{c}{n}", pa.binary()) for n in lengths for c in ("gaps", "times"))]))

    def answer(table: pa.Table) -> pa.Table:
        out = {"block": table.column("block"), "part": table.column("part")}
        for n in lengths:
            asked = [np.cumsum(_unpack(x), dtype=_U) for x in table.column(f"gaps{n}").to_pylist()]
            times = np.concatenate([_unpack(x) for x in table.column(f"times{n}").to_pylist()])
            _, at = np.unique(np.concatenate(asked), return_inverse=True)
            sums = np.bincount(at, weights=times).astype(np.int64)[at] if len(at) else np.zeros(0, dtype=np.int64)
            ends = np.cumsum([len(a) for a in asked])
            out[f"times{n}"] = pa.array([_pack(sums[e - len(a) : e]) for a, e in zip(asked, ends, strict=True)], pa.binary())
            if n == 1:
                out["total"] = pa.array(np.full(len(asked), times.sum(dtype=np.int64)))
        return pa.table(out).select(["block", "part", *(f"times{n}" for n in lengths), "total"])

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        ones, sizes = _words(texts.column("text").to_pylist())
        others = []
        for n in lengths:
            grams, bounds = _grams(ones, sizes, n)
            _, at = np.unique(grams, return_inverse=True)
            known = np.concatenate([np.zeros(0, dtype=_U), *(_unpack(x.as_py()) for x in counts.column(f"times{n}"))]).astype(np.int64)
            times = known[at]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                _, own_at, own = np.unique(at[a:b], return_inverse=True, return_counts=True)
                times[a:b] -= own[own_at]
            others.append(np.split(times, bounds[1:-1]))
        total = sum(counts.column("total").to_pylist())
        found = [log_scores(list(text), total) if len(text[0]) else 0.0 for text in zip(*others, strict=True)]
        return pa.table({"id": texts.column("id"), "n_tokens": pa.array(sizes, pa.int64()), "score": pa.array(found, pa.float64())})

    asked = dealt.applyInArrow(ask, "block int, part int, " + ", ".join(f"gaps{n} binary, times{n} binary" for n in lengths))
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, " + ", ".join(f"times{n} binary" for n in lengths) + ", total long")
    id_type = texts.schema["id"].dataType.simpleString()
    scored = dealt.cogroup(answers.groupBy("block")).applyInArrow(score, f"id {id_type}, n_tokens long, score double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", F.col("score").alias("log10_score"),
        F.when(F.col("n_tokens") > 0, F.col("score") / F.col("n_tokens")).alias("mean_score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the other documents predict each document's words."""
    return backoff_scores(spark.read.parquet(f"{base_dir}/documents.parquet"))
