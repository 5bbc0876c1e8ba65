"""Periodic runs of words: stretches that repeat themselves at least four times in a row.

All runs of a text come from its Lyndon roots. At every word starts a longest Lyndon word under the
order of the words, and one under the reverse order; every run has one of these as its repeated
part. Extending it in both directions as far as the period holds gives the run. How far two places of
the text agree is answered in constant time by suffix trees of the text and of its reversal, built with
Ukkonen's algorithm: it is the depth of the lowest common ancestor of two leaves, which an Euler tour
turns into the least depth between two places of the tour.

Every four consecutive words within a run occur again in the same run. So trees are built for those
stretches of a text only whose four-word shingles all repeat; elsewhere there can be no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
SHINGLE_WORDS = 4


def suffix_tree(text: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's construction. Per node its children by first symbol, and where its edge begins and ends.

    ``text`` ends with a symbol that occurs nowhere else; edges of leaves end at the end of the text.
    """
    size = len(text)
    children: list[dict[int, int]] = [{}]
    begin, end, link = [0], [0], [0]
    node, edge, length, rest = 0, 0, 0, 0
    for i, symbol in enumerate(text):
        rest += 1
        inner = 0
        while rest:
            if not length:
                edge = i
            child = children[node].get(text[edge])
            if child is None:
                children[node][text[edge]] = len(children)
                children.append({})
                begin.append(i)
                end.append(size)
                link.append(0)
                if inner:
                    link[inner] = node
                inner = node
            else:
                span = end[child] - begin[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = begin[child] + length
                if text[middle] == symbol:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(children)
                children.append({text[middle]: child, symbol: split + 1})
                children[node][text[edge]] = split
                begin.append(begin[child])
                end.append(middle)
                link.append(0)
                begin[child] = middle
                children.append({})
                begin.append(i)
                end.append(size)
                link.append(0)
                if inner:
                    link[inner] = split
                inner = split
            rest -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - rest + 1
    return children, begin, end


class Extensions:
    """Answers how many symbols two suffixes of a text have in common."""

    def __init__(self, text: list[int]):
        children, begin, end = suffix_tree(text)
        size = len(text)
        order, least = [], []
        lowest = 0
        # Euler tour: of the nodes between two leaves, only the least depth is kept.
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:
                lowest = min(lowest, depth)
                continue
            below = children[node]
            if not below:
                order.append(size - depth)
                least.append(lowest)
                lowest = size
                continue
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                stack.append((-1, depth))
                stack.append((child, depth + end[child] - begin[child]))
        #: Place of every suffix in their sorted order.
        self.rank = np.empty(size, dtype=np.int64)
        self.rank[order] = np.arange(size)
        self.levels = [np.array(least)]
        while 1 << len(self.levels) <= size:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffixes ``a`` and ``b``, which differ."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << int(k))])
        return out


def _next_beyond(rank: list[int]) -> list[int]:
    """Per place the next one with a smaller value, or the end: where the longest Lyndon word ends."""
    out, open_ = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            out[open_.pop()] = i
        open_.append(i)
    return out


def _runs_within(symbols: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, sorted; ``symbols`` are numbers from 1."""
    text = symbols.tolist()
    size = len(text)
    forward, backward = Extensions([*text, 0]), Extensions([*text[::-1], 0])
    rank = forward.rank[:size]
    roots = np.concatenate([_next_beyond(rank.tolist()), _next_beyond((-rank).tolist())])
    start = np.tile(np.arange(size), 2)
    period = roots - start
    after = np.where(roots < size, forward.common(start, roots), 0)
    # The place before start is the reversal's place size - start, and before the root's end size - roots.
    before = np.where(start > 0, backward.common(np.minimum(size - start, size), size - roots), 0)
    found = np.stack([start - before, before + period + after, period], axis=1)
    runs = np.unique(found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)], axis=0)
    # A word that ends with the text may repeat a shorter root: the smallest period counts.
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[smallest]


def _repeating(numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where stretches begin and end whose shingles all occur more than once."""
    count = len(numbers) - SHINGLE_WORDS + 1
    if count < 2:
        return
    shingles = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + count].astype(np.uint64)
    order = np.argsort(shingles)
    same = shingles[order][1:] == shingles[order][:-1]
    again = np.zeros(count + 2, dtype=np.int8)
    again[1 + order[1:][same]] = 1
    again[1 + order[:-1][same]] = 1
    edges = np.diff(again)
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        if b - a + SHINGLE_WORDS - 1 >= LEAST_WORDS:
            yield int(a), int(b) + SHINGLE_WORDS - 1


def word_runs(words: list[bytes]) -> np.ndarray:
    """Rows ``start, length, period`` of all runs among ``words``, sorted by start, then period."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for a, b in _repeating(numbers):
        runs = _runs_within(np.unique(numbers[a:b], return_inverse=True)[1] + 1)
        found.append(runs + [a, 0, 0])
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that stay when each run keeps its first period only."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if len(runs) else words


RUNS = "runs array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame, text: Column | str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, its ``runs``, and its ``collapsed`` text without the repeats.

    Words are separated by ASCII white space and compared as they are. A run is a stretch of at least six
    words with smallest period q and at least 4 * q words that can't be extended; ``runs`` come sorted by
    start, then period. ``collapsed`` keeps each word that lies in no run or in the first period of every
    run that holds it, joined by one space. NULL and empty texts have no runs and an empty ``collapsed``.
    Repeated rows each stay. A task holds one batch of texts and the trees of one stretch of one text.
    """
    rows = docs.select(*keep, (F.col(text) if isinstance(text, str) else text).cast("binary").alias("_words"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), RUNS, "collapsed string"])
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for value in batch.column(batch.num_columns - 1):
                words = (value.as_py() or b"").split()
                found = word_runs(words)
                runs.append([dict(zip(("start", "length", "period"), row, strict=True)) for row in found.tolist()])
                collapsed.append(b" ".join(without_repeats(words, found)).decode())
            columns = [*batch.columns[:-1], pa.array(runs, runs_type), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "runs", "collapsed"])

    return rows.mapInArrow(run, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Summary of ``periodic_runs``: number of runs, the longest one, and digests of the runs and the collapsed text.

    Of runs of equal length the first one counts, then the one with the smallest period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("_longest", longest).select(
        *(c for c in found.columns if c not in ("runs", "collapsed")),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
