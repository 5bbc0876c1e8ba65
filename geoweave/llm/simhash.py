"""Near copies by SimHash fingerprints, found through a perfect error-correcting code.

A document's fingerprint has a bit for each majority among the hashes of its four-word shingles.
Documents whose fingerprints differ in at most four of 64 bits are linked.

The fingerprint is cut into three segments. With four differing bits at most, two of the segments
differ in two bits at most each. Each segment is decoded with the binary Golay code: every 23-bit word
has one or six codewords within distance four, and two words that differ in up to two bits always have
one of them in common. So a pair of segments gives one key for each pair of nearby codewords (28 on
average, 85 for all three pairs), and every link has a key that both fingerprints share. Fingerprints
that share a key are compared exactly. No link is missed and no pair of a group is written twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from re import compile as pattern

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import shared
from geoweave.operators.components import connected_components

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link when they differ in at most so many bits.
MOST_BITS = 4
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23 and dimension 12.
GENERATOR = 0b110001110101
#: Bytes of text whose words are held at a time, and index rows made at a time.
PIECE_BYTES, INDEX_ROWS = 1 << 20, 1 << 12
#: Links thinned out together.
TASK_LINKS = 500_000
#: Groups up to this size are compared pair by pair, larger ones by growing clusters.
SMALL_GROUP = 32

_SPACE = pattern(rb"[ \t-\r]")


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end].lower().split()
        start = end


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    found = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)]
    return np.array(found, dtype=np.uint64)


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    ones, total, held = np.zeros(64, dtype=np.int64), 0, []

    def count(size: int) -> None:
        nonlocal total
        hashes = _hashes(held, size)
        total += len(hashes)
        for a in range(0, len(hashes), PIECE_BYTES // 64):
            part = hashes[a : a + PIECE_BYTES // 64].astype("<u8")
            ones[:] += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)

    for words in _word_lists(text):
        held += words
        if len(held) >= SHINGLE_WORDS:
            count(SHINGLE_WORDS)
            held = held[1 - SHINGLE_WORDS :]
    if held and not total:
        count(len(held))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the errors of weight 0 to 4 that explain it (-1: none)."""
    upper = np.array([_remainder(high << 11) for high in range(1 << 12)])
    errors, found = np.full((1 << 11, 6), -1), np.zeros(1 << 11, dtype=int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            remainder = _remainder(error)
            errors[remainder, found[remainder]] = error
            found[remainder] += 1
    return upper, errors


_UPPER, _ERRORS = _decoder()


def codewords(segments: np.ndarray) -> np.ndarray:
    """Per segment the numbers of the codewords within distance four, six a row; -1 where there are fewer."""
    errors = _ERRORS[segments & 0x7FF ^ _UPPER[segments >> 11]]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def index_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` and their keys. Two that link share a key."""
    unsigned = fingerprints.view(np.uint64)
    near = [codewords((unsigned >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)) for low, width in SEGMENTS]
    at, keys = [], []
    for number, (a, b) in enumerate(combinations(near, 2)):
        a, b = a[:, :, None], b[:, None, :]
        row, i, j = np.nonzero((a >= 0) & (b >= 0))
        at.append(row)
        keys.append(number << 24 | a[row, i, 0] << 12 | b[row, 0, j])
    return np.concatenate(at), np.concatenate(keys)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        for a in range(0, len(values), INDEX_ROWS):
            part = values[a : a + INDEX_ROWS]
            at, keys = index_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[at])], names=["key", "fingerprint"])


def _pairs_in_small(values: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs within groups; ``left`` tells how many of its group follow each value."""
    at, step = np.flatnonzero(left > 0), 1
    while len(at):
        close = np.bitwise_count(values[at] ^ values[at + step]) <= MOST_BITS
        yield values[at[close]], values[at[close] + step]
        step += 1
        at = at[left[at] >= step]


def _tree_of_large(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one group, one fewer than members: each value is reached once."""
    while len(values):
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            value = reached.pop()
            close = np.bitwise_count(values ^ value) <= MOST_BITS
            if close.any():
                yield np.full(int(close.sum()), value), values[close]
                reached.extend(values[close])
                values = values[~close]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows that come sorted by key. A key's fingerprints, 8 bytes each, are held until it ends."""
    def linked(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff([*starts, len(keys)])
        left = np.repeat(starts + sizes, sizes) - np.arange(len(keys)) - 1
        large = sizes > SMALL_GROUP
        left[np.repeat(large, sizes)] = 0
        found = [*_pairs_in_small(values, left)]
        for start, size in zip(starts[large], sizes[large], strict=True):
            found += _tree_of_large(values[start : start + size])
        if found:
            src, dst = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, values = batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        if not len(keys):
            continue
        if held and held[0][0][0] == keys[-1]:
            held.append((keys, values))
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        held.append((keys[:last], values[:last]))
        ended = [np.concatenate(side) for side in zip(*held, strict=True)]
        if len(ended[0]):
            yield from linked(*ended)
        held = [(keys[last:], values[last:])]
    if held:
        yield from linked(*(np.concatenate(side) for side in zip(*held, strict=True)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text or b"") for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "id long, fingerprint long")


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """``src, dst``: links between distinct ``fingerprint`` values that connect all that are connected."""
    keys = distinct.select("fingerprint").mapInArrow(_index, "key long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "src long, dst long").distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those links that connect what earlier ones have not: fewer than there are fingerprints."""
    parent: dict[int, int] = {}

    def root(value: int) -> int:
        while (above := parent.setdefault(value, value)) != value:
            parent[value] = value = parent[above]
        return value

    for batch in batches:
        kept = []
        for src, dst in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist(), strict=True):
            a, b = root(src), root(dst)
            parent[a] = b
            kept.append(a != b)
        yield batch.filter(pa.array(kept, pa.bool_()))


def thinned(links: DataFrame) -> DataFrame:
    """Fewer ``links`` that connect the same: groups of very many copies are linked far more often than need be."""
    tasks = -(-links.count() // TASK_LINKS)
    return links.coalesce(max(tasks, 1)).mapInArrow(_forest, "src long, dst long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id that links reach, the row's own included. Texts without
    words, NULL ones too, have the fingerprint zero and link like any other. Rows that repeat an id or
    a text each stay. A row without an id links with others but gives no ``component_id``, which is
    NULL where no row reached has an id.
    """
    rows = shared.stored(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = shared.stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = shared.stored(thinned(shared.stored(close_fingerprints(distinct), "close-fingerprints")), "fingerprint-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("fingerprint")).distinct()
    components = connected_components(linked, links, "fingerprint")
    members = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(firsts, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
