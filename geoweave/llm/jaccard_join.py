"""Exact Jaccard similarity join of documents on word shingles, by universe partitioning.

Two sets of similar size whose Jaccard similarity reaches the limit differ in few elements. Documents
that share a key become candidates, and candidates are compared exactly.

With all shingles in one order, rare ones first, two linked sets share one among the first quarter of
each. So the keys of most documents are their first shingles, as far as these are rare. A document whose
first quarter also has common shingles meets others of its kind by segments: all possible shingles are dealt
by hash into segments, more than a pair may have differences, so the pair must agree on at least one whole segment.

Sizes fall into bands that double; a document meets those of its own band and, if its partners can
be that large, of the next. Which segment keys a document puts in the index depends on what they cost:

1. Each segment's content is a key, unless all its shingles are common ones, whose keys would bring
   together documents that share little else. A document with enough such keys to be sure of a
   common one needs no others.
2. Where common shingles leave too few, larger segments are also indexed with each one of their
   shingles left out. A pair may then differ by one in a segment and still meet, so each segment
   counts twice.
3. Documents made almost wholly of common shingles are indexed by their rarest single shingles.

A pair is missed by one level only if both documents need the next, where both appear. One more key
stands for the whole set, so that equal documents always meet.

Each document is first compared with the first one of every key. That gathers most groups; only keys
whose documents are still in several groups need more comparisons, between groups that are near.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm import shared, words
from geoweave.operators.components import connected_components

SHINGLE_WORDS = 5
#: Documents link at this similarity, in percent, and above.
PERCENT = 75
#: A shingle is common when at least this share of all documents has it, and at least so many.
COMMON_SHARE, COMMON_LEAST = 0.0003, 8
#: Shingles counted together when looking for common ones, and how many documents among those must have one.
COUNTED_LEAST = 3
COUNTED = 4_000_000
#: Sketches compared together: at most so many bytes (or one sketch) and documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 18, 1024
#: Groups that share a key are paired as rows up to this number; more are compared where they meet.
FEW_GROUPS = 24

_U = np.uint64
_SALT = [words.mix(np.arange(64, dtype=_U) * _U(2654435761) + _U(level)) for level in range(5)]


def differences(a, b):
    """The most elements in which two linked sets of these sizes differ (numbers, arrays or columns)."""
    found = (a + b) * (100 - PERCENT)
    return F.floor(found / (100 + PERCENT) + 1e-9) if isinstance(found, Column) else found // (100 + PERCENT)


def segments(shingles: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each non-empty one of ``2 ** bits`` segments begins in a sorted set, and its number."""
    number = shingles >> _U(64 - bits) if bits else np.zeros(len(shingles), dtype=_U)
    starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    return starts, number[starts]


def keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Index keys of a sorted set; ``counts`` has how common each shingle is, 0 for most.

    The lowest bit of a key tells that it stands for common shingles only.
    """
    size, rare = len(shingles), counts == 0
    own = (size - 1).bit_length()
    most = 100 * size // PERCENT
    mixed = words.mix(shingles)
    band, out = 0, []

    def add(content: np.ndarray, number: np.ndarray | int, level: int, common: np.ndarray | int = 0) -> np.ndarray:
        key = words.mix(content + words.mix(np.asarray(number, dtype=_U)) + _SALT[level][band])
        return key & ~_U(1) | np.asarray(common, dtype=_U)

    out.append(add(mixed.sum(keepdims=True), 0, 3))
    # A linked set lacks at most a quarter of this one, so it has one of the first shingles.
    first = (100 - PERCENT) * size // 100 + 1
    # These are sorted by hash, which is the common order.
    out.append(add(mixed[rare][:first], 0, 4))
    if len(out[-1]) == first:
        return np.concatenate(out)
    for band in range(own, own + 1 + (most > 1 << own)):
        spare = differences(size, min(most, 1 << band))
        starts, number = segments(shingles, max(band - 1, 0))
        useful = np.add.reduceat(rare, starts, dtype=np.int64) > 0
        found = add(np.add.reduceat(mixed, starts), number, 0)[useful]
        if len(found) > spare:
            # Under one order of all keys, the first few of each document suffice.
            out.append(np.partition(found, spare)[: spare + 1])
            continue
        out.append(found)
        starts, number = segments(shingles, max(band - 2, 0))
        each = np.repeat(np.arange(len(starts)), np.diff([*starts, size]))
        rares, content = np.add.reduceat(rare, starts, dtype=np.int64), np.add.reduceat(mixed, starts)
        without = rares[each] - rare > 0
        out.append(add(content, number, 1)[rares > 0])
        out.append(add(content[each] - mixed, number[each], 1)[without])
        if np.minimum(rares, 2).sum() <= spare:
            rarest = np.lexsort((shingles, counts))[: spare + 1]
            out.append(add(mixed[rarest], 0, 2, counts[rarest] > 0))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> bytes:
    """A byte for each segment of the set's own band; equal segments have equal bytes."""
    bits = (len(shingles) - 1).bit_length()
    starts, number = segments(shingles, bits)
    out = np.zeros(1 << bits, dtype=np.uint8)
    out[number.astype(np.int64)] = np.add.reduceat(words.mix(shingles), starts).astype(np.uint8)
    return out.tobytes()


def sketches_differ(a: bytes, b: bytes, most: int | None = None) -> int:
    """In how many segments two sketches differ: never more than their sets differ in elements.

    Neighbouring segments are added up until both sketches have equally many, and no more than ``most``.
    """
    length = min(len(a), len(b), most or len(a))
    x, y = (_folded(np.frombuffer(s, dtype=np.uint8), length) for s in (a, b))
    return int(np.count_nonzero(x != y))


def signature(sketch: bytes) -> bytes:
    """The lowest bit of each segment's byte: an eighth of a sketch, in which about half of its differences show."""
    return np.packbits(np.frombuffer(sketch, dtype=np.uint8) & 1, bitorder="little").tobytes()


def signatures_differ(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """In how many bits the signatures of sets of these sizes differ: never more than the sets in elements."""
    x, y = (np.unpackbits(np.frombuffer(s, dtype=np.uint8), count=1 << (n - 1).bit_length(), bitorder="little") for s, n in ((a, size_a), (b, size_b)))
    length = min(len(x), len(y))
    return int(np.count_nonzero((_folded(x, length) ^ _folded(y, length)) & 1))


def _shorter(signature: np.ndarray, segments: int, length: int) -> np.ndarray:
    """The signature of a sketch that is folded from ``segments`` to ``length``."""
    if length == segments:
        return signature
    return np.packbits(_folded(np.unpackbits(signature, count=segments, bitorder="little"), length) & 1, bitorder="little")


def _folded(sketches: np.ndarray, length: int) -> np.ndarray:
    if sketches.shape[-1] == length:
        return sketches
    return sketches.reshape(*sketches.shape[:-1], length, -1).sum(axis=-1, dtype=np.uint8)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        ids = batch.column("id").to_pylist()
        # Only one group's texts are copied at a time.
        for first, texts in words.in_groups(text.as_py() for text in batch.column("text")):
            yield from zip(ids[first:], words.shingle_sets(texts, SHINGLE_WORDS), strict=False)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common shingles, and about how many documents have each.

    All documents are counted, a few thousand together; what is rare among those is dropped early.
    There are at most (mean set size / ``COMMON_SHARE``) common shingles, however many documents.
    """
    schema = pa.schema([("shingle", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One buffer takes all sets in turn; it grows only for a text that is longer than usual.
        held, size, documents = np.empty(COUNTED + COUNTED // 64, dtype=_U), 0, 0

        def often() -> pa.RecordBatch:
            more = max(COUNTED_LEAST, math.ceil(COMMON_SHARE * documents / 2)) - 1
            found = held[:size]
            found.sort()
            # Most shingles are rare. Only those that come again so many places further on are counted.
            found, n = np.unique(found[: max(size - more, 0)][found[more:] == found[: max(size - more, 0)]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n + more)], schema=schema)

        for _, shingles in _sets(batches):
            end = size + len(shingles)
            if end > len(held):
                held = np.concatenate([held[:size], np.empty(len(shingles), dtype=_U)])
            held[size:end] = shingles
            size, documents = end, documents + 1
            if size >= COUNTED:
                yield often()
                size = documents = 0
        if documents:
            yield often()

    least = max(COMMON_LEAST, COMMON_SHARE * texts.select("id").count())
    found = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    shingles = found.column("shingle").to_numpy().view(_U)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def _index(texts: DataFrame, common) -> DataFrame:
    """``key, id`` for every index key of every document with an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0

        def rows() -> pa.RecordBatch:
            ids = np.repeat([i for i, _ in out], [len(k) for _, k in out])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([k for _, k in out]).view(np.int64)), pa.array(ids, pa.int64())], names=["key", "id"])

        for i, shingles in _sets(batches):
            if len(shingles):
                out.append((i, keys(shingles, _counts(shingles, common.value))))
                size += len(out[-1][1])
            if size >= 500_000:
                yield rows()
                out, size = [], 0
        if out:
            yield rows()

    return texts.where("id is not null").mapInArrow(run, "key long, id long")


def _counts(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    known, n = common
    if not len(known):
        return np.zeros(len(shingles), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, n[at], 0)


def _profiles(texts: DataFrame, common) -> DataFrame:
    """Per row: ``id``, set size ``n``, how many of them are ``rare``, a ``digest`` of the set, its ``sketch`` and that one's ``signature``."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("rare", pa.int64()), ("digest", pa.binary()), ("sketch", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for i, s in _sets(batches):
            rare = int(np.count_nonzero(_counts(s, common.value) == 0))
            made = sketch(s) if len(s) else b""
            rows.append((i, len(s), rare, hashlib.blake2b(s.tobytes(), digest_size=16).digest(), made, signature(made)))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return texts.mapInArrow(run, "id long, n long, rare long, digest binary, sketch binary, signature binary")


def _shingle_arrays(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, s in _sets(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([s.view(np.int64)], pa.list_(pa.int64()))], names=["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles array<long>")


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{c}_{name}") for c in df.columns))


def _comparable(n_a: Column, n_b: Column) -> Column:
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b))


def _only(rows: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    """Those of the long ``rows`` whose ``id`` is among ``ids``.

    A stored table of ids has a known size: while it is small, Spark sends it to the rows, so that only those found are shuffled later.
    """
    return rows.join(shared.stored(ids.select("id").distinct(), "ids", folder), "id", "left_semi")


def _links(pairs: DataFrame, profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Stores those of the distinct candidate ``pairs`` (``id_a, id_b``) that are similar enough."""
    with shared.passing_folder(pairs.sparkSession, "comparisons") as folder:
        return shared.stored(_similar(pairs, profiles, texts, folder), "links")


def _similar(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The similar ones of the candidate ``pairs``; what is found on the way goes to ``folder``.

    Most candidates are told apart by their sizes and short signatures. Only what is left is compared by
    sketches, and only what is left of that by whole sets.
    """
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("equal", "signature_a", "signature_b", "n_a", "n_b", "spare"))
            keep = [same or signatures_differ(x, y, m, n) <= most for same, x, y, m, n, most in zip(*columns, strict=True)]
            yield batch.select(["id_a", "id_b", "equal", "spare"]).filter(pa.array(keep, pa.bool_()))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(*(batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "spare")), strict=True)
            keep = [sketches_differ(x, y) <= most for x, y, most in sketches]
            yield batch.select(["id_a", "id_b"]).filter(pa.array(keep, pa.bool_()))

    # Rows are short, as there are many: of the digest, 64 bits and the signature will do.
    equal = F.expr("digest_a = digest_b and n_a = n_b and signature_a = signature_b")
    short = profiles.select("id", F.col("n").cast("int").alias("n"), F.xxhash64("digest").alias("digest"), "signature")
    likely = shared.stored(
        pairs.join(_side(short, "a"), "id_a").join(_side(short, "b"), "id_b")
        .where(_comparable(F.col("n_a"), F.col("n_b")))
        .select("id_a", "id_b", equal.alias("equal"), differences(F.col("n_a"), F.col("n_b")).alias("spare"), "n_a", "n_b", "signature_a", "signature_b")
        .mapInArrow(alike, "id_a long, id_b long, equal boolean, spare long"),
        "likely-pairs", folder,
    )
    open_ids = likely.where("not equal").select(F.explode(F.array("id_a", "id_b")).alias("id"))
    sketches = _only(profiles.select("id", "sketch"), open_ids, folder)
    near = (
        likely.where("not equal").join(_side(sketches, "a"), "id_a").join(_side(sketches, "b"), "id_b")
        .select("id_a", "id_b", "sketch_a", "sketch_b", "spare").mapInArrow(close, "id_a long, id_b long")
    )
    open_pairs = shared.stored(near, "near-pairs", folder)
    ids = open_pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    sets = shared.stored(_shingle_arrays(texts.join(ids, "id", "left_semi")), "shingle-sets", folder)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    exact = open_pairs.join(_side(sets, "a"), "id_a").join(_side(sets, "b"), "id_b").where(100 * both >= PERCENT * union)
    return likely.where("equal").select("id_a", "id_b").unionByName(exact.select("id_a", "id_b"))


def _components(links: DataFrame) -> DataFrame:
    """``id, component`` of every document that has a link."""
    edges = links.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    return connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), edges)


def _balls(wanted: DataFrame, placed: DataFrame, profiles: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Each of the ``wanted`` components as a ball around its first document, and the ``centre``, that document's sketch.

    No member differs from the centre in more than ``far`` segments. A ball has the centre's ``signature``, folded to the fewest ``segments`` of a member.
    """
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = zip(batch.column("sketch").to_pylist(), batch.column("centre").to_pylist(), strict=True)
            far = pa.array([sketches_differ(a, b) for a, b in sketches], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "n", "segments")), far], names=["component", "n", "segments", "far"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = pa.array([signature(c) for c in batch.column("centre").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), short], names=[*own, "signature"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("signature", "length", "segments")), strict=True)
            short = pa.array([_shorter(np.frombuffer(s, dtype=np.uint8), a, b).tobytes() for s, a, b in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), short], names=[*names, "signature"])

    names, own = ["component", "most", "segments", "far", "members"], ["component", "most", "segments", "members", "length"]
    sketches = profiles.where("n > 0").select("id", "n", "sketch")
    sizes = F.max("n").alias("most"), F.min(F.length("sketch")).cast("long").alias("segments"), F.count("*").alias("members")
    first = _only(sketches, wanted.select(F.col("component").alias("id")), folder)
    centres = shared.stored(first.groupBy(F.col("id").alias("component")).agg(F.min("sketch").alias("centre"), *sizes).withColumn("length", F.length("centre").cast("long")), "centres", folder)
    # Most components are a single document, which is the centre.
    grown = placed.where("id <> component").select("component").union(centres.where("members > 1").select("component")).distinct()
    many = _only(centres.select(F.col("component").alias("id"), "centre"), grown.select(F.col("component").alias("id")), folder).withColumnRenamed("id", "component")
    members = placed.select("id", "component").join(many, "component", "left_semi")
    far = (
        members.join(many, "component").join(_only(sketches, members, folder), "id")
        .select("component", "n", F.length("sketch").cast("long").alias("segments"), "sketch", "centre")
        .mapInArrow(reach, "component long, n long, segments long, far long")
        .groupBy("component").agg(F.max("n").alias("most"), F.min("segments").alias("segments"), F.max("far").alias("far"), F.count("*").alias("members"))
    )
    alone = centres.select(*own, "centre").mapInArrow(sign, ", ".join(f"{c} long" for c in own) + ", signature binary")
    balls = alone.withColumn("far", F.lit(0).cast("long")).join(_side(far, "all").withColumnRenamed("component_all", "component"), "component", "left")
    balls = balls.select("component", *(F.coalesce(f"{c}_all", c).alias(c) for c in names[1:]), "length", "signature")
    return shared.stored(balls.mapInArrow(fold, ", ".join(f"{c} long" for c in names) + ", signature binary"), "balls", folder), centres.select("component", "centre")


def _near(pairs: DataFrame, crowds: DataFrame, balls: DataFrame, centres: DataFrame, folder: str) -> DataFrame:
    """Those pairs of components that may hold a link: ``home``, the larger one, and ``guest``.

    Numbers of differing segments obey the triangle inequality. So two ``balls`` too far apart have no
    similar members. Signatures tell most of them apart: for the distinct ``pairs``, and for all that share a key in ``crowds``.
    """
    def unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("signature_a", "signature_b", "segments_a", "segments_b", "spare"))
            keep = [signatures_differ(*row) <= spare for *row, spare in zip(*columns, strict=True)]
            yield batch.select(["component_a", "component_b"]).filter(pa.array(keep, pa.bool_()))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, most, spare = (batch.column(c).to_pylist() for c in ("centre_a", "centre_b", "segments", "spare"))
            keep = [sketches_differ(*row) <= limit for *row, limit in zip(a, b, most, spare, strict=True)]
            yield batch.select(["home", "guest"]).filter(pa.array(keep, pa.bool_()))

    spare = (F.col("far_a") + F.col("far_b") + differences(F.col("most_a"), F.col("most_b"))).alias("spare")
    short = balls.select("component", "most", "segments", "far", "signature")
    likely = (
        pairs.join(_side(short, "a"), "component_a").join(_side(short, "b"), "component_b")
        .select("component_a", "component_b", "signature_a", "signature_b", "segments_a", "segments_b", spare)
        .mapInArrow(unlike, "component_a long, component_b long")
    )
    crowded = (
        crowds.join(short.drop("most"), "component").repartition("key").sortWithinPartitions("key", "segments")
        .select("key", "component", "least", "most", "rare", "segments", "far", "signature")
        .mapInArrow(_meeting, "component_a long, component_b long")
    )
    likely = shared.stored(likely.unionByName(crowded).distinct(), "likely-components", folder)
    ids = likely.select(F.explode(F.array("component_a", "component_b")).alias("id"))
    full = balls.drop("signature").join(_only(centres.withColumnRenamed("component", "id"), ids, folder).withColumnRenamed("id", "component"), "component")
    return (
        likely.join(_side(full, "a"), "component_a").join(_side(full, "b"), "component_b")
        .withColumn("larger", F.col("members_a") >= F.col("members_b"))
        .select(F.expr("if(larger, component_a, component_b)").alias("home"), F.expr("if(larger, component_b, component_a)").alias("guest"),
                "centre_a", "centre_b", F.least("segments_a", "segments_b").alias("segments"), spare)
        .mapInArrow(meet, "home long, guest long")
    )


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of components near enough for a link, among those with the same key; rows come by key and number of segments.

    Each row is compared with those of its key before it, so only near pairs become rows.
    """
    key, held = None, {}

    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
        nonlocal key, held
        numbers = zip(*(batch.column(c).to_pylist() for c in ("key", "segments", "signature")), strict=True)
        facts = np.column_stack([batch.column(c).to_numpy() for c in ("component", "least", "most", "rare", "far")])
        for (k, length, short), fact in zip(numbers, facts, strict=True):
            if k != key:
                key, held = k, {}
            own, (component, least, most, rare, far) = np.frombuffer(short, dtype=np.uint8), fact
            for other, group in held.items():
                if 100 * group.most < PERCENT * least or 100 * most < PERCENT * group.least:
                    continue
                rows, folded = group.numbers[: group.size], _shorter(own, length, other)
                limit = differences(rows[:, 2], most)
                near = (100 * rows[:, 2] >= PERCENT * least) & (100 * most >= PERCENT * rows[:, 1])
                if k % 2:
                    # Sets that have only common shingles in common differ in all their rare ones.
                    near &= rows[:, 3] + rare <= limit
                near &= np.bitwise_count(group.bits[: group.size] ^ folded).sum(axis=1, dtype=np.int64) <= limit + rows[:, 4] + far
                if near.any():
                    yield rows[near, 0], component
            held.setdefault(length, _Rows(len(own))).add(fact, own)

    for batch in batches:
        pairs = list(found(batch))
        if pairs:
            a, b = np.concatenate([x for x, _ in pairs]), np.repeat([y for _, y in pairs], [len(x) for x, _ in pairs])
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["component_a", "component_b"])


class _Rows:
    """Numbers and signatures of components, in arrays that double when they are full; the least and greatest set size."""

    def __init__(self, width: int):
        self.size, self.least, self.most = 0, np.iinfo(np.int64).max // 100, 0
        self.numbers, self.bits = np.zeros((32, 5), dtype=np.int64), np.zeros((32, width), dtype=np.uint8)

    def add(self, numbers: np.ndarray, bits: np.ndarray) -> None:
        if self.size == len(self.bits):
            self.numbers, self.bits = (np.concatenate([x, np.zeros_like(x)]) for x in (self.numbers, self.bits))
        self.numbers[self.size], self.bits[self.size] = numbers, bits
        self.size, self.least, self.most = self.size + 1, min(self.least, int(numbers[1])), max(self.most, int(numbers[2]))


def _blocks(members: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Packs the sketches of ``members`` (``home, id``) into blocks of one home and one sketch length."""
    schema = pa.schema([("home", pa.int64()), ("segments", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("sketches", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kind = [], None

        def block() -> pa.RecordBatch:
            ids, sizes, sketches = zip(*held, strict=True)
            columns = ([kind[0]], [kind[1]], [ids], [sizes], [b"".join(sketches)])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

        for batch in batches:
            for home, i, n, sketch in zip(*(batch.column(c).to_pylist() for c in ("home", "id", "n", "sketch")), strict=True):
                if held and (kind != (home, len(sketch)) or len(held) >= min(BLOCK_DOCUMENTS, BLOCK_BYTES // len(sketch))):
                    yield block()
                    held = []
                kind = home, len(sketch)
                held.append((i, n, sketch))
        if held:
            yield block()

    return (
        members.join(_only(profiles.where("n > 0").select("id", "n", "sketch"), members, folder), "id")
        .repartition("home", F.pmod("id", F.lit(16))).sortWithinPartitions("home", F.length("sketch"))
        .select("home", "id", "n", "sketch")
        .mapInArrow(pack, "home long, segments long, ids array<long>, sizes array<long>, sketches binary")
    )


def _close_members(near: DataFrame, placed: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Pairs of documents from ``near`` components whose sketches differ no more than a link allows.

    Whole blocks of sketches are joined and compared, so that only close pairs become rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = ([np.array(row[f"{c}_{x}"]) for x in "ab"] for c in ("ids", "sizes"))
                length = min(row["segments_a"], row["segments_b"])
                x, y = (_folded(np.frombuffer(row[f"sketches_{s}"], dtype=np.uint8).reshape(len(i), -1), length) for s, i in zip("ab", ids, strict=True))
                for k, sketch in enumerate(y):
                    n = sizes[1][k]
                    alike = 100 * np.minimum(sizes[0], n) >= PERCENT * np.maximum(sizes[0], n)
                    found = ids[0][alike & (np.count_nonzero(x != sketch, axis=1) <= differences(sizes[0], n))]
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(np.full(len(found), ids[1][k]), pa.int64())], names=["id_a", "id_b"])

    members = placed.select("component", "id")
    homes = _blocks(near.select("home").distinct().join(members.withColumnRenamed("component", "home"), "home"), profiles, folder)
    guests = _blocks(near.join(members.withColumnRenamed("component", "guest"), "guest").select("home", "id"), profiles, folder)
    a, b = (_side(shared.stored(df, "blocks", folder), x).withColumnRenamed(f"home_{x}", "home") for df, x in ((homes, "a"), (guests, "b")))
    # Sets of comparable size have sketches of equal length, or one is twice as long.
    lengths = (F.col("segments_a") <= 2 * F.col("segments_b")) & (F.col("segments_b") <= 2 * F.col("segments_a"))
    return a.join(b, "home").where(lengths).mapInArrow(compare, "id_a long, id_b long").distinct()


def _between(members: DataFrame, profiles: DataFrame, components: DataFrame, folder: str) -> DataFrame:
    """Pairs of documents that may be linked though they have no component in common yet.

    Of documents with equal sets only the first counts. Components that share a key are compared
    before their members are. Tables on the way go to ``folder``.
    """
    first = profiles.where("n > 0 and id is not null").groupBy("digest", "n", "rare").agg(F.min("id").alias("id")).drop("digest")
    placed = shared.stored(
        first.join(components, "id", "left").select("id", "n", "rare", F.coalesce("component", "id").alias("component")), "placed", folder,
    )
    grouped = (
        members.join(placed, "id").repartition("key").groupBy("key", "component")
        .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.min("rare").alias("rare"))
    )
    by_key = Window.partitionBy("key")
    mixed = shared.stored(
        grouped.withColumn("groups", F.count("*").over(by_key)).where("groups > 1"), "mixed-keys", folder,
    )
    # Sets that have only common shingles in common differ in all their rare ones.
    alike = (F.col("key") % 2 == 0) | (F.col("rare_a") + F.col("rare_b") <= differences(F.col("most_a"), F.col("most_b")))
    sizes = (100 * F.col("most_a") >= PERCENT * F.col("least_b")) & (100 * F.col("most_b") >= PERCENT * F.col("least_a"))
    few = mixed.where(F.col("groups") <= FEW_GROUPS)
    a, b = (_side(few, x).withColumnRenamed(f"key_{x}", "key") for x in "ab")
    pairs = a.join(b, "key").where((F.col("component_a") < F.col("component_b")) & sizes & alike).select("component_a", "component_b").distinct()
    balls, centres = _balls(mixed.select("component").distinct(), placed, profiles, folder)
    near = shared.stored(_near(pairs, mixed.where(F.col("groups") > FEW_GROUPS), balls, centres, folder), "near-components", folder)
    return _close_members(near, placed, profiles, folder)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    A document's set has its distinct runs of five words (its whole word sequence if shorter), with
    A to Z lower-cased. Documents whose sets reach a Jaccard similarity of 0.75 are linked, and
    ``component_id`` is the smallest id reachable by links. Texts that are NULL or have no words link
    with nothing; a row without an id has no component. Rows that repeat an id count as one document:
    a link of any of them is a link of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(texts))
    profiles = shared.stored(_profiles(texts, common), "profiles")
    in_order = Window.partitionBy("key").orderBy("id")
    # The first document of a key, known without holding the key's group.
    first = F.first("id").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    followers = shared.stored(_index(texts, common).withColumn("first", first).where("first < id"), "keys")
    stars = followers.select(F.col("first").alias("id_a"), F.col("id").alias("id_b")).distinct()
    links = _links(stars, profiles, texts)
    members = followers.select("key", "id").unionByName(followers.select("key", F.col("first").alias("id")).distinct())
    with shared.passing_folder(spark, "components") as folder:
        more = _links(_between(members, profiles, _components(links), folder), profiles, texts)
    components = _components(links.unionByName(more))
    return profiles.select("id", "n").join(components, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
