"""Mixes documents so that the tokens of each domain meet target weights.

A classifier trained on the labelled table gives every document a probability for each domain, so a
document can count towards several. Non-negative rates (how often each document is used) are then
fitted by least squares: they are as near to one as rates can be with which the expected tokens of every
domain meet their targets.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm import shared, words

#: Labelled documents a domain that the classifier learns from at most.
SAMPLE_ROWS = 2000
#: Parts in which a domain's labelled documents are ranked first.
SAMPLE_PARTS = 64
#: Words are told apart by so many bits of their hash.
WORD_BITS = 16
#: Share of each domain's tokens in the mixed documents, relative to their tokens before.
DOCUMENT_TARGETS = {"good": 1.0, "poor": 0.4, "toxic": 0.1}
#: The fit ends when every domain is this near to its target, as a share of it, and gives up after so many steps.
TOLERANCE, MAX_STEPS = 0.002, 60
#: Weight of the multipliers, so small that it only decides where targets contradict each other.
DAMPING = 1e-6
#: Documents with at least this rate are never left out, so that the draw spares text of a domain that keeps its weight.
SURE_RATE = 0.95


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` of labelled documents: toxic ones, else good or poor by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")


@dataclass
class DomainModel:
    """Log-odds of the domains for every word bucket, and before any word is read."""

    domains: list[str]
    weights: np.ndarray  # buckets by domains
    prior: np.ndarray

    def posteriors(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text and the probability of every domain."""
        buckets, bounds = _buckets(texts)
        if not self.domains:
            return np.diff(bounds), np.zeros((len(texts), 0))
        counts, at = np.diff(bounds), np.minimum(bounds[:-1], max(len(buckets) - 1, 0))
        scores = np.tile(self.prior, (len(texts), 1))
        if len(buckets):
            scores += np.where(counts[:, None] > 0, np.add.reduceat(self.weights[buckets], at, axis=0), 0)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return counts, odds / odds.sum(axis=1, keepdims=True)


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = words.word_hashes(texts)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds


def learn_domains(docs: DataFrame, domains: DataFrame) -> DomainModel:
    """A naive Bayes classifier of documents by their words.

    Fitted on a bounded sample: for each domain, the ``SAMPLE_ROWS`` labelled documents that a hash
    of the id puts first. A word counts once a document. ``domains`` has ``doc_id`` and ``domain``.
    """
    order = F.xxhash64("doc_id")
    sample = domains.withColumn("part", F.pmod(order, F.lit(SAMPLE_PARTS)))
    # The first of each part, then of all: no task ranks every row of a large domain.
    for keys in (("domain", "part"), ("domain",)):
        ranked = Window.partitionBy(*keys).orderBy(order, "doc_id")
        sample = sample.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= SAMPLE_ROWS)
    sample = sample.select("doc_id", "domain")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("domain").to_pylist()
            for first, group in words.in_groups(batch.column("text").to_pylist()):
                found, bounds = _buckets(group)
                for name, a, b in zip(names[first:], bounds[:-1], bounds[1:], strict=False):
                    row = seen.setdefault(name, np.zeros((1 << WORD_BITS) + 1, dtype=np.int32))
                    row[np.unique(found[a:b])] += 1
                    row[-1] += 1
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array([r.tobytes() for r in seen.values()], pa.binary())], names=["domain", "counts"])

    totals: dict[str, np.ndarray] = {}
    # The sample is small: a few tasks count it, and each returns one row a domain.
    for row in texts.repartition(8).mapInArrow(count, "domain string, counts binary").collect():
        totals[row.domain] = totals.get(row.domain, 0) + np.frombuffer(row.counts, dtype=np.int32).astype(np.int64)
    names = sorted(totals)
    if not names:
        return DomainModel([], np.zeros((1 << WORD_BITS, 0)), np.zeros(0))
    table = np.array([totals[n] for n in names], dtype=float)
    # A word's count against what the domain's size alone would give; unseen words tell nothing.
    usual = table[:, -1:] * (table[:, :-1].sum(axis=0) / table[:, -1].sum())
    return DomainModel(names, np.log((table[:, :-1] + 0.5) / (usual + 0.5)).T, np.log(table[:, -1] / table[:, -1].sum()))


def domain_posteriors(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the number of ``tokens`` (words) and the list ``p`` of domain probabilities of every row."""
    # A text that is part of the id column goes to Python once.
    part = text_col.removeprefix(f"{id_col}.") if text_col.startswith(f"{id_col}.") else None
    rows = docs.select(id_col) if part else docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    schema = rows.select(id_col).withColumns({"tokens": F.lit(0).cast("long"), "p": F.lit(None).cast("array<double>")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.struct_field(batch.column(id_col), part).cast(pa.binary()) if part else batch.column("_text")
            for first, texts in words.in_groups(text.as_py() for text in column):
                counts, p = model.posteriors(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(first, len(texts)), pa.array(counts, pa.int64()), pa.array(list(p), pa.list_(pa.float64()))], names=schema.names,
                )

    return rows.mapInArrow(run, schema)


def rate(multipliers: np.ndarray) -> Column:
    """The rate of a row with domain probabilities ``p``."""
    return F.greatest(F.lit(0.0), reduce(lambda x, d: x - float(multipliers[d]) * F.col("p")[d], range(len(multipliers)), F.lit(1.0)))


def fit_multipliers(posteriors: DataFrame, targets: Sequence[float]) -> np.ndarray:
    """Multipliers of the domains that give each row of ``tokens`` and ``p`` its ``rate``, a non-negative number.

    The rates bring every domain's expected tokens (sum of rate * tokens * p) to ``targets`` times its tokens at
    rate one, within ``TOLERANCE`` of the target; warns when no non-negative rates are found that do.
    Such rates nearest to one have the form max(0, 1 - sum of m * p) with a multiplier m for each
    domain. Newton steps find the multipliers; each step is one aggregation of all rows to a few
    numbers. Domains with less than one expected token are left alone.
    """
    size = len(targets)
    if not size:
        return np.zeros(0)
    p = [F.col("p")[d] for d in range(size)]

    def measure(multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens of the domains, those that pairs of domains share in used rows, and the sum of squared rates."""
        rated = posteriors.withColumn("_rate", rate(multipliers)).withColumn("_used", F.when(F.col("_rate") > 0, F.col("tokens")).otherwise(0))
        columns = [F.col("_rate") * F.col("tokens") * x for x in p] + [F.col("_used") * x * y for x in p for y in p] + [F.col("_rate") * F.col("_rate") * F.col("tokens")]
        sums = np.array(rated.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in columns)).first(), dtype=float)
        return sums[:size], sums[size:-1].reshape(size, size), sums[-1]

    at = np.zeros(size)
    reached, pairs, squares = measure(at)
    base = reached
    known = base >= 1
    wanted = np.where(known, np.array(targets, dtype=float), 1.0) * base
    near = TOLERANCE * np.maximum(wanted, 0.01 * base)
    weight = DAMPING * np.maximum(base, 1)

    def cost(multipliers: np.ndarray, squares: float) -> float:
        return squares / 2 + wanted @ multipliers + weight @ multipliers**2 / 2

    for _ in range(MAX_STEPS):
        slope = np.where(known, reached - wanted - weight * at, 0.0)
        if (np.abs(slope) <= near / 4)[known].all():
            break
        move = np.where(known, np.linalg.solve(pairs * np.outer(known, known) + np.diag(weight), slope), 0.0)
        length, before = 1.0, cost(at, squares)
        while True:
            reached, pairs, squares = measure(at + length * move)
            if cost(at + length * move, squares) <= before - 1e-4 * length * (slope @ move) or length < 1e-3:
                break
            length /= 2
        at = at + length * move
    missed = known & (np.abs(reached - wanted) > near)
    if missed.any():
        found = ", ".join(f"{reached[d] / base[d]:.3f} instead of {targets[d]:.3f}" for d in np.flatnonzero(missed))
        warnings.warn(f"no rates found that meet all target weights: {found}", stacklevel=2)
    return at


def fit_rates(posteriors: DataFrame, targets: Sequence[float]) -> DataFrame:
    """Adds the ``rate`` that meets the targets, see ``fit_multipliers``."""
    return posteriors.withColumn("rate", rate(fit_multipliers(posteriors, targets)))


def mix_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``tokens``, ``domain`` (the likeliest), its probability and ``rate`` of every document.

    ``targets`` has the wanted tokens of each domain relative to those before; domains without a
    target keep theirs. NULL and empty texts have no tokens and get the rate of their probabilities.
    Without any labelled document every rate is one and the domain NULL.
    """
    model = learn_domains(docs, domains)
    posteriors = shared.stored(domain_posteriors(docs, model), "posteriors")
    rated = fit_rates(posteriors, [targets.get(d, 1.0) for d in model.domains])
    likeliest = F.array_max("p")
    names = F.array(*(F.lit(d) for d in model.domains)).cast("array<string>")
    place = F.array_position("p", likeliest).cast("int")
    return rated.select("doc_id", "tokens", F.when(F.size("p") > 0, F.get(names, place - 1)).alias("domain"), likeliest.alias("probability"), "rate")


def copies(id_col: Column, rate: Column) -> Column:
    """How often a document is used: its rate, rounded up with the probability of the remainder.

    Rates from ``SURE_RATE`` to one count as one, which adds at most a twentieth to such documents'
    tokens. The draw is a hash of the id, so a rerun chooses alike.
    """
    draw = F.pmod(F.xxhash64(id_col, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    return F.when(rate.between(SURE_RATE, 1), 1).otherwise(drawn).cast("int")


def mixed(docs: DataFrame, domains: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with every row as often as the target weights ask, so some go and some repeat.

    Rows without an id stay once. A row's rate follows from its own probabilities, which are found anew
    where the row lies, so that no text is shuffled.
    """
    model = learn_domains(docs, domains)
    posteriors = shared.stored(domain_posteriors(docs, model), "posteriors")
    multipliers = fit_multipliers(posteriors, [targets.get(d, 1.0) for d in model.domains])
    rows = domain_posteriors(docs.select(F.struct(*docs.columns).alias("row")), model, "row", "row.text")
    times = F.when(F.col("row.doc_id").isNull(), 1).otherwise(copies(F.col("row.doc_id"), rate(multipliers)))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("row.*")


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate of every document that brings good, poor and toxic text to their target weights."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_rates(docs, label_domains(spark.read.parquet(f"{base_dir}/labels.parquet")), DOCUMENT_TARGETS)
