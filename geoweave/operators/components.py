"""Connected components of a graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every round each node takes
the smallest label among itself and its neighbours, then jumps to its
label's label. Labels only decrease and always name a node of the same
component, so the loop ends with every node labelled by its component's
smallest id, in a number of rounds that grows with the logarithm of the
component diameter in practice. Each round is a few joins and aggregates on
ids; the labels are checkpointed every round to keep lineage short and to
survive lost executors. The only driver work is one count per round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.sources.store import checkpoint_dir


def _local_stars(pdf):
    """Union-find over one group's edges: each node paired with its local component's smallest id."""
    import pandas as pd

    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in zip(pdf["src"].tolist(), pdf["dst"].tolist()):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    pairs = [(n, find(n)) for n in list(parent)]
    pairs = [(n, r) for n, r in pairs if n != r]
    return pd.DataFrame({"src": [p[0] for p in pairs], "dst": [p[1] for p in pairs]}, dtype="int64")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", local_key: str | None = None) -> DataFrame:
    """Labels each node with the smallest node id of its component.

    ``nodes`` has one column ``node`` of distinct ids; ``edges`` has columns
    ``src`` and ``dst`` (either direction, self loops allowed). Returns
    ``node`` and ``component``.

    With ``local_key`` (for example the grid cell where a spatial edge was
    found), edges are first grouped by that key and each group's components
    are found in one task by union-find, leaving one star per local
    component. The global rounds then only have to connect the stars, so a
    long chain of features needs about as many rounds as the number of cells
    it crosses, not the number of features. Groups are bounded by the key's
    extent (one cell), never by the size of a component.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    if local_key is not None:
        from geoweave.functions import register

        register(spark)
        edges = (
            edges.select(F.col("src").cast("long"), F.col("dst").cast("long"), local_key)
            .groupBy(local_key)
            .applyInPandas(_local_stars, "src long, dst long")
        )
    src, dst = (F.col(c).cast("long") for c in ("src", "dst"))
    # Both directions of an edge from one reading, as edges may be costly to find.
    ways = F.array(F.struct(src.alias("a"), dst.alias("b")), F.struct(dst.alias("a"), src.alias("b")))
    both = edges.select(F.inline(ways)).filter(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = nodes.select(F.col(node).cast("long").alias("id"), F.col(node).cast("long").alias("label")).checkpoint()
    rounds = 0
    while True:
        offers = both.join(labels.withColumnRenamed("id", "b"), "b").select(
            F.col("a").alias("id"), "label", F.lit(None).cast("long").alias("old")
        )
        mine = labels.select("id", "label", F.col("label").cast("long").alias("old"))
        merged = mine.unionByName(offers.withColumn("label", F.col("label").cast("long"))).groupBy("id").agg(
            F.min("label").alias("label"), F.max("old").alias("old")
        )
        parent = merged.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "old"
        ).checkpoint()
        changed = jumped.filter(F.col("label") != F.col("old")).count()
        logging.getLogger(__name__).info("component round %d: %d labels changed", rounds, changed)
        rounds += 1
        labels = jumped.select("id", "label")
        if changed == 0:
            break
    id_type = nodes.schema[node].dataType
    return labels.select(F.col("id").cast(id_type).alias(node), F.col("label").cast(id_type).alias("component"))
