"""Analyses checked against independent computations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.operators.components import connected_components
from geoweave.operators.nearest import nearest
from geoweave.plans import analyses
from geoweave.sources.layers import read_source, to_layer, usable


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    # A long chain (deep labels), a star, isolated nodes and a repeated edge.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 110)] + [(5, 4), (200, 201), (200, 201)]
    nodes = sorted({n for e in edges for n in e} | {300, 301})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert {r.id: r.component for r in got.collect()} == union_find(nodes, edges)


def test_road_networks_match_union_find_over_meeting_pairs(spark, sf001):
    roads = analyses.road_lines(spark, sf001).select("INTEGRATED_ROADS_ID", "geometry", "bbox")
    a = roads.select(F.col("INTEGRATED_ROADS_ID").alias("a"), "geometry", "bbox")
    b = roads.select(F.col("INTEGRATED_ROADS_ID").alias("b"), "geometry", "bbox")
    edges = [(r.a, r.b) for r in SJ.intersects_join(a, b, 1000.0).select("a", "b").collect()]
    nodes = [r[0] for r in roads.select("INTEGRATED_ROADS_ID").collect()]
    want = union_find(nodes, edges)
    got = analyses.road_network_components(spark, sf001).collect()
    assert {r.INTEGRATED_ROADS_ID: r.NETWORK_ID for r in got} == want
    sizes = Counter(want.values())
    assert all(r.NETWORK_SIZE == sizes[r.NETWORK_ID] for r in got)


def test_nearest_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    # Made-up squares and points scattered over 10 km.
    blocks = [(i, f"POLYGON (({x} {y}, {x + 50} {y}, {x + 50} {y + 50}, {x} {y + 50}, {x} {y}))")
              for i, (x, y) in enumerate((rng.uniform(0, 10_000), rng.uniform(0, 10_000)) for _ in range(40))]
    roads = [(1000 + j, f"POINT ({rng.uniform(0, 10_000)} {rng.uniform(0, 10_000)})") for j in range(15)]
    roads.append((2000, roads[0][1]))  # a tie at the same spot: the smaller id wins
    bl = to_layer(spark.createDataFrame(blocks, "bid bigint, GEOMETRY string"))
    rd = to_layer(spark.createDataFrame(roads, "rid bigint, GEOMETRY string"))
    got = {r.bid: (r.NEAREST, r.DISTANCE) for r in nearest(bl, rd, "bid", "rid", start_radius=100.0).collect()}
    pairs = bl.select("bid", F.col("geometry").alias("g")).crossJoin(rd.select("rid", F.col("geometry").alias("h")))
    best = {}
    for r in pairs.select("bid", "rid", G.distance("g", "h").alias("d")).collect():
        if r.bid not in best or (r.d, r.rid) < best[r.bid]:
            best[r.bid] = (r.d, r.rid)
    assert {k: (v[1], pytest.approx(v[0])) for k, v in best.items()} == got


def test_nearest_with_no_roads_gives_null(spark):
    bl = to_layer(spark.createDataFrame([(1, "POINT (0 0)")], "bid bigint, GEOMETRY string"))
    rd = to_layer(spark.createDataFrame([], "rid bigint, GEOMETRY string"))
    assert [tuple(r) for r in nearest(bl, rd, "bid", "rid").collect()] == [(1, None, None)]


def test_covered_share_equals_union_then_intersect(spark, sf001):
    got = {r.FEATURE_ID: r.DEFERRED_HA for r in analyses.woodlot_deferral_coverage(spark, sf001).collect()}
    defer = usable(to_layer(read_source(spark, sf001, "deferrals")))
    region = defer.agg(G.union_agg("geometry").alias("u"))
    wood = usable(to_layer(read_source(spark, sf001, "woodlots"))).dropDuplicates(["FEATURE_ID"])
    # One region row joined to every woodlot: a test-only product of small inputs.
    want = {r.FEATURE_ID: (r.a or 0.0) / 10_000 for r in wood.crossJoin(region).select(
        "FEATURE_ID", G.overlap_area("geometry", "u").alias("a")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6) for k in want)


def test_disturbance_never_exceeds_watershed(spark, sf001):
    rows = analyses.watershed_harvest_disturbance(spark, sf001).collect()
    assert rows and all(0 <= r.HARVESTED_M2 <= r.WSHD_AREA_M2 * (1 + 1e-9) for r in rows)


def test_self_overlaps_match_brute_force(spark, sf001):
    got = {(r.BLOCK_A, r.BLOCK_B): r.OVERLAP_M2 for r in analyses.cut_block_self_overlaps(spark, sf001).collect()}
    blocks = usable(analyses.current_blocks(spark, sf001)).select("VEG_CONSOLIDATED_CUT_BLOCK_ID", "geometry")
    a = blocks.select(F.col("VEG_CONSOLIDATED_CUT_BLOCK_ID").alias("a"), F.col("geometry").alias("g"))
    b = blocks.select(F.col("VEG_CONSOLIDATED_CUT_BLOCK_ID").alias("b"), F.col("geometry").alias("h"))
    pairs = a.crossJoin(b).filter(F.col("a") < F.col("b")).select("a", "b", G.overlap_area("g", "h").alias("ov"))
    want = {(r.a, r.b): r.ov for r in pairs.filter(F.col("ov") > 0).collect()}
    assert got.keys() == want.keys() and len(want) > 0


def test_sample_is_bounded_per_tile_and_repeatable(spark, sf001):
    first = analyses.sample_roads_per_tile(spark, sf001, k=2, seed=3)
    again = analyses.sample_roads_per_tile(spark, sf001, k=2, seed=3)
    assert sorted(r.INTEGRATED_ROADS_ID for r in first.collect()) == sorted(r.INTEGRATED_ROADS_ID for r in again.collect())
    roads = read_source(spark, sf001, "roads").dropDuplicates(["INTEGRATED_ROADS_ID"])
    n = {r.MAP_TILE: r[1] for r in roads.groupBy("MAP_TILE").count().collect()}
    per_tile = Counter(r.MAP_TILE for r in first.collect())
    assert per_tile == Counter({t: min(2, c) for t, c in n.items()})


def test_quantiles_lie_within_rank_bound(spark, sf001):
    got = {r.HARVEST_YEAR: r for r in analyses.approx_cut_block_area_quantiles(spark, sf001).collect()}
    blocks = usable(analyses.current_blocks(spark, sf001))
    areas = defaultdict(list)
    for r in blocks.select("HARVEST_YEAR", (G.area("geometry") / 10_000).alias("ha")).collect():
        areas[r.HARVEST_YEAR].append(r.ha)
    for year, values in areas.items():
        values.sort()
        n = len(values)
        assert got[year].BLOCKS == n
        for p, v in ((0.1, got[year].P10_HA), (0.5, got[year].P50_HA), (0.9, got[year].P90_HA)):
            slack = max(1, math.ceil(0.01 * n))
            target = max(1, math.ceil(p * n))
            window = values[max(0, target - 1 - slack): target + slack]
            assert v in window


def test_block_habitat_share_equals_union_then_intersect(spark, sf001):
    got = {r.VEG_CONSOLIDATED_CUT_BLOCK_ID: r.HABITAT_HA for r in analyses.cut_block_habitat_share(spark, sf001).collect()}
    wha = usable(to_layer(read_source(spark, sf001, "habitat_areas")))
    region = wha.agg(G.union_agg("geometry").alias("u"))
    blocks = usable(analyses.current_blocks(spark, sf001))
    # One region row joined to every block: a test-only product of small inputs.
    want = {r.VEG_CONSOLIDATED_CUT_BLOCK_ID: (r.a or 0.0) / 10_000 for r in blocks.crossJoin(region).select(
        "VEG_CONSOLIDATED_CUT_BLOCK_ID", G.overlap_area("geometry", "u").alias("a")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-6) for k in want)


def test_stream_density_matches_per_order_lengths(spark, sf001):
    dens = {r.WATERSHED_FEATURE_ID: r.STREAM_KM for r in analyses.watershed_stream_density(spark, sf001).collect()}
    per_order = defaultdict(float)
    for r in analyses.stream_length_per_watershed(spark, sf001).collect():
        per_order[r.WATERSHED_FEATURE_ID] += r.LENGTH_KM
    assert all(dens[k] == pytest.approx(per_order.get(k, 0.0)) for k in dens)


def test_components_with_local_prepass_match_union_find(spark):
    edges = [(i, i + 1, i // 5) for i in range(1, 60)] + [(100, j, 0) for j in range(101, 110)] + [(200, 201, 3), (201, 200, 7)]
    nodes = sorted({n for e in edges for n in e[:2]} | {300})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint, cell int"),
        local_key="cell",
    )
    assert {r.id: r.component for r in got.collect()} == union_find(nodes, [e[:2] for e in edges])


def test_cut_block_patches_match_union_find(spark, sf001):
    blocks = usable(analyses.current_blocks(spark, sf001)).select("VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR", "geometry")
    a = blocks.select(F.col("VEG_CONSOLIDATED_CUT_BLOCK_ID").alias("a"), F.col("geometry").alias("g"))
    b = blocks.select(F.col("VEG_CONSOLIDATED_CUT_BLOCK_ID").alias("b"), F.col("geometry").alias("h"))
    # All pairs tested one by one: a test-only product of a few hundred blocks.
    edges = [(r.a, r.b) for r in a.crossJoin(b).filter((F.col("a") < F.col("b")) & G.intersects("g", "h")).collect()]
    ids = [r[0] for r in blocks.select("VEG_CONSOLIDATED_CUT_BLOCK_ID").collect()]
    labels = union_find(ids, edges)
    got = {r.PATCH_ID: r.BLOCKS for r in analyses.cut_block_patches(spark, sf001).collect()}
    assert got == dict(Counter(labels.values()))


def test_road_stream_crossings_match_brute_force(spark, sf001):
    got = analyses.road_stream_crossings(spark, sf001).persist()
    roads = analyses.road_lines(spark, sf001).select("INTEGRATED_ROADS_ID", F.col("geometry").alias("g"))
    streams = analyses.stream_lines(spark, sf001).select("LINEAR_FEATURE_ID", F.col("geometry").alias("h"))
    # Every road against every stream: a test-only product at sf0.01.
    meeting = roads.crossJoin(streams).filter(G.intersects("g", "h")).select("INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID")
    assert {tuple(r) for r in got.select("INTEGRATED_ROADS_ID", "LINEAR_FEATURE_ID").distinct().collect()} == \
        {tuple(r) for r in meeting.collect()}
    sheds = usable(to_layer(read_source(spark, sf001, "watersheds"))).select("WATERSHED_FEATURE_ID", F.col("geometry").alias("w"))
    points = got.select("X", "Y", G.point("X", "Y").alias("p")).distinct()
    owners = points.crossJoin(sheds).filter(G.intersects("p", "w")).groupBy("X", "Y").agg(F.min("WATERSHED_FEATURE_ID").alias("o"))
    want = {(r.X, r.Y): r.o for r in owners.collect()}
    for r in got.select("X", "Y", "WATERSHED_FEATURE_ID").distinct().collect():
        assert want.get((r.X, r.Y)) == r.WATERSHED_FEATURE_ID
    got.unpersist()


def _lines_from_wkt(text):
    """Coordinate lists of a (MULTI)LINESTRING WKT, enough for this test."""
    body = text[text.index("("):].replace("(", " ").replace(")", "|")
    lines = []
    for chunk in body.split("|"):
        pts = [tuple(float(v) for v in p.split()[:2]) for p in chunk.split(",") if p.strip()]
        if len(pts) >= 2:
            lines.append(pts)
    return lines


def _segment_distance(p, a, b):
    ax, ay = a
    dx, dy = b[0] - ax, b[1] - ay
    length2 = dx * dx + dy * dy
    t = 0.0 if length2 == 0 else max(0.0, min(1.0, ((p[0] - ax) * dx + (p[1] - ay) * dy) / length2))
    return math.hypot(ax + t * dx - p[0], ay + t * dy - p[1])


def test_near_length_agrees_with_dense_sampling(spark, sf001):
    out = {r.INTEGRATED_ROADS_ID: r.NEAR_LENGTH_M for r in analyses.roads_near_streams(spark, sf001).collect()}
    roads = analyses.road_lines(spark, sf001).select("INTEGRATED_ROADS_ID", G.as_wkt("geometry").alias("t"))
    sample = {r.INTEGRATED_ROADS_ID: r.t for r in roads.filter(F.col("INTEGRATED_ROADS_ID").isin(sorted(out)[:8])).collect()}
    streams = [s for r in analyses.stream_lines(spark, sf001).select(G.as_wkt("geometry").alias("t")).collect()
               for s in _lines_from_wkt(r.t)]
    segments = [(s[i], s[i + 1]) for s in streams for i in range(len(s) - 1)]
    step = 0.5
    for rid, text in sample.items():
        near, crossings = 0.0, 0
        pts = [p for line in _lines_from_wkt(text) for p in line]
        x0, x1 = min(p[0] for p in pts) - 101, max(p[0] for p in pts) + 101
        y0, y1 = min(p[1] for p in pts) - 101, max(p[1] for p in pts) + 101
        close = [(s, e) for s, e in segments
                 if max(s[0], e[0]) >= x0 and min(s[0], e[0]) <= x1 and max(s[1], e[1]) >= y0 and min(s[1], e[1]) <= y1]
        for line in _lines_from_wkt(text):
            for a, b in zip(line, line[1:]):
                seg_len = math.hypot(b[0] - a[0], b[1] - a[1])
                n = max(1, int(seg_len / step))
                prev = None
                for k in range(n):
                    p = (a[0] + (b[0] - a[0]) * (k + 0.5) / n, a[1] + (b[1] - a[1]) * (k + 0.5) / n)
                    inside = any(_segment_distance(p, s, e) <= 100.0 for s, e in close)
                    near += seg_len / n if inside else 0.0
                    crossings += prev is not None and prev != inside
                    prev = inside
        assert out[rid] == pytest.approx(near, abs=step * (crossings + 2) + 1e-6)
