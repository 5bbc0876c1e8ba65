"""The grid join equals a brute-force join for any cell size and any input."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoweave import functions as G
from geoweave.operators import spatial_join as SJ
from geoweave.sources.layers import to_layer


def rect(x, y, w, h):
    return f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


rects = st.lists(
    st.tuples(st.integers(-20, 20), st.integers(-20, 20), st.integers(1, 12), st.integers(1, 12)),
    min_size=1,
    max_size=12,
)


def layer(spark, name, shapes):
    rows = [(i, rect(*s)) for i, s in enumerate(shapes)]
    # Odd rows: a repeated row, a NULL shape and an empty shape.
    rows += [rows[0], (100, None), (101, "POLYGON EMPTY")]
    return to_layer(spark.createDataFrame(rows, f"{name} int, GEOMETRY string"))


def brute(left, right, cond_fn):
    """All pairs tested one by one (a cross join, acceptable on test-sized input)."""
    lg = left.withColumnRenamed("geometry", "lg").drop("bbox")
    rg = right.withColumnRenamed("geometry", "rg").drop("bbox")
    return lg.crossJoin(rg).filter(cond_fn(F.col("lg"), F.col("rg")))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rects, b=rects, cell=st.sampled_from([0.7, 3.0, 10.0, 55.0]))
def test_intersects_join_matches_brute_force(spark, a, b, cell):
    left, right = layer(spark, "a", a), layer(spark, "b", b)
    got = Counter((r.a, r.b) for r in SJ.intersects_join(left, right, cell).select("a", "b").collect())
    want = Counter((r.a, r.b) for r in brute(left, right, lambda x, y: G.intersects(x, y).eqNullSafe(F.lit(True))).select("a", "b").collect())
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rects, b=rects, cell=st.sampled_from([2.0, 9.0]), d=st.sampled_from([0.0, 1.5, 6.0]))
def test_distance_join_matches_brute_force(spark, a, b, cell, d):
    left, right = layer(spark, "a", a), layer(spark, "b", b)
    got = Counter((r.a, r.b) for r in SJ.distance_join(left, right, d, cell_size=cell).select("a", "b").collect())
    want = Counter((r.a, r.b) for r in brute(left, right, lambda x, y: G.distance(x, y) <= d).select("a", "b").collect())
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rects, b=rects)
def test_semi_and_left_join_keep_every_input_row(spark, a, b):
    left, right = layer(spark, "a", a), layer(spark, "b", b)
    pairs = brute(left, right, lambda x, y: G.intersects(x, y).eqNullSafe(F.lit(True)))
    matched = {r.a for r in pairs.select("a").collect()}
    all_ids = Counter(r.a for r in left.select("a").collect())
    semi = Counter(r.a for r in SJ.semi_join(left, right, cell_size=4.0).select("a").collect())
    assert semi == Counter({k: v for k, v in all_ids.items() if k in matched})
    lj = SJ.left_join(left, right, "ov", cell_size=4.0).select("a", "b", "ov").collect()
    unmatched = Counter(r.a for r in lj if r.b is None)
    assert unmatched == Counter({k: v for k, v in all_ids.items() if k not in matched})
    assert all(r.ov is None for r in lj if r.b is None)
    assert Counter((r.a, r.b) for r in lj if r.b is not None) == Counter((r.a, r.b) for r in pairs.select("a", "b").collect())


def test_grid_join_plan_has_no_cartesian_product(spark):
    left = layer(spark, "a", [(0, 0, 5, 5)])
    right = layer(spark, "b", [(1, 1, 5, 5)])
    plan = SJ.intersects_join(left, right, 2.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_overlap_is_symmetric_and_bounded(spark):
    shapes = [(0, 0, 10, 10), (5, 5, 10, 10), (10, 0, 3, 3), (40, 40, 2, 2)]
    left, right = layer(spark, "a", shapes), layer(spark, "b", shapes)
    rows = SJ.overlap_join(left, right, "ov", 4.0).select("a", "b", "ov").collect()
    ov = {(r.a, r.b): r.ov for r in rows}
    assert ov[(0, 1)] == ov[(1, 0)] == 25.0
    assert ov[(0, 2)] == 0.0  # touching edge
    assert (0, 3) not in ov


def test_layers_in_different_systems_are_refused(spark):
    import pytest

    left = to_layer(spark.createDataFrame([(1, rect(0, 0, 1, 1))], "a int, GEOMETRY string"), srid=3005)
    right = to_layer(spark.createDataFrame([(1, rect(0, 0, 1, 1))], "b int, GEOMETRY string"), srid=4326)
    with pytest.raises(ValueError):
        SJ.intersects_join(left, right, 1.0)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=rects, b=rects)
def test_large_features_take_the_coarse_grid_and_still_match_brute_force(spark, a, b):
    # With a tiny cell most boxes exceed the per-feature cell limit.
    left, right = layer(spark, "a", a + [(-30, -30, 60, 60)]), layer(spark, "b", b)
    got = Counter((r.a, r.b) for r in SJ.intersects_join(left, right, 0.3, max_cells=256).select("a", "b").collect())
    want = Counter((r.a, r.b) for r in brute(left, right, lambda x, y: G.intersects(x, y).eqNullSafe(F.lit(True))).select("a", "b").collect())
    assert got == want


def test_estimated_cell_size_gives_the_same_pairs(spark):
    shapes_a = [(i % 7 * 9, i // 7 * 9, 5 + i % 3, 4 + i % 5) for i in range(30)]
    shapes_b = [(i % 5 * 11, i // 5 * 8, 9, 3) for i in range(20)]
    left, right = layer(spark, "a", shapes_a), layer(spark, "b", shapes_b)
    cell = SJ.estimate_cell_size(left, right)
    assert cell >= 1.0
    auto = Counter((r.a, r.b) for r in SJ.intersects_join(left, right).select("a", "b").collect())
    fixed = Counter((r.a, r.b) for r in SJ.intersects_join(left, right, 2.0).select("a", "b").collect())
    assert auto == fixed and auto


def test_row_id_path_keeps_repeated_rows(spark, tmp_path):
    from geoweave.sources.layers import read_source

    shapes = [(0, 0, 5, 5), (3, 3, 5, 5), (20, 20, 2, 2), (0, 0, 5, 5)]
    rows = [(i, rect(*s)) for i, s in enumerate(shapes)] + [(0, rect(0, 0, 5, 5)), (9, None), (10, "POLYGON EMPTY")]
    spark.createDataFrame(rows, "a int, GEOMETRY string").coalesce(1).write.parquet(str(tmp_path / "left.parquet"))
    left = to_layer(read_source(spark, str(tmp_path), "left", row_id=True))
    right = layer(spark, "b", [(4, 4, 1, 1), (1, 1, 1, 1)])
    semi = Counter(r.a for r in SJ.semi_join(left, right, cell_size=2.0).select("a").collect())
    assert semi == Counter({0: 2, 1: 1, 3: 1})
    assert "_row_id" in SJ.semi_join(left, right, cell_size=2.0).columns
    near = Counter(r.a for r in SJ.semi_join(left, right, distance=22.0, cell_size=2.0).select("a").collect())
    assert near == Counter({0: 2, 1: 1, 2: 1, 3: 1})
    lj = SJ.left_join(left, right, "ov", cell_size=2.0).select("a", "b").collect()
    assert Counter(r.a for r in lj if r.b is None) == Counter({2: 1, 9: 1, 10: 1})
