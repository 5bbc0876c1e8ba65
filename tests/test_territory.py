"""Every job on a small made-up territory, against results told by counting its grid cells."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import territory as t

from geoweave import functions as G
from geoweave.plans import analyses, habitat, history, land, layer_jobs, woodlot
from geoweave.sources.store import read_table

TAGGED = [(tag, notes, s) for _, tag, notes, s in t.HABITAT if tag in habitat.SELECTED_WHA_TAGS]
CHOSEN = [(i, s) for i, s in t.WATERSHEDS if any(t.meet(s, h) for *_, h in TAGGED)]
HARVESTED = [(i, year, s) for i, year, _, s in t.BLOCKS if year and year >= 2016 and any(t.meet(s, w) for _, w in CHOSEN)]
APPROVED = [(label, s) for _, label, status, s in t.AUTHORITIES if status == "PENDING" and any(t.meet(s, w) for _, w in CHOSEN)]
ROADS = {i: (kind, client, tile, length, s) for i, kind, client, tile, length, s in t.ROADS}
AOI = t.AREAS_OF_INTEREST[0][2]
LOTS = [(label, s) for _, label, status, kind, s in t.WOODLOTS if kind in (865, 866) and status not in (None, "RETIRED") and t.apart(s, AOI) <= 500]
NOW = t.current(t.BLOCKS, 2)


def rows(df):
    """Rows with doubles rounded, as areas come from sums in any order."""
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def areas(df, *columns):
    return rows(df.select(*columns, (G.area("geometry") / 10_000).alias("ha")))


def test_the_case_is_not_trivial():
    assert [i for i, _ in CHOSEN] == [1, 2] and len(HARVESTED) == 4 and len(APPROVED) == 3 and len(LOTS) == 2


def test_extracts(spark, small):
    none = {None: None, "POLYGON EMPTY": None}
    assert areas(habitat.extract_wha(spark, small), "WHA_TAG", "FEATURE_NOTES") == Counter((tag, n, none[s] if s in none else t.ha(s)) for tag, n, s in TAGGED)
    assert areas(habitat.extract_watersheds(spark, small), "WATERSHED_FEATURE_ID") == Counter((i, t.ha(s)) for i, s in CHOSEN)
    assert areas(habitat.extract_harvested(spark, small), "VEG_CONSOLIDATED_CUT_BLOCK_ID", "HARVEST_YEAR") == Counter((i, y, t.ha(s)) for i, y, s in HARVESTED)
    assert areas(habitat.extract_approved(spark, small), "MAP_LABEL") == Counter((label, t.ha(s)) for label, s in APPROVED)
    streams = habitat.extract_streams(spark, small).select("LINEAR_FEATURE_ID", G.length("geometry"))
    assert rows(streams) == Counter((i, 1000 * t.km(s)) for i, _, s in t.STREAMS if any(t.meet(s, w) for _, w in CHOSEN))


def pairs(blocks, zones):
    return Counter({(*b, *z, t.ha(s), t.ha(h), t.overlap(s, h)) for *b, s in blocks for *z, h in zones if t.meet(s, h)})


def test_overlays(spark, small):
    assert rows(habitat.ctb_harvested_wha(spark, small)) == pairs(HARVESTED, TAGGED)
    assert rows(habitat.ctb_harvested_wshd(spark, small)) == pairs(HARVESTED, CHOSEN)
    assert rows(habitat.ctb_approved_wha(spark, small)) == pairs(APPROVED, TAGGED)
    assert rows(habitat.ctb_approved_wshd(spark, small)) == pairs(APPROVED, CHOSEN)


def density(zones):
    return Counter({(*z, i, t.ha(h) / 100, t.km(road[-1])) for *z, h in zones for i, road in ROADS.items() if t.meet(road[-1], h)})


def test_road_density(spark, small):
    assert rows(habitat.road_density_wshd(spark, small)) == density(CHOSEN)
    assert rows(habitat.road_density_wha(spark, small)) == density(TAGGED)


def test_habitat_run_counts_each_result(spark, small):
    want = {
        "ctb_harvested_wha": pairs(HARVESTED, TAGGED), "ctb_harvested_wshd": pairs(HARVESTED, CHOSEN), "ctb_approved_wha": pairs(APPROVED, TAGGED),
        "ctb_approved_wshd": pairs(APPROVED, CHOSEN), "road_density_wshd": density(CHOSEN), "road_density_wha": density(TAGGED),
    }
    assert dict(habitat.habitat_overlay_run(spark, small).collect()) == {name: len(found) for name, found in want.items()}
    assert rows(read_table(spark, "habitat_run/ctb_approved_wha")) == want["ctb_approved_wha"]


def summed(partners):
    out = {}
    for label, s in LOTS:
        met = [t.overlap(s, p) for p in partners if t.meet(s, p)]
        out[label, t.ha(s)] = sum(met) if met else None
    return out


def test_woodlot_report(spark, small):
    assert rows(woodlot.select_aoi(spark, small).drop("geometry")) == Counter([(1, 3005, 10_000 * t.ha(AOI))])
    assert areas(woodlot.extract_woodlots(spark, small), "MAP_LABEL", "WDLT_AREA_HA") == Counter((label, t.ha(s), t.ha(s)) for label, s in LOTS)
    near = [(i, s) for i, s in t.DEFERRALS if t.apart(s, AOI) <= 5000]
    assert areas(woodlot.extract_deferrals(spark, small), "CURRENT_PRIORITY_DEFERRAL_ID") == Counter((i, t.ha(s)) for i, s in near) and len(near) == 5
    assert rows(woodlot.wdlts(spark, small)) == Counter(("F", "1", "B", label, t.ha(s), "ACTIVE", "1", "Ada", "D") for label, s in LOTS)
    deferred, retained = summed([s for _, s in near]), summed([s for _, s in t.RETENTION])
    assert rows(woodlot.wdlts_ofd(spark, small)) == Counter((*k, v) for k, v in deferred.items())
    assert rows(woodlot.wdlts_fhrw(spark, small)) == Counter((*k, v) for k, v in retained.items())
    total = sum(v or 0 for v in deferred.values())
    assert rows(woodlot.totals_row(spark, small)) == Counter([*((*k, v, False) for k, v in deferred.items()), ("Total", None, total, True)])


def test_dated_report_replaces_its_own_date_only(spark, small):
    first, other = dt.date(2026, 6, 30), dt.date(2026, 7, 1)
    woodlot.woodlot_report_run_dated(spark, small, other)
    kept = rows(read_table(spark, "20260701_wdlts_fhrw"))
    report = rows(woodlot.woodlot_report_run_dated(spark, small))
    assert report == rows(woodlot.woodlot_report_run_dated(spark, small))
    retained = sum(v or 0 for v in summed([s for _, s in t.RETENTION]).values())
    assert (first, "wdlts", 2, None) in report and (first, "wdlts_fhrw", 2, retained) in report
    assert rows(read_table(spark, "20260701_wdlts_fhrw")) == kept == rows(read_table(spark, "20260630_wdlts_fhrw"))


def test_ingest_and_export(spark, small):
    wha = layer_jobs.ingest_wkt_layer(spark, small)
    assert rows(wha.select("OBJECTID", "bbox.xmin", "bbox.ymax")) == Counter((i, *((s[0] * 100.0, s[3] * 100.0) if t.solid(s) else (None, None))) for i, *_, s in t.HABITAT)
    roads = layer_jobs.ingest_wkb_layer(spark, small)
    assert rows(roads.select("INTEGRATED_ROADS_ID", "FEATURE_LENGTH_M", G.length("geometry"))) == Counter((i, length, s and 1000 * t.km(s)) for i, *_, length, s in t.ROADS)
    exported = layer_jobs.export_layer_wkt(spark, small).select("OBJECTID", G.area(G.from_wkt("geometry_wkt")) / 10_000)
    assert rows(exported) == Counter((i, t.ha(s)) for i, *_, s in t.BUFFERS)


def test_imports_and_loads(spark, small):
    want = Counter([("roads", 6, 7, "geometry"), ("road_buffers", 6, 8, "geometry"), ("fisher_retention", 2, 3, "geometry"), ("aoi_areas", 2, 4, "geometry")])
    assert rows(layer_jobs.import_layers_with_log(spark, small)) == want == rows(layer_jobs.import_layers_restart(spark, small))
    sizes = {name: len(found) for name, (_, found) in t.tables().items() if name in layer_jobs.REFRESH_LAYERS}
    assert rows(layer_jobs.source_refresh_load(spark, small)) == Counter((name, "written", n) for name, n in sizes.items())
    assert rows(layer_jobs.source_refresh_load(spark, small)) == Counter((name, "skipped", n) for name, n in sizes.items())
    shapes = {"retention": spark.read.parquet(f"{small}/fisher_retention.parquet")}
    assert [r.ACTION for _ in range(2) for r in layer_jobs.refresh(spark, shapes, prefix="shapes").collect()] == ["written", "skipped"]
    moorage = layer_jobs.tenure_extract_load(spark, small)
    assert areas(moorage, "CROWN_LANDS_FILE", "TENURE_STATUS", "AREA_HA") == Counter(
        (file, status, ha and Decimal("12.35"), t.ha(s) if t.solid(s) else None) for _, file, status, kind, ha, _, s in t.TENURES if kind == t.MOORAGE
    )


def test_pairs_and_regions(spark, small):
    busy = {i: r[-1] for i, r in ROADS.items() if r[1] == analyses.BUSY_CLIENT}
    met = {i: sum(t.meet(s, w) for s in busy.values()) for i, w in t.WATERSHEDS}
    assert rows(analyses.zones_meeting_features(spark, small)) == Counter((i, n) for i, n in met.items() if n)
    kept = analyses.filter_by_region(spark, small).select("INTRID_SID", "TENURE_STATUS")
    assert rows(kept) == Counter((i, status) for i, _, status, *_, s in t.TENURES if any(t.meet(s, h) for *_, h in t.HABITAT))
    near = analyses.within_distance_pairs(spark, small)
    assert rows(near) == Counter((i, d, round(t.apart(s, p), 6)) for i, *_, s in t.WOODLOTS for d, p in t.DEFERRALS if t.apart(s, p) <= 500)


def test_dissolves(spark, small):
    whole = analyses.dissolve_all(spark, small).drop("geometry")
    assert rows(whole) == Counter([(10_000 * sum(t.ha(s) for _, s in CHOSEN), 2, 0.0, 0.0, 8000.0, 4000.0)])
    tags = defaultdict(list)
    for _, tag, _, s in t.HABITAT:
        tags[tag].append(s)
    merged = analyses.dissolve_by_group(spark, small).select("WHA_TAG", "AREA_M2", "PART_COUNT")
    assert rows(merged) == Counter((tag, 10_000.0 * len(t.cells(*s)), int(any(map(t.solid, s)))) for tag, s in tags.items())
    estimate = analyses.approx_habitat_union_area(spark, small)
    assert rows(estimate) == Counter((tag.strip(), float(len(t.cells(*s))), len(s)) for tag, s in tags.items() if t.cells(*s))
    groups = defaultdict(list)
    for _, _, number, _, _, tile, s in t.BUFFERS:
        groups[tile, number].append(s)
    footprint = analyses.road_buffer_area_by_tile(spark, small)
    assert rows(footprint) == Counter((*k, float(len(t.cells(*s))), len(s), sum(map(t.ha, s))) for k, s in groups.items())
    classes = defaultdict(list)
    for _, name, number, full, half, tile, s in t.BUFFERS:
        if tile and tile.startswith("114"):
            classes[name, number, full, half].append(s)
    assert areas(layer_jobs.roads_dissolved(spark, small), *layer_jobs.ROAD_BUFFER_KEYS) == Counter((*k, float(len(t.cells(*s)))) for k, s in classes.items())


def test_harvest(spark, small):
    by_year, tags = defaultdict(list), defaultdict(list)
    for i, w in t.WATERSHEDS:
        for _, year, _, s in NOW:
            if t.overlap(s, w):
                by_year[i, year].append(t.overlap(s, w))
    assert rows(analyses.watershed_harvest_by_year(spark, small)) == Counter((*k, sum(v), len(v)) for k, v in by_year.items())
    for _, tag, _, s in t.HABITAT:
        tags[tag.strip()].append(s)
    want = Counter()
    for tag, shapes in tags.items():
        for year in {b[1] for b in NOW}:
            met = [b[3] for b in NOW if b[1] == year and t.cells(b[3]) & t.cells(*shapes)]
            if met:
                want[tag, year, float(len(t.cells(*met) & t.cells(*shapes))), len(met)] += 1
    assert rows(analyses.habitat_harvest_by_tag_year(spark, small)) == want and len(want) > 2


def test_roads(spark, small):
    def inside(line, zone):
        return t.km(t.shared(line, zone)) if t.meet(line, zone) else 0.0

    lines = {i: r[-1] for i, r in ROADS.items() if r[-1]}
    clipped = {i: sum(inside(s, w) for s in lines.values()) for i, w in t.WATERSHEDS}
    assert rows(analyses.watershed_road_density_clipped(spark, small)) == Counter((i, round(k, 6), 16.0, round(k / 16, 6)) for i, k in clipped.items())
    usable = [(i, s) for i, _, _, s in NOW if t.solid(s)]
    nearest = {i: min((t.apart(s, line), road) for road, line in lines.items()) for i, s in usable}
    assert rows(analyses.nearest_road_distance(spark, small)) == Counter((i, road, round(d, 6)) for i, (d, road) in nearest.items())
    groups = defaultdict(list)
    for kind, client, _, stored, s in ROADS.values():
        groups[client, kind].append((t.km(s) if s else 0.0, stored))
    want = Counter()
    for k, found in groups.items():
        stored = [v for _, v in found if v is not None]
        stale = sum(v is None or abs(v - 1000 * length) > 1 for length, v in found)
        want[*k, len(found), round(sum(length for length, _ in found), 6), round(sum(stored) / 1000, 6) if stored else None, stale] += 1
    assert rows(analyses.licensee_road_summary(spark, small)) == want
    tiles = defaultdict(lambda: (set(), set()))
    for i, (_, client, tile, *_) in ROADS.items():
        tiles[tile][0].add(i)
        tiles[tile][1].update({client} - {None})
    assert rows(analyses.approx_distinct_roads_per_tile(spark, small)) == Counter((tile, len(a), len(b)) for tile, (a, b) in tiles.items())
    cells = defaultdict(lambda: [0, 0])
    shapes = [(0, s if t.solid(s) else (0, 0, 10, 10)) for *_, s in NOW if s] + [(1, s) for s in lines.values()]
    for kind, s in shapes:
        cells[s[0] // 10, s[1] // 10][kind] += 1
    assert rows(analyses.grid_feature_density(spark, small)) == Counter((*cell, *n) for cell, n in cells.items())


def test_land_base_accounts_for_every_hectare_once(spark, small):
    themes = [t.cells(*(row[-1] for row in layer)) for layer in (t.HABITAT, t.DEFERRALS, NOW, t.BUFFERS)]
    want = Counter()
    for i, w in t.WATERSHEDS:
        for combination, n in Counter(tuple(cell in theme for theme in themes) for cell in t.cells(w)).items():
            want[i, *combination, float(n)] += 1
    assert rows(land.land_base_overlay_run(spark, small)) == want and len(want) > 8


def test_status_of_all_areas_of_interest(spark, small):
    layers = {
        "habitat_areas": t.HABITAT, "cut_blocks": NOW, "harvest_auths": t.AUTHORITIES, "stream_lines": t.STREAMS, "roads": t.ROADS,
        "woodlots": t.WOODLOTS, "deferrals": t.DEFERRALS, "fisher_retention": t.RETENTION, "tenures": t.current(t.TENURES, 5),
    }
    want = Counter()
    for i, name, aoi in t.AREAS_OF_INTEREST:
        for layer, features in layers.items():
            met = {row[0]: row[-1] for row in features if t.meet(row[-1], aoi)}
            length = round(sum(t.km(t.shared(s, aoi)) for s in met.values()), 6)
            covered = float(len(t.cells(*met.values()) & t.cells(aoi)))
            want[i, name, layer, len(met), *((None, length) if layer in land.LINE_LAYERS else (covered, None))] += 1
    assert rows(land.aoi_status_report_run(spark, small)) == want


def test_region_lookup_finds_what_a_full_scan_finds(spark, small):
    found = land.region_lookup(spark, small).first()
    assert (found.ROWS_STORED, found.ROWS_FOUND) == (len(t.ROADS), sum(t.meet(r[-1], AOI) for r in t.ROADS)) and found.GROUPS_TOTAL >= 1


def test_repair_keeps_both_lobes(spark, small):
    mended = land.geometry_repair_run(spark, small)
    assert rows(mended.drop("geometry")) == Counter([("cut_blocks", 16, "invalid", 500_000.0)])
    again = mended.select(G.same_points(G.repair_wkb("geometry"), "geometry"), G.usable("geometry"))
    assert rows(again) == Counter([(True, True)])


@pytest.mark.parametrize(("text", "ha"), [
    ("POLYGON ((0 0, 1000 0, 1000 1000, 0 1000))", 100),
    ("POLYGON ((0 0, 1000 0, 1000 1000, 0 1000, 0 0), (500 500, 1500 500, 1500 800, 500 800, 500 500))", 85),
    ("MULTIPOLYGON (((0 0, 1000 0, 1000 1000, 0 1000, 0 0)), ((500 500, 1500 500, 1500 1500, 500 1500, 500 500)))", 175),
    # A ring that goes round a square twice has none of it inside.
    ("POLYGON ((0 0, 1000 0, 1000 1000, 0 1000, 0 0, 1000 0, 1000 1000, 0 1000, 0 0))", None),
    ("POLYGON ((0 0, 1000 0, 0 0))", None),
])
def test_repair_of_single_shapes(spark, text, ha):
    found = spark.createDataFrame([(text,)], "text string").select(G.area(G.repair_wkt("text")) / 10_000).first()[0]
    assert found == (ha and pytest.approx(ha))


def test_changes_since_a_date(spark, tmp_path):
    # id, attribute, day of update, shape: made up so that each kind of change occurs.
    old, new = 2, 9
    rows_ = [
        (1, 1, old, (0, 0, 10, 10)), (1, 1, new, (5, 0, 15, 10)), (2, 1, old, (0, 0, 10, 10)), (2, 2, new, (0, 0, 10, 10)),
        (3, 1, old, (0, 0, 10, 10)), (3, 2, new, None), (4, 1, old, (0, 0, 10, 10)), (4, 1, new, (0, 0, 10, 10)),
        (5, 1, new, (0, 0, 2, 2)), (6, None, None, t.BOW_TIE), (6, None, new, None), (7, 1, old, None), (7, 1, 1, (0, 0, 5, 5)),
    ]
    blocks = [(i, a, 2000, "s", when and t.day(when), t.wkt(s)) for i, a, when, s in rows_]
    schema = t.tables()["cut_blocks"][0]
    spark.createDataFrame(blocks, schema).write.parquet(str(tmp_path / "cut_blocks.parquet"))
    found = land.cut_block_change_report(spark, str(tmp_path), dt.datetime(2020, 1, 5, tzinfo=dt.timezone.utc))
    assert rows(found) == Counter([(1, "shape", 50.0, 50.0), (2, "attributes", 0.0, 0.0), (3, "both", 0.0, 100.0), (5, "added", 4.0, 0.0)])


def test_intact_habitat_and_its_patches(spark, small):
    disturbed = t.cells(*(row[-1] for row in t.BUFFERS), *(s for _, year, _, s in NOW if year and year >= 2016))
    tags, want = defaultdict(list), Counter()
    for _, tag, _, s in t.HABITAT:
        tags[tag.strip()].append(s)
    for tag, shapes in tags.items():
        whole, patches = t.cells(*shapes), []
        rest = whole - disturbed
        while rest:
            patch, edge = set(), {rest.pop()}
            while edge:
                patch |= edge
                edge = {(x + dx, y + dy) for x, y in edge for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))} & rest
                rest -= edge
            patches.append(len(patch))
        if whole:
            want[tag, float(len(whole)), float(sum(patches)), len(patches), float(max(patches, default=0))] += 1
    assert rows(land.intact_habitat_run(spark, small)) == want and any(key[3] > 1 for key in want)


def test_history_spans(spark, small):
    spans = rows(history.layer_history_run(spark, small))
    assert sum(spans.values()) == len({(r[0], r[2]) for r in t.BLOCKS}) + len({(r[0], r[5]) for r in t.TENURES})
    assert ("cut_blocks", 11, t.day(1), t.day(5), None) in spans and ("cut_blocks", 11, t.day(5), None, "HARVEST_YEAR,GEOMETRY") in spans
    assert ("tenures", 91, t.day(9), None, "TENURE_STATUS,GEOMETRY") in spans


def test_refreshed_harvest_totals_equal_new_ones(spark, small):
    def totals(blocks):
        found = Counter()
        for i, w in t.WATERSHEDS:
            for _, year, _, s in blocks:
                if t.overlap(s, w):
                    found[i, year] += t.overlap(s, w)
        return found

    since = dt.datetime(2020, 1, 3, tzinfo=dt.timezone.utc)
    old, new = totals(t.current([b for b in t.BLOCKS if b[2] < 3], 2)), totals(NOW)
    want = Counter((*k, float(old[k]), float(new[k])) for k in {*old, *new} if old[k] != new[k])
    assert rows(history.watershed_harvest_refresh_run(spark, small, since)) == want and want
    stored = read_table(spark, f"watershed_harvest_{layer_jobs.source_tag(small)}")
    assert rows(stored) == rows(analyses.watershed_harvest_by_year(spark, small))
