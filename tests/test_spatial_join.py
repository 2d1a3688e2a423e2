import json
import os

import pytest
from pyspark.sql import functions as F

from jts_oracle import JtsOracle
from roofatlas.operators import spatial_join as SJ
from roofatlas.operators import zones as Z
from roofatlas.sources.tables import Tables


def poly(*rings):
    return json.dumps({"type": "Polygon", "coordinates": [list(map(list, r)) for r in rings]})


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _pairs(spark, zones, shapes, grid, exact="arrow"):
    zdf = spark.createDataFrame(zones, "gid bigint, zcta5ce10 string, geom string")
    sdf = spark.createDataFrame(shapes, "footprint_id bigint, geom string, predictions string")
    pieces = SJ.zone_pieces(Z.usable_zones(zdf), grid)
    pairs = SJ.polygon_pairs(pieces, Z.scored_footprints(sdf), "footprint_id", grid=grid, exact=exact)
    return {(r.gid, r.footprint_id): r.n_rows for r in pairs.collect()}


# Zone 1 is a square with a square hole; zone 2 is its right neighbour sharing
# an edge; zone 3 is an L shape (concave); zone 4 sits in zone 1's hole.
ZONES = [
    (1, "00001", poly(box(0, 0, 1, 1), box(0.4, 0.4, 0.6, 0.6))),
    (2, "00002", poly(box(1, 0, 2, 1))),
    (3, "00003", poly([(3, 0), (4, 0), (4, 0.3), (3.3, 0.3), (3.3, 1), (3, 1), (3, 0)])),
    (4, "00004", poly(box(0.45, 0.45, 0.55, 0.55))),
]
SHAPES = [
    (10, poly(box(0.9, 0.2, 1.1, 0.3)), None),  # across the 1|2 border
    (11, poly(box(2.0, 0.5, 2.1, 0.6)), None),  # touches zone 2's right edge
    (12, poly(box(2.0, 1.0, 2.2, 1.2)), None),  # touches zone 2's corner only
    (13, poly(box(0.42, 0.42, 0.44, 0.44)), None),  # inside zone 1's hole, outside zone 4
    (14, poly(box(3.6, 0.6, 3.8, 0.8)), None),  # in zone 3's box but outside the L
    (15, poly(box(-1, -1, 5, 5)), None),  # contains every zone
    (16, poly(box(0.1, 0.1, 0.2, 0.2)), None),  # wholly inside zone 1
    (16, poly(box(0.1, 0.1, 0.2, 0.2)), None),  # an exact repeated row
    (17, None, None),
    (18, '{"type":"Polygon","coordinates":[[[0,0],[1,0]', None),  # truncated text, made up for the test
]


@pytest.mark.parametrize("exact", ["arrow", "sql"])
@pytest.mark.parametrize("cell", [0.02, 0.25, 1.0, 3.0])
def test_closed_set_semantics_for_any_grid(spark, cell, exact):
    got = _pairs(spark, ZONES, SHAPES, SJ.Grid(cell=cell), exact)
    expected = {
        (1, 10): 1, (2, 10): 1,
        (2, 11): 1,
        (2, 12): 1,
        (1, 15): 1, (2, 15): 1, (3, 15): 1, (4, 15): 1,
        (1, 16): 2,
    }
    assert got == expected


def test_points_inside_or_on_the_boundary(spark):
    zdf = spark.createDataFrame(ZONES, "gid bigint, zcta5ce10 string, geom string")
    pts = spark.createDataFrame(
        [(1, 0.5, 0.2), (2, 1.0, 0.5), (3, 0.5, 0.5), (4, 3.5, 0.7), (5, None, 0.1), (6, 0.5, 0.5)],
        "k int, x double, y double",
    )
    pieces = SJ.zone_pieces(Z.usable_zones(zdf), SJ.Grid(cell=0.3))
    got = sorted((r.k, r.gid) for r in SJ.point_matches(pieces, pts, "x", "y", SJ.Grid(cell=0.3)).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 4), (6, 4)]


@pytest.mark.parametrize("exact", ["arrow", "sql"])
def test_matches_jts_on_the_tables(spark, mid_dir, exact):
    t = Tables(spark, mid_dir)
    pieces = SJ.zone_pieces(Z.usable_zones(t.zip_zones))
    pairs = SJ.polygon_pairs(pieces, Z.scored_footprints(t.footprints), "footprint_id", exact=exact)
    got = {(r.gid, r.footprint_id) for r in pairs.collect()}
    oracle = JtsOracle(spark)
    want = oracle.pairs(
        [(r.gid, r.geom) for r in t.zip_zones.collect()],
        [(r.footprint_id, r.geom) for r in t.footprints.collect()],
    )
    assert got == want


def test_no_nested_loop_join_in_plan(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = Z.zone_footprint_pairs(t.zip_zones, t.footprints)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "Cartesian" not in plan


@pytest.mark.parametrize("exact", ["arrow", "sql"])
def test_shapes_wider_than_the_world(spark, exact):
    wide = [(50, poly(box(-1e9, -1e9, 1e9, 1e9)), None), (51, poly(box(1e9, 0, 2e9, 1)), None), (52, poly(box(-1e300, 0.1, 0.1, 0.2)), None)]
    found = _pairs(spark, ZONES, wide, SJ.Grid(cell=0.25), exact)
    assert set(found) == {(1, 50), (2, 50), (3, 50), (4, 50), (1, 52)}


@pytest.mark.parametrize("exact", ["arrow", "sql"])
@pytest.mark.parametrize("broadcast_bytes", [0, SJ.DEFAULT_BROADCAST_BYTES])
def test_very_wide_zones_beside_small_ones(spark, exact, broadcast_bytes):
    wide = poly(box(-1e9, -1e9, 1e9, 1e9), box(-10, -10, 10, 10))  # all small zones lie in its hole
    zones = [*ZONES, (5, "00005", wide), (6, "00006", poly(box(20, 0, 60, 1)))]
    shapes = [*SHAPES, (20, poly(box(30.0, 0.5, 30.001, 0.501)), None), (21, poly(box(9, 9, 11, 11)), None), (22, poly(box(2e9, 0, 3e9, 1)), None)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    pieces = SJ.prepare(SJ.zone_pieces(Z.usable_zones(frame(zones, "gid bigint, zcta5ce10 string, geom string"))))
    assert len(pieces.levels) == 3 and pieces.df.count() < 40_000
    footprints = Z.scored_footprints(frame(shapes, "footprint_id bigint, geom string, predictions string"))
    pairs = SJ.polygon_pairs(pieces, footprints, "footprint_id", broadcast_bytes=broadcast_bytes, exact=exact).collect()
    expected = {(1, 10), (2, 10), (2, 11), (2, 12), (1, 15), (2, 15), (3, 15), (4, 15), (1, 16), (5, 20), (6, 20), (5, 21)}
    assert {(r.gid, r.footprint_id) for r in pairs} == expected
    points = spark.createDataFrame([(1, 30.0, 0.5), (2, 0.5, 0.2), (3, 5e8, 7.0), (4, 1.5e9, 0.0)], "k int, x double, y double")
    located = SJ.point_matches(pieces, points, "x", "y", broadcast_bytes=broadcast_bytes).collect()
    assert {(r.k, r.gid) for r in located} == {(1, 5), (1, 6), (2, 1), (3, 5)}


@pytest.mark.parametrize("broadcast_bytes", [0, SJ.DEFAULT_BROADCAST_BYTES])
def test_totals_equal_those_of_all_pairs(spark, mid_dir, broadcast_bytes):
    t = Tables(spark, mid_dir)
    pieces = SJ.prepare(SJ.zone_pieces(Z.usable_zones(t.zip_zones)))
    footprints = Z.scored_footprints(t.footprints)
    tested = SJ.tested_cells(pieces, footprints, ["score", "band"], broadcast_bytes=broadcast_bytes)
    pairs = SJ.polygon_pairs(pieces, footprints, "footprint_id", ["score", "band"], broadcast_bytes=broadcast_bytes)
    scored = F.when(F.col("score").isNotNull(), F.col("n_rows")).otherwise(0)
    bands = [F.sum(F.when(F.col("band") == b, F.col("n_rows")).otherwise(0)) for b in range(1, 6)]
    plain = pairs.groupBy("gid", "zcta5ce10").agg(F.sum(scored), F.sum(F.col("score") * F.col("n_rows")), *bands)
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(Z.totals_of_cells(tested)) == rounded(plain)


def test_only_border_pairs_send_geometry_to_python_and_single_cells_skip_the_merge(spark, small_dir):
    t = Tables(spark, small_dir)
    pieces = SJ.zone_pieces(Z.usable_zones(t.zip_zones), SJ.Grid(cell=0.005))
    tested = SJ.tested_cells(pieces, Z.scored_footprints(t.footprints), ["score", "band"], SJ.Grid(cell=0.005))
    plan = tested._jdf.queryExecution().optimizedPlan().toString()
    assert "THEN fedges" in plan and "AS known" in plan
    shuffled = tested.groupBy("gid", "shape").count()
    alone = shuffled.where("shape is null").agg(F.sum("count"), F.count("*")).first()
    assert alone[0] > 5 * alone[1]  # many footprints in one cell, one group a zone
