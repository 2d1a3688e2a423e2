"""Jobs over one small atlas whose answers are worked out by hand.

Zone 1 (00601) and zone 2 (00602) share the border x = 0.01, zone 3 (10001) is
far from both. All footprints but the last lie in one hexagon.
"""

import json

import pytest

from roofatlas.plans import hexmaps, maladies, zone_stats
from roofatlas.session import scratch_path

SITE = (60.0005, 25.0005)  # longitude and latitude, in zone 1


def square(x, y, size):
    """A square at an offset, in tenths of a degree, from (25, 60)."""
    x, y, size = 60 + x / 10, 25 + y / 10, size / 10
    ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def score(value):
    return json.dumps({"score": {"value": value}})


@pytest.fixture(scope="module")
def atlas(spark):
    base = scratch_path(spark, "small_atlas")

    def table(name, schema, rows):
        spark.createDataFrame(rows, schema).selectExpr(
            *[f"cast({c} as timestamp) as {c}" if c.endswith("_at") else c for c in [p.split()[0] for p in schema.split(", ")]]
        ).write.parquet(f"{base}/{name}.parquet")

    table(
        "zip_zones",
        "gid bigint, zcta5ce10 string, geom string",
        [(1, "00601", square(0, 0, 0.01)), (2, "00602", square(0.01, 0, 0.01)), (3, "10001", square(50, 0, 0.01)), (4, "10002", "no shape")],
    )
    old = "2023-01-01 00:00:00Z"
    table(
        "footprints",
        "footprint_id bigint, property_id bigint, geom string, predictions string, updated_at string",
        [
            (10, 100, square(0.002, 0.002, 0.001), score(0.5), old),
            (10, 100, square(0.002, 0.002, 0.001), score(0.5), old),  # the same row again
            (11, 101, square(0.0095, 0.002, 0.001), score(0.8), old),  # across the border
            (12, 102, square(0.002, 0.012, 0.001), score(1.5), old),  # outside all zones
            (13, 103, "no shape", None, old),
            (14, None, None, score(0.7), old),
        ],
    )
    table(
        "footprint_versions",
        "footprint_id bigint, predictions string, updated_at string",
        [
            (10, score(0.9), "2023-01-01 00:00:00Z"),
            (10, score(0.9), "2023-01-01 00:00:00Z"),
            (10, score(0.5), "2023-07-01 00:00:00Z"),  # at the split: later only
            (11, score(0.7), "2022-01-01 00:00:00Z"),
            (11, score(0.8), "2023-02-01 00:00:00Z"),
            (11, None, "2023-08-01 00:00:00Z"),  # the newest counts without a score too
            (99, score(0.1), "2023-01-01 00:00:00Z"),  # no such footprint
        ],
    )
    x, y = SITE
    table(
        "gtu",
        "id bigint, property_id bigint, latitude double, longitude double, captured_at string",
        [(1, 100, y, x, old), (2, 100, y, x, old), (3, 101, y, x, old), (4, None, y, x, old), (5, 102, None, x, old)],
    )
    table(
        "annotations",
        "id bigint, gtu_id bigint, vision_classifier_id bigint, data_points string, created_at string",
        [
            (1, 1, 101, '{"dturk_tarp_area": 0}', old),
            (2, 2, 101, '{"dturk_tarp_area": "4.5"}', old),  # another site of property 100
            (2, 2, 101, '{"dturk_tarp_area": "4.5"}', old),
            (3, 3, 101, '{"dturk_tarp_area": null}', old),
            (4, 4, 101, '{"dturk_tarp_area": 9}', old),  # no property
            (5, 5, 101, '{"dturk_tarp_area": 3}', old),  # property 102 scores above 1
            (6, 1, 102, '{"dturk_tarp_area": 3}', old),  # a malady without a key
        ],
    )
    table("classifiers", "vision_classifier_id bigint, annotation_type_id bigint", [(101, 1), (102, 2)])
    table("annotation_types", "id bigint, name string", [(1, "dturk_tarp"), (2, "dturk_moss")])
    table("malady_keys", "malady string, key string", [("tarp", "tarp_area")])
    table(
        "scored_units",
        "unit_id bigint, carrier string, unit_latitude double, unit_longitude double, score_binned int",
        [(1, "A", y, x, 1), (1, "A", y, x, 1), (2, "A", y, x, 3), (3, "B", y, x, None), (None, "A", y, x, 1), (4, "A", None, x, 1)],
    )
    return base


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_footprints_on_a_border_and_outside(spark, atlas):
    assert rows(zone_stats.border_footprints(spark, atlas)) == [(11, 2, 1, 2)]
    assert rows(zone_stats.footprints_outside_zones(spark, atlas), "footprint_id") == [(12,)]
    west, south, east, north = rows(zone_stats.footprints_outside_zones(spark, atlas), "west", "south", "east", "north")[0]
    assert (west, south, east, north) == pytest.approx((60.0002, 25.0012, 60.0003, 25.0013))
    assert rows(zone_stats.empty_zones(spark, atlas)) == [(3, "10001", True), (4, "10002", False)]


def test_zone_shares_regions_and_manifest(spark, atlas):
    # zone 1 holds 0.5 twice and 0.8 once, zone 2 only 0.8
    share = {r.gid: (r.banded, r.percentage_1) for r in zone_stats.zone_band_share(spark, atlas).collect()}
    assert share == {1: (3, pytest.approx(200 / 3)), 2: (1, 0.0)}
    (region,) = zone_stats.region_scores(spark, atlas).collect()
    assert (region.region, region.n_zones, region.score_1, region.score_3, region.percentage_1) == ("0", 2, 2, 2, 50.0)
    manifest = [(1, "00601", "0", 1), (2, "00602", "0", 1), (3, "10001", "1", 0), (4, "10002", "1", 0)]
    assert rows(zone_stats.zone_manifest(spark, atlas)) == manifest
    assert rows(zone_stats.zone_stats_region_write(spark, atlas), "region", "gid", "score_1") == [("0", 1, 2), ("0", 2, 0)]


def test_zone_quantiles_count_repeated_rows(spark, atlas):
    assert rows(zone_stats.approx_zone_score_quantiles(spark, atlas)) == [(1, 3, 0.5, 0.5, 0.8), (2, 1, 0.8, 0.8, 0.8)]


def test_footprint_problems(spark, atlas):
    assert rows(zone_stats.footprint_geometry_check(spark, atlas)) == [
        (12, "score_out_of_range", 1), (13, "geom_invalid", 1), (13, "score_missing", 1), (14, "geom_null", 1),
    ]


def test_units_per_zone_and_hexagon(spark, atlas):
    assert rows(zone_stats.zone_low_score_units(spark, atlas)) == [
        (1, "00601", "A", 3, 2, pytest.approx(2 / 3)), (1, "00601", "B", 1, 0, 0.0),
    ]
    columns = ["band_1", "band_2", "band_3", "unbanded", "units"]
    assert rows(hexmaps.hex_band_counts(spark, atlas), *columns) == [(2, 0, 1, 1, 4)]


def test_sites_per_hexagon(spark, atlas):
    columns = ["id", "property_id", "latitude", "longitude", "captured_at"]
    assert rows(hexmaps.hex_column_counts(spark, atlas), *columns) == [(4, 3, 4, 4, 4)]
    assert rows(hexmaps.approx_hex_distinct_properties(spark, atlas), "rows", "approx_properties") == [(4, 2)]
    counts = rows(hexmaps.hex_counts_by_resolution(spark, atlas), "resolution", "count")
    assert counts == [(4, 3), (5, 3), (6, 3), (7, 3)]
    (one,) = hexmaps.hex_count_colors(spark, atlas).collect()
    assert (one["count"], one.count_scaled, list(one.fill_color)) == (3, None, [0, 0, 0])


def test_footprint_scores_per_hexagon(spark, atlas):
    # 0.5 twice, 0.8, and 1.5, which enters the mean but no band
    (one,) = hexmaps.hex_footprint_scores(spark, atlas).collect()
    assert (one.footprints, one.avg, one.score_1, one.score_3, one.score_5) == (4, pytest.approx(0.825), 2, 1, 0)


def test_maladies_per_hexagon_and_zone(spark, atlas):
    columns = ["vision_classifier_id", "positives", "area_sum", "area_max"]
    assert rows(maladies.hex_malady_area_sums(spark, atlas), *columns) == [(101, 3, 18.0, 9.0)]
    assert rows(maladies.zone_malady_share(spark, atlas)) == [(1, "00601", 101, 5, 3, 0.6)]


def test_maps_keep_only_supported_hexagons(spark, atlas):
    # four annotation rows with a property, two of them positive
    assert maladies.malady_hexmap(spark, atlas, support=4).count() == 0
    assert rows(maladies.malady_hexmap(spark, atlas, support=3), "count", "pct_pos") == [(4, 0.5)]
    assert rows(maladies.classifier_hexmaps(spark, atlas, support=3), "vision_classifier_id", "malady", "pct_pos") == [(101, "tarp", 0.5)]
    assert rows(hexmaps.low_score_hexmap(spark, atlas, carrier="A", support=2), "count") == [(3,)]
    assert rows(hexmaps.carrier_hexmaps(spark, atlas, support=0), "carrier", "count") == [("A", 3), ("B", 1)]


def test_scatter_keeps_every_unit_of_the_carrier(spark, atlas):
    scaled = rows(hexmaps.score_scatter(spark, atlas, carrier="A"), "unit_id", "score_binned_scaled")
    assert scaled == [(1, 0.0), (1, 0.0), (2, 1.0), (4, 0.0), (None, 0.0)]


def test_zone_changes_between_snapshots(spark, atlas):
    changes = {r.gid: tuple(r)[2:] for r in zone_stats.zone_score_changes(spark, atlas).collect()}
    # footprint 10 fell from 0.9 to 0.5, footprint 11 lost its score of 0.8
    assert changes == {
        1: (2, 2, pytest.approx(0.85), 0.5, -0.35, 1, 0, -1, -1, 0),
        2: (1, 1, 0.8, None, None, 0, 0, -1, 0, 0),
    }


def test_labelled_properties_per_band(spark, atlas):
    # property 100 is positive by one of its sites, 101 is labelled but not positive
    assert rows(maladies.score_band_malady_rates(spark, atlas)) == [(101, "tarp", 1, 1, 1, 1.0), (101, "tarp", 3, 1, 0, 0.0)]


def test_malady_estimates_of_zones(spark, atlas):
    estimates = rows(maladies.zone_malady_estimates(spark, atlas, support=3))
    assert estimates == [(1, "00601", 101, "tarp", 0.5, 1.0), (2, "00602", 101, "tarp", 0.5, 1.0)]
    assert maladies.zone_malady_estimates(spark, atlas).count() == 0
