import glob
import json
import os

from pyspark.sql import functions as F

from roofatlas.plans import hexmaps, maladies
from roofatlas.session import scratch_path


def square(x, y, size):
    """A square in units of 100 m or so, so that all squares share a cell."""
    x, y, size = 25 + x / 10, 60 + y / 10, size / 10
    ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def test_shares_of_a_cell(spark):
    base = scratch_path(spark, "crosswalk")
    zones = [(1, "00601", square(0, 0, 0.01)), (2, "00602", square(0.01, 0, 0.01))]
    # in zone 1, the same row again, across the border, outside both zones, no shape
    shapes = [square(0.002, 0.002, 0.001)] * 2 + [square(0.0095, 0.002, 0.001), square(0.002, 0.012, 0.001), "no shape"]
    ids = [10, 10, 11, 12, 13]
    spark.createDataFrame(zones, "gid bigint, zcta5ce10 string, geom string").write.parquet(f"{base}/zip_zones.parquet")
    prints = spark.createDataFrame([*zip(ids, shapes)], "footprint_id bigint, geom string")
    full = prints.selectExpr("footprint_id", "1L AS property_id", "geom", "'{}' AS predictions", "timestamp'2023-01-01' AS updated_at")
    full.write.parquet(f"{base}/footprints.parquet")
    rows = hexmaps.hex_zone_crosswalk(spark, base).collect()
    assert len({r.hex for r in rows}) == 1
    assert {(r.gid, r.zcta5ce10, r.footprints, r.hex_footprints, r.share) for r in rows} == {
        (1, "00601", 3, 4, 0.75), (2, "00602", 1, 4, 0.25),
    }


def test_each_malady_layer_is_one_document(spark, mid_dir):
    out = scratch_path(spark, "layers")
    layer = maladies.malady_map_release(spark, mid_dir, out)
    counts = {r[0]: r[1] for r in layer.groupBy("vision_classifier_id").agg(F.count("*")).collect()}
    assert counts and all(r.tooltip.startswith("Fraction Positive: ") for r in layer.collect())
    for classifier, n in counts.items():
        (path,) = glob.glob(os.path.join(out, f"vision_classifier_id={classifier}", "part-*"))
        with open(path, encoding="utf-8") as f:
            assert len(json.load(f)) == n
