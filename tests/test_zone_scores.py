import json

from pyspark.sql import functions as F

from jts_oracle import JtsOracle
from roofatlas.functions import json_values as J
from roofatlas.operators import zones as Z
from roofatlas.sources.tables import Tables


def _square(x0, y0, d=0.1):
    return json.dumps(
        {"type": "Polygon", "coordinates": [[[x0, y0], [x0 + d, y0], [x0 + d, y0 + d], [x0, y0 + d], [x0, y0]]]}
    )


def _pred(v):
    return None if v is None else json.dumps({"score": {"value": v}})


def test_band_edges_mean_and_empty_zones(spark):
    zones = spark.createDataFrame(
        [(1, "00601", _square(0, 0, 10)), (2, "00602", _square(20, 20, 1)), (3, "00603", _square(40, 40, 1))],
        "gid bigint, zcta5ce10 string, geom string",
    )
    scores = [-0.1, 0.59, 0.6, 0.74, 0.83, 0.94, 1.0, 1.2, None]
    rows = [(i, _square(1 + i * 0.5, 1), _pred(s)) for i, s in enumerate(scores)]
    rows.append((100, _square(20.2, 20.2), "{}"))
    fp = spark.createDataFrame(rows, "footprint_id bigint, geom string, predictions string")
    got = {r.gid: r for r in Z.zone_scores(zones, fp).collect()}
    assert set(got) == {1, 2}
    z1 = got[1]
    assert z1.zcta5ce10 == "00601"
    assert (z1.score_1, z1.score_2, z1.score_3, z1.score_4, z1.score_5) == (2, 1, 1, 1, 2)
    assert abs(z1.avg - 0.725) < 1e-12
    z2 = got[2]
    assert z2.avg is None and (z2.score_1, z2.score_2, z2.score_3, z2.score_4, z2.score_5) == (0, 0, 0, 0, 0)


def test_score_forms(spark):
    texts = [
        '{"score": {"value": 0.74}, "model": "m"}',
        '{"model": "m", "score": {"value": "0.5"}}',
        '{"score": {"value": null}}',
        "{}",
        None,
        "not json",
        '{"score": {"value": true}}',
        '{"score": {"value": "abc"}}',
        '{"Score": {"value": 0.3}}',
        '{"score": {"value": 1}}',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    rows = df.select("i", J.model_score(F.col("p")).alias("s"), J.score_form(F.col("p")).alias("f")).orderBy("i").collect()
    assert [r.s for r in rows] == [0.74, 0.5, None, None, None, None, None, None, None, 1.0]
    assert [r.f for r in rows] == [
        "number", "quoted_number", "null_value", "no_score", "null_predictions", "not_json",
        "other_value", "other_value", "no_score", "number",
    ]


def test_zone_scores_equal_brute_force_over_the_tables(spark, mid_dir):
    t = Tables(spark, mid_dir)
    got = {r.gid: r for r in Z.zone_scores(t.zip_zones, t.footprints).collect()}
    oracle = JtsOracle(spark)
    fps = t.footprints.select("footprint_id", "geom", J.model_score(F.col("predictions")).alias("s")).collect()
    pairs = oracle.pairs([(r.gid, r.geom) for r in t.zip_zones.collect()], [(r.footprint_id, r.geom) for r in fps])
    zones_of = {}
    for gid, fid in pairs:
        zones_of.setdefault(fid, []).append(gid)
    acc = {}
    for r in fps:
        for gid in zones_of.get(r.footprint_id, []):
            a = acc.setdefault(gid, {"s": [], "b": [0] * 5})
            if r.s is not None:
                a["s"].append(r.s)
                b = 1 if r.s < 0.6 else 2 if r.s < 0.74 else 3 if r.s < 0.83 else 4 if r.s < 0.94 else 5 if r.s <= 1 else 0
                if b:
                    a["b"][b - 1] += 1
    assert set(got) == set(acc)
    for gid, a in acc.items():
        row = got[gid]
        assert [row.score_1, row.score_2, row.score_3, row.score_4, row.score_5] == a["b"]
        mean = sum(a["s"]) / len(a["s"]) if a["s"] else None
        assert (row.avg is None and mean is None) or abs(row.avg - mean) < 1e-9
