import json

from roofatlas.plans import exports as X


def test_features_and_documents_parse(spark, mid_dir):
    feats = X.zone_geojson_export(spark, mid_dir).collect()
    assert feats
    for r in feats:
        doc = json.loads(r.feature)
        assert doc["type"] == "Feature"
        assert set(doc["properties"]) == {"zipcode", "score_1", "score_2", "score_3", "score_4", "score_5", "percentage_1"}
        assert isinstance(doc["properties"]["zipcode"], str) and len(doc["properties"]["zipcode"]) == 5
        assert r.region == doc["properties"]["zipcode"][0]
    docs = X.region_feature_collections(spark, mid_dir).collect()
    by_region = {}
    for r in feats:
        by_region.setdefault(r.region, []).append(json.loads(r.feature))
    for d in docs:
        parsed = json.loads(d.document)
        assert parsed["type"] == "FeatureCollection"
        assert d.n_features == len(parsed["features"]) == len(by_region[d.region])
        key = lambda f: f["properties"]["zipcode"]
        assert sorted(parsed["features"], key=key) == sorted(by_region[d.region], key=key)


def test_shape_coverage_problems(spark, mid_dir):
    rows = X.shape_coverage(spark, mid_dir).collect()
    assert all(r.problem in {"no_shape", "invalid_shape", "no_zone"} for r in rows)
