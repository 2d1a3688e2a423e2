import json

from pyspark.sql import functions as F

from roofatlas.functions import geometry as G
from roofatlas.functions import json_values as J

SQUARE = [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, g string")
    rows = G.describe(df, "g").orderBy("i").collect()
    return rows


def test_valid_shapes_are_described(spark):
    poly = json.dumps({"type": "Polygon", "coordinates": SQUARE})
    spaced = '{"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 3], [0, 0]]]}'
    holed = json.dumps(
        {"type": "Polygon", "coordinates": SQUARE + [[[0.2, 0.2], [0.4, 0.2], [0.4, 0.4], [0.2, 0.2]]]}
    )
    multi = json.dumps({"type": "MultiPolygon", "coordinates": [SQUARE, [[[5, 5], [6, 5], [6, 7], [5, 5]]]]})
    rows = _parse(spark, [poly, spaced, holed, multi])
    assert [r.is_valid for r in rows] == [True, True, True, True]
    assert [r.geom_type for r in rows] == ["Polygon", "Polygon", "Polygon", "MultiPolygon"]
    assert [r.n_polygons for r in rows] == [1, 1, 1, 2]
    assert [r.n_rings for r in rows] == [1, 1, 2, 2]
    assert [r.n_vertices for r in rows] == [5, 4, 9, 9]
    assert (rows[3].west, rows[3].south, rows[3].east, rows[3].north) == (0.0, 0.0, 6.0, 7.0)


def test_invalid_shapes_are_rejected_not_evaluated(spark):
    bad = [
        None,
        '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]',  # truncated (made up)
        "POLYGON((0 0, 1 0, 1 1, 0 0))",
        '{"type":"polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}',
        '{"type":"Polygon","coordinates":[[[0,0],["1",0],[1,1],[0,0]]]}',
        '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}',
        '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,0]]]}',
        '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,null],[0,0]]]}',
        '{"type":"Polygon","coordinates":[[[0,0,1],[1,0,1],[1,1,1],[0,0,1]]]}',
        '{"type":"MultiPolygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}',
        '{"type":"Polygon","coordinates":[]}',
        '{"type":"Point","coordinates":[0,0]}',
        "__import__('os')",
    ]
    rows = _parse(spark, bad)
    assert [r.is_valid for r in rows] == [False] * len(bad)
    assert all(r.geom_type is None and r.n_vertices is None and r.west is None for r in rows)


def test_edges_and_anchors(spark):
    df = spark.createDataFrame([(json.dumps({"type": "Polygon", "coordinates": SQUARE}),)], "g string")
    parsed = G.with_parts(df, "g")
    row = parsed.select(G.edges(F.col("parts")).alias("e"), G.anchors(F.col("parts")).alias("a")).first()
    assert len(row.e) == 4
    assert (row.e[0].x1, row.e[0].y1, row.e[0].x2, row.e[0].y2) == (0.0, 0.0, 1.0, 0.0)
    assert [(a.x, a.y) for a in row.a] == [(0.0, 0.0)]


def test_text_that_is_not_json_is_no_shape(spark):
    good = json.dumps({"type": "Polygon", "coordinates": SQUARE})
    bad = [
        good + " x",
        good + "," + good,
        good.replace('"', "'"),
        good.replace("[1, 1]", "[NaN, 1]"),
        good.replace("[1, 1]", '["NaN", 1]'),
        json.dumps({"type": "Polygon", "coordinates": json.dumps(SQUARE)}),
        good[:-1],
        "",
    ]
    assert [r.is_valid for r in _parse(spark, [good, *bad])] == [True] + [False] * len(bad)


def test_scores_are_read_from_json_only(spark):
    texts = {
        '{"score": {"value": 0.5}}': (0.5, "number"),
        ' {"a": [1], "score": {"value": "0.25", "b": 1}} ': (0.25, "quoted_number"),
        '{"score": {"value": 0.5}} x': (None, "not_json"),
        "{'score': {'value': 0.5}}": (None, "not_json"),
        '{"score": {"value": 0.5}},{}': (None, "not_json"),
        '{"score": {"value": null}}': (None, "null_value"),
        '{"score": {"value": [1]}}': (None, "other_value"),
        '{"score": 1}': (None, "no_score"),
        "{}": (None, "no_score"),
    }
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    rows = df.select("p", J.model_score(F.col("p")).alias("s"), J.score_form(F.col("p")).alias("f")).collect()
    assert {r.p: (r.s, r.f) for r in rows} == texts
    areas = spark.createDataFrame([('{"a": 2, "b": "3.5"}', "b"), ('{"a": 2}', "b"), ('{"a": 2} x', "a"), ('{"a": 2}', None)], "d string, k string")
    assert [r[0] for r in areas.select(J.key_number(F.col("d"), F.col("k"))).collect()] == [3.5, None, None, None]
