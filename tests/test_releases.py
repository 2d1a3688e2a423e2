"""Maps made from folders of CSV files; files and names are made up for the tests."""

import csv
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roofatlas.plans import exports, releases
from roofatlas.sources.sinks import write_key_lines

HEADER = "gid,zcta5ce10,avg,score_1,score_2,score_3,score_4,score_5\n"
SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}


def write(path, *rows, header=True):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return path


def lines_of(folder):
    """Records of all files, by partition value."""
    found = {}
    for part in sorted(Path(folder).glob("*=*/part-*")):
        found.setdefault(part.parent.name.split("=", 1)[1], []).extend(map(json.loads, part.read_text("utf-8").splitlines()))
    return found


def test_the_folder_of_an_interrupted_run(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    (data / "1_00601.csv").write_text(HEADER + "1,00601,0.5,1,0,0,1,2\n")
    (data / "1_00601 (1).csv").write_text(HEADER + "1,00601,0.7,3,0,0,0,1\n")  # computed again later
    os.utime(data / "1_00601.csv", (1_600_000_000, 1_600_000_000))
    (data / "2_00602.csv").write_text(HEADER)
    (data / "3_00603.csv").write_text("")
    (data / "4_10001.csv").write_text(HEADER + "4,10001,1.2,0,0,0,0,0\n")  # scores above all bands
    (data / "5_10002.csv").write_text(HEADER + "5,10002,,0,0,0,0,0\n")
    (data / "6_10003.csv").write_text(HEADER + "6,10003,0.5,1,0,0,0,0\n")  # its shape is broken
    (data / "7_10004.csv").write_text(HEADER + "7,10004,0.5,one,0,0\n")
    spaced = json.dumps(SQUARE, indent=1).replace("\n", " ")
    shapes = [["gid", "st_asgeojson"], [1, spaced], *([k, json.dumps(SQUARE)] for k in (2, 4, 5, 7)), [6, '{"type":"Pol'], ["x", "y"]]
    write(tmp_path / "shapes" / "zips.csv", *shapes)

    rows = releases.finished_zones(spark, f"{data}/*.csv", str(tmp_path / "shapes"), str(tmp_path / "out")).collect()
    found = {r.gid: r for r in rows}
    assert sorted(r.gid for r in rows) == [1, 4]
    assert found[1][:9] == ("0", 1, "00601", 3, 0, 0, 0, 1, 75.0) and found[4].percentage_1 is None
    written = lines_of(tmp_path / "out" / "features")
    assert written == {"0": [json.loads(found[1].feature)], "1": [json.loads(found[4].feature)]}
    assert written["0"][0]["geometry"] == SQUARE and written["0"][0]["properties"]["zipcode"] == "00601"
    bad = spark.read.parquet(str(tmp_path / "out" / "malformed")).collect()
    assert sorted(r.record for r in bad) == ["7,10004,0.5,one,0,0", "x,y"]


def test_a_large_region_has_several_files(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("region"),
        F.concat(F.lit('{"id":\n'), "id", F.lit(',"text":"'), F.sha2(F.col("id").cast("string"), 512), F.lit('"}')).alias("feature"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        write_key_lines(rows, str(tmp_path / "out"), "feature", "region")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list(Path(tmp_path / "out/region=large").glob("part-*"))) > 1
    assert {k: sorted(r["id"] for r in v) for k, v in lines_of(tmp_path / "out").items()} == {
        "small": list(range(0, 40_000, 50)),
        "large": [k for k in range(40_000) if k % 50],
    }


NAMES = ["Tamsin & Vale", "tamsin & vale", "Zanetti Özkan", "a+b", "50% *~/\\?", "x=1", " ", "日本", "scores_.csv"]


def test_names_survive_in_file_names(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "name string").withColumn("part", releases.name_in_file(F.col("name")))
    found = rows.withColumn("back", releases.name_of_file(F.col("part"))).collect()
    assert all(r.back == r.name for r in found) and len({r.part for r in found}) == len(NAMES)
    assert all(c.isalnum() and c.isascii() or c in ".-_+~" for r in found for c in r.part)


def test_maps_of_all_carriers(spark, tmp_path):
    header = ["unit_id", "unit_latitude", "unit_longitude", "score_binned"]
    parts = spark.createDataFrame([(n,) for n in NAMES], "name string").select("name", releases.name_in_file(F.col("name")).alias("part"))
    part = {r.name: r.part for r in parts.collect()}
    file = lambda name: tmp_path / "scores" / f"scores_{part[name]}.csv"
    for name in NAMES[2:]:
        write(file(name), header)
    low = [[k, 40.0, -75.0, 1 if k < 9 else 5] for k in range(12)]
    write(file(NAMES[0]), header, *low, low[0], [99, "", -75.0, 2], [98, 91.0, 0.0, 2], ["", 0.0, 0.0, ""])
    write(file(NAMES[1]), header, [1, 40.0, -75.0, 3])
    (tmp_path / "scores" / "notes.txt").write_text("not a score file")

    report = {r.carrier: r[1:] for r in releases.carrier_maps(spark, str(tmp_path / "scores"), str(tmp_path / "out")).collect()}
    nothing = (0, 0, 0, 0, None)
    assert report == {NAMES[0]: (16, 2, 14, 1, 0.77), NAMES[1]: (1, 0, 1, 0, None)} | dict.fromkeys(NAMES[2:], nothing)
    hexes = {p.parent.name[5:]: json.loads(p.read_text()) for p in Path(tmp_path / "out/hexes").glob("file=*/part-*")}
    assert hexes.keys() == set(part.values()) and [len(hexes[part[n]]) for n in NAMES] == [1] + [0] * (len(NAMES) - 1)
    assert hexes[part[NAMES[0]]][0]["tooltip"] == "Fraction Low Roof Score: 0.77\nTotal Number of Properties 13"
    points = lines_of(tmp_path / "out/points")
    assert {k: len(v) for k, v in points.items()} == {part[NAMES[0]]: 14, part[NAMES[1]]: 1}
    assert {"position": [-75.0, 40.0], "fill_color": [0, 0, 0], "tooltip": "Roof score: 3"} == points[part[NAMES[1]]][0]
    unplaced = spark.read.parquet(str(tmp_path / "out/unplaced")).collect()
    assert sorted((r.carrier, r.unit_id) for r in unplaced) == [(NAMES[0], 98), (NAMES[0], 99)]


def test_every_problem_of_a_shape_has_its_row(spark, tmp_path):
    shape = json.dumps(SQUARE)
    spark.createDataFrame([(1, "00601", shape), (2, "00602", shape), (3, "00603", shape)], "gid long, zcta5ce10 string, geom string").write.parquet(f"{tmp_path}/zip_zones.parquet")
    shapes = [(1, shape), (2, None), (4, shape), (5, '{"type":"Polygon"}')]
    spark.createDataFrame(shapes, "gid long, st_asgeojson string").write.parquet(f"{tmp_path}/zip_shapes.parquet")
    found = sorted(map(tuple, exports.shape_coverage(spark, str(tmp_path)).collect()))
    assert found == [(2, "invalid_shape"), (3, "no_shape"), (4, "no_zone"), (5, "invalid_shape"), (5, "no_zone")]


@pytest.mark.parametrize("one_per_line", [False, True])
def test_exported_features_are_written(spark, mid_dir, tmp_path, one_per_line):
    rows = exports.zone_geojson_export(spark, mid_dir, str(tmp_path / "out"), one_per_line).collect()
    expected = {}
    for r in rows:
        expected.setdefault(r.region, []).append(json.loads(r.feature))
    if one_per_line:
        found = lines_of(tmp_path / "out")
    else:
        found = {p.parent.name[7:]: json.loads(p.read_text())["features"] for p in Path(tmp_path / "out").glob("region=*/part-*")}
    by_zip = lambda features: sorted(features, key=lambda f: f["properties"]["zipcode"])
    assert rows and {k: by_zip(v) for k, v in found.items()} == {k: by_zip(v) for k, v in expected.items()}
