import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from roofatlas.operators import runs as R
from roofatlas.operators import zones as Z
from roofatlas.operators.store import ZoneStore
from roofatlas.plans import runs as P
from roofatlas.sources.tables import Tables

TS = datetime.datetime(2024, 1, 1)


def _square(x0, y0, d=1.0):
    return json.dumps(
        {"type": "Polygon", "coordinates": [[[x0, y0], [x0 + d, y0], [x0 + d, y0 + d], [x0, y0 + d], [x0, y0]]]}
    )


def _zones(spark):
    rows = [
        (1, "37001", _square(0, 0)),
        (2, "37002", _square(2, 0)),
        (3, "00999", _square(4, 0)),
        (4, "38004", _square(6, 0)),
        (5, "99005", _square(8, 0)),
    ]
    return spark.createDataFrame(rows, "gid bigint, zcta5ce10 string, geom string")


def _footprints(spark):
    rows = [(i, _square(x + 0.1, 0.1, 0.2), json.dumps({"score": {"value": 0.5}})) for i, x in enumerate([0, 2, 4, 4])]
    return spark.createDataFrame(rows, "footprint_id bigint, geom string, predictions string")


def _listing(spark):
    rows = [
        ("./data/1_37001.csv", 2),
        ("./data/2_37002.csv", 1),
        ("./data/2_37002 (1).csv", 2),
        ("./data/4_38004.csv", 0),
        ("./data/.DS_Store", 0),
        ("./data/notes.txt", 3),
        ("./data/77_12345.csv", 2),
    ]
    return spark.createDataFrame([(p, n, 10, TS) for p, n in rows], "path string, n_lines int, size_bytes bigint, modified_at timestamp")


def _store(spark):
    return ZoneStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-test-"), "store"))


def test_listing_work_lists(spark):
    zones, listing = _zones(spark), _listing(spark)
    files = {r.gid: r for r in R.finished_files(listing, zones).collect()}
    assert {g: (r.n_files, r.complete, r.in_zones) for g, r in files.items()} == {
        1: (1, True, True), 2: (2, True, True), 4: (1, False, True), 77: (1, True, False)
    }
    assert sorted(r.gid for r in R.pending(zones, listing).collect()) == [3, 5]
    empty = {r.gid: r.n_lines for r in R.empty_outputs(zones, listing).collect()}
    assert empty == {2: 1, 4: 0}
    p = R.progress(zones, listing).first()
    assert (p.all_zones, p.finished, p.pending, p.requested) == (5, 3, 2, 2)


def test_resume_then_again_yields_nothing(spark):
    zones, fp, listing = _zones(spark), _footprints(spark), _listing(spark)
    store = _store(spark)
    first = {r.gid: r for r in P.resume(zones, fp, listing, store).collect()}
    assert set(first) == {3}
    assert first[3].zcta5ce10 == "00999" and first[3].score_1 == 2
    manifest = {r.gid: r.n_rows for r in store.manifest().collect()}
    assert manifest == {3: 1, 5: 0}
    from roofatlas.operators.store import listing_from_manifest

    again = P.resume(zones, fp, listing_from_manifest(listing, store.manifest()), store)
    assert again.count() == 0


def test_repair_replaces_by_gid_and_is_idempotent(spark):
    zones, fp, listing = _zones(spark), _footprints(spark), _listing(spark)
    store = _store(spark)
    rows = {r.gid for r in P.repair(zones, fp, listing, store).collect()}
    assert rows == {2}
    assert {r.gid: r.n_rows for r in store.manifest().collect()} == {2: 1, 4: 0}
    from roofatlas.operators.store import listing_from_manifest

    assert P.repair(zones, fp, listing_from_manifest(listing, store.manifest()), store).count() == 0


def test_replace_never_duplicates_and_empties_regions(spark):
    zones, fp = _zones(spark), _footprints(spark)
    store = _store(spark)
    store.replace(zones, Z.zone_totals(zones, fp))
    store.replace(zones, Z.zone_totals(zones, fp))
    stats = store.stats().collect()
    assert sorted(r.gid for r in stats) == [1, 2, 3]
    only_zero = zones.where(F.col("gid") == 3)
    store.replace(only_zero, Z.zone_totals(only_zero, fp.where(F.col("footprint_id") > 100)))
    assert sorted(r.gid for r in store.stats().collect()) == [1, 2]
    assert {r.gid: r.n_rows for r in store.manifest().collect()}[3] == 0


def test_incremental_batches_equal_a_full_run(spark):
    zones, fp = _zones(spark), _footprints(spark)
    store = _store(spark)
    store.replace(zones, Z.zone_totals(zones, fp.where(F.col("footprint_id") < 2)))
    P.update_incrementally(zones, fp.where(F.col("footprint_id") == 2), store)
    out = P.update_incrementally(zones, fp.where(F.col("footprint_id") == 3), store)
    full = Z.zone_scores(zones, fp)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, full.collect()))


def test_repair_rounds_leave_complete_statistics(spark):
    zones, fp, listing = _zones(spark), _footprints(spark), _listing(spark)
    store = _store(spark)
    rows, rounds = P.repair_until_complete(zones, fp, listing, store, ("37", "00"))
    # zone 2 has a complete copy and zone 1 a complete file; only zone 3 has none
    assert rounds == [1]
    want = Z.zone_scores(zones, fp).where(F.col("gid") == 3)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, want.collect()))


def test_folder_listing_and_zone_csv(spark):
    from roofatlas.sources.sinks import write_zone_csv
    from roofatlas.sources.tables import folder_listing

    folder = tempfile.mkdtemp(prefix="listing-test-")
    with open(os.path.join(folder, "1_37001.csv"), "w") as fh:
        fh.write("gid,zcta5ce10\n1,37001\n")
    with open(os.path.join(folder, "2_37002.csv"), "w") as fh:
        fh.write("gid,zcta5ce10\n")
    open(os.path.join(folder, "4_38004.csv"), "w").close()
    rows = {r.path: r.n_lines for r in folder_listing(spark, folder).collect()}
    assert rows == {"./data/1_37001.csv": 2, "./data/2_37002.csv": 1, "./data/4_38004.csv": 0}

    zones, fp = _zones(spark), _footprints(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "stats")
    write_zone_csv(Z.zone_scores(zones, fp), out)
    back = spark.read.option("header", True).schema(
        "gid bigint, zcta5ce10 string, avg double, score_1 bigint, score_2 bigint, score_3 bigint, "
        "score_4 bigint, score_5 bigint, region string"
    ).csv(out)
    assert sorted((r.gid, r.zcta5ce10, r.region) for r in back.collect()) == [
        (1, "37001", "3"), (2, "37002", "3"), (3, "00999", "0")
    ]


def test_store_lists_every_zone(spark):
    zones, fp = _zones(spark), _footprints(spark)
    store = _store(spark)
    store.replace(zones, Z.zone_totals(zones, fp))
    assert {r.gid: r.n_rows for r in store.manifest().collect()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
