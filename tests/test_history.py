import datetime
import json

import pytest
from pyspark.sql import functions as F

from roofatlas.operators.store import ZoneStore
from roofatlas.operators.versions import VersionedTable
from roofatlas.operators.zones import ACC_COLUMNS
from roofatlas.plans import history, zone_stats
from roofatlas.sources.tables import Tables


def test_versions_stay_whole_and_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "part string, n int", "part")
    rows = lambda *values: spark.createDataFrame(values, "part string, n int")
    found = lambda version=None: sorted(((r.part or "", r.n) for r in table.read(version).collect()))
    assert found() == [] and table.version() == 0
    table.update(rows(("1", 1), ("2", 2), (None, 3)), ["1", "2", None], "first")
    before = table.read()
    table.update(rows(("1", 9)), ["1", None])
    table.update(rows(("1", 7)), ["1"], "first")
    assert found() == [("1", 9), ("2", 2)] and found(1) == [("", 3), ("1", 1), ("2", 2)]
    assert before.count() == 3 and table.version() == 2
    # an update that fails while it writes leaves the version before it
    with pytest.raises(Exception, match="stopped"):
        table.update(rows(("2", 5)).withColumn("n", F.raise_error(F.lit("stopped")).cast("int")), ["2"])
    assert found() == [("1", 9), ("2", 2)]
    table.update(rows(), ["1", "2"])
    assert found() == []


def test_a_batch_with_a_label_is_added_once(spark, tmp_path):
    store = ZoneStore(spark, str(tmp_path / "store"))
    totals = spark.createDataFrame([(1, "10001", 2, 1.0, 2, 0, 0, 0, 0)], "gid bigint, zcta5ce10 string, n_scored bigint, sum_score double, score_1 bigint, score_2 bigint, score_3 bigint, score_4 bigint, score_5 bigint")
    zones = spark.createDataFrame([(1, "10001"), (2, "10002"), (3, None)], "gid bigint, zcta5ce10 string")
    store.replace(zones, totals.limit(0))
    for label in ("monday", "monday", "tuesday"):
        store.add(totals, label)
    assert store.totals().select(*ACC_COLUMNS).collect() == [(1, "10001", 4, 2.0, 4, 0, 0, 0, 0)]
    assert {r.gid: r.n_rows for r in store.manifest().collect()} == {1: 1, 2: 0, 3: 0}


def test_zone_history_by_brute_force(spark, mid_dir, tmp_path):
    store = str(tmp_path / "history")
    found = {(r.month, r.gid): r for r in history.zone_score_history(spark, mid_dir, store).collect()}
    pairs = [(r.gid, r.footprint_id) for r in zone_stats.zone_footprint_pairs(spark, mid_dir).collect()]
    scores = {}
    for r in sorted(set(Tables(spark, mid_dir).footprint_versions.select("footprint_id", F.unix_micros("updated_at").alias("at"), "predictions").collect()), key=lambda r: r.at):
        value = ((json.loads(r.predictions or "{}").get("score") or {}).get("value"))
        scores.setdefault(r.footprint_id, []).append((datetime.datetime.fromtimestamp(r.at / 1e6, datetime.UTC), None if value is None else float(value)))
    months = sorted({at.date().replace(day=1) for own in scores.values() for at, _ in own})
    expected = {}
    for month in months:
        newest = {k: [s for at, s in own if at.date().replace(day=1) <= month][-1:] for k, own in scores.items()}
        for gid, footprint in pairs:
            expected.setdefault((month, gid), []).extend(newest.get(footprint, []))
    expected = {k: v for k, v in expected.items() if v}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        scored = [v for v in values if v is not None]
        assert found[key].footprints == len(values)
        assert found[key].avg == (pytest.approx(sum(scored) / len(scored)) if scored else None)
        assert found[key].score_1 == sum(v < 0.6 for v in scored) and found[key].score_5 == sum(0.94 <= v <= 1 for v in scored)
    again = history.zone_score_history(spark, mid_dir, store, months[3:5])
    assert again.count() == len(found)


def test_coverage_history_against_exact_counts(spark, mid_dir):
    rows = history.capture_coverage_history(spark, mid_dir).collect()
    placed = history.HB.with_cell(Tables(spark, mid_dir).gtu, "latitude", "longitude")
    placed = placed.select(history.HC.cell_text(F.col("cell")).alias("hex"), "property_id", history.month_of(F.col("captured_at")).alias("month"))
    sites = {}
    for r in placed.where("month is not null").collect():
        sites.setdefault((r.hex, r.month), []).append(r.property_id)
    assert {(r.hex, r.month): r.sites for r in rows} == {k: len(v) for k, v in sites.items()} and len(rows) == len(sites)
    so_far, close = {}, 0
    for r in sorted(rows, key=lambda r: r.month):
        own = set(sites[r.hex, r.month]) - {None}
        seen = so_far.setdefault(r.hex, set())
        seen |= own
        close += abs(r.approx_properties - len(own)) <= 0.05 * len(own) and abs(r.approx_to_date - len(seen)) <= 0.05 * len(seen)
    assert close >= 0.95 * len(rows)
