"""Sinks are checked by writing and reading back."""

import glob
import json
import os
import tempfile

from roofatlas.plans import hexmaps, maladies


def _document(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0]) as fh:
        return json.loads(fh.read())


def test_hex_counts_array_round_trip(spark, mid_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "hex_counts.json")
    counts = hexmaps.hex_counts(spark, mid_dir, out_path=out)
    doc = _document(out)
    assert [d["hex"] for d in doc] == sorted(d["hex"] for d in doc)
    assert {(d["hex"], d["count"]) for d in doc} == {(r.hex, r["count"]) for r in counts.collect()}
    assert all(set(d) == {"hex", "count"} for d in doc)


def test_malady_count_files(spark, mid_dir):
    out = tempfile.mkdtemp(prefix="sink-test-")
    counts = maladies.malady_area_counts(spark, mid_dir, 101, out)
    rows = counts.collect()
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "*.json")))
    assert len(names) == 2 and names[0].startswith("all_") and names[1].endswith("_areas.json")
    total = _document(os.path.join(out, names[0]))
    positive = _document(os.path.join(out, names[1]))
    assert {(d["hex"], d["count"]) for d in total} == {(r.hex, r["count"]) for r in rows if r.kind == "all"}
    assert {(d["hex"], d["count"]) for d in positive} == {(r.hex, r["count"]) for r in rows if r.kind == "positive"}
