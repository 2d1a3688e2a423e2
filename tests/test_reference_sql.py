"""Jobs whose answer plain SQL can state, compared with that SQL in DuckDB."""

import math
import os

import duckdb
import pytest

from roofatlas.plans import hexmaps, maladies, runs, zone_stats

TABLES = ["zip_zones", "zip_shapes", "footprints", "scored_units", "gtu", "annotations", "classifiers",
          "annotation_types", "malady_keys", "run_files"]

CASES = [
    (zone_stats.zone_regions, zone_stats.ZONE_REGIONS_SQL),
    (zone_stats.duplicate_footprints, zone_stats.DUPLICATE_FOOTPRINTS_SQL),
    (zone_stats.footprint_scores, zone_stats.FOOTPRINT_SCORES_SQL),
    (zone_stats.prediction_quality, zone_stats.PREDICTION_QUALITY_SQL),
    (hexmaps.carrier_score_summary, hexmaps.CARRIER_SCORE_SUMMARY_SQL),
    (hexmaps.unit_coordinate_check, hexmaps.UNIT_COORDINATE_CHECK_SQL),
    (hexmaps.location_coordinate_check, hexmaps.LOCATION_COORDINATE_CHECK_SQL),
    (maladies.classifier_maladies, maladies.CLASSIFIER_MALADIES_SQL),
    (maladies.annotation_locations, maladies.ANNOTATION_LOCATIONS_SQL),
    (maladies.duplicate_annotations, maladies.DUPLICATE_ANNOTATIONS_SQL),
    (maladies.annotation_orphans, maladies.ANNOTATION_ORPHANS_SQL),
    (maladies.annotation_areas, maladies.ANNOTATION_AREAS_SQL),
    (runs.finished_zone_files, runs.FINISHED_ZONE_FILES_SQL),
    (runs.pending_zones, runs.PENDING_ZONES_SQL),
    (runs.empty_zone_outputs, runs.EMPTY_ZONE_OUTPUTS_SQL),
    (runs.zone_progress, runs.ZONE_PROGRESS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, base).collect()), key=repr)
    assert got == want
