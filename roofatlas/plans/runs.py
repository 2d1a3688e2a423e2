"""Restartable zone statistics runs: resume, repair, merge and incremental update.

All of them compute whole sets of zones in one Spark job (never one query per
zone) and keep their results in a :class:`~roofatlas.operators.store.ZoneStore`.
Restricting the zones before the spatial join means only the requested zones
are cut into pieces, so a small repair costs a scan of the footprints but a
join against few zones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.operators import runs as R
from roofatlas.operators import zones as Z
from roofatlas.operators.store import ZoneStore, listing_from_manifest
from roofatlas.session import materialize, scratch_path
from roofatlas.sources.tables import Tables

log = logging.getLogger(__name__)


def finished_zone_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed per-zone files per gid, and whether one is complete."""
    t = Tables(spark, tables_dir)
    return R.finished_files(t.run_files, t.zip_zones)


def pending_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones without any listed output file."""
    t = Tables(spark, tables_dir)
    return R.pending(t.zip_zones, t.run_files).select("gid", "zcta5ce10")


def zone_progress(spark: SparkSession, tables_dir: str, prefixes=R.DEFAULT_REPAIR_PREFIXES) -> DataFrame:
    """All, finished, pending and repair-requested zone counts."""
    t = Tables(spark, tables_dir)
    return R.progress(t.zip_zones, t.run_files, prefixes)


def empty_zone_outputs(spark: SparkSession, tables_dir: str, prefixes=R.DEFAULT_REPAIR_PREFIXES) -> DataFrame:
    """Zones in the prefixes whose earlier file has fewer than two lines."""
    t = Tables(spark, tables_dir)
    return R.empty_outputs(t.zip_zones, t.run_files, prefixes)


def compute_zones(zones: DataFrame, requested: DataFrame, footprints: DataFrame, store: ZoneStore) -> DataFrame:
    """Compute the requested zones, store their rows by gid and return the rows.

    ``requested`` holds the gids to compute; their geometry comes from
    ``zones``. Zones that no footprint meets are recorded with 0 rows.
    """
    todo = materialize(zones.join(requested.select("gid").distinct(), "gid", "left_semi"))
    totals = Z.zone_totals(todo, footprints)
    store.replace(todo, totals)
    return store.stats().join(todo.select("gid"), "gid", "left_semi")


def resume(
    zones: DataFrame, footprints: DataFrame, listing: DataFrame, store: ZoneStore
) -> DataFrame:
    """Compute only zones that have no output file yet."""
    counts = R.progress(zones, listing).first()
    log.info(
        "zones: %d all, %d finished, %d pending", counts["all_zones"], counts["finished"], counts["pending"]
    )
    todo = R.pending(zones, listing)
    return compute_zones(zones, todo, footprints, store)


def zone_scores_resume(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Resume the zone run: statistics of zones with no output file yet."""
    t = Tables(spark, tables_dir)
    store = ZoneStore(spark, store_dir or scratch_path(spark, "zone_store"))
    return resume(t.zip_zones, t.footprints, t.run_files, store)


def repair(
    zones: DataFrame, footprints: DataFrame, listing: DataFrame, store: ZoneStore, prefixes=R.DEFAULT_REPAIR_PREFIXES
) -> DataFrame:
    """Recompute zones whose earlier file in the prefixes is empty."""
    asked = R.empty_outputs(zones, listing, prefixes).select("gid", "zcta5ce10")
    log.info("repair requests %d zones", asked.count())
    return compute_zones(zones, asked, footprints, store)


def zone_scores_repair(
    spark: SparkSession, tables_dir: str, prefixes=R.DEFAULT_REPAIR_PREFIXES, store_dir: str | None = None
) -> DataFrame:
    """Recompute zones with empty or header-only files in the prefixes."""
    t = Tables(spark, tables_dir)
    store = ZoneStore(spark, store_dir or scratch_path(spark, "zone_store"))
    return repair(t.zip_zones, t.footprints, t.run_files, store, prefixes)


def repair_until_complete(
    zones: DataFrame,
    footprints: DataFrame,
    listing: DataFrame,
    store: ZoneStore,
    prefixes,
) -> tuple[DataFrame, list[int]]:
    """Repeat repair rounds until a round has nothing new to compute.

    Each round takes the zones of the prefixes whose output is missing or
    empty in the current listing and that no earlier round computed,
    computes them, updates the store and its manifest, and refreshes the
    listing from the manifest. Returns the stored rows of the prefix zones
    and the number of zones computed per round.
    """
    starts = [F.col("zcta5ce10").startswith(p) for p in prefixes]
    match = starts[0]
    for s_ in starts[1:]:
        match = match | s_
    in_prefixes = zones.where(match).select("gid", "zcta5ce10")
    attempted = spark_empty_gids(zones)
    rounds = []
    current = listing
    while True:
        files = R.zone_files(current)
        complete = files.where(F.col("n_lines") >= 2).select("gid").distinct()
        asked = in_prefixes.join(complete, "gid", "left_anti").join(attempted, "gid", "left_anti")
        asked = materialize(asked)
        n = asked.count()
        log.info("repair round %d computes %d zones", len(rounds) + 1, n)
        if n == 0:
            break
        rounds.append(n)
        compute_zones(zones, asked, footprints, store)
        attempted = materialize(attempted.unionByName(asked.select("gid")))
        current = listing_from_manifest(listing, store.manifest())
    rows = store.stats().join(in_prefixes.select("gid"), "gid", "left_semi")
    return rows, rounds


def spark_empty_gids(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], "gid bigint")


def merge_zone_rows(stored: DataFrame, recomputed_zones: DataFrame, recomputed_rows: DataFrame) -> DataFrame:
    """Stored rows of zones outside the recomputed set, plus every recomputed row."""
    kept = stored.join(recomputed_zones.select("gid"), "gid", "left_anti")
    return kept.select(*Z.STAT_COLUMNS).unionByName(recomputed_rows.select(*Z.STAT_COLUMNS))


def update_incrementally(zones: DataFrame, new_footprints: DataFrame, store: ZoneStore, pieces=None, label: str | None = None) -> DataFrame:
    """Add a batch of new footprint rows to the stored totals, a labelled batch only once.

    Only zones that the new rows meet are touched; their totals grow by the
    batch's totals, so the result equals a full run over old and new rows.
    Returns the full updated statistics.
    """
    store.add(Z.zone_totals(zones, new_footprints, pieces=pieces), label)
    return store.stats()


# Reference SQL (DuckDB, tables as views) for the jobs plain SQL can state.

_ZONE_FILES_SQL = r"""
  SELECT CAST(regexp_extract(path, '(?:^|/)([0-9]+)_([^/]*)\.csv$', 1) AS BIGINT) AS gid,
         regexp_extract(path, '(?:^|/)([0-9]+)_([^/]*)\.csv$', 2) AS zip_part, n_lines
  FROM run_files WHERE regexp_matches(path, '(?:^|/)([0-9]+)_([^/]*)\.csv$')
"""

FINISHED_ZONE_FILES_SQL = f"""
WITH f AS ({_ZONE_FILES_SQL})
SELECT gid, count(*) AS n_files, bool_or(n_lines >= 2) AS complete,
       gid IN (SELECT gid FROM zip_zones) AS in_zones
FROM f GROUP BY gid
"""

PENDING_ZONES_SQL = f"""
WITH f AS ({_ZONE_FILES_SQL})
SELECT gid, zcta5ce10 FROM zip_zones WHERE gid NOT IN (SELECT gid FROM f)
"""

EMPTY_ZONE_OUTPUTS_SQL = f"""
WITH f AS ({_ZONE_FILES_SQL})
SELECT z.gid, z.zcta5ce10, min(f.n_lines) AS n_lines
FROM zip_zones z JOIN f ON z.gid = f.gid
WHERE f.n_lines < 2 AND substr(f.zip_part, 1, 2) IN ('37', '38', '40', '41', '42', '63', '64', '65', '73', '74')
GROUP BY z.gid, z.zcta5ce10
"""

ZONE_PROGRESS_SQL = f"""
WITH f AS ({_ZONE_FILES_SQL}),
asked AS (
  SELECT DISTINCT gid FROM f
  WHERE n_lines < 2 AND substr(zip_part, 1, 2) IN ('37', '38', '40', '41', '42', '63', '64', '65', '73', '74'))
SELECT count(*) AS all_zones,
       count(*) FILTER (WHERE gid IN (SELECT gid FROM f)) AS finished,
       count(*) FILTER (WHERE gid NOT IN (SELECT gid FROM f)) AS pending,
       count(*) FILTER (WHERE gid IN (SELECT gid FROM asked)) AS requested
FROM zip_zones
"""
