"""Zone score statistics: mean footprint score and five score bands per zone.

A footprint row counts in every zone its geometry meets (closed sets, so
touching counts; a footprint across a border counts in each zone). Repeated
footprint rows count each time. Scores above 1 enter the mean but no band;
NULL scores enter neither. Zones met by no footprint row get no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofatlas.functions import geometry as G
from roofatlas.functions import json_values as J
from roofatlas.operators import spatial_join as SJ

STAT_COLUMNS = ["gid", "zcta5ce10", "avg", "score_1", "score_2", "score_3", "score_4", "score_5"]


def usable_zones(zones: DataFrame) -> DataFrame:
    """``gid, zcta5ce10, parts`` for zones with valid geometry."""
    parsed = G.with_parts(zones.select("gid", "zcta5ce10", "geom"), "geom")
    return parsed.where(F.col("parts").isNotNull()).select("gid", "zcta5ce10", "parts")


def scored_footprints(footprints: DataFrame) -> DataFrame:
    """``footprint_id, parts, score, band`` for footprints with valid geometry."""
    score = J.model_score(F.col("predictions"))
    parsed = G.with_parts(footprints.select("footprint_id", "geom", score.alias("score")), "geom")
    return (
        parsed.where(F.col("parts").isNotNull())
        .select("footprint_id", "parts", "score")
        .withColumn("band", J.score_band(F.col("score")))
    )


def zone_footprint_pairs(
    zones: DataFrame,
    footprints: DataFrame,
    grid: SJ.Grid = SJ.DEFAULT_GRID,
    pieces: DataFrame | None = None,
) -> DataFrame:
    """``gid, zcta5ce10, footprint_id, n_rows, score, band`` per meeting pair."""
    if pieces is None:
        pieces = SJ.zone_pieces(usable_zones(zones), grid)
    return SJ.polygon_pairs(pieces, scored_footprints(footprints), "footprint_id", ["score", "band"], grid)


ACC_COLUMNS = ["gid", "zcta5ce10", "n_scored", "sum_score", "score_1", "score_2", "score_3", "score_4", "score_5"]


def combine(*accs: DataFrame) -> DataFrame:
    """Add per-zone totals of several batches."""
    union = accs[0].select(*ACC_COLUMNS)
    for a in accs[1:]:
        union = union.unionByName(a.select(*ACC_COLUMNS))
    return union.groupBy("gid", "zcta5ce10").agg(
        F.sum("n_scored").cast("bigint").alias("n_scored"),
        F.sum("sum_score").alias("sum_score"),
        *[F.sum(f"score_{b}").cast("bigint").alias(f"score_{b}") for b in range(1, 6)],
    ).select(*ACC_COLUMNS)


def finalize(acc: DataFrame) -> DataFrame:
    """Statistics rows from per-zone totals."""
    return acc.select(
        "gid",
        "zcta5ce10",
        F.when(F.col("n_scored") > 0, F.col("sum_score") / F.col("n_scored")).alias("avg"),
        *[f"score_{b}" for b in range(1, 6)],
    )


def totals_of_cells(tested: DataFrame) -> DataFrame:
    """Per-zone totals from :func:`spatial_join.tested_cells` with ``score`` and ``band``.

    Footprints in one cell are added up where they are; only those in several
    cells are shuffled to learn whether any of these has a hit.
    """
    hits = lambda condition: F.count_if(F.col("hit") & condition)
    scored = F.col("score").isNotNull()
    several = F.col("shape").isNotNull()
    per_shape = tested.groupBy("gid", "zcta5ce10", "shape").agg(
        F.max("hit").alias("met"),
        hits(scored).alias("n_scored"),
        F.sum(F.when(F.col("hit"), F.col("score"))).alias("sum_score"),
        F.max("score").alias("score"),
        *[hits(F.col("band") == b).alias(f"score_{b}") for b in range(1, 6)],
    )
    once = lambda n: F.when(several, F.least(F.col(n), F.lit(1))).otherwise(F.col(n))
    return per_shape.where("met").groupBy("gid", "zcta5ce10").agg(
        F.sum(once("n_scored")).alias("n_scored"),
        F.sum(F.when(several, F.col("score")).otherwise(F.col("sum_score"))).alias("sum_score"),
        *[F.sum(once(f"score_{b}")).alias(f"score_{b}") for b in range(1, 6)],
    ).select(*ACC_COLUMNS)


def zone_totals(
    zones: DataFrame, footprints: DataFrame, grid: SJ.Grid = SJ.DEFAULT_GRID, pieces=None
) -> DataFrame:
    """Additive totals for every zone met by at least one footprint row.

    ``pieces`` (from :func:`spatial_join.prepare`) lets several batches of
    footprints share one cut of the zones.
    """
    if pieces is None:
        pieces = SJ.zone_pieces(usable_zones(zones), grid)
    return totals_of_cells(SJ.tested_cells(pieces, scored_footprints(footprints), ["score", "band"], grid))


def zone_scores(zones: DataFrame, footprints: DataFrame, grid: SJ.Grid = SJ.DEFAULT_GRID) -> DataFrame:
    """Statistics row for every zone met by at least one footprint row."""
    return finalize(zone_totals(zones, footprints, grid))


def region_of(zip_code):
    """One-digit ZIP region of a ZIP code column."""
    return F.substring(zip_code, 1, 1)
