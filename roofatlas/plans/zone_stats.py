"""Zone statistics jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables, reads them
with declared schemas and returns a DataFrame; writing is a separate step
(:mod:`roofatlas.sources.sinks`, :mod:`roofatlas.operators.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.functions import geometry as G
from roofatlas.functions import json_values as J
from roofatlas.operators import spatial_join as SJ
from roofatlas.operators import zones as Z
from roofatlas.session import scratch_path
from roofatlas.sources.tables import Tables


def footprint_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and band of each distinct footprint id."""
    fp = Tables(spark, tables_dir).footprints
    one = fp.groupBy("footprint_id").agg(F.first(J.model_score(F.col("predictions"))).alias("score"))
    return one.withColumn("band", J.score_band(F.col("score")))


def zone_footprint_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intersecting (zone, footprint id) pair with the id's row count."""
    t = Tables(spark, tables_dir)
    pairs = Z.zone_footprint_pairs(t.zip_zones, t.footprints)
    return pairs.select("gid", "zcta5ce10", "footprint_id", "n_rows")


def zone_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and five band counts for every zone met by a footprint."""
    t = Tables(spark, tables_dir)
    return Z.zone_scores(t.zip_zones, t.footprints)


def store_zone_scores(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Compute every zone and keep the results in a zone store.

    Results are stored by one-digit ZIP region, and the manifest lists every
    zone with its row count, zones without footprints included with 0.
    Returns the stored statistics.
    """
    from roofatlas.operators.store import ZoneStore

    t = Tables(spark, tables_dir)
    store = ZoneStore(spark, store_dir)
    store.replace(t.zip_zones, Z.zone_totals(t.zip_zones, t.footprints))
    return store.stats()


def zone_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP region and two-digit prefix of every zone, ZIPs kept as text."""
    z = Tables(spark, tables_dir).zip_zones
    return z.select(
        "gid",
        "zcta5ce10",
        F.substring("zcta5ce10", 1, 1).alias("region"),
        F.substring("zcta5ce10", 1, 2).alias("prefix2"),
    )


def zone_geometry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, type, parts, rings, vertices and bounding box of each zone."""
    z = Tables(spark, tables_dir).zip_zones
    cols = ["is_valid", "geom_type", "n_polygons", "n_rings", "n_vertices", "west", "south", "east", "north"]
    return G.describe(z.select("gid", "geom"), "geom").select("gid", *cols)


def prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footprint rows counted by the form of their score."""
    fp = Tables(spark, tables_dir).footprints
    return fp.groupBy(J.score_form(F.col("predictions")).alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footprint ids on more than one row, with their number of rows."""
    fp = Tables(spark, tables_dir).footprints
    return fp.groupBy("footprint_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def footprint_problems(footprints: DataFrame) -> DataFrame:
    """``footprint_id, problem, copies`` for every problem of each id."""
    score = J.model_score(F.col("predictions"))
    parsed = G.with_parts(footprints.select("footprint_id", "geom", "predictions"), "geom", "_parts")
    flagged = parsed.select(
        "footprint_id",
        F.array_compact(
            F.array(
                F.when(F.col("geom").isNull(), F.lit("geom_null")),
                F.when(F.col("geom").isNotNull() & F.col("_parts").isNull(), F.lit("geom_invalid")),
                F.when(score.isNull(), F.lit("score_missing")),
                F.when((score < 0) | (score > 1), F.lit("score_out_of_range")),
            )
        ).alias("problems"),
    )
    per_id = flagged.groupBy("footprint_id").agg(
        F.first("problems").alias("problems"), F.count(F.lit(1)).alias("copies")
    )
    return per_id.select("footprint_id", F.explode("problems").alias("problem"), "copies")


def footprint_geometry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine footprints whose geometry or score cannot be used.

    The quarantined ids are written to their own table under the work folder
    and read back; :func:`usable_footprints` gives the rows that the zone
    statistics may use.
    """
    fp = Tables(spark, tables_dir).footprints
    out = scratch_path(spark, "footprint_quarantine")
    footprint_problems(fp).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def usable_footprints(footprints: DataFrame) -> DataFrame:
    """Footprint rows whose geometry is valid GeoJSON polygon text."""
    return G.with_parts(footprints, "geom", "_parts").where(F.col("_parts").isNotNull()).drop("_parts")


def border_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footprints meeting two or more zones."""
    t = Tables(spark, tables_dir)
    pairs = Z.zone_footprint_pairs(t.zip_zones, t.footprints)
    return (
        pairs.groupBy("footprint_id")
        .agg(F.count(F.lit(1)).alias("n_zones"), F.min("gid").alias("min_gid"), F.max("gid").alias("max_gid"))
        .where(F.col("n_zones") >= 2)
    )


def empty_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones that no footprint meets, with whether their geometry is valid."""
    t = Tables(spark, tables_dir)
    zones = t.zip_zones
    met = Z.zone_footprint_pairs(zones, t.footprints).select("gid").distinct()
    rest = G.with_parts(zones.join(met, "gid", "left_anti"), "geom", "_parts")
    return rest.select("gid", "zcta5ce10", F.col("_parts").isNotNull().alias("has_geometry"))


def footprints_outside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid footprints that meet no zone, with their bounding boxes."""
    t = Tables(spark, tables_dir)
    fp = Z.scored_footprints(t.footprints)
    met = Z.zone_footprint_pairs(t.zip_zones, t.footprints).select("footprint_id").distinct()
    box = G.bbox(F.col("parts"))
    one = fp.groupBy("footprint_id").agg(F.first("parts").alias("parts"))
    return one.join(met, "footprint_id", "left_anti").select(
        "footprint_id",
        box["west"].alias("west"),
        box["south"].alias("south"),
        box["east"].alias("east"),
        box["north"].alias("north"),
    )


def zone_manifest_of(zones: DataFrame, stats: DataFrame) -> DataFrame:
    """Every zone with the number of statistics rows it produced (0 or 1)."""
    produced = stats.groupBy("gid").agg(F.count(F.lit(1)).alias("n_rows"))
    return zones.select("gid", "zcta5ce10").join(produced, "gid", "left").select(
        "gid",
        "zcta5ce10",
        Z.region_of(F.col("zcta5ce10")).alias("region"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def zone_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of a zone statistics run, written after its results.

    The statistics are written first, then the manifest is built from the
    written results and written itself; both are read back.
    """
    t = Tables(spark, tables_dir)
    results = scratch_path(spark, "zone_stats")
    Z.zone_scores(t.zip_zones, t.footprints).write.mode("overwrite").parquet(results)
    manifest = scratch_path(spark, "zone_manifest")
    zone_manifest_of(t.zip_zones, spark.read.parquet(results)).write.mode("overwrite").parquet(manifest)
    return spark.read.parquet(manifest)


def band_share(stats: DataFrame) -> DataFrame:
    banded = sum((F.col(f"score_{b}") for b in range(2, 6)), F.col("score_1"))
    return stats.select(
        "gid",
        "zcta5ce10",
        banded.alias("banded"),
        (F.try_divide(F.col("score_1"), banded) * 100.0).alias("percentage_1"),
    )


def zone_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a zone's banded footprints in the lowest band, in percent."""
    return band_share(zone_scores(spark, tables_dir))


def region_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band totals and zone counts per one-digit ZIP region."""
    stats = zone_scores(spark, tables_dir)
    sums = [F.sum(f"score_{b}").cast("bigint").alias(f"score_{b}") for b in range(1, 6)]
    per = stats.groupBy(Z.region_of(F.col("zcta5ce10")).alias("region")).agg(
        F.count(F.lit(1)).alias("n_zones"), *sums
    )
    total = sum((F.col(f"score_{b}") for b in range(2, 6)), F.col("score_1"))
    return per.withColumn("percentage_1", F.try_divide(F.col("score_1"), total) * 100.0)


def approx_zone_score_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of footprint scores per zone.

    Repeated footprint rows count once each; the relative rank error is at
    most ``1 / accuracy``.
    """
    t = Tables(spark, tables_dir)
    pairs = Z.zone_footprint_pairs(t.zip_zones, t.footprints).where(F.col("score").isNotNull())
    rows = pairs.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int"))))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("gid").agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q")).select(
        "gid", "n_scores", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def zone_stats_region_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write zone statistics partitioned by region and read them back."""
    from roofatlas.sources.sinks import write_partitioned

    stats = zone_scores(spark, tables_dir).withColumn("region", Z.region_of(F.col("zcta5ce10")))
    out = scratch_path(spark, "zone_stats_by_region")
    write_partitioned(stats, out, "region")
    back = spark.read.schema(
        "gid bigint, zcta5ce10 string, avg double, score_1 bigint, score_2 bigint, score_3 bigint, "
        "score_4 bigint, score_5 bigint, region string"
    ).parquet(out)
    return back.select("region", *Z.STAT_COLUMNS)


def zone_score_changes(spark: SparkSession, tables_dir: str, split: str = "2023-07-01 00:00:00Z") -> DataFrame:
    """Change of each zone's mean score and bands between two snapshots.

    The later snapshot takes every footprint's newest version, the earlier one
    its newest version before ``split``; both count without a score too.
    """
    t = Tables(spark, tables_dir)
    updated, cut = F.col("updated_at"), F.lit(split).cast("timestamp")
    versions = t.footprint_versions.select("footprint_id", "updated_at", J.model_score(F.col("predictions")).alias("score"))
    snapshots = versions.groupBy("footprint_id").agg(
        (F.min(updated) < cut).alias("existed"),
        F.max_by("score", F.when(updated < cut, updated)).alias("before"),
        F.max_by("score", updated).alias("after"),
    )
    shapes = G.with_parts(t.footprints.select("footprint_id", "geom"), "geom").where(F.col("parts").isNotNull())
    pairs = SJ.polygon_pairs(SJ.zone_pieces(Z.usable_zones(t.zip_zones)), shapes, "footprint_id")
    in_band = lambda score, band: F.count(F.when(J.score_band(F.col(score)) == band, 1))
    return (
        pairs.join(snapshots, "footprint_id")
        .groupBy("gid", "zcta5ce10")
        .agg(
            F.count(F.when(F.col("existed"), 1)).alias("footprints_before"),
            F.count(F.lit(1)).alias("footprints_after"),
            F.avg("before").alias("avg_before"),
            F.avg("after").alias("avg_after"),
            F.round(F.avg("after") - F.avg("before"), 6).alias("avg_change"),
            *[(in_band("after", b) - in_band("before", b)).alias(f"score_{b}_change") for b in range(1, 6)],
        )
    )


def _points_in_zones(zones: DataFrame, points: DataFrame, x: str, y: str) -> DataFrame:
    pieces = SJ.zone_pieces(Z.usable_zones(zones))
    return SJ.point_matches(pieces, points, x, y)


def zone_low_score_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored units per zone and carrier, and the share in the worst band."""
    t = Tables(spark, tables_dir)
    units = t.scored_units.where(F.col("unit_id").isNotNull())
    hits = _points_in_zones(t.zip_zones, units, "unit_longitude", "unit_latitude")
    return (
        hits.groupBy("gid", "zcta5ce10", "carrier")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count(F.when(F.col("score_binned") <= 1, 1)).alias("low"),
        )
        .select("gid", "zcta5ce10", "carrier", "units", "low", (F.col("low") / F.col("units")).alias("pct_low"))
    )


# Reference SQL (DuckDB, tables as views) for the jobs plain SQL can state.

ZONE_REGIONS_SQL = """
SELECT gid, zcta5ce10, substr(zcta5ce10, 1, 1) AS region, substr(zcta5ce10, 1, 2) AS prefix2
FROM zip_zones
"""

DUPLICATE_FOOTPRINTS_SQL = """
SELECT footprint_id, count(*) AS copies FROM footprints GROUP BY footprint_id HAVING count(*) >= 2
"""

FOOTPRINT_SCORES_SQL = r"""
WITH one AS (SELECT footprint_id, any_value(predictions) AS p FROM footprints GROUP BY footprint_id),
v AS (
  SELECT footprint_id,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT'
              THEN json_extract_string(p, '$.score.value') END AS t
  FROM one),
s AS (
  SELECT footprint_id,
         CASE WHEN regexp_matches(t, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(t AS DOUBLE) END AS score
  FROM v)
SELECT footprint_id, score,
       CASE WHEN score < 0.6 THEN 1 WHEN score < 0.74 THEN 2 WHEN score < 0.83 THEN 3
            WHEN score < 0.94 THEN 4 WHEN score <= 1 THEN 5 END AS band
FROM s
"""

PREDICTION_QUALITY_SQL = r"""
WITH f AS (
  SELECT predictions AS p,
         CASE WHEN predictions IS NOT NULL AND json_valid(predictions) THEN json_type(predictions) END AS root,
         CASE WHEN predictions IS NOT NULL AND json_valid(predictions) AND json_type(predictions) = 'OBJECT'
              THEN json_type(predictions, '$.score.value') END AS vt,
         CASE WHEN predictions IS NOT NULL AND json_valid(predictions) AND json_type(predictions) = 'OBJECT'
              THEN json_extract_string(predictions, '$.score.value') END AS vs
  FROM footprints)
SELECT CASE WHEN p IS NULL THEN 'null_predictions'
            WHEN root IS NULL OR root <> 'OBJECT' THEN 'not_json'
            WHEN vt IS NULL THEN 'no_score'
            WHEN vt = 'NULL' THEN 'null_value'
            WHEN vt = 'VARCHAR' THEN CASE WHEN regexp_matches(vs, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                                          THEN 'quoted_number' ELSE 'other_value' END
            WHEN vt IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT') THEN 'number'
            ELSE 'other_value' END AS status,
       count(*) AS n_rows
FROM f GROUP BY 1
"""
