"""Hex and point map jobs over capture sites, scored units and footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.functions import color as C
from roofatlas.functions import geometry as G
from roofatlas.functions import hexcell as HC
from roofatlas.functions import json_values as J
from roofatlas.operators import hexbin as HB
from roofatlas.operators import layers as L
from roofatlas.operators import zones as Z
from roofatlas.session import materialize, scratch_path
from roofatlas.sources.sinks import write_json_array
from roofatlas.sources.tables import Tables

DEFAULT_CARRIER = "Ostrander Re"


def site_counts(gtu: DataFrame, resolution: int = 6) -> DataFrame:
    """``hex, count`` of capture sites (non-NULL property ids per cell)."""
    cells = HB.with_cell(gtu, "latitude", "longitude", resolution)
    return HB.cell_counts(cells, "property_id").select(HC.cell_text(F.col("cell")).alias("hex"), "count")


def hex_counts(spark: SparkSession, tables_dir: str, resolution: int = 6, out_path: str | None = None) -> DataFrame:
    """Located properties per H3 cell; optionally written as one JSON array."""
    counts = site_counts(Tables(spark, tables_dir).gtu, resolution)
    if out_path is not None:
        write_json_array(counts, out_path, ["hex", "count"], "hex")
    return counts


def point_hex_cells(spark: SparkSession, tables_dir: str, resolution: int = 6) -> DataFrame:
    """The H3 cell of every capture site (NULL when it cannot be placed)."""
    gtu = Tables(spark, tables_dir).gtu
    return gtu.select(
        "id",
        F.lit(resolution).alias("resolution"),
        HC.cell_text(HC.cell(F.col("latitude"), F.col("longitude"), resolution)).alias("hex"),
    )


def hex_column_counts(spark: SparkSession, tables_dir: str, resolution: int = 6) -> DataFrame:
    """Non-NULL values of every site column per cell."""
    gtu = Tables(spark, tables_dir).gtu
    cells = HB.with_cell(gtu, "latitude", "longitude", resolution)
    cols = ["id", "property_id", "latitude", "longitude", "captured_at"]
    return cells.groupBy("cell").agg(*[F.count(c).alias(c) for c in cols]).select(
        HC.cell_text(F.col("cell")).alias("hex"), *cols
    )


def hex_counts_by_resolution(spark: SparkSession, tables_dir: str, resolutions=(4, 5, 6, 7)) -> DataFrame:
    """Property counts per cell at several resolutions, in one scan."""
    gtu = Tables(spark, tables_dir).gtu.select("property_id", "latitude", "longitude")
    placed = gtu.where(HC.usable_point(F.col("latitude"), F.col("longitude")))
    per_res = placed.select(
        "property_id",
        *[HC.usable_cell(F.col("latitude"), F.col("longitude"), r).alias(f"c{r}") for r in resolutions],
    )
    cells = per_res.select(
        "property_id",
        F.explode(F.array(*[F.struct(F.lit(r).alias("resolution"), F.col(f"c{r}").alias("cell")) for r in resolutions])).alias("c"),
    )
    return cells.groupBy("c.resolution", "c.cell").agg(F.count("property_id").alias("count")).select(
        F.col("resolution").cast("int").alias("resolution"), HC.cell_text(F.col("cell")).alias("hex"), "count"
    )


def hex_count_colors(spark: SparkSession, tables_dir: str, vmin=None, vmax=None) -> DataFrame:
    """Property counts per cell coloured by density with viridis."""
    C.check_bounds(vmin, vmax)
    counts = materialize(site_counts(Tables(spark, tables_dir).gtu))
    return C.colorize(counts, "count", "viridis", vmin, vmax).select("hex", "count", "count_scaled", "fill_color")


def hex_band_counts(spark: SparkSession, tables_dir: str, resolution: int = 6) -> DataFrame:
    """Scored units per cell in each score band, over all carriers."""
    units = Tables(spark, tables_dir).scored_units.where(F.col("unit_id").isNotNull())
    cells = HB.with_cell(units, "unit_latitude", "unit_longitude", resolution)
    bands = [F.count(F.when(F.col("score_binned") == b, 1)).alias(f"band_{b}") for b in range(1, 6)]
    unbanded = F.count(F.when(F.col("score_binned").isNull() | ~F.col("score_binned").between(1, 5), 1))
    return (
        cells.groupBy("cell")
        .agg(*bands, unbanded.alias("unbanded"), F.count(F.lit(1)).alias("units"))
        .select(HC.cell_text(F.col("cell")).alias("hex"), *[f"band_{b}" for b in range(1, 6)], "unbanded", "units")
    )


def carrier_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, worst-band units and unscored units per carrier."""
    units = Tables(spark, tables_dir).scored_units.where(F.col("unit_id").isNotNull())
    return (
        units.groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count(F.when(F.col("score_binned") <= 1, 1)).alias("low"),
            F.count(F.when(F.col("score_binned").isNull(), 1)).alias("unscored"),
        )
        .withColumn("pct_low", F.col("low") / F.col("units"))
    )


def coordinate_problem(lat: F.Column, lng: F.Column) -> F.Column:
    """missing, out_of_range or zero; NULL when the point can be placed."""
    missing = lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng) | (F.abs(lat) == float("inf")) | (
        F.abs(lng) == float("inf")
    )
    return (
        F.when(missing, "missing")
        .when((F.abs(lat) > 90) | (F.abs(lng) > 180), "out_of_range")
        .when((lat == 0) & (lng == 0), "zero")
    )


def unit_coordinate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine scored units whose coordinates cannot be placed.

    The quarantined rows are written to their own table and read back.
    """
    units = Tables(spark, tables_dir).scored_units
    bad = units.select(
        "unit_id", "carrier", coordinate_problem(F.col("unit_latitude"), F.col("unit_longitude")).alias("problem")
    ).where(F.col("problem").isNotNull())
    out = scratch_path(spark, "unit_quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def location_coordinate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine capture sites whose coordinates cannot be placed."""
    gtu = Tables(spark, tables_dir).gtu
    bad = gtu.select("id", coordinate_problem(F.col("latitude"), F.col("longitude")).alias("problem")).where(
        F.col("problem").isNotNull()
    )
    out = scratch_path(spark, "site_quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def approx_hex_distinct_properties(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct properties per cell (HyperLogLog++)."""
    gtu = Tables(spark, tables_dir).gtu
    cells = HB.with_cell(gtu, "latitude", "longitude")
    return cells.groupBy("cell").agg(
        F.count(F.lit(1)).alias("rows"),
        F.least(F.approx_count_distinct("property_id", rsd), F.count("property_id")).cast("bigint").alias(
            "approx_properties"
        ),
    ).select(HC.cell_text(F.col("cell")).alias("hex"), "rows", "approx_properties")


def hex_footprint_scores(spark: SparkSession, tables_dir: str, resolution: int = 6) -> DataFrame:
    """Mean footprint score and band counts per cell of the box centre."""
    fp = Tables(spark, tables_dir).footprints
    box = G.bbox(F.col("parts"))
    score = J.model_score(F.col("predictions"))
    parsed = G.with_parts(fp.select("geom", score.alias("score")), "geom")
    rows = (
        parsed.where(F.col("parts").isNotNull())
        .select(
            "score",
            J.score_band(F.col("score")).alias("band"),
            ((box["south"] + box["north"]) / 2).alias("lat"),
            ((box["west"] + box["east"]) / 2).alias("lng"),
        )
    )
    cells = HB.with_cell(rows, "lat", "lng", resolution)
    bands = [F.count(F.when(F.col("band") == b, 1)).alias(f"score_{b}") for b in range(1, 6)]
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("footprints"), F.avg("score").alias("avg"), *bands).select(
        HC.cell_text(F.col("cell")).alias("hex"), "footprints", "avg", *[f"score_{b}" for b in range(1, 6)]
    )


def hex_zone_crosswalk(spark: SparkSession, tables_dir: str, resolution: int = 6) -> DataFrame:
    """Share of each cell's footprint rows that meet each zone, to move hex maps onto zones."""
    t = Tables(spark, tables_dir)
    box = G.bbox(F.col("parts"))
    centres = Z.scored_footprints(t.footprints).select(
        "footprint_id", ((box["south"] + box["north"]) / 2).alias("lat"), ((box["west"] + box["east"]) / 2).alias("lng")
    )
    placed = materialize(HB.with_cell(centres, "lat", "lng", resolution).select("footprint_id", "cell"))
    totals = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("hex_footprints"))
    pairs = Z.zone_footprint_pairs(t.zip_zones, t.footprints).select("gid", "zcta5ce10", "footprint_id")
    met = placed.join(pairs, "footprint_id").groupBy("cell", "gid", "zcta5ce10").agg(F.count(F.lit(1)).alias("footprints"))
    return met.join(totals, "cell").select(
        HC.cell_text(F.col("cell")).alias("hex"),
        "gid",
        "zcta5ce10",
        "footprints",
        "hex_footprints",
        (F.col("footprints") / F.col("hex_footprints")).alias("share"),
    )


def low_score_hexmap(
    spark: SparkSession,
    tables_dir: str,
    carrier: str = DEFAULT_CARRIER,
    vmin=None,
    vmax=None,
    support: int = HB.DEFAULT_SUPPORT,
    resolution: int = 6,
) -> DataFrame:
    """Share of a carrier's units in the worst band per cell."""
    units = Tables(spark, tables_dir).scored_units.where(F.col("carrier") == F.lit(carrier))
    return HB.low_score_hexmap(units, vmin, vmax, support, resolution)


def carrier_hexmaps(spark: SparkSession, tables_dir: str, support: int = HB.DEFAULT_SUPPORT) -> DataFrame:
    """The low-score hex map of every carrier, each scaled on its own."""
    units = Tables(spark, tables_dir).scored_units
    return HB.low_score_hexmap(units, None, None, support, 6, group_cols=["carrier"])


def score_scatter(
    spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER, vmin=None, vmax=None
) -> DataFrame:
    """Every unit of a carrier coloured by its score band, red to green."""
    units = Tables(spark, tables_dir).scored_units.where(F.col("carrier") == F.lit(carrier))
    out = C.colorize(units, "score_binned", "RdYlGn", vmin, vmax)
    return C.require_fill_color(
        out.select(
            "unit_id", "carrier", "unit_latitude", "unit_longitude", "score_binned", "score_binned_scaled", "fill_color"
        )
    )


def hex_layer(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Layer rows of the low-score hex map; optionally one JSON array."""
    layer = L.hex_layer(low_score_hexmap(spark, tables_dir))
    if out_path is not None:
        write_json_array(layer, out_path, ["hex", "fill_color", "tooltip"], "hex")
    return layer


def point_layer(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Layer rows of the unit scatter; optionally written as JSON Lines."""
    layer = L.point_layer(score_scatter(spark, tables_dir))
    if out_path is not None:
        layer.write.mode("overwrite").json(out_path)
    return layer


# Reference SQL (DuckDB, tables as views) for the jobs plain SQL can state.

CARRIER_SCORE_SUMMARY_SQL = """
SELECT carrier, count(*) AS units,
       count(*) FILTER (WHERE score_binned <= 1) AS low,
       count(*) FILTER (WHERE score_binned IS NULL) AS unscored,
       (count(*) FILTER (WHERE score_binned <= 1)) / count(*) AS pct_low
FROM scored_units WHERE unit_id IS NOT NULL GROUP BY carrier
"""

UNIT_COORDINATE_CHECK_SQL = """
SELECT unit_id, carrier, problem FROM (
  SELECT unit_id, carrier,
         CASE WHEN unit_latitude IS NULL OR unit_longitude IS NULL OR isnan(unit_latitude) OR isnan(unit_longitude)
                   OR isinf(unit_latitude) OR isinf(unit_longitude) THEN 'missing'
              WHEN abs(unit_latitude) > 90 OR abs(unit_longitude) > 180 THEN 'out_of_range'
              WHEN unit_latitude = 0 AND unit_longitude = 0 THEN 'zero' END AS problem
  FROM scored_units) t
WHERE problem IS NOT NULL
"""

LOCATION_COORDINATE_CHECK_SQL = """
SELECT id, problem FROM (
  SELECT id,
         CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                   OR isinf(latitude) OR isinf(longitude) THEN 'missing'
              WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
              WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS problem
  FROM gtu) t
WHERE problem IS NOT NULL
"""
