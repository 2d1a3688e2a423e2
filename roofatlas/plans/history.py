"""Monthly histories: zone statistics and ground-truth coverage as they were.

Both are kept in tables with one part per calendar month (UTC), see
:mod:`roofatlas.operators.versions`. Loading a month again replaces it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roofatlas.functions import geometry as G
from roofatlas.functions import hexcell as HC
from roofatlas.functions import json_values as J
from roofatlas.operators import hexbin as HB
from roofatlas.operators import spatial_join as SJ
from roofatlas.operators import zones as Z
from roofatlas.operators.versions import VersionedTable
from roofatlas.session import materialize, scratch_path
from roofatlas.sources.tables import Tables

BANDS = [f"score_{b}" for b in range(1, 6)]
ZONE_MONTHS = "month date, gid bigint, zcta5ce10 string, footprints bigint, avg double, " + ", ".join(f"{b} bigint" for b in BANDS)
COVERAGE_MONTHS = "cell bigint, month date, sites bigint, known bigint, properties binary"
#: Log2 of a full sketch's registers: a standard error of 1.6 %. Sketches of few values are smaller and nearly exact.
SKETCH_SIZE = 12


def month_of(moment: Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def months_in(rows: DataFrame) -> list[datetime.date]:
    """All months that occur in the column ``month``, in order."""
    return sorted(r.month for r in rows.select("month").where("month is not null").distinct().collect())


def zone_months(zones: DataFrame, footprints: DataFrame, versions: DataFrame, months: list[datetime.date]) -> DataFrame:
    """Statistics of each zone at the end of each of the ``months``.

    ``versions`` has ``footprint_id``, ``updated_at``, ``score`` and ``month``. A
    score holds from its month to the footprint's next one. Footprints are added
    up by zone and these two months first, so that only sums are repeated for
    the months between, not footprints.
    """
    last = versions.where("month is not null").groupBy("footprint_id", "month").agg(F.max_by("score", "updated_at").alias("score"))
    until = F.lead("month").over(Window.partitionBy("footprint_id").orderBy("month"))
    spans = last.withColumn("until", until).withColumn("band", J.score_band(F.col("score")))
    shapes = G.with_parts(footprints.select("footprint_id", "geom"), "geom").where(F.col("parts").isNotNull())
    pairs = SJ.polygon_pairs(SJ.zone_pieces(Z.usable_zones(zones)), shapes, "footprint_id").select("gid", "zcta5ce10", "footprint_id")
    sums = pairs.join(spans, "footprint_id").groupBy("gid", "zcta5ce10", "month", "until").agg(
        F.count("*").alias("footprints"),
        F.count("score").alias("scored"),
        F.sum("score").alias("total"),
        *[F.count_if(F.col("band") == b).alias(name) for b, name in enumerate(BANDS, 1)],
    )
    asked = F.array(*map(F.lit, months)).cast("array<date>")
    held = F.filter(asked, lambda m: (m >= F.col("month")) & F.coalesce(m < F.col("until"), F.lit(True)))
    each = sums.withColumn("month", F.explode(held))
    return each.groupBy("month", "gid", "zcta5ce10").agg(
        F.sum("footprints").alias("footprints"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("avg"),
        *[F.sum(name).alias(name) for name in BANDS],
    )


def zone_score_history(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, months: list[datetime.date] | None = None
) -> DataFrame:
    """Zone statistics of every month in which footprints were scored, each kept as a version of its own.

    A month counts every footprint once, with its newest score by the month's
    end. ``months`` loads only some; the result has all that are stored.
    """
    t = Tables(spark, tables_dir)
    scores = t.footprint_versions.select(
        "footprint_id", "updated_at", J.model_score(F.col("predictions")).alias("score"), month_of(F.col("updated_at")).alias("month")
    )
    loaded = months_in(scores) if months is None else months
    store = VersionedTable(spark, store_dir or scratch_path(spark, "zone_history"), ZONE_MONTHS, "month")
    store.update(zone_months(t.zip_zones, t.footprints, scores, loaded), [str(m) for m in loaded])
    return store.read()


def coverage_months(sites: DataFrame) -> DataFrame:
    """One summary per hex and month: rows, rows with a property, and a sketch of the properties."""
    placed = HB.with_cell(sites, "latitude", "longitude").withColumn("month", month_of(F.col("captured_at")))
    return placed.where("month is not null").groupBy("cell", "month").agg(
        F.count("*").alias("sites"),
        F.count("property_id").alias("known"),
        F.hll_sketch_agg("property_id", SKETCH_SIZE).alias("properties"),
    )


def coverage_to_date(summaries: DataFrame) -> DataFrame:
    """Estimated distinct properties per hex, in each month and up to it, from monthly summaries alone."""
    so_far = Window.partitionBy("cell").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(
        "*", F.hll_union_agg("properties").over(so_far).alias("all_properties"), F.sum("known").over(so_far).alias("all_known")
    )
    estimate = lambda sketch, most: F.least(F.hll_sketch_estimate(sketch), F.col(most))
    return merged.select(
        HC.cell_text(F.col("cell")).alias("hex"),
        "month",
        "sites",
        estimate("properties", "known").alias("approx_properties"),
        estimate("all_properties", "all_known").alias("approx_to_date"),
    )


def capture_coverage_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Growth of ground-truth coverage per hex: properties captured by month and to date.

    The sites are read once into stored monthly summaries; properties seen in
    several months count once to date because their sketches are merged.
    """
    summaries = materialize(coverage_months(Tables(spark, tables_dir).gtu))
    store = VersionedTable(spark, store_dir or scratch_path(spark, "coverage_history"), COVERAGE_MONTHS, "month")
    store.update(summaries, [str(m) for m in months_in(summaries)])
    return coverage_to_date(store.read())
