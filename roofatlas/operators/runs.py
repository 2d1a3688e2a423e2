"""The output listing of earlier per-zone runs, and the work lists it implies.

Earlier runs wrote one ``{gid}_{zcta5ce10}.csv`` per zone; a listing of that
folder (path, line count, ...) is the only record of what finished. A zone is
*finished* when any ``.csv`` file for its gid is listed, whatever its size,
and *empty* when a listed file has fewer than two lines (header only or
nothing). Resume computes zones that are not finished; repair recomputes
zones with an empty file in given two-digit ZIP prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# gid, underscore, ZIP part, .csv — on the last path element
_FILE_NAME = r"(?:^|/)([0-9]+)_([^/]*)\.csv$"

DEFAULT_REPAIR_PREFIXES = ("37", "38", "40", "41", "42", "63", "64", "65", "73", "74")


def zone_files(listing: DataFrame) -> DataFrame:
    """``gid, zip_part, n_lines, path`` of every listed per-zone CSV file."""
    gid_text = F.regexp_extract("path", _FILE_NAME, 1)
    return listing.select(
        F.when(gid_text != "", gid_text.try_cast("decimal(38,0)")).alias("gid_wide"),
        F.regexp_extract("path", _FILE_NAME, 2).alias("zip_part"),
        "n_lines",
        "path",
    ).where(F.col("gid_wide").isNotNull() & (F.col("gid_wide") <= F.lit(9223372036854775807))).select(
        F.col("gid_wide").cast("bigint").alias("gid"), "zip_part", "n_lines", "path"
    )


def finished_files(listing: DataFrame, zones: DataFrame) -> DataFrame:
    """``gid, n_files, complete, in_zones`` per gid with a listed file."""
    files = zone_files(listing)
    per = files.groupBy("gid").agg(
        F.count(F.lit(1)).alias("n_files"), F.max(F.col("n_lines") >= 2).alias("complete")
    )
    known = zones.select("gid").distinct().withColumn("in_zones", F.lit(True))
    return per.join(known, "gid", "left").select(
        "gid", "n_files", "complete", F.coalesce("in_zones", F.lit(False)).alias("in_zones")
    )


def pending(zones: DataFrame, listing: DataFrame) -> DataFrame:
    """Zones with no listed file: the work of a resumed run."""
    done = zone_files(listing).select("gid").distinct()
    return zones.join(done, "gid", "left_anti")


def prefix_match(zip_part: Column, prefixes) -> Column:
    return F.substring(zip_part, 1, 2).isin(list(prefixes))


def empty_outputs(zones: DataFrame, listing: DataFrame, prefixes=DEFAULT_REPAIR_PREFIXES) -> DataFrame:
    """``gid, zcta5ce10, n_lines`` of zones with a short file in the prefixes."""
    short = zone_files(listing).where(prefix_match(F.col("zip_part"), prefixes) & (F.col("n_lines") < 2))
    per = short.groupBy("gid").agg(F.min("n_lines").alias("n_lines"))
    return zones.select("gid", "zcta5ce10").join(per, "gid")


def progress(zones: DataFrame, listing: DataFrame, prefixes=DEFAULT_REPAIR_PREFIXES) -> DataFrame:
    """One row: all zones, finished, pending, and zones a repair would request."""
    done = zone_files(listing).select("gid").distinct().withColumn("finished", F.lit(1))
    asked = empty_outputs(zones, listing, prefixes).select("gid").withColumn("requested", F.lit(1))
    z = zones.select("gid").join(done, "gid", "left").join(asked, "gid", "left")
    return z.agg(
        F.count(F.lit(1)).alias("all_zones"),
        F.count("finished").alias("finished"),
        (F.count(F.lit(1)) - F.count("finished")).alias("pending"),
        F.count("requested").alias("requested"),
    )
