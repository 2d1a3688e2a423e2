"""Finished maps made from folders of CSV files, in one run each.

``finished_zones`` publishes the zones that an interrupted run has left as one
small file per zone; ``carrier_maps`` turns each carrier's score file into its hex
map and its point map. Both read their files once, with declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.functions import color as C
from roofatlas.functions import hexcell as HC
from roofatlas.operators import hexbin as HB
from roofatlas.operators import layers as L
from roofatlas.plans.exports import with_features
from roofatlas.session import stored
from roofatlas.sources.sinks import write_json_documents, write_key_lines
from roofatlas.sources.tables import read_checked_csv

SCORE_FILES = "scores_*.csv"


def finished_zones(spark: SparkSession, stats_files: str, shape_files: str, out_dir: str) -> DataFrame:
    """Regional zone maps from statistics and shapes in CSV files.

    ``stats_files`` names the files of a zone run (a path or glob) and
    ``shape_files`` those with the shapes. A zone counts once; of several files
    with its row, the newest decides. Features go to ``{out_dir}/features/region=R/``,
    one to a line, and records that cannot be read to ``{out_dir}/malformed``.
    """
    stats, bad_stats = read_checked_csv(spark, stats_files, "zone_stats")
    shapes, bad_shapes = read_checked_csv(spark, shape_files, "zip_shapes")
    columns = [c for c in stats.columns if not c.startswith("file_")]
    latest = stats.groupBy("gid").agg(F.max_by(F.struct(*columns), F.struct("file_time", "file_name")).alias("row"))
    zones = stored(with_features(latest.select("row.*"), shapes).drop("avg"), "finished_zones")
    write_key_lines(zones, f"{out_dir}/features", "feature", "region")
    bad_stats.unionByName(bad_shapes).write.parquet(f"{out_dir}/malformed")
    bands = [f"score_{b}" for b in range(1, 6)]
    return zones.select("region", "gid", "zcta5ce10", *bands, "percentage_1", "feature")


def name_in_file(name: Column) -> Column:
    """A carrier's name as part of a file name: letters, digits and ``.-_+~`` only."""
    return F.replace(F.translate(F.url_encode(name), "%", "~"), F.lit("*"), F.lit("~2A"))


def name_of_file(part: Column) -> Column:
    """The name that :func:`name_in_file` has written."""
    return F.url_decode(F.translate(part, "~", "%"))


def carrier_maps(spark: SparkSession, scores_dir: str, out_dir: str, support: int = HB.DEFAULT_SUPPORT) -> DataFrame:
    """Hex and point maps of all carriers, and a report row for each.

    Every file ``scores_{name}.csv`` in ``scores_dir`` holds the units of one carrier,
    named as by :func:`name_in_file`. The maps are ``{out_dir}/hexes/file={name}/``, one
    JSON array each, and ``{out_dir}/points/file={name}/``, JSON Lines in any number of
    files. Units without a usable location go to ``{out_dir}/unplaced``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", SCORE_FILES).load(scores_dir)
    part = lambda file_name: F.regexp_extract(file_name, r"^scores_(.*)\.csv$", 1)
    carriers = stored(files.select(part(F.col("_metadata.file_name")).alias("file")), "carriers")
    units, _ = read_checked_csv(spark, f"{scores_dir}/{SCORE_FILES}", "carrier_scores")
    lat, lng = F.col("unit_latitude"), F.col("unit_longitude")
    named = units.withColumn("file", part(F.col("file_name"))).drop("file_name", "file_time")
    units = stored(named.withColumn("cell", HC.cell(lat, lng)), "carrier_units")

    placed = units.where("cell is not null")
    counts = HB.placed_low_score_counts(placed, ["file"]).withColumnRenamed("low", "positive")
    hexes = HB.share_map(counts, "pct", "RdYlGn_r", None, None, support, ["file"])
    layer = L.hex_layer(hexes, keys=("file",))
    items = layer.select("file", "hex", F.to_json(F.struct("hex", "fill_color", "tooltip")).alias("item"))
    write_json_documents(items, f"{out_dir}/hexes", "item", "hex", "file", documents=carriers)

    coloured = C.colorize(units, "score_binned", "RdYlGn", group_cols=["file"]).where("cell is not null")
    points = L.point_layer(coloured, keys=("file",))
    record = F.to_json(F.struct("position", "fill_color", "tooltip"))
    write_key_lines(points.select("file", record.alias("point")), f"{out_dir}/points", "point", "file")
    carrier = name_of_file(F.col("file")).alias("carrier")
    units.where("cell is null").select(carrier, *[c for c in units.columns if c not in ("file", "cell")]).write.parquet(
        f"{out_dir}/unplaced"
    )

    rows = units.groupBy("file").agg(F.count("*").alias("rows_read"), F.count("cell").alias("points"))
    maps = hexes.groupBy("file").agg(F.count("*").alias("hexes"), F.max("pct").alias("max_pct"))
    none = F.lit(0).cast("bigint")
    return carriers.join(rows, "file", "left").join(maps, "file", "left").select(
        carrier,
        F.coalesce("rows_read", none).alias("rows_read"),
        F.coalesce(F.col("rows_read") - F.col("points"), none).alias("unplaced"),
        F.coalesce("points", none).alias("points"),
        F.coalesce("hexes", none).alias("hexes"),
        "max_pct",
    )
