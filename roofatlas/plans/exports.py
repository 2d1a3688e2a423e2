"""GeoJSON export of zone statistics, one FeatureCollection per ZIP region.

Features are built as text: the shape's GeoJSON geometry is spliced in as
written (after validation), and the properties object is produced by
``to_json`` with NULL fields kept, so no geometry is re-parsed or re-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.functions import geometry as G
from roofatlas.operators import zones as Z
from roofatlas.plans.zone_stats import zone_scores
from roofatlas.session import materialize, scratch_path, stored
from roofatlas.sources.sinks import write_json_documents, write_key_lines
from roofatlas.sources.tables import Tables

COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
COLLECTION_SUFFIX = "]}"


def with_features(stats: DataFrame, shapes: DataFrame) -> DataFrame:
    """Statistics of zones with a valid shape and a mean, with ``region``, ``percentage_1`` and ``feature``."""
    joined = stats.join(shapes.select("gid", "st_asgeojson"), "gid")
    shaped = (
        G.with_parts(joined, "st_asgeojson", "_shape")
        .where(F.col("_shape").isNotNull() & F.col("avg").isNotNull())
        .drop("_shape")
    )
    total = sum((F.col(f"score_{b}") for b in range(2, 6)), F.col("score_1"))
    shaped = shaped.withColumn("percentage_1", F.try_divide(F.col("score_1"), total) * 100.0)
    props = F.struct(F.col("zcta5ce10").alias("zipcode"), *[f"score_{b}" for b in range(1, 6)], "percentage_1")
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.col("st_asgeojson"),
        F.lit(',"properties":'),
        F.to_json(props, {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    return shaped.select(
        Z.region_of(F.col("zcta5ce10")).alias("region"), *stats.columns, "percentage_1", feature.alias("feature")
    )


def features(stats: DataFrame, shapes: DataFrame) -> DataFrame:
    """``region, gid, feature`` for zones with a valid shape and a mean."""
    return with_features(stats, shapes).select("region", "gid", "feature")


def zone_geojson_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, one_per_line: bool = False
) -> DataFrame:
    """Zone Features; with ``out_dir`` also written by region, under ``{out_dir}/region=R/``.

    A region is one FeatureCollection document, written by one task. With
    ``one_per_line`` it is any number of files with a Feature on each line.
    """
    t = Tables(spark, tables_dir)
    feats = features(zone_scores(spark, tables_dir), t.zip_shapes)
    if out_dir is not None:
        feats = stored(feats, "zone_features")
        if one_per_line:
            write_key_lines(feats, out_dir, "feature", "region")
        else:
            write_region_documents(feats, out_dir)
    return feats


def write_region_documents(feats: DataFrame, out_dir: str) -> None:
    write_json_documents(
        feats, out_dir, "feature", "gid", "region", prefix=COLLECTION_PREFIX, suffix=COLLECTION_SUFFIX
    )


def region_feature_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One FeatureCollection document per region, written as text and read back.

    Each document is written by one task and read back whole; a region holds
    at most one feature per five-digit ZIP code of that region.
    """
    out = scratch_path(spark, "feature_collections")
    t = Tables(spark, tables_dir)
    feats = materialize(features(zone_scores(spark, tables_dir), t.zip_shapes))
    write_region_documents(feats, out)
    counts = feats.groupBy("region").agg(F.count(F.lit(1)).alias("n_features"))
    docs = (
        spark.read.text(out, wholetext=True)
        .select(F.col("region").cast("string").alias("region"), F.col("value").alias("document"))
    )
    return counts.join(docs, "region").select("region", "n_features", "document")


def shape_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones without a shape, and shapes that are unreadable or have no zone: a row for each problem."""
    t = Tables(spark, tables_dir)
    zones = t.zip_zones.select("gid", F.lit(True).alias("in_zones"))
    shapes = G.with_parts(t.zip_shapes, "st_asgeojson", "_shape").select(
        "gid", F.col("_shape").isNotNull().alias("valid"), F.lit(True).alias("in_shapes")
    )
    both = zones.join(shapes, "gid", "full")
    problems = F.array(
        F.when(F.col("in_shapes").isNull(), "no_shape"),
        F.when(F.col("in_zones").isNull(), "no_zone"),
        F.when(~F.col("valid"), "invalid_shape"),
    )
    return both.select("gid", F.explode(F.array_compact(problems)).alias("problem"))
