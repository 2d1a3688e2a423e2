"""Human annotations of capture sites: classifier maladies and areas.

A vision classifier points to an annotation type; the malady is the type name
from its seventh character (``dturk_tarp`` gives ``tarp``), and the area of
that malady sits in the annotation's ``data_points`` under ``dturk_`` plus the
malady's key. The lookup has a row for each classifier and is broadcast, so
annotations are never shuffled by their few classifiers; annotations and sites
are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofatlas.functions import json_values as J
from roofatlas.functions.hexcell import cell_text

KEY_PREFIX = "dturk_"
NAME_OFFSET = 7


def classifier_maladies(classifiers: DataFrame, types: DataFrame, keys: DataFrame) -> DataFrame:
    """``vision_classifier_id, annotation_type_id, malady, key, json_key``."""
    named = classifiers.join(
        types.select(F.col("id").alias("annotation_type_id"), "name"), "annotation_type_id"
    ).select("vision_classifier_id", "annotation_type_id", F.substring("name", NAME_OFFSET, 1 << 30).alias("malady"))
    with_key = named.join(keys.select("malady", "key"), "malady", "left")
    return with_key.select(
        "vision_classifier_id",
        "annotation_type_id",
        "malady",
        "key",
        F.when(F.col("key").isNotNull(), F.concat(F.lit(KEY_PREFIX), F.col("key"))).alias("json_key"),
    )


def with_area(annotations: DataFrame, maladies: DataFrame, how: str = "inner") -> DataFrame:
    """Attach malady, json_key and the malady area of each annotation row."""
    m = maladies.select("vision_classifier_id", "malady", "json_key")
    rows = annotations.join(F.broadcast(m), "vision_classifier_id", how)
    area = J.key_number(F.col("data_points"), F.col("json_key"))
    return rows.withColumn("area", area).withColumn("positive", F.coalesce(F.col("area") > 0, F.lit(False)))


def located(annotations: DataFrame, gtu: DataFrame) -> DataFrame:
    """Inner join of annotation rows to their capture sites (and cells)."""
    extra = ["cell"] if "cell" in gtu.columns else []
    sites = gtu.select(F.col("id").alias("gtu_id"), "property_id", "latitude", "longitude", *extra)
    return annotations.join(sites, "gtu_id")


def keyed_rows(annotations: DataFrame, gtu: DataFrame, maladies: DataFrame) -> DataFrame:
    """Annotation rows of classifiers that have a key, with site and area."""
    keyed = maladies.where(F.col("json_key").isNotNull())
    return located(with_area(annotations, keyed), gtu)


def keyed_rows_in_cells(annotations: DataFrame, gtu: DataFrame, maladies: DataFrame, resolution: int = 6) -> DataFrame:
    """Like :func:`keyed_rows`, for sites that have an H3 cell, with ``cell``.

    Cells are computed once per site, before the join, since a site is
    usually annotated many times.
    """
    from roofatlas.operators.hexbin import with_cell

    keyed = maladies.where(F.col("json_key").isNotNull())
    sites = with_cell(gtu.select("id", "property_id", "latitude", "longitude"), "latitude", "longitude", resolution)
    return located(with_area(annotations, keyed), sites)


def counts_in_cells(
    annotations: DataFrame, gtu: DataFrame, maladies: DataFrame, keys: list[str] | None = None, resolution: int = 6
) -> DataFrame:
    """``keys..., hex, count, positive, seen`` of annotations by the cell of their site.

    Annotations are counted per site before the join, so the shuffle carries a
    row for each site and key, however often a site was annotated. ``count`` and
    ``positive`` leave out sites without a property; ``seen`` has all positives.
    Sites that come with their ``cell`` keep it.
    """
    from roofatlas.operators.hexbin import with_cell

    keys = keys or []
    keyed = with_area(annotations, maladies.where(F.col("json_key").isNotNull()))
    per_site = keyed.groupBy("gtu_id", *keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("positive").alias("n_positive"))
    placed = gtu if "cell" in gtu.columns else with_cell(gtu, "latitude", "longitude", resolution)
    sites = placed.select(F.col("id").alias("gtu_id"), "cell", F.col("property_id").isNotNull().alias("named"))
    of_named = lambda n: F.sum(F.when(F.col("named"), F.col(n)).otherwise(0))
    counts = per_site.join(sites, "gtu_id").groupBy(*keys, "cell").agg(
        of_named("n").alias("count"), of_named("n_positive").alias("positive"), F.sum("n_positive").alias("seen")
    )
    return counts.select(*keys, cell_text(F.col("cell")).alias("hex"), "count", "positive", "seen")
