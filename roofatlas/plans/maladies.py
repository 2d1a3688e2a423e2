"""Malady jobs: annotation areas, orphans, malady hex maps and zone shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.functions import hexcell as HC
from roofatlas.functions import json_values as J
from roofatlas.operators import annotations as A
from roofatlas.operators import hexbin as HB
from roofatlas.operators import layers as L
from roofatlas.operators import spatial_join as SJ
from roofatlas.operators import zones as Z
from roofatlas.plans.hexmaps import hex_zone_crosswalk
from roofatlas.session import dealt_by, materialize, scratch_path, stored
from roofatlas.sources.sinks import write_json_array, write_json_documents
from roofatlas.sources.tables import Tables, read_json_array

DEFAULT_CLASSIFIER = 101


def _maladies(t: Tables) -> DataFrame:
    return A.classifier_maladies(t.classifiers, t.annotation_types, t.malady_keys)


def classifier_maladies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malady name and JSON area key of each vision classifier."""
    return _maladies(Tables(spark, tables_dir))


def annotation_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annotation row with the property and coordinates of its site."""
    t = Tables(spark, tables_dir)
    return A.located(t.annotations, t.gtu).select(
        "id", "gtu_id", "vision_classifier_id", "property_id", "latitude", "longitude"
    )


def annotation_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malady area each annotation's own classifier measures."""
    t = Tables(spark, tables_dir)
    rows = A.with_area(t.annotations, _maladies(t), "left")
    rows = dealt_by(rows.select("id", "vision_classifier_id", "malady", "area", "positive"), "id", t.annotations.count())
    return rows.groupBy("id", "vision_classifier_id", "malady").agg(
        F.first("area").alias("area"), F.first("positive").alias("positive")
    )


def duplicate_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation ids on more than one row."""
    a = Tables(spark, tables_dir).annotations
    return a.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def annotation_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotations whose capture site or classifier is unknown."""
    t = Tables(spark, tables_dir)
    one = t.annotations.groupBy("id").agg(
        F.first("gtu_id").alias("gtu_id"), F.first("vision_classifier_id").alias("vision_classifier_id")
    )
    no_site = one.join(t.gtu.select(F.col("id").alias("gtu_id")), "gtu_id", "left_anti").withColumn(
        "problem", F.lit("no_site")
    )
    no_classifier = one.join(
        t.classifiers.select("vision_classifier_id"), "vision_classifier_id", "left_anti"
    ).withColumn("problem", F.lit("no_classifier"))
    cols = ["id", "problem", "gtu_id", "vision_classifier_id"]
    return no_site.select(*cols).unionByName(no_classifier.select(*cols))


def _classifier_rows(t: Tables, classifier, resolution: int = 6) -> DataFrame:
    """Keyed annotation rows with their site's cell, of one or all classifiers."""
    annotations = t.annotations
    if classifier is not None:
        annotations = annotations.where(F.col("vision_classifier_id") == F.lit(classifier))
    return A.keyed_rows_in_cells(annotations, t.gtu, _maladies(t), resolution)


def _cell_counts(t: Tables, classifier=None, keys: list[str] | None = None, resolution: int = 6) -> DataFrame:
    """Counts per cell of the annotations of one or all classifiers."""
    annotations = t.annotations
    if classifier is not None:
        annotations = annotations.where(F.col("vision_classifier_id") == F.lit(classifier))
    return A.counts_in_cells(annotations, t.gtu, _maladies(t), keys, resolution)


def malady_hexmap(
    spark: SparkSession,
    tables_dir: str,
    classifier: int = DEFAULT_CLASSIFIER,
    vmin=None,
    vmax=None,
    support: int = HB.DEFAULT_SUPPORT,
    resolution: int = 6,
) -> DataFrame:
    """Share of one classifier's annotations with a positive area per cell."""
    t = Tables(spark, tables_dir)
    counts = _cell_counts(t, classifier, resolution=resolution)
    return HB.share_map(counts, "pct_pos", "viridis", vmin, vmax, support)


def classifier_hexmaps(spark: SparkSession, tables_dir: str, support: int = HB.DEFAULT_SUPPORT) -> DataFrame:
    """The malady hex map of every classifier with a key, each scaled alone."""
    t = Tables(spark, tables_dir)
    counts = _cell_counts(t, keys=["vision_classifier_id", "malady"])
    return HB.share_map(counts, "pct_pos", "viridis", None, None, support, ["vision_classifier_id", "malady"])


def malady_map_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map layers of all classifiers' malady maps, each also written as one JSON array.

    Documents go to ``{out_dir}/vision_classifier_id=value/``.
    """
    layer = materialize(L.hex_layer(classifier_hexmaps(spark, tables_dir), keys=("vision_classifier_id", "malady")))
    record = F.to_json(F.struct("hex", "fill_color", "tooltip")).alias("record")
    documents = layer.select("vision_classifier_id", "hex", record)
    write_json_documents(
        documents, out_dir or scratch_path(spark, "malady_layers"), "record", "hex", "vision_classifier_id"
    )
    return layer


def malady_area_counts(
    spark: SparkSession, tables_dir: str, classifier: int = DEFAULT_CLASSIFIER, out_dir: str | None = None
) -> DataFrame:
    """Hex count tables of all and of positive annotations of a classifier.

    With ``out_dir`` the two tables are also written as JSON arrays sorted by
    hex: ``{malady}_areas.json`` (positive) and ``all_{malady}_areas.json``.
    """
    t = Tables(spark, tables_dir)
    counts = _cell_counts(t, classifier)
    if out_dir is not None:
        counts = stored(counts, "malady_cell_counts")
    all_counts = counts.select(F.lit("all").alias("kind"), "hex", "count")
    pos_counts = counts.where("seen > 0").select(F.lit("positive").alias("kind"), "hex", F.col("positive").alias("count"))
    if out_dir is not None:
        malady = _maladies(t).where(F.col("vision_classifier_id") == F.lit(classifier)).first()
        if malady is not None:
            name = malady["malady"]
            write_json_array(pos_counts, f"{out_dir}/{name}_areas.json", ["hex", "count"], "hex")
            write_json_array(all_counts, f"{out_dir}/all_{name}_areas.json", ["hex", "count"], "hex")
    return all_counts.unionByName(pos_counts)


def ratio_hexmap_from_files(
    spark: SparkSession, total_path: str, positive_path: str, vmin=None, vmax=None, support: int = HB.DEFAULT_SUPPORT
) -> DataFrame:
    """Fraction map from two JSON-array hex count files."""
    total = read_json_array(spark, total_path, "hex_counts")
    positive = read_json_array(spark, positive_path, "hex_counts")
    return HB.ratio_hexmap(total, positive, vmin, vmax, support)


def ratio_hexmap(spark: SparkSession, tables_dir: str, classifier: int = 102) -> DataFrame:
    """Fraction map of a classifier, through its two written count files."""
    t = Tables(spark, tables_dir)
    malady = _maladies(t).where(F.col("vision_classifier_id") == F.lit(classifier)).first()
    if malady is None or malady["json_key"] is None:
        empty = spark.createDataFrame([], "hex string, count bigint")
        return HB.ratio_hexmap(empty, empty)
    out = scratch_path(spark, "malady_counts")
    malady_area_counts(spark, tables_dir, classifier, out)
    name = malady["malady"]
    return ratio_hexmap_from_files(spark, f"{out}/all_{name}_areas.json", f"{out}/{name}_areas.json")


def hex_malady_area_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive annotations and their total and largest area per cell."""
    t = Tables(spark, tables_dir)
    rows = _classifier_rows(t, None).where(F.col("area") > 0)
    return rows.groupBy("vision_classifier_id", "cell").agg(
        F.count(F.lit(1)).alias("positives"), F.sum("area").alias("area_sum"), F.max("area").alias("area_max")
    ).select("vision_classifier_id", HC.cell_text(F.col("cell")).alias("hex"), "positives", "area_sum", "area_max")


def zone_malady_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated sites per zone and classifier, and the share with a positive area."""
    t = Tables(spark, tables_dir)
    rows = A.keyed_rows(t.annotations, t.gtu, _maladies(t)).select(
        "vision_classifier_id", "latitude", "longitude", "area"
    )
    pieces = SJ.zone_pieces(Z.usable_zones(t.zip_zones))
    hits = SJ.point_matches(pieces, rows, "longitude", "latitude")
    return (
        hits.groupBy("gid", "zcta5ce10", "vision_classifier_id")
        .agg(
            F.count(F.lit(1)).alias("annotations"),
            F.count(F.when(F.col("area") > 0, 1)).alias("positives"),
        )
        .select(
            "gid",
            "zcta5ce10",
            "vision_classifier_id",
            "annotations",
            "positives",
            (F.col("positives") / F.col("annotations")).alias("share"),
        )
    )


def zone_malady_estimates(spark: SparkSession, tables_dir: str, support: int = HB.DEFAULT_SUPPORT) -> DataFrame:
    """Malady shares of zones, moved over from the hex maps by the footprints they share.

    ``coverage`` is the part of a zone's footprints that lies in mapped cells.
    """
    shared = materialize(hex_zone_crosswalk(spark, tables_dir).select("hex", "gid", "zcta5ce10", "footprints"))
    totals = shared.groupBy("gid").agg(F.sum("footprints").alias("all_footprints"))
    maps = classifier_hexmaps(spark, tables_dir, support).select("hex", "vision_classifier_id", "malady", "pct_pos")
    mean = F.sum(F.col("pct_pos") * F.col("footprints")) / F.sum("footprints")
    zones = shared.join(maps, "hex").groupBy("gid", "zcta5ce10", "vision_classifier_id", "malady").agg(
        # rounding errors must not carry a mean past its own values
        F.greatest(F.min("pct_pos"), F.least(F.max("pct_pos"), mean)).alias("pct_pos"),
        F.sum("footprints").alias("footprints"),
    )
    return zones.join(totals, "gid").select(
        "gid",
        "zcta5ce10",
        "vision_classifier_id",
        "malady",
        "pct_pos",
        (F.col("footprints") / F.col("all_footprints")).alias("coverage"),
    )


def score_band_malady_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled properties that show the malady, per classifier and score band.

    A property's band is that of its lowest footprint score.
    """
    t = Tables(spark, tables_dir)
    labelled = (
        A.keyed_rows(t.annotations, t.gtu.where(F.col("property_id").isNotNull()), _maladies(t))
        .groupBy("vision_classifier_id", "malady", "property_id")
        .agg(F.max("positive").alias("positive"))
    )
    scores = t.footprints.select("property_id", J.model_score(F.col("predictions")).alias("score"))
    lowest = scores.where(F.col("property_id").isNotNull()).groupBy("property_id").agg(F.min("score").alias("score"))
    banded = lowest.select("property_id", J.score_band(F.col("score")).alias("band")).where(F.col("band").isNotNull())
    return (
        labelled.join(banded, "property_id")
        .groupBy("vision_classifier_id", "malady", "band")
        .agg(F.count(F.lit(1)).alias("properties"), F.count(F.when(F.col("positive"), 1)).alias("positives"))
        .withColumn("share", F.col("positives") / F.col("properties"))
    )


# Reference SQL (DuckDB, tables as views) for the jobs plain SQL can state.

CLASSIFIER_MALADIES_SQL = """
SELECT c.vision_classifier_id, c.annotation_type_id, substr(t.name, 7) AS malady, k.key,
       CASE WHEN k.key IS NOT NULL THEN 'dturk_' || k.key END AS json_key
FROM classifiers c JOIN annotation_types t ON c.annotation_type_id = t.id
LEFT JOIN malady_keys k ON k.malady = substr(t.name, 7)
"""

ANNOTATION_LOCATIONS_SQL = """
SELECT a.id, a.gtu_id, a.vision_classifier_id, g.property_id, g.latitude, g.longitude
FROM annotations a JOIN gtu g ON a.gtu_id = g.id
"""

DUPLICATE_ANNOTATIONS_SQL = """
SELECT id, count(*) AS copies FROM annotations GROUP BY id HAVING count(*) >= 2
"""

ANNOTATION_ORPHANS_SQL = """
WITH one AS (SELECT id, any_value(gtu_id) AS gtu_id, any_value(vision_classifier_id) AS vision_classifier_id
             FROM annotations GROUP BY id)
SELECT id, 'no_site' AS problem, gtu_id, vision_classifier_id FROM one
WHERE NOT EXISTS (SELECT 1 FROM gtu g WHERE g.id = one.gtu_id)
UNION ALL
SELECT id, 'no_classifier' AS problem, gtu_id, vision_classifier_id FROM one
WHERE NOT EXISTS (SELECT 1 FROM classifiers c WHERE c.vision_classifier_id = one.vision_classifier_id)
"""

ANNOTATION_AREAS_SQL = r"""
WITH m AS (
  SELECT c.vision_classifier_id, substr(t.name, 7) AS malady,
         CASE WHEN k.key IS NOT NULL THEN 'dturk_' || k.key END AS json_key
  FROM classifiers c JOIN annotation_types t ON c.annotation_type_id = t.id
  LEFT JOIN malady_keys k ON k.malady = substr(t.name, 7)),
one AS (SELECT id, any_value(vision_classifier_id) AS vision_classifier_id, any_value(data_points) AS d
        FROM annotations GROUP BY id),
v AS (
  SELECT one.id, one.vision_classifier_id, m.malady,
         CASE WHEN m.json_key IS NOT NULL AND json_valid(one.d) AND json_type(one.d) = 'OBJECT'
              THEN json_extract_string(one.d, '$.' || m.json_key) END AS t
  FROM one LEFT JOIN m ON one.vision_classifier_id = m.vision_classifier_id),
a AS (
  SELECT id, vision_classifier_id, malady,
         CASE WHEN regexp_matches(t, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(t AS DOUBLE) END AS area
  FROM v)
SELECT id, vision_classifier_id, malady, area, coalesce(area > 0, false) AS positive FROM a
"""
