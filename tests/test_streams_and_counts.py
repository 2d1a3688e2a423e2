"""Streams that stop and go on, and annotation counts made before the join."""

import pytest
from pyspark.sql import functions as F

from roofatlas.operators import annotations as A
from roofatlas.operators import hexbin as HB
from roofatlas.operators import zones as Z
from roofatlas.plans import hexmaps, maladies, zone_stats
from roofatlas.sources.tables import Tables
from roofatlas.streaming import batches as S


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_a_stream_that_fails_midway_goes_on_to_the_batch_result(spark, mid_dir, tmp_path):
    source = str(tmp_path / "gtu.parquet")
    Tables(spark, mid_dir).gtu.repartition(6).write.parquet(source)
    calls = []

    def fails_once(batch):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        return S.hex_count_partials(batch)

    def run(partials):
        stream = S.file_stream(spark, source, "gtu", files_per_batch=1)
        S.run_partials(stream, partials, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()

    with pytest.raises(Exception, match="stopped for the test"):
        run(fails_once)
    partial = S.hex_counts_current(spark, str(tmp_path / "sink")).agg(F.sum("count")).first()[0]
    full = hexmaps.hex_counts(spark, mid_dir)
    assert 0 < partial < full.agg(F.sum("count")).first()[0]
    run(S.hex_count_partials)
    run(S.hex_count_partials)  # nothing new
    assert rows_of(S.hex_counts_current(spark, str(tmp_path / "sink"))) == rows_of(full)


def test_counts_before_the_join_equal_counts_of_rows(spark, mid_dir):
    t = Tables(spark, mid_dir)
    names = maladies.classifier_maladies(spark, mid_dir)
    keys = ["vision_classifier_id", "malady"]
    found = A.counts_in_cells(t.annotations, t.gtu, names, keys)
    rows = A.keyed_rows_in_cells(t.annotations, t.gtu, names)
    plain = HB.cell_counts(rows, "property_id", keys, F.col("area") > 0)
    assert rows_of(found.drop("seen")) == rows_of(plain.withColumn("hex", F.lower(F.hex("cell"))).select(*keys, "hex", "count", "positive"))
    join = found._jdf.queryExecution().optimizedPlan().toString().split("Join Inner, (gtu_id")[1]
    assert "Aggregate [gtu_id" in join  # annotations are counted below the join with their sites


def test_a_task_holds_few_annotations_however_many_a_classifier_has(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roofatlas.session.ROWS_A_TASK", 500)
    # annotations made up for the test, all of one classifier, each on two rows
    twice = spark.range(4000).union(spark.range(4000)).selectExpr(
        "id", "id AS gtu_id", "7L AS vision_classifier_id",
        """concat('{"dturk_tarp_area": ', id, '}') AS data_points""", "timestamp'2024-01-01' AS created_at",
    )
    twice.write.parquet(str(tmp_path / "annotations.parquet"))
    for name, rows, schema in (
        ("classifiers", [(7, 1)], "vision_classifier_id bigint, annotation_type_id bigint"),
        ("annotation_types", [(1, "dturk_tarp")], "id bigint, name string"),
        ("malady_keys", [("tarp", "tarp_area")], "malady string, key string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    areas = maladies.annotation_areas(spark, str(tmp_path))
    assert rows_of(areas) == [(i, 7, "tarp", float(i), i > 0) for i in range(4000)]
    in_tasks = areas.groupBy(F.spark_partition_id()).count().collect()
    assert len(in_tasks) == 16 and max(n for _, n in in_tasks) < 500


def broadcasts_of(df):
    """Broadcasts in the plan that ran."""
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("BroadcastExchange")


def test_batches_of_footprints_do_not_broadcast_the_zones(spark, mid_dir):
    t = Tables(spark, mid_dir)
    totals = S.zone_partials_for(t.zip_zones)(t.footprints)
    found, expected = rows_of(Z.finalize(totals)), rows_of(zone_stats.zone_scores(spark, mid_dir))
    assert [(*r[:2], *r[3:]) for r in found] == [(*r[:2], *r[3:]) for r in expected]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected])
    totals.collect()
    assert broadcasts_of(totals) == 0


def test_batches_of_annotations_broadcast_only_the_lookup(spark, mid_dir):
    t = Tables(spark, mid_dir)
    names = maladies.classifier_maladies(spark, mid_dir)
    counts = S.malady_partials_for(t.gtu, names)(t.annotations)
    expected = A.counts_in_cells(t.annotations, t.gtu, names, ["vision_classifier_id"]).drop("seen")
    assert rows_of(counts) == rows_of(expected)
    assert broadcasts_of(counts) == 1
