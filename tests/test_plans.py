"""Physical plans: filters reach the scan, columns are pruned, no Python in joins."""

from roofatlas.plans import hexmaps, maladies, zone_stats


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_carrier_filter_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from roofatlas.operators import hexbin as HB
    from roofatlas.sources.tables import Tables

    units = Tables(spark, small_dir).scored_units.where(F.col("carrier") == hexmaps.DEFAULT_CARRIER)
    plan = _plan(HB.low_score_counts(units))
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    assert "EqualTo(carrier,Ostrander Re)" in pushed and "IsNotNull(unit_latitude)" in pushed
    assert "ReadSchema: struct<unit_id:bigint,carrier:string,unit_latitude:double,unit_longitude:double,score_binned:int>" in plan


def test_zone_join_reads_only_needed_columns(spark, small_dir):
    plan = _plan(zone_stats.zone_scores(spark, small_dir))
    assert "ReadSchema: struct<geom:string,predictions:string>" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_python_only_for_cells_once_per_site(spark, small_dir):
    from roofatlas.sources.tables import Tables

    plan = _plan(maladies._cell_counts(Tables(spark, small_dir), maladies.DEFAULT_CLASSIFIER))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(vision_classifier_id), EqualTo(vision_classifier_id,101)" in plan
