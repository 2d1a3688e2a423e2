"""Structured Streaming jobs that keep counts and zone statistics current.

Each job reads its table as a file stream and hands every micro-batch to a
batch function that computes additive partial results (counts, or zone
totals) with the same code as the batch jobs. The partials of micro-batch
``n`` are written to ``{sink}/batch_id=n``, replacing that folder if the batch
runs again after a failure, and progress is kept in the checkpoint folder.
A stop and restart therefore counts every row exactly once. Current results
are the sum of all partials, so late rows simply add to their keys: nothing
is dropped for lateness and no state store is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roofatlas.functions import hexcell as HC
from roofatlas.operators import annotations as A
from roofatlas.operators import hexbin as HB
from roofatlas.operators import spatial_join as SJ
from roofatlas.operators import zones as Z
from roofatlas.session import materialize
from roofatlas.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of table ``name`` arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_partials(
    stream: DataFrame, batch_fn, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream writing ``batch_fn(batch)`` per micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_fn(batch).write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_partials(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id bigint").parquet(sink_dir)


# hex counts of capture sites -------------------------------------------------

HEX_COUNT_SCHEMA = "hex string, count bigint"


def hex_count_partials(batch: DataFrame) -> DataFrame:
    cells = HB.with_cell(batch, "latitude", "longitude")
    return HB.cell_counts(cells, "property_id").select(HC.cell_text(F.col("cell")).alias("hex"), "count")


def hex_counts_current(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_partials(spark, sink_dir, HEX_COUNT_SCHEMA)
    return parts.groupBy("hex").agg(F.sum("count").cast("bigint").alias("count"))


# low-score counts of scored units ------------------------------------------

LOW_COUNT_SCHEMA = "carrier string, hex string, count bigint, low bigint"


def low_score_partials(batch: DataFrame) -> DataFrame:
    return HB.low_score_counts(batch, ["carrier"])


def low_score_counts_current(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_partials(spark, sink_dir, LOW_COUNT_SCHEMA)
    return parts.groupBy("carrier", "hex").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("low").cast("bigint").alias("low")
    )


# malady counts of annotations ----------------------------------------------

MALADY_COUNT_SCHEMA = "vision_classifier_id bigint, hex string, count bigint, positive bigint"


def malady_partials_for(gtu: DataFrame, maladies: DataFrame):
    """Batch function joining annotations to the static sites and lookups.

    Sites get their cells once up front. They and the annotations meet by a
    shuffle: a broadcast would go through the driver again with every batch.
    """
    maladies = materialize(maladies)
    placed = HB.with_cell(gtu, "latitude", "longitude").select("id", "property_id", "cell")
    sites = materialize(placed).hint("merge")

    def partials(batch: DataFrame) -> DataFrame:
        return A.counts_in_cells(batch, sites, maladies, ["vision_classifier_id"]).drop("seen")

    return partials


def malady_counts_current(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_partials(spark, sink_dir, MALADY_COUNT_SCHEMA)
    return parts.groupBy("vision_classifier_id", "hex").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("positive").cast("bigint").alias("positive")
    )


# zone statistics of footprints ---------------------------------------------

ZONE_TOTAL_SCHEMA = (
    "gid bigint, zcta5ce10 string, n_scored bigint, sum_score double, score_1 bigint, score_2 bigint, "
    "score_3 bigint, score_4 bigint, score_5 bigint"
)


def zone_partials_for(zones: DataFrame, grid: SJ.Grid = SJ.DEFAULT_GRID):
    """Batch function joining footprints to zone pieces cut once up front."""
    pieces = SJ.prepare(SJ.zone_pieces(Z.usable_zones(zones), grid), shared=True)

    def partials(batch: DataFrame) -> DataFrame:
        return Z.zone_totals(zones, batch, grid, pieces)

    return partials


def zone_scores_current(spark: SparkSession, sink_dir: str) -> DataFrame:
    parts = read_partials(spark, sink_dir, ZONE_TOTAL_SCHEMA)
    return Z.finalize(Z.combine(parts))


def zone_updates(spark: SparkSession, sink_dir: str, batch_id: int) -> DataFrame:
    """Current statistics of the zones that micro-batch ``batch_id`` touched."""
    parts = read_partials(spark, sink_dir, ZONE_TOTAL_SCHEMA)
    touched = parts.where(F.col("batch_id") == batch_id).select("gid").distinct()
    upto = parts.where(F.col("batch_id") <= batch_id).join(touched, "gid", "left_semi")
    return Z.finalize(Z.combine(upto))
