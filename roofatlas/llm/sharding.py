"""Deals records to weighted shards by rendezvous hashing of their keys.

Every shard draws a number for a record from a hash of the record's key and the
shard's own number; the highest draw, scaled by the shard's weight, wins. So the
key and the list of shards decide alone: a shard that is added wins some records
for itself and moves no other, and a shard that is removed gives up only its own.

Within a shard, records are numbered from 0 without gaps. One task a shard would
grow with the data, so each shard is cut into ranges of the key's hash; the
ranges are counted, and every record's number is its place in its range after
all ranges before it.

Defined results: records with equal keys go to the same shard; a null key is a
key like any other; a null text has no bytes and the checksum of the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roofatlas.llm import tables
from roofatlas.session import materialize

SHARDS = 16
#: Ranges into which a shard is cut to number its records.
RANGES = 1024


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard (from 0) that wins the key; ``weights`` has one weight a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for k, weight in enumerate(weights):
        # a hash as a number between 0 and 1, both excluded
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(k), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(unit)).alias("draw"), F.lit(-k).alias("shard")))
    return -(F.greatest(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"])


def numbered(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Adds ``slot``, the place of each row in its shard, gapless from 0."""
    ranged = rows.withColumn("_range", F.pmod(F.xxhash64(F.lit("range"), F.col(key)), F.lit(RANGES)).cast("int"))
    sizes = ranged.groupBy(shard, "_range").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_range").orderBy(key)) - 1
    return ranged.withColumn("_place", place).join(starts, [shard, "_range"]).withColumn("slot", F.col("_start") + F.col("_place")).drop("_range", "_place", "_start")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot, and the shard that it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, base, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    dealt = numbered(materialize(docs), "shard", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
