"""Writers: single JSON array documents, per-key documents, partitioned tables.

Spark writes JSON Lines natively. Map layers and FeatureCollections are single
documents, so :func:`write_json_documents` writes the header, the items and
the footer as text lines with an order key, puts each document in one
partition and sorts within it. No document is gathered into one cell or
through the driver, but each document is written by one task; for very large
documents prefer :func:`write_json_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def write_json_documents(
    items: DataFrame,
    path: str,
    json_col: str,
    order_col: str,
    doc_col: str | None = None,
    prefix: str = "[",
    suffix: str = "]",
    separator: str = ",",
    partitions: int | None = None,
    documents: DataFrame | None = None,
) -> None:
    """Write ``prefix item, item, ... suffix`` documents as text.

    ``json_col`` holds each item's JSON text and ``order_col`` its order inside
    the document. With ``doc_col`` there is one document per value, written
    under ``{path}/{doc_col}=value/``; without it, one document in ``path``.
    ``documents`` names documents that are written even if they have no items.
    """
    doc = F.col(doc_col) if doc_col else F.lit("")
    body = items.select(doc.alias("_doc"), F.col(order_col).alias("_key"), F.col(json_col).alias("_j"))
    key_type = body.schema["_key"].dataType.simpleString()
    firsts = body.groupBy("_doc").agg(F.min("_key").alias("_first"))
    lines = body.join(firsts, "_doc").select(
        "_doc",
        F.lit(1).alias("_part"),
        "_key",
        F.when(F.col("_key") == F.col("_first"), F.col("_j"))
        .otherwise(F.concat(F.lit(separator), F.col("_j")))
        .alias("value"),
    )
    docs = firsts.select("_doc")
    if documents is not None:
        docs = docs.union(documents.select(doc_col)).distinct()
    heads = docs.select("_doc", F.lit(0).alias("_part"), F.lit(None).cast(key_type).alias("_key"), F.lit(prefix).alias("value"))
    tails = docs.select("_doc", F.lit(2).alias("_part"), F.lit(None).cast(key_type).alias("_key"), F.lit(suffix).alias("value"))
    allrows = heads.unionByName(lines).unionByName(tails)
    n = partitions or max(1, allrows.sparkSession.sparkContext.defaultParallelism)
    if doc_col:
        # sort by the partition column itself, so that the file writer keeps
        # this order instead of adding a sort of its own
        ordered = (
            allrows.select(F.col("_doc").alias(doc_col), "_part", "_key", "value")
            .repartition(n, doc_col)
            .sortWithinPartitions(doc_col, "_part", "_key")
            .select(doc_col, "value")
        )
        ordered.write.mode("overwrite").partitionBy(doc_col).text(path)
    else:
        ordered = allrows.repartition(1).sortWithinPartitions("_part", "_key").select("value")
        ordered.write.mode("overwrite").text(path)


def write_json_array(df: DataFrame, path: str, columns: list[str], order_col: str) -> None:
    """One JSON array of records ``[{...}, ...]`` sorted by ``order_col``."""
    items = df.select(F.col(order_col).alias("_order"), F.to_json(F.struct(*columns)).alias("_json"))
    write_json_documents(items, path, "_json", "_order")


def write_key_lines(df: DataFrame, path: str, json_col: str, key: str) -> None:
    """One JSON text per line, in a folder per value of ``key``.

    Adaptive execution deals the rows by size: a large value spreads over several
    tasks and files, small ones share a task. Line ends inside a text are white
    space between its tokens, and become spaces.
    """
    lines = df.select(key, F.translate(json_col, "\r\n", "  ").alias("value"))
    lines.hint("rebalance", key).write.partitionBy(key).text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON record per line, written in parallel."""
    df.write.mode("overwrite").json(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, replace_partitions: bool = True) -> None:
    """Parquet partitioned by ``partition_col``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic overwrite); others are left as they are.
    """
    writer = df.write.mode("overwrite" if replace_partitions else "append").partitionBy(partition_col)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_zone_csv(stats: DataFrame, path: str, key: str = "region") -> None:
    """Zone statistics as CSV with a header, one folder per ``key`` value.

    ``key`` is the one-digit ZIP region by default, or ``gid`` for one folder
    per zone. Rewriting replaces only the folders present in ``stats``.
    """
    out = stats
    if key == "region" and "region" not in stats.columns:
        out = stats.withColumn("region", F.substring("zcta5ce10", 1, 1))
    (
        out.repartition(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(key)
        .csv(path)
    )
