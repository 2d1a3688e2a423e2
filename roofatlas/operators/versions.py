"""A table kept in whole versions, such as zone statistics by region or month.

A table consists of parts, one for each value of its key column. An update
writes the new rows of some parts to a folder of its own and then adds one row
to a small log, which says that these parts are now read from there. Files in
use are never touched, so a stop at any point leaves the old version or the new
one, and every earlier version can still be read. Updates with a label are done
once: the same label again changes nothing.

One job at a time may update a table; any number may read it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, label string, folder string, parts array<string>"


def one_of(part: Column, names: list[str | None]) -> Column:
    """Whether a part is among the names, of which one may be NULL."""
    known = part.isNotNull() & part.isin([n for n in names if n is not None])
    return known | part.isNull() if None in names else known


class VersionedTable:
    """``schema`` lists the columns; ``key`` is the one that names a row's part."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.schema, self.key = spark, schema, key
        self.data_path, self.log_path = os.path.join(path, "data"), os.path.join(path, "log")
        self.columns = spark.createDataFrame([], schema).columns

    def log(self) -> DataFrame:
        """One row per update."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def version(self) -> int:
        """Number of the newest version; 0 before the first update."""
        return self.log().agg(F.max("version")).first()[0] or 0

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest. Later updates do not change them."""
        log = self.log() if version is None else self.log().where(F.col("version") <= version)
        newest = log.select("version", "folder", F.explode("parts").alias("part")).groupBy("part").agg(F.max_by("folder", "version").alias("folder"))
        parts: dict[str, list[str | None]] = {}
        for part, folder in newest.collect():  # one row per part of the table
            parts.setdefault(folder, []).append(part)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.data_path, f"folder={folder}") for folder in parts]
        rows = self.spark.read.schema(f"{self.schema}, folder string").option("basePath", self.data_path).parquet(*paths)
        current = F.lit(False)
        for folder, names in parts.items():
            current = current | ((F.col("folder") == folder) & one_of(F.col(self.key).cast("string"), names))
        return rows.where(current).select(*self.columns)

    def update(self, rows: DataFrame, parts: list[str | None], label: str | None = None) -> None:
        """Replace the given parts by ``rows``, which belong to them; a part without rows becomes empty."""
        log = self.log()
        if not parts or (label is not None and not log.where(F.col("label") == label).isEmpty()):
            return
        folder = uuid.uuid4().hex
        dealt = rows.select(*self.columns).hint("rebalance", self.key)
        dealt.write.partitionBy(self.key).parquet(os.path.join(self.data_path, f"folder={folder}"))
        entry = self.spark.createDataFrame([(self.version() + 1, label, folder, parts)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
