"""Readers for the roof-condition tables, always with declared schemas.

Each table is read from ``{base}/{name}.parquet`` (a file or a folder of
files), or from CSV, JSON or a relational database with the same schema.
Declaring the schema keeps ZIP codes as text (``00601`` stays ``00601``) and
avoids a schema-inference pass over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.session import stored

SCHEMAS: dict[str, str] = {
    "zip_zones": "gid bigint, zcta5ce10 string, geom string",
    "zip_shapes": "gid bigint, st_asgeojson string",
    "footprints": (
        "footprint_id bigint, property_id bigint, geom string, predictions string, "
        "updated_at timestamp"
    ),
    "footprint_versions": "footprint_id bigint, predictions string, updated_at timestamp",
    "scored_units": (
        "unit_id bigint, carrier string, unit_latitude double, unit_longitude double, "
        "score_binned int"
    ),
    "gtu": "id bigint, property_id bigint, latitude double, longitude double, captured_at timestamp",
    "annotations": (
        "id bigint, gtu_id bigint, vision_classifier_id bigint, data_points string, "
        "created_at timestamp"
    ),
    "classifiers": "vision_classifier_id bigint, annotation_type_id bigint",
    "annotation_types": "id bigint, name string",
    "malady_keys": "malady string, key string",
    "run_files": "path string, n_lines int, size_bytes bigint, modified_at timestamp",
    "zone_stats": (
        "gid bigint, zcta5ce10 string, avg double, score_1 bigint, score_2 bigint, "
        "score_3 bigint, score_4 bigint, score_5 bigint"
    ),
    "hex_counts": "hex string, count bigint",
    "carrier_scores": "unit_id bigint, unit_latitude double, unit_longitude double, score_binned int",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header (a path, folder or glob) as table ``name``.

    Quoted fields may hold commas and doubled quotes, as GeoJSON text does.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def read_checked_csv(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """CSV files with a header as table ``name``, and the records that do not fit it.

    The files are read once. Good rows come with ``file_name`` and ``file_time``;
    the others as ``file_name, record``, as written. Files that are empty or hold
    only a header have no rows. Records end at line ends, so that large files are
    read by many tasks; quoted fields may hold commas and doubled quotes.
    """
    raw = (
        spark.read.schema(f"{SCHEMAS[name]}, record string")
        .options(header=True, escape='"', columnNameOfCorruptRecord="record")
        .csv(path)
        .select("*", F.col("_metadata.file_name"), F.col("_metadata.file_modification_time").alias("file_time"))
    )
    rows = stored(raw, f"csv_{name}")
    return rows.where("record is null").drop("record"), rows.where("record is not null").select("file_name", "record")


def read_json_array(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read documents that hold one JSON array of records each."""
    return spark.read.schema(SCHEMAS[name]).option("multiLine", True).json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    max_connections: int = 8,
    user_env: str = "ROOFATLAS_DB_USER",
    password_env: str = "ROOFATLAS_DB_PASSWORD",
) -> DataFrame:
    """Read a database table in parallel key ranges.

    At most ``max_connections`` ranges are read at once, which caps the load on
    the database. Credentials come from the named environment variables of
    the driver, never from code. ``table`` may be a table name or a
    parenthesised subquery. The bounds only shape the ranges: rows outside
    them are still read, by the first and last range.
    """
    props = {"customSchema": SCHEMAS[name]}
    user = os.environ.get(user_env)
    password = os.environ.get(password_env)
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=max_connections,
        properties=props,
    )


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).gtu``.

    Tables with geometry take long to parse. If they lie in fewer pieces than
    there are cores, their rows are dealt to all cores first.
    """

    GEOMETRY = ("zip_zones", "footprints")

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = read_table(self.spark, self.base, name)
        cores = self.spark.sparkContext.defaultParallelism
        if name in self.GEOMETRY and table.rdd.getNumPartitions() < cores:
            return table.repartition(cores)
        return table


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List an output folder as ``path, n_lines, size_bytes, modified_at``.

    File names, sizes and times come from the file system listing (as
    Spark's own file index gets them), so empty files are listed too; line
    counts come from reading the non-empty files with the ``binaryFile``
    source. Paths are given as ``./data/<file name>``, the form the
    run-listing jobs expect. Meant for folders of small per-zone files.
    """
    import datetime

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = [
        (st.getPath().getName(), int(st.getLen()), datetime.datetime.fromtimestamp(st.getModificationTime() / 1000.0))
        for st in fs.listStatus(root)
        if st.isFile()
    ]
    listed = spark.createDataFrame(entries, "name string, size_bytes bigint, modified_at timestamp")
    files = spark.read.format("binaryFile").load(folder)
    text = F.decode(F.col("content"), "UTF-8")
    newlines = F.length(text) - F.length(F.regexp_replace(text, "\n", ""))
    unterminated = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    lines = files.select(
        F.regexp_extract("path", "[^/]*$", 0).alias("name"), (newlines + unterminated).cast("int").alias("n_lines")
    )
    return listed.join(lines, "name", "left").select(
        F.concat(F.lit("./data/"), F.col("name")).alias("path"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "size_bytes",
        "modified_at",
    )
