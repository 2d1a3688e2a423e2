"""A stored zone result, kept in whole versions by one-digit ZIP region.

The store has one row per computed zone: its additive totals (see
:func:`zones.zone_totals`), or NULL in their place if no footprint met it.
:meth:`ZoneStore.stats` turns totals into statistics rows, and
:meth:`ZoneStore.manifest` lists all computed zones.

:meth:`ZoneStore.replace` swaps in the rows of recomputed zones by gid and
:meth:`ZoneStore.add` adds the totals of new footprint rows. Only the regions of
the touched zones are written, each with its untouched rows, as one new version
(see :mod:`roofatlas.operators.versions`): totals and manifest change together,
and a stop at any point leaves the old version or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.operators.versions import VersionedTable, one_of
from roofatlas.operators.zones import ACC_COLUMNS, combine, finalize, region_of
from roofatlas.session import materialize

SCHEMA = (
    "gid bigint, zcta5ce10 string, n_scored bigint, sum_score double, score_1 bigint, score_2 bigint, "
    "score_3 bigint, score_4 bigint, score_5 bigint, region string"
)


class ZoneStore:
    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SCHEMA, "region")

    def totals(self) -> DataFrame:
        return self.table.read().where(F.col("n_scored").isNotNull()).select(*ACC_COLUMNS)

    def stats(self) -> DataFrame:
        """Statistics rows of every stored zone."""
        return finalize(self.totals())

    def manifest(self) -> DataFrame:
        """Every zone computed so far; ``n_rows`` is 1 if it has a statistics row, else 0."""
        n_rows = F.col("n_scored").isNotNull().cast("bigint").alias("n_rows")
        return self.table.read().select("gid", "zcta5ce10", "region", n_rows)

    def replace(self, computed_zones: DataFrame, totals: DataFrame, label: str | None = None) -> None:
        """Replace the stored rows of ``computed_zones`` (gid, zcta5ce10).

        ``totals`` are their new per-zone totals; a computed zone without one
        loses its statistics row and stays in the manifest.
        """
        zones = materialize(computed_zones.select("gid", "zcta5ce10").distinct())
        totals = materialize(totals.select(*ACC_COLUMNS))
        unmet = zones.join(totals.select("gid"), "gid", "left_anti")
        regions = self._regions(zones)
        kept = self._stored(regions).join(zones.select("gid"), "gid", "left_anti").select(*ACC_COLUMNS)
        self._write(kept.unionByName(totals).unionByName(unmet, allowMissingColumns=True), regions, label)

    def add(self, batch_totals: DataFrame, label: str | None = None) -> None:
        """Add the totals of new footprint rows; a batch with a label is added once."""
        batch = materialize(batch_totals.select(*ACC_COLUMNS))
        regions = self._regions(batch)
        self._write(combine(self._stored(regions), batch), regions, label)

    @staticmethod
    def _regions(zones: DataFrame) -> list[str | None]:
        """The touched regions: first digits of ZIP codes, so a handful."""
        return [r.region for r in zones.select(region_of(F.col("zcta5ce10")).alias("region")).distinct().collect()]

    def _stored(self, regions: list[str | None]) -> DataFrame:
        return self.table.read().where(one_of(F.col("region"), regions))

    def _write(self, rows: DataFrame, regions: list[str | None], label: str | None) -> None:
        self.table.update(rows.withColumn("region", region_of(F.col("zcta5ce10"))), regions, label)


def listing_from_manifest(listing: DataFrame, manifest: DataFrame, folder: str = "./data") -> DataFrame:
    """The file listing as it looks after the store's zones were written.

    Every manifest zone gets a ``{gid}_{zcta5ce10}.csv`` entry with a header
    line plus its rows; earlier entries for those gids are replaced.
    """
    gids = manifest.select("gid")
    listed = listing.withColumn("_gid", F.regexp_extract("path", r"(?:^|/)([0-9]+)_[^/]*\.csv$", 1))
    untouched = listed.join(
        gids.select(F.col("gid").cast("string").alias("_gid")), "_gid", "left_anti"
    ).drop("_gid")
    written = manifest.select(
        F.concat(F.lit(folder + "/"), F.col("gid").cast("string"), F.lit("_"), F.col("zcta5ce10"), F.lit(".csv")).alias(
            "path"
        ),
        (F.col("n_rows") + 1).cast("int").alias("n_lines"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.current_timestamp().alias("modified_at"),
    )
    return untouched.unionByName(written)
