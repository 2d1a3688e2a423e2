"""Hex maps: counts per H3 cell, conditional shares, support filter, colour.

The order is: filter by support, round, clamp, scale, colour.
Counts are non-NULL ids (a property seen twice counts twice), and every share
is computed in one conditional aggregate, so each map is one pass over its
rows with a map-side partial aggregate before the shuffle on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofatlas.functions import color as C
from roofatlas.functions import hexcell as HC
from roofatlas.session import materialize

DEFAULT_SUPPORT = 10


def round2(x: Column) -> Column:
    """Round to two places, ties to even on ``x * 100``."""
    return F.rint(x * 100.0) / 100.0


def with_cell(df: DataFrame, lat: str, lng: str, resolution: int = HC.DEFAULT_RESOLUTION) -> DataFrame:
    """Keep rows whose point can be placed and add its bigint H3 cell ``cell``."""
    placed = df.where(HC.usable_point(F.col(lat).cast("double"), F.col(lng).cast("double")))
    return placed.withColumn("cell", HC.usable_cell(F.col(lat), F.col(lng), resolution))


def cell_counts(
    df: DataFrame, id_col: str, keys: list[str] | None = None, positive: Column | None = None
) -> DataFrame:
    """``keys..., cell, count`` and, with a condition, ``positive``.

    ``count`` is the number of non-NULL ``id_col`` values per cell; ``positive``
    those among them where the condition holds.
    """
    keys = keys or []
    aggs = [F.count(id_col).alias("count")]
    if positive is not None:
        aggs.append(F.count(F.when(positive, F.col(id_col))).alias("positive"))
    return df.groupBy(*keys, "cell").agg(*aggs)


def support_filter(df: DataFrame, support: int = DEFAULT_SUPPORT) -> DataFrame:
    """Keep cells whose denominator is strictly above ``support``."""
    return df.where(F.col("count") > support)


def share_map(
    counts: DataFrame,
    pct_col: str,
    palette_name: str,
    vmin=None,
    vmax=None,
    support: int = DEFAULT_SUPPORT,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """From ``keys, hex, count, positive``: filter, round, colour.

    Returns ``keys, hex, count, {pct_col}, {pct_col}_scaled, fill_color``.
    """
    group_cols = group_cols or []
    C.check_bounds(vmin, vmax)
    kept = support_filter(counts, support).withColumn(
        pct_col, round2(F.coalesce(F.col("positive"), F.lit(0)).cast("double") / F.col("count"))
    )
    # one row per kept cell: store it once, as colouring reads it twice
    kept = materialize(kept)
    colored = C.colorize(kept, pct_col, palette_name, vmin, vmax, group_cols)
    out = colored.select(*group_cols, "hex", "count", pct_col, f"{pct_col}_scaled", "fill_color")
    return C.require_fill_color(out)


def ratio_hexmap(
    total: DataFrame,
    positive: DataFrame,
    vmin=None,
    vmax=None,
    support: int = DEFAULT_SUPPORT,
    palette_name: str = "viridis",
) -> DataFrame:
    """Fraction map of two ``hex, count`` tables, positives over totals.

    A hex only in the total gets 0; a hex only in the positives vanishes.
    """
    pos = positive.groupBy("hex").agg(F.sum("count").alias("positive"))
    tot = total.groupBy("hex").agg(F.sum("count").alias("count"))
    return share_map(tot.join(pos, "hex", "left"), "pct_pos", palette_name, vmin, vmax, support)


def low_score_counts(units: DataFrame, keys: list[str] | None = None, resolution: int = 6) -> DataFrame:
    """``keys..., hex, count, low`` of scored units (low = band 1 or below)."""
    return placed_low_score_counts(with_cell(units, "unit_latitude", "unit_longitude", resolution), keys)


def placed_low_score_counts(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The same of units that have their ``cell``."""
    counts = cell_counts(cells, "unit_id", keys, F.col("score_binned") <= 1)
    return counts.select(*(keys or []), HC.cell_text(F.col("cell")).alias("hex"), "count", F.col("positive").alias("low"))


def low_score_hexmap(
    units: DataFrame,
    vmin=None,
    vmax=None,
    support: int = DEFAULT_SUPPORT,
    resolution: int = 6,
    palette_name: str = "RdYlGn_r",
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Share of units in the worst score band per cell, red to green."""
    C.check_bounds(vmin, vmax)
    counts = low_score_counts(units, group_cols, resolution).withColumnRenamed("low", "positive")
    return share_map(counts, "pct", palette_name, vmin, vmax, support, group_cols)
