"""Map layer tables: the data a map renderer needs, with hover text.

Numbers in hover text print as the shortest decimal that reads back to the
same double, with integral values shown without a fraction (0.5, 0.57, 0,
15). Spark's own double-to-text cast is shortest round-trip, so only the
``.0`` of integral values is stripped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofatlas.functions.color import require_fill_color

HEX_TOOLTIP = ("Fraction Low Roof Score: ", "\n", "Total Number of Properties ")
MALADY_TOOLTIP = ("Fraction Positive: ", "\n", "Count ")
POINT_TOOLTIP = "Roof score: "


def number_text(x: Column) -> Column:
    """Shortest round-trip text of a number; integral values without '.0'."""
    d = x.cast("double")
    text = d.cast("string")
    integral = (d == F.floor(d)) & (F.abs(d) < 1e15)
    return F.when(integral, d.cast("long").cast("string")).otherwise(text)


def hex_layer(
    df: DataFrame,
    value_col: str | None = None,
    count_col: str = "count",
    text: tuple[str, str, str] | None = None,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """``hex, fill_color, tooltip`` from a coloured hex table, after its ``keys``.

    The shown fraction is ``value_col``, by default ``pct`` or, failing that,
    ``pct_pos``. ``text`` stands before, between and after the fraction; by
    default a malady map (``pct_pos``) has its own.
    """
    require_fill_color(df)
    if value_col is None:
        value_col = "pct" if "pct" in df.columns else "pct_pos"
    lead, sep, tail = text or (MALADY_TOOLTIP if value_col == "pct_pos" else HEX_TOOLTIP)
    tip = F.concat(F.lit(lead), number_text(F.col(value_col)), F.lit(sep), F.lit(tail), number_text(F.col(count_col)))
    return df.select(*keys, "hex", "fill_color", tip.alias("tooltip"))


def point_layer(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``position, fill_color, tooltip`` from a coloured unit table, after its ``keys``."""
    require_fill_color(df)
    placed = df.where(F.col("unit_latitude").isNotNull() & F.col("unit_longitude").isNotNull())
    tip = F.concat(
        F.lit(POINT_TOOLTIP), F.coalesce(F.col("score_binned").cast("long").cast("string"), F.lit("null"))
    )
    return placed.select(
        *keys,
        F.array(F.col("unit_longitude"), F.col("unit_latitude")).alias("position"),
        "fill_color",
        tip.alias("tooltip"),
    )
