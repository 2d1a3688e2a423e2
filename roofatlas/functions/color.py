"""Colouring of a numeric column: clamp, min-max scale, 256-entry palette.

The order is clamp, scale, colour. Bounds are optional; ``None`` means unset
and 0 is a real bound. The scale runs over the observed range of the clamped
values (per group when groups are given), so the smallest value maps to 0 and
the largest to 1. A constant column or a NULL value has a NULL scale and is
coloured ``[0, 0, 0]``. The palette entry is ``min(floor(256 * s), 255)``.

Palettes are 256 RGB entries held as a literal array in the plan, so the
lookup is a native expression:

* ``RdYlGn`` is the linear ramp through the eleven ColorBrewer anchors below,
  sampled at 256 even steps with channels truncated to bytes;
* ``viridis`` is the 256-colour table shipped inside Spark's own user
  interface bundle (d3), read from the Spark jars on first use; its channels
  are rounded rather than truncated, so they may differ from other copies of
  the table by 1;
* a name ending in ``_r`` is the reversed palette; any list of 256
  ``(r, g, b)`` entries can be passed instead of a name.
"""

from __future__ import annotations

import functools
import glob
import os
import re
import zipfile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ColorBrewer RdYlGn anchors, red to green, evenly spaced from 0 to 1.
RDYLGN_ANCHORS = (
    "a50026", "d73027", "f46d43", "fdae61", "fee08b", "ffffbf",
    "d9ef8b", "a6d96a", "66bd63", "1a9850", "006837",
)

PALETTE_SIZE = 256
_VIRIDIS_RESOURCE = "org/apache/spark/ui/static/d3.min.js"
_VIRIDIS_PATTERN = re.compile(r"440154[0-9a-f]{1530}")


def _rgb(hex6: str) -> tuple[int, int, int]:
    return int(hex6[0:2], 16), int(hex6[2:4], 16), int(hex6[4:6], 16)


def linear_palette(anchors: tuple[str, ...], size: int = PALETTE_SIZE) -> list[tuple[int, int, int]]:
    """``size`` entries along evenly spaced anchors, channels truncated."""
    pts = [tuple(c / 255.0 for c in _rgb(a)) for a in anchors]
    segments = len(pts) - 1
    out = []
    for i in range(size):
        t = i / (size - 1)
        pos = t * segments
        k = min(int(pos), segments - 1)
        frac = pos - k
        rgb = tuple(int((pts[k][c] + (pts[k + 1][c] - pts[k][c]) * frac) * 255.0) for c in range(3))
        out.append(rgb)
    return out


def _spark_jars() -> list[str]:
    homes = []
    if os.environ.get("SPARK_HOME"):
        homes.append(os.environ["SPARK_HOME"])
    try:
        import pyspark

        homes.append(os.path.dirname(pyspark.__file__))
    except ImportError:
        pass
    jars = []
    for home in homes:
        jars.extend(sorted(glob.glob(os.path.join(home, "jars", "spark-core_*.jar"))))
    return jars


@functools.lru_cache(maxsize=1)
def viridis() -> list[tuple[int, int, int]]:
    """The 256 viridis colours from the d3 bundle inside the Spark jars."""
    for jar in _spark_jars():
        with zipfile.ZipFile(jar) as zf:
            try:
                text = zf.read(_VIRIDIS_RESOURCE).decode("utf-8", "replace")
            except KeyError:
                continue
        m = _VIRIDIS_PATTERN.search(text)
        if m:
            s = m.group(0)
            return [_rgb(s[i : i + 6]) for i in range(0, len(s), 6)]
    raise RuntimeError("viridis table not found in the Spark jars; pass a palette list instead")


def palette(name_or_entries) -> list[tuple[int, int, int]]:
    """Resolve a palette name (``viridis``, ``RdYlGn``, with ``_r``) or list."""
    if not isinstance(name_or_entries, str):
        entries = [tuple(int(c) for c in e) for e in name_or_entries]
        if len(entries) != PALETTE_SIZE:
            raise ValueError(f"a palette needs {PALETTE_SIZE} entries")
        return entries
    name = name_or_entries
    reverse = name.endswith("_r")
    base = name[:-2] if reverse else name
    if base == "viridis":
        entries = viridis()
    elif base == "RdYlGn":
        entries = linear_palette(RDYLGN_ANCHORS)
    else:
        raise ValueError(f"unknown palette {name!r}")
    return list(reversed(entries)) if reverse else list(entries)


def palette_column(entries: list[tuple[int, int, int]]) -> Column:
    return F.array(*[F.array(*[F.lit(c) for c in e]) for e in entries])


def check_bounds(vmin, vmax) -> None:
    if vmin is not None and vmax is not None and vmin > vmax:
        raise ValueError(f"vmin {vmin} is greater than vmax {vmax}")


def clamp(value: Column, vmin=None, vmax=None) -> Column:
    """Clamp to optional bounds; NULL stays NULL."""
    check_bounds(vmin, vmax)
    out = value
    if vmin is not None:
        out = F.when(out < F.lit(vmin), F.lit(vmin)).otherwise(out)
    if vmax is not None:
        out = F.when(out > F.lit(vmax), F.lit(vmax)).otherwise(out)
    return out


def color_of(scaled: Column, entries: list[tuple[int, int, int]]) -> Column:
    """Palette entry for a scale in [0, 1]; ``[0, 0, 0]`` for NULL."""
    idx = F.least(F.floor(scaled * PALETTE_SIZE), F.lit(PALETTE_SIZE - 1)).cast("int")
    return F.when(scaled.isNull(), F.array(F.lit(0), F.lit(0), F.lit(0))).otherwise(
        F.element_at(palette_column(entries), idx + 1)
    )


def colorize(
    df: DataFrame,
    column: str,
    palette_name="viridis",
    vmin=None,
    vmax=None,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``{column}_scaled`` and ``fill_color`` to ``df``.

    Minimum and maximum come from one aggregate, never from a window over
    all rows: without groups it yields two numbers that enter the plan as
    literals; with ``group_cols`` it yields one row per group, joined back on
    the group columns. ``df`` is read twice (once for the range), so pass a
    materialised table when it is expensive to compute.
    """
    entries = palette(palette_name)
    check_bounds(vmin, vmax)
    clamped = "_clamped"
    base = df.withColumn(clamped, clamp(F.col(column).cast("double"), vmin, vmax))
    group_cols = group_cols or []
    if group_cols:
        ranges = base.groupBy(*group_cols).agg(F.min(clamped).alias("_lo"), F.max(clamped).alias("_hi"))
        joined = base.join(ranges, group_cols, "left")
    else:
        bounds = base.agg(F.min(clamped).alias("lo"), F.max(clamped).alias("hi")).first()
        joined = base.withColumn("_lo", F.lit(bounds["lo"]).cast("double")).withColumn(
            "_hi", F.lit(bounds["hi"]).cast("double")
        )
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col(clamped) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    out = joined.withColumn(f"{column}_scaled", scaled).withColumn(
        "fill_color", color_of(F.col(f"{column}_scaled"), entries)
    )
    return out.drop(clamped, "_lo", "_hi")


def require_fill_color(df: DataFrame) -> DataFrame:
    """Fail when a map layer input has no ``fill_color`` column."""
    if "fill_color" not in df.columns:
        raise ValueError("the input has no fill_color column; colour it first")
    return df
