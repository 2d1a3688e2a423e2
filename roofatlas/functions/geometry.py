"""GeoJSON polygon parsing, validation and description as Spark expressions.

Geometry text is parsed as JSON with a declared nesting (never evaluated as
code). Both Polygon and MultiPolygon are lifted to one representation,
``parts``: ``array<array<array<array<double>>>>`` (polygons, rings, positions,
``[x, y]``). ``parts`` is NULL for NULL text, text that is not JSON, a type
other than Polygon/MultiPolygon (exact case), a wrong nesting, non-numeric or
NULL coordinates, positions that are not exactly ``[x, y]``, polygons without
rings, rings of fewer than four positions, or rings whose last position
differs from the first.

Everything here is a native Column expression, so it runs in the JVM inside
whole-stage code generation or the higher-order function evaluator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofatlas.functions.json_values import once, strict_json

POLYGON_SCHEMA = "struct<type:string, coordinates:array<array<array<double>>>>"
MULTIPOLYGON_SCHEMA = "struct<coordinates:array<array<array<array<double>>>>>"


def _ring_ok(r: Column) -> Column:
    return (
        (F.size(r) >= 4)
        & (r.getItem(0) == F.element_at(r, -1))
        & F.forall(r, lambda q: (F.size(q) == 2) & q.getItem(0).isNotNull() & q.getItem(1).isNotNull())
    )


def _parts_ok(m: Column) -> Column:
    return (F.size(m) > 0) & F.forall(
        m, lambda p: p.isNotNull() & (F.size(p) > 0) & F.forall(p, lambda r: r.isNotNull() & _ring_ok(r))
    )


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once per row.

    The value comes out of a one-element generator, so the optimizer can
    neither copy the expression into filters it pushes down nor inline it
    into every later expression that reads ``name``.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_parts(df: DataFrame, text_col: str, out: str = "parts", type_col: str | None = None) -> DataFrame:
    """Add the validated MultiPolygon coordinates of a GeoJSON text column.

    Every text is read once as a Polygon; only those that turn out to be a
    MultiPolygon are read again as one. Each stage is evaluated once per row,
    however many later expressions or filters read ``out``. With ``type_col``
    the GeoJSON type string is kept too.
    """
    h = f"_{out}_polygon"
    staged = evaluate_once(df, strict_json(F.col(text_col), POLYGON_SCHEMA), h)
    gtype = F.col(h).getField("type")
    multi = F.when(gtype == "Polygon", F.array(F.col(h)["coordinates"])).when(
        gtype == "MultiPolygon", strict_json(F.col(text_col), MULTIPOLYGON_SCHEMA)["coordinates"]
    )
    valid = once(multi, lambda m: F.when(~F.exists(m, lambda p: p.isNull()) & _parts_ok(m), m))
    staged = evaluate_once(staged, valid, out)
    if type_col:
        staged = staged.withColumn(type_col, F.when(F.col(out).isNotNull(), gtype))
    return staged.drop(h)


def positions(parts: Column) -> Column:
    """All positions of all rings, in order, as ``array<array<double>>``."""
    return F.flatten(F.flatten(parts))


def bbox(parts: Column) -> dict[str, Column]:
    """west, south, east, north of all positions."""
    pos = positions(parts)
    xs = F.transform(pos, lambda q: q.getItem(0))
    ys = F.transform(pos, lambda q: q.getItem(1))
    return {
        "west": F.array_min(xs),
        "south": F.array_min(ys),
        "east": F.array_max(xs),
        "north": F.array_max(ys),
    }


def edges(parts: Column) -> Column:
    """Ring edges as ``array<struct<x1, y1, x2, y2>>``."""
    rings = F.flatten(parts)

    def ring_edges(r: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(r) - 2),
            lambda i: F.struct(
                r[i][0].alias("x1"),
                r[i][1].alias("y1"),
                r[i + 1][0].alias("x2"),
                r[i + 1][1].alias("y2"),
            ),
        )

    return F.flatten(F.transform(rings, ring_edges))


def anchors(parts: Column) -> Column:
    """First position of each polygon's outer ring, as ``array<struct<x, y>>``.

    If two polygonal sets meet but no boundary edges cross, one contains a
    whole polygon of the other, and so contains that polygon's anchor.
    """
    return F.transform(
        parts,
        lambda p: F.struct(
            p.getItem(0).getItem(0).getItem(0).alias("x"),
            p.getItem(0).getItem(0).getItem(1).alias("y"),
        ),
    )


def describe(df: DataFrame, text_col: str) -> DataFrame:
    """Add validity and shape statistics of a GeoJSON polygon text column.

    Adds is_valid, geom_type, n_polygons, n_rings, n_vertices, west, south,
    east and north; all but is_valid are NULL for invalid or NULL text.
    """
    staged = with_parts(df, text_col, "_parts", type_col="geom_type")
    parts = F.col("_parts")
    box = bbox(parts)
    return staged.select(
        *df.columns,
        parts.isNotNull().alias("is_valid"),
        "geom_type",
        F.size(parts).alias("n_polygons"),
        F.size(F.flatten(parts)).alias("n_rings"),
        F.size(positions(parts)).cast("bigint").alias("n_vertices"),
        *[v.alias(k) for k, v in box.items()],
    ).select(
        *df.columns,
        "is_valid",
        *[
            F.when(F.col("is_valid"), F.col(c)).alias(c)
            for c in ["geom_type", "n_polygons", "n_rings", "n_vertices", "west", "south", "east", "north"]
        ],
    )
