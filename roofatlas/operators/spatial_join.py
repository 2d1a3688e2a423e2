"""Exact polygon/polygon and point/polygon joins as a grid partition join.

Spark has no spatial predicate, and a bare theta join would plan as a nested
loop over every zone and footprint. Instead both sides are cut along grids of
square cells and joined on the cell key. There is a grid for each level, with
cells twice as wide as those of the level below; a zone is cut on the lowest
level that gives it at most ``MOST_ACROSS`` cells in each direction, and
footprints look for it there:

* each zone becomes *pieces*, one per grid cell its bounding box covers, that
  hold only the zone edges meeting that cell, whether the cell's lower-left
  corner lies inside the zone, and the zone's part anchors in that cell.
  Cells that lie wholly outside the zone are dropped; cells wholly inside keep
  an empty edge list. Corner parity comes from one sweep of the zone edges
  across the grid rows (a window over each zone row), not from a test per
  cell;
* each footprint (or point) goes to the cells its bounding box covers;
* per matched (zone piece, footprint, cell) the exact test decides: any
  edges cross or touch, or a footprint anchor lies inside the zone (walking
  from the cell corner with the even-odd rule, so holes work), or a zone
  anchor lies inside the footprint. By default it runs vectorised with NumPy
  on Arrow batches (:mod:`roofatlas.operators.exact_arrow`); ``exact="sql"``
  runs the same test in Spark SQL higher-order functions, inside the JVM. In
  cells wholly inside a zone only the footprint's anchors matter; these are
  looked up in the JVM, and no geometry is sent to Python;
* the per-cell answers are OR-ed per zone and footprint; a footprint that lies
  in one cell has its answer there.

Pieces are materialised once. They are broadcast only when their measured
size is under ``broadcast_bytes``; otherwise the join shuffles on the cell key
and adaptive execution splits hot cells. Pieces that many joins share are
never broadcast, as each join would send them through the driver again. Work
per pair is bounded by the edges of one cell, so dense, detailed zones cost in
proportion to their detail near each footprint, not to their whole outline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from roofatlas.functions import geometry as G
from roofatlas.operators import exact_arrow
from roofatlas.session import materialize

# Ship the vectorised test with the job, so that Python workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(exact_arrow)


@dataclass(frozen=True)
class Grid:
    """Square grid cells of ``cell`` degrees on level 0, twice as wide on each further level.

    The origin sits off the round-number lattice so that grid lines rarely run
    exactly through vertices written with few decimals.
    """

    cell: float = 0.02
    origin_x: float = 1.5707963267948966e-8
    origin_y: float = 1.5707963267948966e-8

    def level(self, span: Column) -> Column:
        """The level on which a length takes at most ``MOST_ACROSS`` cells."""
        return F.greatest(F.ceil(F.log2(span / F.lit(self.cell * MOST_ACROSS))), F.lit(0)).cast("int")

    def size(self) -> Column:
        """Width of the cells of the row's ``level``."""
        return F.lit(self.cell) * F.pow(F.lit(2.0), F.col("level"))

    def col(self, x: Column) -> Column:
        return F.floor((x - F.lit(self.origin_x)) / self.size()).cast("long")

    def row(self, y: Column) -> Column:
        return F.floor((y - F.lit(self.origin_y)) / self.size()).cast("long")

    def x0(self, col: Column) -> Column:
        return F.lit(self.origin_x) + col.cast("double") * self.size()

    def y0(self, row: Column) -> Column:
        return F.lit(self.origin_y) + row.cast("double") * self.size()

    def col_sql(self, x: str) -> str:
        return f"CAST(floor(({x} - {self.origin_x!r}) / ({self.cell!r}D * pow(2.0D, level))) AS BIGINT)"

    def row_sql(self, y: str) -> str:
        return f"CAST(floor(({y} - {self.origin_y!r}) / ({self.cell!r}D * pow(2.0D, level))) AS BIGINT)"


#: Most cells of a zone's level that the zone's bounding box spans in a direction.
MOST_ACROSS = 64
DEFAULT_GRID = Grid()
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# SQL fragments over edge structs z (zone) and f (footprint).
_BOX_TOUCH = (
    "greatest(z.x1, z.x2) >= least(f.x1, f.x2) AND greatest(f.x1, f.x2) >= least(z.x1, z.x2) "
    "AND greatest(z.y1, z.y2) >= least(f.y1, f.y2) AND greatest(f.y1, f.y2) >= least(z.y1, z.y2)"
)
_SEG_CROSS = (
    f"{_BOX_TOUCH} "
    "AND signum((z.x2 - z.x1) * (f.y1 - z.y1) - (z.y2 - z.y1) * (f.x1 - z.x1)) "
    "  * signum((z.x2 - z.x1) * (f.y2 - z.y1) - (z.y2 - z.y1) * (f.x2 - z.x1)) <= 0 "
    "AND signum((f.x2 - f.x1) * (z.y1 - f.y1) - (f.y2 - f.y1) * (z.x1 - f.x1)) "
    "  * signum((f.x2 - f.x1) * (z.y2 - f.y1) - (f.y2 - f.y1) * (z.x2 - f.x1)) <= 0"
)


def _walk_inside(v: str) -> str:
    """Is point ``v`` inside the zone? Walk from the cell corner (x0, y0) up to
    (x0, v.y), then right to v, flipping the corner's parity at each crossing
    of a local zone edge."""
    up = (
        "size(filter(zedges, z -> ((z.x1 > x0) != (z.x2 > x0)) AND "
        f"z.y1 + try_divide((x0 - z.x1) * (z.y2 - z.y1), z.x2 - z.x1) >= y0 AND "
        f"z.y1 + try_divide((x0 - z.x1) * (z.y2 - z.y1), z.x2 - z.x1) < {v}.y)) % 2 = 1"
    )
    across = (
        f"size(filter(zedges, z -> ((z.y1 > {v}.y) != (z.y2 > {v}.y)) AND "
        f"z.x1 + try_divide(({v}.y - z.y1) * (z.x2 - z.x1), z.y2 - z.y1) >= x0 AND "
        f"z.x1 + try_divide(({v}.y - z.y1) * (z.x2 - z.x1), z.y2 - z.y1) < {v}.x)) % 2 = 1"
    )
    return f"((inside0 != ({up})) != ({across}))"


def _on_zone_edge(v: str) -> str:
    return (
        f"exists(zedges, z -> {v}.x BETWEEN least(z.x1, z.x2) AND greatest(z.x1, z.x2) "
        f"AND {v}.y BETWEEN least(z.y1, z.y2) AND greatest(z.y1, z.y2) "
        f"AND (z.x2 - z.x1) * ({v}.y - z.y1) - (z.y2 - z.y1) * ({v}.x - z.x1) = 0)"
    )


def _in_footprint(u: str) -> str:
    return (
        f"size(filter(fedges, e -> ((e.y1 > {u}.y) != (e.y2 > {u}.y)) AND "
        f"{u}.x < e.x1 + try_divide(({u}.y - e.y1) * (e.x2 - e.x1), e.y2 - e.y1))) % 2 = 1"
    )


def zone_pieces(zones: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cut zones into grid pieces.

    ``zones`` has ``gid``, ``zcta5ce10`` and ``parts`` (see
    :func:`roofatlas.functions.geometry.with_parts`); rows with NULL parts are
    ignored. Returns ``gid, zcta5ce10, level, col, row, zw, zs, ze, zn, inside0,
    zedges, zanchors``.
    """
    z = zones.where(F.col("parts").isNotNull()).select("gid", "zcta5ce10", "parts")
    box = G.bbox(F.col("parts"))
    z = z.select(
        "gid",
        "zcta5ce10",
        "parts",
        box["west"].alias("zw"),
        box["south"].alias("zs"),
        box["east"].alias("ze"),
        box["north"].alias("zn"),
    ).withColumn("level", grid.level(F.greatest(F.col("ze") - F.col("zw"), F.col("zn") - F.col("zs"))))
    z = materialize(z)  # parsed once for all that follows

    edge_rows = z.select("gid", "level", F.explode(G.edges(F.col("parts"))).alias("e")).select(
        "gid",
        "level",
        "e",
        F.least("e.x1", "e.x2").alias("ex_lo"),
        F.greatest("e.x1", "e.x2").alias("ex_hi"),
        F.least("e.y1", "e.y2").alias("ey_lo"),
        F.greatest("e.y1", "e.y2").alias("ey_hi"),
    )

    local_edges = (
        edge_rows.withColumn("col", F.explode(F.sequence(grid.col(F.col("ex_lo")), grid.col(F.col("ex_hi")))))
        .withColumn("row", F.explode(F.sequence(grid.row(F.col("ey_lo")), grid.row(F.col("ey_hi")))))
        .groupBy("gid", "col", "row")
        .agg(F.collect_list("e").alias("zedges"))
    )

    # Each edge crossing a grid row line flips the inside state of every
    # corner on that line to the right of the crossing.
    crossings = (
        edge_rows.withColumn("row", F.explode(F.sequence(grid.row(F.col("ey_lo")), grid.row(F.col("ey_hi")))))
        .withColumn("yr", grid.y0(F.col("row")))
        .where((F.col("e.y1") > F.col("yr")) != (F.col("e.y2") > F.col("yr")))
        .withColumn(
            "xr",
            F.col("e.x1")
            + (F.col("yr") - F.col("e.y1")) * (F.col("e.x2") - F.col("e.x1")) / (F.col("e.y2") - F.col("e.y1")),
        )
        .select("gid", "row", (grid.col(F.col("xr")) + 1).alias("col"), F.lit(0).alias("kind"), F.lit(1).alias("flips"))
        .groupBy("gid", "row", "col", "kind")
        .agg(F.sum("flips").alias("flips"))
    )

    in_cell = lambda a: (grid.col(a["x"]) == F.col("col")) & (grid.row(a["y"]) == F.col("row"))
    zone = F.struct("zcta5ce10", "level", "zw", "zs", "ze", "zn", F.filter(G.anchors(F.col("parts")), in_cell).alias("zanchors"))
    cells = (
        z.withColumn("col", F.explode(F.sequence(grid.col(F.col("zw")), grid.col(F.col("ze")))))
        .withColumn("row", F.explode(F.sequence(grid.row(F.col("zs")), grid.row(F.col("zn")))))
        .select("gid", "row", "col", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("flips"), zone.alias("zone"))
    )
    sweep = Window.partitionBy("gid", "row").orderBy("col", "kind").rowsBetween(Window.unboundedPreceding, 0)
    parity = (
        cells.unionByName(crossings, allowMissingColumns=True)
        .withColumn("seen", F.sum("flips").over(sweep))
        .where(F.col("kind") == 1)
        .select("gid", "col", "row", ((F.col("seen") % 2) == 1).alias("inside0"), "zone.*")
    )
    no_edges = F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
    return (
        parity.join(local_edges, ["gid", "col", "row"], "left")
        .where(F.col("inside0") | F.col("zedges").isNotNull())
        .select(
            "gid", "zcta5ce10", "level", "col", "row", "zw", "zs", "ze", "zn", "inside0",
            F.coalesce("zedges", no_edges).alias("zedges"), "zanchors",
        )
    )


@dataclass(frozen=True)
class PreparedPieces:
    """Materialised zone pieces and their measured size in bytes."""

    df: DataFrame
    size_bytes: int
    levels: list[tuple[int, int, int, int, int]]  # each with its first and last column and row
    shared: bool = False

    def for_join(self, broadcast_bytes: int) -> DataFrame:
        if self.shared:
            return self.df.hint("merge")
        return F.broadcast(self.df) if self.size_bytes <= broadcast_bytes else self.df


def prepare(pieces, shared: bool = False) -> PreparedPieces:
    """Materialise pieces once and measure them (one small aggregate).

    ``shared`` pieces serve many joins, such as one for each batch of a stream.
    """
    if isinstance(pieces, PreparedPieces):
        return pieces
    df = materialize(pieces)
    stats = df.groupBy("level").agg(
        F.min("col"), F.max("col"), F.min("row"), F.max("row"),
        F.sum(F.lit(96) + 40 * (F.size("zedges") + F.size("zanchors"))).alias("bytes"),
    ).collect()  # one row a level
    return PreparedPieces(df, sum(r["bytes"] for r in stats), sorted(tuple(r[:5]) for r in stats), shared)


def _on_levels(rows: DataFrame, pieces: PreparedPieces) -> DataFrame:
    """The rows, once for each level that has zones: ``level`` and the ``extent`` of its zones."""
    extent = ("level", "first_col", "last_col", "first_row", "last_row")
    levels = [F.struct(*[F.lit(v).alias(n) for n, v in zip(extent, level)]) for level in pieces.levels or [(0, 0, 0, 0, 0)]]
    return rows.withColumn("extent", F.explode(F.array(*levels))).withColumn("level", F.col("extent.level"))


def _covered(low: Column, high: Column, first: Column, last: Column, start, number) -> Column:
    """Grid columns (or rows) from ``low`` to ``high`` that the zones cover, or NULL.

    A shape may be wider than the world; its cells outside all zones meet none.
    """
    begin, end = start(first), start(last + 1)
    inside = lambda x: F.least(F.greatest(x, begin), end)
    return F.when((high >= begin) & (low <= end), F.sequence(number(inside(low)), number(inside(high))))


def polygon_pairs(
    pieces: DataFrame,
    shapes: DataFrame,
    id_col: str,
    carry: list[str] | None = None,
    grid: Grid = DEFAULT_GRID,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    exact: str = "arrow",
) -> DataFrame:
    """All (zone, shape id) pairs whose closed polygonal sets intersect.

    ``shapes`` has ``id_col``, ``parts`` and the ``carry`` columns; rows that
    share an id are taken to be identical copies. Returns ``gid, zcta5ce10,
    id_col, n_rows`` (copies of that id) and the ``carry`` columns.
    """
    tested = tested_cells(pieces, shapes, [id_col, *(carry or [])], grid, broadcast_bytes, exact)
    return _pairs_from_tested(tested, id_col, carry or [])


def tested_cells(
    pieces: DataFrame,
    shapes: DataFrame,
    carry: list[str],
    grid: Grid = DEFAULT_GRID,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    exact: str = "arrow",
) -> DataFrame:
    """Whether shapes meet zones, for each cell that a shape's box shares with a zone.

    Returns ``gid, zcta5ce10``, the ``carry`` columns, ``cell_key``, ``hit`` and
    ``shape``: NULL for a shape in one cell, whose answer is complete, and else a
    number of the shape's row. A row meets a zone if any of its cells has a hit.
    """
    box = G.bbox(F.col("parts"))
    s = G.evaluate_once(
        shapes.select(*carry, "parts", F.monotonically_increasing_id().alias("number")),
        F.struct(
            box["west"].alias("fw"),
            box["south"].alias("fs"),
            box["east"].alias("fe"),
            box["north"].alias("fn"),
            G.edges(F.col("parts")).alias("fedges"),
            G.anchors(F.col("parts")).alias("fanchors"),
        ),
        "_f",
    ).select(*carry, "number", "_f.*")
    pieces = prepare(pieces)
    extent = F.col("extent")
    cols = _covered(F.col("fw"), F.col("fe"), extent["first_col"], extent["last_col"], grid.x0, grid.col)
    rows = _covered(F.col("fs"), F.col("fn"), extent["first_row"], extent["last_row"], grid.y0, grid.row)
    s = _on_levels(s, pieces).withColumn("cols", cols).withColumn("rows", rows)
    s = s.withColumn("shape", F.when(F.size("cols") * F.size("rows") > 1, F.col("number")))
    s = s.withColumn("col", F.explode("cols")).withColumn("row", F.explode("rows")).drop("extent", "cols", "rows", "number")
    joined = s.join(pieces.for_join(broadcast_bytes), ["level", "col", "row"]).where(
        (F.col("zw") <= F.col("fe"))
        & (F.col("ze") >= F.col("fw"))
        & (F.col("zs") <= F.col("fn"))
        & (F.col("zn") >= F.col("fs"))
    )
    cell_key = F.col("col") * F.lit(1 << 32) + F.col("row")
    keep = ["gid", "zcta5ce10", *carry, "shape", "cell_key"]
    if exact == "arrow":
        within = (F.size("zedges") == 0) & (F.size("zanchors") == 0)
        anchored = F.exists("fanchors", lambda a: (grid.col(a["x"]) == F.col("col")) & (grid.row(a["y"]) == F.col("row")))
        slim = joined.select(
            "gid", "zcta5ce10", *carry, "shape", cell_key.alias("cell_key"), "level", "col", "row", "inside0",
            F.when(within, anchored).alias("known"),
            "fw", "fs", "fe", "fn", "zedges", "zanchors",
            F.when(~within, F.col("fedges")).alias("fedges"), F.when(~within, F.col("fanchors")).alias("fanchors"),
        )
        out_schema = StructType([slim.schema[c] for c in keep] + [StructField("hit", BooleanType())])
        cell, ox, oy = grid.cell, grid.origin_x, grid.origin_y

        def run(batches):
            return exact_arrow.hits_of_batches(batches, keep, cell, ox, oy)

        return slim.mapInArrow(run, out_schema)
    joined = joined.withColumn("x0", grid.x0(F.col("col"))).withColumn("y0", grid.y0(F.col("row")))
    near = (
        "filter(zedges, z -> greatest(z.x1, z.x2) >= fw AND least(z.x1, z.x2) <= fe "
        "AND greatest(z.y1, z.y2) >= fs AND least(z.y1, z.y2) <= fn)"
    )
    edge_hit = f"exists({near}, z -> exists(fedges, f -> {_SEG_CROSS}))"
    anchor_hit = (
        f"exists(fanchors, v -> {grid.col_sql('v.x')} = col AND {grid.row_sql('v.y')} = row "
        f"AND {_walk_inside('v')})"
    )
    zone_anchor_hit = (
        f"exists(zanchors, u -> u.x BETWEEN fw AND fe AND u.y BETWEEN fs AND fn AND {_in_footprint('u')})"
    )
    hit = F.expr(f"({edge_hit}) OR ({anchor_hit}) OR ({zone_anchor_hit})")
    return joined.withColumn("cell_key", cell_key).select(*keep, hit.alias("hit"))


def _pairs_from_tested(tested: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """OR the per-cell answers per (zone, id) and count the id's copies."""
    # copies of one id meet the zone in the same cells, so rows / cells = copies
    pairs = (
        tested.groupBy("gid", "zcta5ce10", id_col)
        .agg(
            F.max("hit").alias("hit"),
            (F.count(F.lit(1)) / F.size(F.collect_set("cell_key"))).cast("long").alias("n_rows"),
            *[F.first(c).alias(c) for c in carry],
        )
        .where(F.col("hit"))
        .select("gid", "zcta5ce10", id_col, "n_rows", *carry)
    )
    return pairs


def point_matches(
    pieces: DataFrame,
    points: DataFrame,
    x_col: str,
    y_col: str,
    grid: Grid = DEFAULT_GRID,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Every (zone, point row) where the point lies inside or on the zone.

    Each input row is kept as its own match (repeated rows stay repeated).
    Returns the point columns plus ``gid`` and ``zcta5ce10``.
    """
    cols = points.columns
    pieces = prepare(pieces)
    p = _on_levels(
        points.where(
            F.col(x_col).isNotNull()
            & F.col(y_col).isNotNull()
            & ~F.isnan(x_col)
            & ~F.isnan(y_col)
            & (F.abs(x_col) < float("inf"))
            & (F.abs(y_col) < float("inf"))
        ),
        pieces,
    )
    p = p.withColumn("col", grid.col(F.col(x_col))).withColumn("row", grid.row(F.col(y_col)))
    joined = p.join(pieces.for_join(broadcast_bytes), ["level", "col", "row"])
    joined = (
        joined.withColumn("x0", grid.x0(F.col("col")))
        .withColumn("y0", grid.y0(F.col("row")))
        .withColumn("pt", F.struct(F.col(x_col).alias("x"), F.col(y_col).alias("y")))
    )
    hit = F.expr(f"({_on_zone_edge('pt')}) OR ({_walk_inside('pt')})")
    return joined.where(hit).select(*cols, "gid", "zcta5ce10")
