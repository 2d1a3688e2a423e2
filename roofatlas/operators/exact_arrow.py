"""The exact zone/footprint test on Arrow batches, vectorised with NumPy.

Same predicate as the SQL form in :mod:`roofatlas.operators.spatial_join`:
within one grid cell, a footprint meets a zone piece when an edge of the
footprint crosses or touches a nearby zone edge, when a footprint anchor in
the cell is inside the zone (walk from the cell corner with the even-odd
rule), or when a zone anchor is inside the footprint. Each batch is handled
with flat arrays of all its edges and anchors and per-row offsets, so there
is no Python loop over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _lists(batch: pa.RecordBatch, name: str, fields: tuple[str, ...]):
    """Per-row lengths, start offsets and flat numpy arrays of a list column."""
    col = batch.column(batch.schema.get_field_index(name))
    lengths = pc.list_value_length(col).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(col)
    arrays = [flat.field(f).to_numpy(zero_copy_only=False).astype(np.float64) for f in fields]
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else np.zeros(0, np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return lengths, starts, rows, arrays


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def _pairs(a_rows: np.ndarray, b_len: np.ndarray, b_start: np.ndarray):
    """Index pairs (a, b) of every item a with every b item of a's row."""
    counts = b_len[a_rows]
    a_idx = np.repeat(np.arange(len(a_rows)), counts)
    offsets = np.repeat(np.cumsum(counts) - counts, counts)
    b_idx = np.repeat(b_start[a_rows], counts) + (np.arange(counts.sum()) - offsets)
    return a_idx, b_idx


def _any_per_row(n: int, rows: np.ndarray, flags: np.ndarray) -> np.ndarray:
    out = np.zeros(n, dtype=bool)
    out[rows[flags]] = True
    return out


def _odd_per_item(n: int, items: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return (np.bincount(items[flags], minlength=n) % 2) == 1


def exact_hits(batch: pa.RecordBatch, cell: float, origin_x: float, origin_y: float) -> np.ndarray:
    """Boolean hit per row of a joined (footprint, zone piece, cell) batch.

    ``known`` has the answer of rows that need no test; ``cell`` is the width on level 0.
    """
    n = batch.num_rows
    known = pc.fill_null(batch.column(batch.schema.get_field_index("known")), False).to_numpy(zero_copy_only=False)
    fw, fs, fe, fn = (_column(batch, c).astype(np.float64) for c in ("fw", "fs", "fe", "fn"))
    col = _column(batch, "col").astype(np.int64)
    row = _column(batch, "row").astype(np.int64)
    inside0 = _column(batch, "inside0").astype(bool)
    cell = cell * 2.0 ** _column(batch, "level")
    x0 = origin_x + col.astype(np.float64) * cell
    y0 = origin_y + row.astype(np.float64) * cell
    edge_fields = ("x1", "y1", "x2", "y2")
    zl, zs, zr, (zx1, zy1, zx2, zy2) = _lists(batch, "zedges", edge_fields)
    fl, fst, fr, (fx1, fy1, fx2, fy2) = _lists(batch, "fedges", edge_fields)
    al, ast, ar, (ax, ay) = _lists(batch, "fanchors", ("x", "y"))
    ul, ust, ur, (ux, uy) = _lists(batch, "zanchors", ("x", "y"))

    with np.errstate(invalid="ignore", divide="ignore"):
        # edges: zone edges near the footprint box, against footprint edges
        near = (
            (np.maximum(zx1, zx2) >= fw[zr]) & (np.minimum(zx1, zx2) <= fe[zr])
            & (np.maximum(zy1, zy2) >= fs[zr]) & (np.minimum(zy1, zy2) <= fn[zr])
        )
        zi = np.nonzero(near)[0]
        a, b = _pairs(zr[zi], fl, fst)
        z = zi[a]
        p1x, p1y, p2x, p2y = zx1[z], zy1[z], zx2[z], zy2[z]
        q1x, q1y, q2x, q2y = fx1[b], fy1[b], fx2[b], fy2[b]
        box = (
            (np.maximum(p1x, p2x) >= np.minimum(q1x, q2x)) & (np.maximum(q1x, q2x) >= np.minimum(p1x, p2x))
            & (np.maximum(p1y, p2y) >= np.minimum(q1y, q2y)) & (np.maximum(q1y, q2y) >= np.minimum(p1y, p2y))
        )
        d1 = np.sign((p2x - p1x) * (q1y - p1y) - (p2y - p1y) * (q1x - p1x))
        d2 = np.sign((p2x - p1x) * (q2y - p1y) - (p2y - p1y) * (q2x - p1x))
        d3 = np.sign((q2x - q1x) * (p1y - q1y) - (q2y - q1y) * (p1x - q1x))
        d4 = np.sign((q2x - q1x) * (p2y - q1y) - (q2y - q1y) * (p2x - q1x))
        cross = box & (d1 * d2 <= 0) & (d3 * d4 <= 0)
        hit = _any_per_row(n, zr[z], cross)

        # footprint anchors in this cell: walk from the cell corner
        in_cell = (np.floor((ax - origin_x) / cell[ar]) == col[ar]) & (np.floor((ay - origin_y) / cell[ar]) == row[ar])
        ai = np.nonzero(in_cell)[0]
        a, b = _pairs(ar[ai], zl, zs)
        anchor = ai[a]
        rx0, ry0 = x0[ar[anchor]], y0[ar[anchor]]
        vx, vy = ax[anchor], ay[anchor]
        e1x, e1y, e2x, e2y = zx1[b], zy1[b], zx2[b], zy2[b]
        yc = e1y + (rx0 - e1x) * (e2y - e1y) / (e2x - e1x)
        up = ((e1x > rx0) != (e2x > rx0)) & (yc >= ry0) & (yc < vy)
        xc = e1x + (vy - e1y) * (e2x - e1x) / (e2y - e1y)
        across = ((e1y > vy) != (e2y > vy)) & (xc >= rx0) & (xc < vx)
        na = len(ax)
        inside = inside0[ar] ^ _odd_per_item(na, anchor, up) ^ _odd_per_item(na, anchor, across)
        hit |= _any_per_row(n, ar, in_cell & inside)

        # zone anchors inside the footprint (a zone part wholly inside it)
        in_box = (ux >= fw[ur]) & (ux <= fe[ur]) & (uy >= fs[ur]) & (uy <= fn[ur])
        ui = np.nonzero(in_box)[0]
        a, b = _pairs(ur[ui], fl, fst)
        u = ui[a]
        px, py = ux[u], uy[u]
        g1x, g1y, g2x, g2y = fx1[b], fy1[b], fx2[b], fy2[b]
        xg = g1x + (py - g1y) * (g2x - g1x) / (g2y - g1y)
        flip = ((g1y > py) != (g2y > py)) & (px < xg)
        nu = len(ux)
        hit |= _any_per_row(n, ur, in_box & _odd_per_item(nu, u, flip))
    return hit | known


def hits_of_batches(batches, keep: list[str], cell: float, origin_x: float, origin_y: float):
    """``mapInArrow`` body: the ``keep`` columns plus ``hit`` per row."""
    for batch in batches:
        hit = exact_hits(batch, cell, origin_x, origin_y)
        cols = [batch.column(batch.schema.get_field_index(c)) for c in keep]
        yield pa.RecordBatch.from_arrays(cols + [pa.array(hit, type=pa.bool_())], names=keep + ["hit"])
