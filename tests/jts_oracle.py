"""Brute-force intersection oracle over JTS, the geometry library Spark ships.

Used only by tests: every zone is tested against every footprint with JTS
``intersects`` after an envelope check, with no grid, so it shares no logic
with the grid join under test.
"""

from __future__ import annotations

import json


def _ring_wkt(ring):
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")"


def geojson_to_wkt(text):
    """WKT of a valid GeoJSON Polygon/MultiPolygon text, else None."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    kind = doc.get("type")
    coords = doc.get("coordinates")
    if kind == "Polygon":
        polys = [coords]
    elif kind == "MultiPolygon":
        polys = coords
    else:
        return None
    try:
        if not polys:
            return None
        for poly in polys:
            if not poly:
                return None
            for ring in poly:
                if len(ring) < 4 or ring[0] != ring[-1]:
                    return None
                for pos in ring:
                    if len(pos) != 2 or not all(
                        isinstance(v, (int, float)) and not isinstance(v, bool) for v in pos
                    ):
                        return None
    except TypeError:
        return None
    return "MULTIPOLYGON(" + ", ".join("(" + ", ".join(_ring_wkt(r) for r in p) + ")" for p in polys) + ")"


class JtsOracle:
    def __init__(self, spark):
        jvm = spark.sparkContext._jvm
        self._reader = jvm.org.locationtech.jts.io.WKTReader()
        self._factory = jvm.org.locationtech.jts.geom.GeometryFactory()
        self._jvm = jvm

    def geometry(self, text):
        wkt = geojson_to_wkt(text)
        return None if wkt is None else self._reader.read(wkt)

    def point(self, x, y):
        return self._factory.createPoint(self._jvm.org.locationtech.jts.geom.Coordinate(x, y))

    def pairs(self, zones, shapes):
        """zones: [(gid, text)], shapes: [(id, text)] -> set of (gid, id)."""
        zg = [(g, self.geometry(t)) for g, t in zones]
        zg = [(g, z, z.getEnvelopeInternal()) for g, z in zg if z is not None]
        out = set()
        seen = {}
        for sid, text in shapes:
            if sid in seen:
                continue
            geom = self.geometry(text)
            seen[sid] = True
            if geom is None:
                continue
            env = geom.getEnvelopeInternal()
            for g, z, zenv in zg:
                if zenv.intersects(env) and z.intersects(geom):
                    out.add((g, sid))
        return out
