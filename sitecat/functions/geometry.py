"""Footprint geometry as Spark expressions over nested coordinate arrays.

A footprint is ``array<array<array<array<double>>>>`` (polygon, ring,
vertex, [x, y]), as GeoJSON MultiPolygon coordinates, in EPSG:4326 degrees
(x = longitude).  Rings may be left open: a ring's last vertex always joins
its first.

Linear-time transforms (building, projecting, centroids, GeoJSON) are
higher-order Spark SQL expressions and stay in the JVM.  Polygon distance and
point-in-polygon are quadratic in vertices, so they are vectorised NumPy code
in Arrow-batched pandas UDFs, and are only applied to candidate pairs that
survived a grid join and a bounding-box test.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DoubleType

EARTH_RADIUS = 6378137.0  # Web Mercator sphere radius, metres

# Ship this module's code with the UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- building


def build_footprint(vertices: Column) -> tuple[Column, Column, Column]:
    """(geom, wkt, invalid) for a client vertex list.

    Null or empty lists give nulls and invalid = false.  A vertex that is not
    exactly two non-null numbers, or fewer than three distinct vertices, give
    nulls and invalid = true.  Otherwise the ring is closed by repeating the
    first vertex when the last differs, and wrapped as one polygon.
    """
    v = vertices
    empty = v.isNull() | (F.size(v) == 0)
    bad_vertex = F.exists(v, lambda p: p.isNull() | (F.size(p) != 2) | F.exists(p, lambda e: e.isNull()))
    # Three are enough to know; counting all distinct ones compares every vertex with every other.
    told_apart = F.aggregate(v, F.slice(v, 1, 0), lambda seen, p: F.when((F.size(seen) < 3) & ~F.array_contains(seen, p), F.array_append(seen, p)).otherwise(seen))
    too_few = F.size(told_apart) < 3
    invalid = ~empty & (bad_vertex | too_few)
    ring = F.when(F.try_element_at(v, F.lit(-1)) == F.try_element_at(v, F.lit(1)), v).otherwise(F.concat(v, F.array(F.try_element_at(v, F.lit(1)))))
    ok = ~empty & ~invalid
    geom = F.when(ok, F.array(F.array(ring)))
    coords = F.array_join(F.transform(ring, lambda p: F.concat_ws(" ", p[0].cast("string"), p[1].cast("string"))), ",")
    wkt = F.when(ok, F.concat(F.lit("MULTIPOLYGON((("), coords, F.lit(")))")))
    return geom, wkt, F.coalesce(invalid, F.lit(False))


# ---------------------------------------------------------------- projection


def _mercator_vertex(p: Column) -> Column:
    x = F.lit(EARTH_RADIUS) * p[0] * F.lit(math.pi / 180.0)
    y = F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4.0) + p[1] * F.lit(math.pi / 360.0)))
    return F.array(x, y)


def project_mercator(geom: Column) -> Column:
    """Every vertex from degrees to EPSG:3857 metres, structure kept."""
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, _mercator_vertex)))


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4.0) + lat * F.lit(math.pi / 360.0)))


def mercator_box(geom: Column) -> tuple[Column, Column, Column, Column]:
    """Box of the projected footprint, from the box in degrees (the projection
    is increasing in both coordinates, so corners map to corners)."""
    x0, y0, x1, y1 = bounding_box(geom)
    k = F.lit(EARTH_RADIUS * math.pi / 180.0)
    return k * x0, mercator_y(y0), k * x1, mercator_y(y1)


def bounding_box(geom: Column) -> tuple[Column, Column, Column, Column]:
    """(min_x, min_y, max_x, max_y) over all vertices."""
    pts = F.flatten(F.flatten(geom))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


# ---------------------------------------------------------------- centroids

def _centroid_sql(g: str) -> str:
    # Shoelace sums per ring, then per footprint: outer rings (index 0 in a
    # polygon) add |area|, holes subtract it.  Degenerate footprints fall back
    # to the length-weighted mean of edge midpoints, then to the vertex mean.
    return f"""
(
  CASE WHEN {g} IS NULL THEN NULL ELSE
  aggregate(
    flatten(transform({g}, poly -> transform(poly, (r, j) ->
      aggregate(
        sequence(0, size(r) - 1),
        named_struct('s', IF(j = 0, 1D, -1D), 'a2', 0D, 'sx', 0D, 'sy', 0D, 'len', 0D, 'mx', 0D, 'my', 0D, 'vx', 0D, 'vy', 0D, 'n', 0D),
        (acc, i) -> named_struct(
          's', acc.s,
          'a2', acc.a2 + ((r[i][0] - {g}[0][0][0][0]) * (r[(i + 1) % size(r)][1] - {g}[0][0][0][1])
                        - (r[(i + 1) % size(r)][0] - {g}[0][0][0][0]) * (r[i][1] - {g}[0][0][0][1])),
          'sx', acc.sx + ((r[i][0] - {g}[0][0][0][0]) + (r[(i + 1) % size(r)][0] - {g}[0][0][0][0]))
                        * ((r[i][0] - {g}[0][0][0][0]) * (r[(i + 1) % size(r)][1] - {g}[0][0][0][1])
                        - (r[(i + 1) % size(r)][0] - {g}[0][0][0][0]) * (r[i][1] - {g}[0][0][0][1])),
          'sy', acc.sy + ((r[i][1] - {g}[0][0][0][1]) + (r[(i + 1) % size(r)][1] - {g}[0][0][0][1]))
                        * ((r[i][0] - {g}[0][0][0][0]) * (r[(i + 1) % size(r)][1] - {g}[0][0][0][1])
                        - (r[(i + 1) % size(r)][0] - {g}[0][0][0][0]) * (r[i][1] - {g}[0][0][0][1])),
          'len', acc.len + hypot(r[(i + 1) % size(r)][0] - r[i][0], r[(i + 1) % size(r)][1] - r[i][1]),
          'mx', acc.mx + hypot(r[(i + 1) % size(r)][0] - r[i][0], r[(i + 1) % size(r)][1] - r[i][1])
                        * ((r[i][0] + r[(i + 1) % size(r)][0]) / 2D - {g}[0][0][0][0]),
          'my', acc.my + hypot(r[(i + 1) % size(r)][0] - r[i][0], r[(i + 1) % size(r)][1] - r[i][1])
                        * ((r[i][1] + r[(i + 1) % size(r)][1]) / 2D - {g}[0][0][0][1]),
          'vx', acc.vx + (r[i][0] - {g}[0][0][0][0]),
          'vy', acc.vy + (r[i][1] - {g}[0][0][0][1]),
          'n', acc.n + 1D
        )
      )
    ))),
    named_struct('a', 0D, 'mxa', 0D, 'mya', 0D, 'len', 0D, 'mx', 0D, 'my', 0D, 'vx', 0D, 'vy', 0D, 'n', 0D),
    (t, q) -> named_struct(
      'a', t.a + q.s * abs(q.a2) / 2D,
      'mxa', t.mxa + q.s * signum(q.a2) * q.sx / 6D,
      'mya', t.mya + q.s * signum(q.a2) * q.sy / 6D,
      'len', t.len + q.len, 'mx', t.mx + q.mx, 'my', t.my + q.my,
      'vx', t.vx + q.vx, 'vy', t.vy + q.vy, 'n', t.n + q.n
    ),
    t -> CASE
      WHEN t.a != 0D THEN array({g}[0][0][0][0] + t.mxa / t.a, {g}[0][0][0][1] + t.mya / t.a)
      WHEN t.len > 0D THEN array({g}[0][0][0][0] + t.mx / t.len, {g}[0][0][0][1] + t.my / t.len)
      WHEN t.n > 0D THEN array({g}[0][0][0][0] + t.vx / t.n, {g}[0][0][0][1] + t.vy / t.n)
    END
  )
  END
)
"""


def centroid(geom_col: str) -> Column:
    """Area-weighted planar centroid ``[x, y]`` of a footprint column, in its units.

    Outer rings add their absolute shoelace area and holes subtract theirs.
    A footprint of zero total area falls back to the length-weighted mean of
    edge midpoints, and one whose edges all have zero length to the mean of
    its vertices.  A null footprint gives null.
    """
    return F.expr(_centroid_sql(f"`{geom_col}`"))


# ---------------------------------------------------------------- flat form


def flat_footprint(geom: Column) -> Column:
    """A footprint as struct(xy, rings, polys): all coordinates in one array
    (x0, y0, x1, y1, ...), the vertex count of every ring, and the ring count
    of every polygon.  Flat arrays cross into Python as contiguous buffers."""
    return F.when(
        geom.isNotNull(),
        F.struct(
            F.flatten(F.flatten(F.flatten(geom))).alias("xy"),
            F.flatten(F.transform(geom, lambda p: F.transform(p, lambda r: F.size(r)))).alias("rings"),
            F.transform(geom, lambda p: F.size(p)).alias("polys"),
        ),
    )


# ---------------------------------------------------------------- GeoJSON


def multipolygon_geojson(geom: Column) -> Column:
    return F.when(geom.isNotNull(), F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), geom.alias("coordinates"))))


def point_geojson(xy: Column) -> Column:
    return F.when(xy.isNotNull(), F.to_json(F.struct(F.lit("Point").alias("type"), xy.alias("coordinates"))))


def flip_coordinates(xy: Column) -> Column:
    """``[x, y]`` -> ``[y, x]``; null stays null."""
    return F.reverse(xy)


# ---------------------------------------------------------------- exact tests (NumPy)


class _Shape:
    """A footprint as flat NumPy arrays: vertices, edge ends, and per polygon
    the slice of its edges and its first vertex."""

    __slots__ = ("verts", "a", "b", "polys")

    def __init__(self, xy, rings, polys):
        verts = np.asarray(xy, dtype=float).reshape(-1, 2)
        sizes = np.asarray(rings, dtype=np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else np.empty(0, dtype=np.int64)
        nxt = np.arange(1, len(verts) + 1)
        ends = starts + sizes - 1
        keep = sizes > 0
        nxt[ends[keep]] = starts[keep]
        self.verts = verts
        self.a = verts
        self.b = verts[nxt] if len(verts) else verts
        self.polys = []
        ring = 0
        for n_rings in polys:
            first, last = ring, ring + int(n_rings)
            if last > first:
                s, e = int(starts[first]), int(starts[last - 1] + sizes[last - 1])
                if e > s:
                    self.polys.append((s, e))
            ring = last

    @classmethod
    def of(cls, geom) -> "_Shape":
        """From nested coordinates (polygon, ring, vertex, [x, y])."""
        xy, rings, polys = [], [], []
        for poly in geom if geom is not None else []:
            n = 0
            for ring in poly if poly is not None else []:
                ring = [] if ring is None else ring
                rings.append(len(ring))
                n += 1
                for v in ring:
                    xy.extend((float(v[0]), float(v[1])))
            polys.append(n)
        return cls(xy, rings, polys)

    def inside(self, px: float, py: float) -> bool:
        """Even-odd test of a point against each polygon (all its rings)."""
        for s, e in self.polys:
            x0, y0 = self.a[s:e, 0], self.a[s:e, 1]
            x1, y1 = self.b[s:e, 0], self.b[s:e, 1]
            straddle = (y0 > py) != (y1 > py)
            if not straddle.any():
                continue
            x0, y0, x1, y1 = x0[straddle], y0[straddle], x1[straddle], y1[straddle]
            xcross = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
            if np.count_nonzero(px < xcross) % 2 == 1:
                return True
        return False

    def first_vertices(self):
        return [self.verts[s] for s, _ in self.polys]


def _point_segment(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances from points p (k, 2) to segments (a, b) (m, 2): shape (k, m)."""
    d = b - a
    dd = np.einsum("ij,ij->i", d, d)
    rx = p[:, None, 0] - a[None, :, 0]
    ry = p[:, None, 1] - a[None, :, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(dd > 0, (rx * d[:, 0] + ry * d[:, 1]) / dd, 0.0)
    np.clip(t, 0.0, 1.0, out=t)
    return np.hypot(rx - t * d[:, 0], ry - t * d[:, 1])


def _edge_boxes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.minimum(a[:, 0], b[:, 0]), np.maximum(a[:, 0], b[:, 0]), np.minimum(a[:, 1], b[:, 1]), np.maximum(a[:, 1], b[:, 1])


def _crosses(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> bool:
    """True when some edge (a0, a1) properly crosses some edge (b0, b1)."""
    dax, day = (a1 - a0)[:, None, 0], (a1 - a0)[:, None, 1]
    dbx, dby = (b1 - b0)[None, :, 0], (b1 - b0)[None, :, 1]
    o1 = dax * (b0[None, :, 1] - a0[:, None, 1]) - day * (b0[None, :, 0] - a0[:, None, 0])
    o2 = dax * (b1[None, :, 1] - a0[:, None, 1]) - day * (b1[None, :, 0] - a0[:, None, 0])
    o3 = dbx * (a0[:, None, 1] - b0[None, :, 1]) - dby * (a0[:, None, 0] - b0[None, :, 0])
    o4 = dbx * (a1[:, None, 1] - b0[None, :, 1]) - dby * (a1[:, None, 0] - b0[None, :, 0])
    return bool(np.any((o1 * o2 < 0) & (o3 * o4 < 0)))


_SMALL = 4096  # below this many element pairs, skip the pruning
_BLOCK = 128  # vertices or edges per pruned block


def _any_crossing(s1: "_Shape", s2: "_Shape") -> bool:
    """Crossing test, comparing only edges whose boxes overlap."""
    if len(s1.a) * len(s2.a) <= _SMALL:
        return _crosses(s1.a, s1.b, s2.a, s2.b)
    x0, x1, y0, y1 = _edge_boxes(s2.a, s2.b)
    order = np.argsort(np.minimum(s1.a[:, 0], s1.b[:, 0]))
    a, b = s1.a[order], s1.b[order]
    for s in range(0, len(a), _BLOCK):
        ba, bb = a[s : s + _BLOCK], b[s : s + _BLOCK]
        lo = np.minimum(ba, bb).min(axis=0)
        hi = np.maximum(ba, bb).max(axis=0)
        near = (x1 >= lo[0]) & (x0 <= hi[0]) & (y1 >= lo[1]) & (y0 <= hi[1])
        if near.any() and _crosses(ba, bb, s2.a[near], s2.b[near]):
            return True
    return False


def _vertex_edge_min(p: np.ndarray, a: np.ndarray, b: np.ndarray, bound: float = math.inf) -> float:
    """Least distance from points p to segments (a, b), at most ``bound``.

    Large inputs are processed in x-sorted blocks of points; each block only
    looks at segments whose boxes come within the best distance so far.
    """
    if len(p) * len(a) <= _SMALL:
        return min(bound, float(_point_segment(p, a, b).min()))
    x0, x1, y0, y1 = _edge_boxes(a, b)
    pts = p[np.argsort(p[:, 0])]
    best = bound
    for s in range(0, len(pts), _BLOCK):
        blk = pts[s : s + _BLOCK]
        lo, hi = blk.min(axis=0) - best, blk.max(axis=0) + best
        near = (x1 >= lo[0]) & (x0 <= hi[0]) & (y1 >= lo[1]) & (y0 <= hi[1])
        if near.any():
            best = min(best, float(_point_segment(blk, a[near], b[near]).min()))
    return best


def _vertex_bound(p: np.ndarray, q: np.ndarray, samples: int = 256) -> float:
    """An upper bound of the footprint distance: the least distance between
    sampled vertices of the two sides (every vertex ends an edge)."""
    ps = p[:: max(1, len(p) // samples)]
    qs = q[:: max(1, len(q) // samples)]
    diff = ps[:, None, :] - qs[None, :, :]
    return float(np.sqrt((diff * diff).sum(axis=2).min()))


def footprint_distance_py(g1, g2) -> float | None:
    """Planar distance between two footprints; 0 if they touch, cross or nest.

    Without a crossing, the least distance between two edge sets is reached
    at a vertex of one of them, so vertices of each side are measured against
    the other side's edges.
    """
    return _shape_distance(_Shape.of(g1), _Shape.of(g2))


def _shape_distance(s1: "_Shape", s2: "_Shape") -> float | None:
    if not s1.polys or not s2.polys:
        return None
    for this, other in ((s1, s2), (s2, s1)):
        for x, y in this.first_vertices():
            if other.inside(x, y):
                return 0.0
    if _any_crossing(s1, s2):
        return 0.0
    bound = _vertex_bound(s1.verts, s2.verts)
    bound = _vertex_edge_min(s1.verts, s2.a, s2.b, bound)
    return _vertex_edge_min(s2.verts, s1.a, s1.b, bound)


def point_in_footprint_py(x, y, geom) -> bool | None:
    """Even-odd point-in-footprint test with the boundary counted as inside."""
    if x is None or y is None or geom is None:
        return None
    return _point_in_shape(x, y, _Shape.of(geom))


def _point_in_shape(x: float, y: float, shape: "_Shape") -> bool:
    if not shape.polys:
        return False
    if shape.inside(x, y):
        return True
    return bool(np.any(_point_segment(np.array([[x, y]]), shape.a, shape.b) == 0.0))


def _flat(xy, rings, polys, mercator: bool = False) -> "_Shape | None":
    if xy is None or rings is None or polys is None:
        return None
    if mercator:
        v = np.asarray(xy, dtype=float).reshape(-1, 2)
        with np.errstate(invalid="ignore", divide="ignore"):
            xy = np.column_stack(
                (EARTH_RADIUS * np.radians(v[:, 0]), EARTH_RADIUS * np.log(np.tan(math.pi / 4.0 + np.radians(v[:, 1]) / 2.0)))
            ).ravel()
    return _Shape(xy, rings, polys)


@pandas_udf(DoubleType())
def flat_mercator_distance(xy1: pd.Series, r1: pd.Series, p1: pd.Series, xy2: pd.Series, r2: pd.Series, p2: pd.Series) -> pd.Series:
    """EPSG:3857 distance between footprints given in degrees, in :func:`flat_footprint` form."""
    out = []
    for a in zip(xy1, r1, p1, xy2, r2, p2):
        s1, s2 = _flat(*a[:3], mercator=True), _flat(*a[3:], mercator=True)
        out.append(None if s1 is None or s2 is None else _shape_distance(s1, s2))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def flat_distance(xy1: pd.Series, r1: pd.Series, p1: pd.Series, xy2: pd.Series, r2: pd.Series, p2: pd.Series) -> pd.Series:
    """Distance between footprints given in :func:`flat_footprint` form."""
    out = []
    for a in zip(xy1, r1, p1, xy2, r2, p2):
        s1, s2 = _flat(*a[:3]), _flat(*a[3:])
        out.append(None if s1 is None or s2 is None else _shape_distance(s1, s2))
    return pd.Series(out, dtype="float64")


@pandas_udf(BooleanType())
def flat_point_inside(x: pd.Series, y: pd.Series, xy: pd.Series, rings: pd.Series, polys: pd.Series) -> pd.Series:
    """Point-in-footprint for footprints given in :func:`flat_footprint` form."""
    out = []
    for px, py, a, r, p in zip(x, y, xy, rings, polys):
        shape = _flat(a, r, p)
        out.append(None if shape is None or pd.isna(px) or pd.isna(py) else _point_in_shape(float(px), float(py), shape))
    return pd.Series(out, dtype="object")


def footprint_distance(g1: Column, g2: Column) -> Column:
    """Planar distance between two footprint columns (see :func:`footprint_distance_py`)."""
    f1, f2 = flat_footprint(g1), flat_footprint(g2)
    return flat_distance(f1["xy"], f1["rings"], f1["polys"], f2["xy"], f2["rings"], f2["polys"])


def mercator_distance(g1: Column, g2: Column) -> Column:
    """EPSG:3857 distance between two footprint columns stored in degrees."""
    f1, f2 = flat_footprint(g1), flat_footprint(g2)
    return flat_mercator_distance(f1["xy"], f1["rings"], f1["polys"], f2["xy"], f2["rings"], f2["polys"])


def point_in_footprint(x: Column, y: Column, geom: Column) -> Column:
    """Even-odd point-in-footprint test, boundary inside, for footprint columns."""
    f = flat_footprint(geom)
    return flat_point_inside(x, y, f["xy"], f["rings"], f["polys"])
