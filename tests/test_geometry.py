import math
import time

import pytest
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo


def square(x, y, side=0.001):
    x, y = float(x), float(y)
    return [[[[x, y], [x + side, y], [x + side, y + side], [x, y + side]]]]


def mercator(g):
    r = geo.EARTH_RADIUS
    return [[[[r * math.radians(x), r * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))] for x, y in ring] for ring in poly] for poly in g]


@pytest.mark.parametrize(
    "other,expected",
    [
        (square(10, 44.003), 309.515),
        (square(10.004, 44), 333.958),
        (square(10.004, 44.003), 455.333),
        (square(10.006, 44), 556.597),
    ],
)
def test_square_distances(other, expected):
    d = geo.footprint_distance_py(mercator(square(10, 44)), mercator(other))
    assert d == pytest.approx(expected, abs=1e-3)


def test_distance_zero_when_inside_touching_or_crossing():
    probe = mercator(square(10, 44))
    inside = mercator(square(10.0002, 44.0002, 0.0002))
    touching = mercator(square(10.001, 44))
    crossing = mercator([[[[10.0005, 43.999], [10.0006, 43.999], [10.0006, 44.002], [10.0005, 44.002]]]])
    for g in (inside, touching, crossing):
        assert geo.footprint_distance_py(probe, g) == pytest.approx(0.0, abs=1e-9)
        assert geo.footprint_distance_py(g, probe) == pytest.approx(0.0, abs=1e-9)


def test_distance_in_hole_is_positive():
    outer = [[0, 0], [10, 0], [10, 10], [0, 10]]
    hole = [[2, 2], [8, 2], [8, 8], [2, 8]]
    donut = [[outer, hole]]
    small = [[[[4, 4], [5, 4], [5, 5], [4, 5]]]]
    assert geo.footprint_distance_py(donut, small) == pytest.approx(2.0)
    assert geo.footprint_distance_py(small, donut) == pytest.approx(2.0)


def test_point_in_footprint_boundary_and_hole():
    outer = [[0, 0], [10, 0], [10, 10], [0, 10]]
    hole = [[2, 2], [8, 2], [8, 8], [2, 8]]
    g = [[outer, hole]]
    assert geo.point_in_footprint_py(1, 1, g) is True
    assert geo.point_in_footprint_py(5, 5, g) is False
    assert geo.point_in_footprint_py(10, 5, g) is True
    assert geo.point_in_footprint_py(2, 5, g) is True
    assert geo.point_in_footprint_py(11, 5, g) is False


def _floats(g):
    return None if g is None else [[[[float(c) for c in v] for v in r] for r in p] for p in g]


def _centroids(spark, geoms):
    df = spark.createDataFrame([(i, _floats(g)) for i, g in enumerate(geoms)], "i int, g array<array<array<array<double>>>>")
    return [r.c for r in df.select("i", geo.centroid("g").alias("c")).orderBy("i").collect()]


def test_centroids(spark):
    tri = [[[[0, 0], [3, 0], [0, 3]]]]
    ell = [[[[0, 0], [2, 0], [2, 1], [1, 1], [1, 2], [0, 2]]]]
    donut = [[[[0, 0], [4, 0], [4, 4], [0, 4]], [[0, 0], [2, 0], [2, 2], [0, 2]]]]
    sliver = [[[[0, 0], [2, 0]]]]
    point = [[[[3, 4], [3, 4]]]]
    repeated = [[[[0, 0], [3, 0], [3, 0], [0, 3], [0, 0]]]]
    out = _centroids(spark, [tri, ell, donut, sliver, point, repeated, None])
    assert out[0] == pytest.approx([1, 1])
    assert out[1] == pytest.approx([5 / 6, 5 / 6])
    assert out[2] == pytest.approx([(16 * 2 - 4 * 1) / 12, (16 * 2 - 4 * 1) / 12])
    assert out[3] == pytest.approx([1, 0])
    assert out[4] == pytest.approx([3, 4])
    assert out[5] == pytest.approx([1, 1])
    assert out[6] is None


def test_build_footprint(spark):
    rows = [
        (1, [[1.0, 2.0], [3.0, 2.0], [3.0, 4.0]]),
        (2, [[1.0, 2.0], [3.0, 2.0], [3.0, 4.0], [1.0, 2.0]]),
        (3, [[1.0, 2.0], [3.0, 2.0], [1.0, 2.0]]),
        (4, [[1.0, 2.0], [3.0, None], [3.0, 4.0]]),
        (5, []),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "i int, v array<array<double>>")
    g, w, bad = geo.build_footprint(F.col("v"))
    out = {r.i: r for r in df.select("i", g.alias("g"), w.alias("w"), bad.alias("bad")).collect()}
    assert out[1].g == [[[[1.0, 2.0], [3.0, 2.0], [3.0, 4.0], [1.0, 2.0]]]]
    assert out[1].w == "MULTIPOLYGON(((1.0 2.0,3.0 2.0,3.0 4.0,1.0 2.0)))"
    assert out[2].g == out[1].g and not out[2].bad
    assert out[3].bad and out[3].g is None
    assert out[4].bad
    assert not out[5].bad and out[5].g is None
    assert not out[6].bad and out[6].g is None


def test_long_vertex_lists_take_linear_time(spark):
    many = F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: F.array((i % 3).cast("double"), i.cast("double")))
    two = F.transform(many, lambda p: F.array(p[1] % 2, F.lit(0.0)))
    lists = spark.range(1).select(F.explode(F.array(many, two)).alias("v"))
    geom, _, bad = geo.build_footprint(F.col("v"))
    begun = time.monotonic()
    found = lists.select(F.size(geom[0][0]).alias("n"), bad.alias("bad")).collect()
    assert [(r.n, r.bad) for r in found] == [(300_001, False), (None, True)]
    assert time.monotonic() - begun < 30


def test_project_mercator_matches_formula(spark):
    g = square(10, 44)
    df = spark.createDataFrame([(g,)], "g array<array<array<array<double>>>>")
    got = df.select(geo.project_mercator(F.col("g")).alias("p")).first().p
    want = mercator(g)
    for a, b in zip(got[0][0], want[0][0]):
        assert a == pytest.approx(b, rel=1e-12)


def _brute_distance(g1, g2):
    """Naive reference: every segment pair, plus containment of first vertices."""

    def segs(g):
        out = []
        for poly in g:
            for ring in poly:
                for i in range(len(ring)):
                    out.append((ring[i], ring[(i + 1) % len(ring)]))
        return out

    def pt_seg(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        dd = dx * dx + dy * dy
        t = 0.0 if dd == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / dd))
        return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    def inside(p, poly):
        c = 0
        for ring in poly:
            for i in range(len(ring)):
                (x0, y0), (x1, y1) = ring[i], ring[(i + 1) % len(ring)]
                if (y0 > p[1]) != (y1 > p[1]) and p[0] < x0 + (p[1] - y0) * (x1 - x0) / (y1 - y0):
                    c += 1
        return c % 2 == 1

    for a, b in ((g1, g2), (g2, g1)):
        if any(inside(poly[0][0], other) for poly in a for other in b):
            return 0.0
    best = math.inf
    for a0, a1 in segs(g1):
        for b0, b1 in segs(g2):
            if cross(a0, a1, b0) * cross(a0, a1, b1) < 0 and cross(b0, b1, a0) * cross(b0, b1, a1) < 0:
                return 0.0
            best = min(best, pt_seg(a0, b0, b1), pt_seg(a1, b0, b1), pt_seg(b0, a0, a1), pt_seg(b1, a0, a1))
    return best


def _random_polygon(rng, cx, cy, radius, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    return [[cx + radius * rng.uniform(0.5, 1.0) * math.cos(t), cy + radius * rng.uniform(0.5, 1.0) * math.sin(t)] for t in angles]


@pytest.mark.parametrize("seed", range(12))
def test_distance_equals_brute_force(seed):
    import random

    rng = random.Random(seed)
    big = seed % 3 == 0
    n1, n2 = (300, 200) if big else (rng.randint(3, 12), rng.randint(3, 12))
    g1 = [[_random_polygon(rng, 0, 0, 100, n1)]]
    g2 = [[_random_polygon(rng, rng.uniform(-300, 300), rng.uniform(-300, 300), rng.uniform(20, 150), n2)]]
    assert geo.footprint_distance_py(g1, g2) == pytest.approx(_brute_distance(g1, g2), abs=1e-9)
    assert geo.footprint_distance_py(g2, g1) == pytest.approx(geo.footprint_distance_py(g1, g2), abs=1e-12)
