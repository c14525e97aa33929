"""Geodesic distance on the WGS84 ellipsoid as native Spark expressions.

Distances follow Vincenty's inverse method (Survey Review 23(176), 1975): an
iteration on the longitude difference on the auxiliary sphere, followed by a
series for the ellipsoidal arc length.  It agrees with the exact geodesic to
well under a millimetre for any pair that is not nearly antipodal, so the
result stays within 1e-6 relative for city-scale and continental distances
alike.  Nearly antipodal pairs, for which that iteration does not converge, are
solved for the direction in which the geodesic starts (see
:func:`_antipodal_distance`).

The iteration is unrolled into a fixed number of projections.  Each step
references the previous step's columns several times, so Catalyst keeps the
projections apart instead of inlining them, and whole-stage code generation
fuses the steps into one loop per row.  No Python runs per row.

A report's distance is null when either point is null, NaN, infinite or out
of range; it is never a number for such rows.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis a (metres) and flattening f.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
SECOND_ECCENTRICITY_SQUARED = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
# Smallest radius of curvature of the ellipsoid, a (1 - e^2): a lower bound
# on metres per radian of latitude, used for conservative bounding boxes.
MIN_CURVATURE_RADIUS = WGS84_A * (1 - WGS84_F * (2 - WGS84_F))

# Five steps take the longitude iteration to below 1e-13 rad for any pair that
# is not nearly antipodal.
ITERATIONS = 5

# Pairs closer than this many radians to antipodal are solved by direction.
# At its edge five steps still leave less than a metre.
ANTIPODAL_REACH = 0.15
# Halvings of the range of directions.  What is left of the longitude is added
# along the geodesic, so the error falls with the square of the range.
HALVINGS = 20


def check_point(latitude, longitude) -> tuple[float, float]:
    """Validate a query point given as latitude first; raise ValueError if unusable."""
    if latitude is None or longitude is None:
        raise ValueError("latitude and longitude are required")
    lat, lon = float(latitude), float(longitude)
    if not (math.isfinite(lat) and math.isfinite(lon)):
        raise ValueError("latitude and longitude must be finite")
    if not (-90.0 <= lat <= 90.0 and -180.0 <= lon <= 180.0):
        raise ValueError("latitude must lie in [-90, 90] and longitude in [-180, 180]")
    return lat, lon


def valid_point(latitude: Column, longitude: Column) -> Column:
    """True for a usable point, false for out-of-range, NaN or infinite values, null for nulls.

    Spark orders NaN above every number, so the range tests reject NaN and
    both infinities without a separate check.
    """
    return latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _bind(body: str, **values: str) -> str:
    """The expression ``body`` over the struct ``v`` of ``values``, each of which is written, and evaluated, once."""
    fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
    return f"transform(array(struct({fields})), v -> {body})[0]"


def _arc_length(ss: str, cs: str, sig: str, c2sm: str, u2: str) -> str:
    """Metres along the ellipsoid for an arc ``sig`` on the auxiliary sphere."""
    big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    d_sig = (f"{big_b} * {ss} * ({c2sm} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2sm} * {c2sm}) - {big_b} / 6 * {c2sm} "
             f"* (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2sm} * {c2sm})))")
    return f"{WGS84_B}D * {big_a} * ({sig} - {d_sig})"


def _meeting(azimuth: str) -> str:
    """Where a geodesic from the start ``p`` with this azimuth meets the other point's latitude."""
    bulge = "(v.sig + v.k * sin(v.sig) * (v.c2sm + v.k * cos(v.sig) * (-1 + 2 * v.c2sm * v.c2sm)))"
    end = (f"struct(v.turned - (1 - v.k) * {WGS84_F}D * v.sa * {bulge} AS longitude, v.sa, v.sig, v.c2sm, "
           f"v.c2a * {SECOND_ECCENTRICITY_SQUARED}D AS u2)")
    arc = _bind(end, sa="v.sa", c2a="v.c2a", turned="v.turned", sig="v.sig2 - v.sig1", c2sm="cos(v.sig1 + v.sig2)",
                k=f"{WGS84_F}D / 16 * v.c2a * (4 + {WGS84_F}D * (4 - 3 * v.c2a))")
    angles = _bind(arc, sa="v.sa", c2a="1 - v.sa * v.sa", sig1="atan2(p.s1, v.north1)", sig2="atan2(p.s2, v.north2)",
                   turned="atan2(v.sa * p.s2, v.north2) - atan2(v.sa * p.s1, v.north1)")
    north = _bind(angles, sa="v.sa", north1="v.north1",
                  north2="sqrt(greatest(v.north1 * v.north1 + p.s1 * p.s1 - p.s2 * p.s2, 0D))")
    return _bind(north, sa=f"sin({azimuth}) * p.c1", north1=f"cos({azimuth}) * p.c1")


def _antipodal_distance() -> str:
    """Distance of nearly antipodal points with reduced latitudes u1, u2 and ``$L`` radians of longitude between them.

    A geodesic that starts at the point farther from the equator meets the
    other point's latitude at a longitude that grows with its azimuth there,
    so halving the range of azimuths finds the one that meets the point.
    """
    swap = "abs($su1) < abs($su2)"
    start, end = f"if({swap}, $su2, $su1)", f"if({swap}, $su1, $su2)"
    steps = ", ".join(f"{math.pi / 2 ** k}D" for k in range(2, HALVINGS + 2))
    halve = f"azimuth + if({_meeting('azimuth')}.longitude < p.turn, step, -step)"
    length = _bind(_arc_length("sin(v.end.sig)", "cos(v.end.sig)", "v.end.sig", "v.end.c2sm", "v.end.u2")
                   + f" + {WGS84_A}D * v.end.sa * (p.turn - v.end.longitude)", end=_meeting("azimuth"))
    # a start on the equator counts as just south of it
    return (f"transform(array(struct(least(-abs({start}), -1E-15D) AS s1, if({swap}, $cu2, $cu1) AS c1, "
            f"if({start} > 0, -{end}, {end}) AS s2, acos(cos($L)) AS turn)), "
            f"p -> aggregate(array({steps}), {math.pi / 2}D, (azimuth, step) -> {halve}, azimuth -> {length}))[0]")


def _sphere_steps(iterations: int):
    """The projections of the longitude iteration: names and expressions."""
    for step in range(iterations + 1):
        a, b = "$cu2 * sin($lam)", "($cu1 * $su2 - $su1 * $cu2 * cos($lam))"
        yield {"sl": "sin($lam)", "ss": f"sqrt({a} * {a} + {b} * {b})", "cs": "$su1 * $su2 + $cu1 * $cu2 * cos($lam)"}
        sa = "if($ss = 0, 0D, $cu1 * $cu2 * $sl / $ss)"
        c2a = f"(1 - {sa} * {sa})"
        yield {"sig": "atan2($ss, $cs)", "sa": sa, "c2a": c2a, "c2sm": f"if({c2a} = 0, 0D, $cs - 2 * $su1 * $su2 / {c2a})",
               **({"far": f"$cs < {-math.cos(ANTIPODAL_REACH)}D"} if step == 0 else {})}
        if step < iterations:
            k = f"({WGS84_F}D / 16 * $c2a * (4 + {WGS84_F}D * (4 - 3 * $c2a)))"
            yield {"lam": f"$L + (1 - {k}) * {WGS84_F}D * $sa * ($sig + {k} * $ss * ($c2sm + {k} * $cs "
                          "* (-1 + 2 * $c2sm * $c2sm)))"}
    yield {"u2": f"$c2a * {SECOND_ECCENTRICITY_SQUARED}D"}


def with_geodesic_distance(df: DataFrame, lat1, lon1, lat2, lon2, out: str = "distance",
                           iterations: int = ITERATIONS) -> DataFrame:
    """Add ``out``: metres along the WGS84 geodesic between two points.

    Each point is a pair of Columns or of Python numbers, latitude first.  A
    constant point is folded into literals.  The distance is null unless
    both points are valid (see :func:`valid_point`).

    Each iteration is three projections; values used more than once within one
    are computed once by the generated code.  Their expressions are written as
    SQL text, because building the thousands of nodes one by one from Python
    took longer than most queries run.  The
    result passes through a one-element ``explode``: Catalyst does not push
    filters through a generator, so a later ``distance <= r`` is evaluated on
    the finished column instead of being rewritten, alias by alias, into the
    unrolled iteration (which would grow exponentially with its depth).
    """
    tag = "__g" + uuid.uuid4().hex[:6] + "_"

    def put(frame: DataFrame, values: dict[str, str]) -> DataFrame:
        return frame.withColumns({tag + name: F.expr(text.replace("$", tag)) for name, text in values.items()})

    la1, lo1, la2, lo2 = (_as_col(v) for v in (lat1, lon1, lat2, lon2))
    df = df.withColumns({tag + "ok": valid_point(la1, lo1) & valid_point(la2, lo2), tag + "la1": la1, tag + "la2": la2,
                         tag + "L": F.radians(lo2 - lo1)})
    reduced = f"atan({1 - WGS84_F}D * tan(radians($la%d)))"
    df = put(df, {f"{fn[0]}u{i}": f"{fn}({reduced % i})" for fn in ("sin", "cos") for i in (1, 2)} | {"lam": "$L"})
    for values in _sphere_steps(iterations):
        df = put(df, values)
    near = _arc_length("$ss", "$cs", "$sig", "$c2sm", "$u2")
    df = put(df, {"metres": f"if($ok, if($far, {_antipodal_distance()}, {near}), NULL)"})
    temp = [name for name in df.columns if name.startswith(tag)]
    return df.withColumn(out, F.explode(F.array(tag + "metres"))).drop(*temp)


def radius_box(latitude: float, longitude: float, radius_m: float):
    """A latitude/longitude box that holds every point within ``radius_m`` of the centre.

    Returns ``(lat_lo, lat_hi, lon_lo, lon_hi)``; the longitude bounds are
    None when the box reaches a pole or crosses the antimeridian.  The box
    is conservative (1% margin on the smallest radius of curvature), so a
    filter on it never changes which points are within the radius.
    """
    dlat = 1.01 * radius_m / MIN_CURVATURE_RADIUS
    lat_r = math.radians(latitude)
    lat_lo = math.degrees(lat_r - dlat)
    lat_hi = math.degrees(lat_r + dlat)
    if abs(lat_r) + dlat >= math.pi / 2 - 1e-9:
        return max(lat_lo, -90.0), min(lat_hi, 90.0), None, None
    dlon = math.degrees(dlat / math.cos(abs(lat_r) + dlat))
    lon_lo, lon_hi = longitude - dlon, longitude + dlon
    if lon_lo < -180.0 or lon_hi > 180.0:
        return lat_lo, lat_hi, None, None
    return lat_lo, lat_hi, lon_lo, lon_hi


def box_filter(latitude: Column, longitude: Column, box) -> Column:
    """Range predicate for a box from :func:`radius_box`; pushed into Parquet scans."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    cond = (latitude >= lat_lo) & (latitude <= lat_hi)
    if lon_lo is not None:
        cond = cond & (longitude >= lon_lo) & (longitude <= lon_hi)
    return cond


def geodesic_distance_sql(source: str, lat: str, lon: str, lat0: float, lon0: float,
                          out: str = "distance", iterations: int = ITERATIONS) -> str:
    """The same distance as SQL text over ``source`` (a table or sub-query).

    Used to state expected results as plain SQL, for example in DuckDB; it
    mirrors :func:`with_geodesic_distance` step by step, except for nearly
    antipodal pairs, which it does not solve.  Each step is a
    materialized common table expression, so the engine evaluates the
    iteration once per row instead of inlining it.
    """
    f = repr(WGS84_F)
    u0 = math.atan((1 - WGS84_F) * math.tan(math.radians(lat0)))
    su2, cu2 = repr(math.sin(u0)), repr(math.cos(u0))
    ok = (f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 "
          f"AND NOT isnan({lat}) AND NOT isnan({lon}))")
    steps = [f"SELECT *, {ok} AS g_ok, sin(atan((1 - {f}) * tan(radians({lat})))) AS g_su1, "
             f"cos(atan((1 - {f}) * tan(radians({lat})))) AS g_cu1, "
             f"radians({float(lon0)!r} - {lon}) AS g_l FROM {source}"]

    def sphere(prev: str, lam: str) -> str:
        return (f"SELECT *, sqrt(({cu2} * sin({lam})) ** 2 + (g_cu1 * {su2} - g_su1 * {cu2} * cos({lam})) ** 2) "
                f"AS g_ss, (g_su1 * {su2} + g_cu1 * {cu2} * cos({lam})) AS g_cs, "
                f"CASE WHEN sqrt(({cu2} * sin({lam})) ** 2 + (g_cu1 * {su2} - g_su1 * {cu2} * cos({lam})) ** 2) = 0 "
                f"THEN 0.0 ELSE g_cu1 * {cu2} * sin({lam}) / sqrt(({cu2} * sin({lam})) ** 2 "
                f"+ (g_cu1 * {su2} - g_su1 * {cu2} * cos({lam})) ** 2) END AS g_sa FROM {prev}")

    def alpha(prev: str) -> str:
        return (f"SELECT *, atan2(g_ss, g_cs) AS g_sig, 1 - g_sa * g_sa AS g_c2a, "
                f"CASE WHEN 1 - g_sa * g_sa = 0 THEN 0.0 ELSE g_cs - 2 * g_su1 * {su2} / (1 - g_sa * g_sa) END "
                f"AS g_c2sm FROM {prev}")

    lam = "g_l"
    for step in range(iterations):
        steps.append(sphere(f"g{len(steps) - 1}", lam))
        steps.append(alpha(f"g{len(steps) - 1}"))
        c = f"({f} / 16 * g_c2a * (4 + {f} * (4 - 3 * g_c2a)))"
        nxt = (f"g_l + (1 - {c}) * {f} * g_sa * (g_sig + {c} * g_ss * (g_c2sm + {c} * g_cs "
               f"* (-1 + 2 * g_c2sm * g_c2sm)))")
        steps.append(f"SELECT * EXCLUDE (g_ss, g_cs, g_sa, g_sig, g_c2a, g_c2sm), {nxt} AS g_lam{step + 1} "
                     f"FROM g{len(steps) - 1}")
        lam = f"g_lam{step + 1}"
    steps.append(sphere(f"g{len(steps) - 1}", lam))
    steps.append(alpha(f"g{len(steps) - 1}"))
    e2 = repr(SECOND_ECCENTRICITY_SQUARED)
    steps.append(f"SELECT *, g_c2a * {e2} AS g_u2 FROM g{len(steps) - 1}")
    steps.append(f"SELECT *, 1 + g_u2 / 16384 * (4096 + g_u2 * (-768 + g_u2 * (320 - 175 * g_u2))) AS g_a, "
                 f"g_u2 / 1024 * (256 + g_u2 * (-128 + g_u2 * (74 - 47 * g_u2))) AS g_b FROM g{len(steps) - 1}")
    d_sig = ("g_b * g_ss * (g_c2sm + g_b / 4 * (g_cs * (-1 + 2 * g_c2sm * g_c2sm) - g_b / 6 * g_c2sm "
             "* (-3 + 4 * g_ss * g_ss) * (-3 + 4 * g_c2sm * g_c2sm)))")
    temp = ", ".join(["g_ok", "g_su1", "g_cu1", "g_l"] + [f"g_lam{k}" for k in range(1, iterations + 1)]
                     + ["g_ss", "g_cs", "g_sa", "g_sig", "g_c2a", "g_c2sm", "g_u2", "g_a", "g_b"])
    ctes = ",\n".join(f"g{i} AS MATERIALIZED ({sql})" for i, sql in enumerate(steps))
    return (f"WITH {ctes}\nSELECT * EXCLUDE ({temp}), CASE WHEN g_ok THEN {WGS84_B!r} * g_a * (g_sig - ({d_sig})) "
            f"END AS {out} FROM g{len(steps) - 1}")
