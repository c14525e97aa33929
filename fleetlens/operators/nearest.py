"""Exact nearest reports and nearest vehicles for many points at once.

Reports are counted per cell of a latitude/longitude grid, at five cell sizes
from 5.6 degrees down to ten metres.  Each point descends through these counts.
At every size it keeps the cells that can still hold one of its n nearest: the
nearest cells that together have n reports bound how far the n-th can be, and
whatever lies beyond that bound is dropped.
A point stops at the size where its cells hold few more reports than it wants,
and only then meets these reports.  So its work depends on n, not on how
crowded the map is; a point meets the whole history only if it asks for it.

A point that asks for vehicles counts spots instead of reports: a vehicle in
one of the smallest cells.  It looks at a few times as many spots as it wants
vehicles, and at more only if these do not show enough of them.  The n-th
vehicle among them bounds how far it must look, and it meets only the reports
where a vehicle can have been nearest.  A point that asks for very many vehicles
looks at each vehicle's own cells instead.

Reports without a valid position share a cell of their own, which only points
that want more than all valid ones keep; null distances come last.

Answers are numbered along one global order (see ``operators.ranking``), so no
task holds all candidates of a point that wants very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root
from fleetlens.functions.geodesy import valid_point, with_geodesic_distance
from fleetlens.operators.ranking import with_global_position

RESULT_COLUMNS = ["route_number", "vehicle_number", "speed", "latitude", "longitude", "distance"]

# Each cell has 16 x 16 smaller ones: 5.6, 0.35, 0.022, 0.0014 and 0.00009 degrees.
LEVELS, _BITS = 5, 4
COARSEST_DEG = 5.625
FINEST_DEG = COARSEST_DEG / 2 ** (_BITS * (LEVELS - 1))

# A point descends no further when its cells hold this many reports, or twice as many as it wants.
FEW = 500
# Spots that a point looks at for each vehicle it wants, and how many times more if they are too few.
_SPOTS, _MORE = 4, 16
# A point that would look at more spots than this looks at the cells of each vehicle, of this level.
MANY, _VEHICLE_LEVEL = 20_000, 3

# Metres per degree, at most: along a meridian and along the equator.
_METRES_LAT, _METRES_LON = 111_700.0, 111_400.0
# Distances on a sphere of the Earth's mean radius differ from those on the ellipsoid by less than this share.
_RADIUS, _SPHERE_ERROR = 6_371_008.8, 0.007


def _cell(value: Column, low: float) -> Column:
    """The number of the finest cell; the upper end of the range belongs to the last one."""
    last = round(-2 * low / FINEST_DEG) - 1
    return F.least(F.floor((value - low) / F.lit(FINEST_DEG)), F.lit(last)).cast("long")


def _on_sphere(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points on a sphere."""
    lat1, lon1, lat2, lon2 = (F.radians(x) for x in (lat1, lon1, lat2, lon2))
    half = F.sin((lat1 - lat2) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin((lon1 - lon2) / 2) ** 2
    return 2 * _RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _up(cell: str, level: int) -> Column:
    """The cell of a level that a finest cell lies in; -1 stays -1."""
    return F.shiftright(F.col(cell), _BITS * (LEVELS - 1 - level))


def _bounds(cy: Column, cx: Column, level: int) -> tuple[Column, Column]:
    """The least and the greatest distance that a report of a cell can have from the point ``plat, plon``."""
    size = COARSEST_DEG / 2 ** (_BITS * level)
    lat, lon = (cy + 0.5) * size - 90.0, (cx + 0.5) * size - 180.0
    edge = F.greatest(F.abs(lat) - size / 2, F.lit(0.0))
    middle = _on_sphere(lat, lon, F.col("plat"), F.col("plon"))
    half = F.lit(size / 2 * _METRES_LAT) + F.lit(size / 2 * _METRES_LON) * F.cos(F.radians(edge))
    half = half + middle * _SPHERE_ERROR + 1
    return middle - half, middle + half


def _descend(pairs: DataFrame, units: DataFrame, level: int) -> DataFrame:
    """Replace each point's cells by those of ``level`` that can hold one of its nearest; ``ready`` if it need not go on."""
    cells = units.groupBy(_up("cy", level).alias("cy"), _up("cx", level).alias("cx")).agg(F.sum("reports").alias("reports"))
    up = {"py": F.shiftright("cy", _BITS), "px": F.shiftright("cx", _BITS)} if level else {"py": F.lit(0), "px": F.lit(0)}
    near = cells.withColumns(up).join(pairs.withColumnsRenamed({"cy": "py", "cx": "px"}), ["py", "px"])
    least, most = _bounds(F.col("cy"), F.col("cx"), level)
    near = near.select("plat", "plon", "n", "reach", "cy", "cx", "reports", least.alias("least"), most.alias("most"))
    within = F.col("reach").isNull() | (F.col("least") <= F.col("reach"))
    point = Window.partitionBy("plat", "plon")
    enough = F.sum("reports").over(point.orderBy("most", "cy", "cx"))
    near = near.where(within).withColumn("bound", F.when(enough >= F.col("n"), F.col("most"))).withColumn("now", F.min("bound").over(point))
    near = near.withColumn("reach", F.least("reach", "now")).where(within).withColumn("held", F.sum("reports").over(point))
    # smaller cells bound a point no better if these do not
    ready = F.col("now").isNull() | (F.col("held") <= F.greatest(F.lit(FEW), 2 * F.least("n", F.lit(1 << 60))))
    return near.select("plat", "plon", "n", "reach", F.lit(level).alias("level"), "cy", "cx",
                       (ready | F.lit(level == LEVELS - 1)).alias("ready"))


def _cells_of_nearest(asked: DataFrame, units: DataFrame) -> tuple[DataFrame, list[int]]:
    """The cells (``level``, ``cy``, ``cx``) that hold the ``n`` nearest of each point, and the levels that they have.

    They hold everything within ``reach``, which is null for a point that wants all there is.
    """
    pairs = asked.select("plat", "plon", "n", F.lit(None).cast("double").alias("reach"), F.lit(0).cast("long").alias("cy"), F.lit(0).cast("long").alias("cx"))
    found = None
    for level in range(LEVELS):
        now = _descend(pairs, units, level).checkpoint()
        ready = now.where("ready").drop("ready")
        found = ready if found is None else found.unionByName(ready)
        pairs = now.where("not ready").select("plat", "plon", "n", "reach", "cy", "cx")
        if pairs.isEmpty():
            break
    return found, [r[0] for r in found.select("level").distinct().collect()]


def _meeting(rows: DataFrame, cells: DataFrame, levels: list[int]) -> DataFrame:
    """``rows`` with each of the ``cells`` that they lie in."""
    at = F.explode(F.array(*[F.struct(F.lit(x).alias("level"), _up("cy", x).alias("__y"), _up("cx", x).alias("__x")) for x in levels]))
    cells = cells.withColumnsRenamed({"cy": "__y", "cx": "__x"})
    return rows.withColumn("at", at).select("*", "at.*").drop("at").join(cells, ["level", "__y", "__x"]).drop("level", "__y", "__x")


def _spots_of_nearest_vehicles(asked: DataFrame, units: DataFrame, key) -> tuple[DataFrame | None, DataFrame]:
    """For each point the spots where one of its ``n`` nearest vehicles can have been nearest, and the points left out.

    Left out are points that would have to look at more than ``MANY`` spots.
    """
    vehicle = [f"__{k}" for k in key]
    spots = units.select("cy", "cx", *[F.col(k).alias(f"__{k}") for k in key], F.lit(1).alias("reports"))
    spots_wanted = F.greatest(F.lit(FEW // 2), _SPOTS * F.least("n", F.lit(MANY)))
    left, found = asked.withColumn("spots", spots_wanted).checkpoint(), None
    while not (looking := left.where(F.col("spots") <= MANY)).isEmpty():
        cells, levels = _cells_of_nearest(looking.select("plat", "plon", F.col("spots").alias("n")), spots)
        met = _meeting(spots.drop("reports"), cells.drop("n"), levels).join(looking.select("plat", "plon", "n"), ["plat", "plon"])
        least, most = _bounds(F.col("cy"), F.col("cx"), LEVELS - 1)
        point = Window.partitionBy("plat", "plon")
        met = met.withColumns({"least": least, "most": most}).withColumn("sure", F.min("most").over(Window.partitionBy("plat", "plon", *vehicle)))
        # every vehicle counts once, at the spot where it is surely nearest
        first = F.row_number().over(Window.partitionBy("plat", "plon", *vehicle).orderBy("most", "cy", "cx")) == 1
        met = met.withColumn("first", first.cast("int")).withColumn("seen", F.sum("first").over(point.orderBy("sure", *vehicle, "most", "cy", "cx")))
        met = met.withColumn("limit", F.min(F.when(F.col("seen") >= F.col("n"), F.col("sure"))).over(point))
        met = met.where(F.col("reach").isNull() | (F.col("limit") <= F.col("reach")))
        met = met.where(F.col("least") <= F.least("sure", "limit")).select("plat", "plon", *vehicle, "cy", "cx").checkpoint()
        found = met if found is None else found.unionByName(met)
        left = (left.join(met.select("plat", "plon").distinct(), ["plat", "plon"], "left_anti")
                .withColumn("spots", F.when(F.col("spots") <= MANY, F.col("spots") * _MORE).otherwise(F.col("spots"))).checkpoint())
    return found, left.drop("spots")


def _cells_by_vehicle(points: DataFrame, units: DataFrame, key) -> DataFrame:
    """For each point and vehicle the cells where that vehicle can have been nearest the point."""
    cells = units.select(*[F.col(k).alias(f"__{k}") for k in key],
                         F.struct(_up("cy", _VEHICLE_LEVEL).alias("cy"), _up("cx", _VEHICLE_LEVEL).alias("cx")).alias("cell"))
    cells = cells.groupBy(*[f"__{k}" for k in key]).agg(F.collect_set("cell").alias("cells"))

    def bounded(cell: Column) -> Column:
        least, most = _bounds(cell["cy"], cell["cx"], _VEHICLE_LEVEL)
        return F.struct(cell["cy"].alias("cy"), cell["cx"].alias("cx"), least.alias("least"), most.alias("most"))

    met = cells.crossJoin(points).withColumn("cells", F.transform("cells", bounded))
    met = met.withColumn("reach", F.array_min(F.transform("cells", lambda c: c["most"])))
    met = met.withColumn("cell", F.explode(F.filter("cells", lambda c: c["least"] <= F.col("reach"))))
    return met.select("plat", "plon", *[f"__{k}" for k in key], F.col("cell.cy").alias("cy"), F.col("cell.cx").alias("cx"))


def _reports_of_vehicles(asked: DataFrame, rows: DataFrame, units: DataFrame, key) -> DataFrame:
    """For each point the reports that can show one of its ``n`` nearest vehicles at its nearest."""
    placed, vehicles = rows.where("cy >= 0"), units.select(*key).distinct().count()

    def at(own: DataFrame, level: int) -> DataFrame:
        there = placed.withColumns({"cy": _up("cy", level), "cx": _up("cx", level)})
        same = (there["cy"] == own["cy"]) & (there["cx"] == own["cx"])
        for k in key:
            same = same & there[k].eqNullSafe(own[f"__{k}"])
        return there.join(own, same).select(*[there[c] for c in rows.columns if c not in ("cy", "cx")], "plat", "plon")

    # vehicles without any valid position come last, each with its first report
    best = F.min(F.struct("id", *[c for c in RESULT_COLUMNS[:-1]])).alias("best")
    unplaced = rows.where("cy < 0").select("*", *[F.col(k).alias(f"__{k}") for k in key]).groupBy(*[f"__{k}" for k in key]).agg(best)
    met = unplaced.select("best.*").crossJoin(asked.where(F.col("n") > vehicles).select("plat", "plon"))
    if vehicles:
        # no point can get more vehicles than there are
        near, many = _spots_of_nearest_vehicles(asked.withColumn("n", F.least("n", F.lit(vehicles))), units, key)
        if near is not None:
            met = met.unionByName(at(near, LEVELS - 1))
        if not many.isEmpty():
            met = met.unionByName(at(_cells_by_vehicle(many, units, key), _VEHICLE_LEVEL))
    return met.join(asked, ["plat", "plon"])


def _nearest_reports(asked: DataFrame, rows: DataFrame, units: DataFrame) -> DataFrame:
    """For each point the reports that can be among its ``n`` nearest."""
    found, levels = _cells_of_nearest(asked, units)
    # a point without a bound wants at least all valid reports, and may need the others
    bounded = found.where("reach is not null").select("plat", "plon").distinct()
    unplaced = asked.join(bounded, ["plat", "plon"], "left_anti").select(
        "plat", "plon", "n", F.lit(0).alias("level"), F.lit(-1).cast("long").alias("cy"), F.lit(-1).cast("long").alias("cx"))
    return _meeting(rows, found.drop("reach").unionByName(unplaced), sorted({0, *levels})).drop("cy", "cx")


def nearest_for_points(points: DataFrame, history: DataFrame, key=None) -> DataFrame:
    """For each distinct (plat, plon) with count n: its n nearest reports, ranked from 1.

    With ``key`` (a tuple of columns such as ``("vehicle_number",)``) the n
    nearest distinct vehicles instead, each at its nearest report.  Output:
    plat, plon, rank and the result columns of the ranked report.
    """
    checkpoint_root(points.sparkSession)
    valid = F.coalesce(valid_point(F.col("latitude"), F.col("longitude")), F.lit(False))
    rows = history.select("id", *RESULT_COLUMNS[:-1]).withColumns({
        "cy": F.when(valid, _cell(F.col("latitude"), -90.0)).otherwise(F.lit(-1)),
        "cx": F.when(valid, _cell(F.col("longitude"), -180.0)).otherwise(F.lit(-1))})
    units = rows.where("cy >= 0").groupBy("cy", "cx", *(key or ())).agg(F.count(F.lit(1)).alias("reports")).checkpoint()
    asked = points.select("plat", "plon", F.col("n").cast("long").alias("n"))
    met = _reports_of_vehicles(asked, rows, units, key) if key else _nearest_reports(asked, rows, units)
    met = met.checkpoint()
    met = with_geodesic_distance(met, F.col("latitude"), F.col("longitude"), F.col("plat"), F.col("plon"))
    met = met.withColumn("missing", F.col("distance").isNull())
    if key:
        best = F.min(F.struct("missing", "distance", "id", *[c for c in RESULT_COLUMNS if c != "distance"], "n"))
        grouped = met.select("*", *[F.col(k).alias(f"__{k}") for k in key]).groupBy("plat", "plon", *[f"__{k}" for k in key])
        met = grouped.agg(best.alias("best")).select("plat", "plon", "best.*")
    # kept, because ordering reads its input twice and distances are costly
    met = met.select("plat", "plon", "n", "missing", "id", *RESULT_COLUMNS).checkpoint()
    numbered = with_global_position(met, [F.col(c) for c in ("plat", "plon", "missing", "distance", "id")], "__at")
    numbered = numbered.checkpoint()
    starts = numbered.groupBy("plat", "plon").agg(F.min("__at").alias("__start"))
    return (numbered.join(starts, ["plat", "plon"]).withColumn("rank", F.col("__at") - F.col("__start") + 1)
            .where(F.col("rank") <= F.col("n")).select("plat", "plon", "rank", *RESULT_COLUMNS))
