"""Exact k-nearest stations per site without comparing all pairs.

Sites and stations are points on the unit sphere, dealt into cubes of space
that are split from level to level.  Each cube is described by the box around
its points and their number, so cubes follow where stations really are, dense
or sparse.  A cube of sites keeps only those cubes of stations that can hold
one of the k nearest: the stations whose farthest corners are nearest give a
distance within which k stations surely lie, and cubes that start beyond it
are left out.  Only points of the cubes left at the last level are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.geo import haversine_km
from tidewatch.sources.store import materialize

#: How often each axis is halved, level by level; cubes of the last one are some 12 km wide, so that few of the points compared are far apart.
LEVELS = (0, 2, 5, 8, 10)
AXES = ("x", "y", "z")
#: Squared straight-line distance (in earth radii) that covers rounding.
_SLACK = 1e-12


def _cube(level: int) -> Column:
    """The number of the cube a point lies in after ``level`` halvings of each axis."""
    x, y, z = (F.least(F.floor((F.col(a) + 1) * 2.0 ** (level - 1)), F.lit(2 ** level - 1)) for a in AXES)
    return (x * 2 ** level + y) * 2 ** level + z


def _boxes(points: DataFrame, match: Sequence[str], side: str, parent: int, level: int) -> DataFrame:
    """The cubes of ``level`` with their parent cube, the box around their points, and the number of points."""
    bounds = [f(a).alias(f"{side}_{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)]
    return (points.groupBy(*match, _cube(parent).alias(side), _cube(level).alias(f"{side}_next"))
            .agg(*bounds, F.count(F.lit(1)).alias(f"{side}_points")))


def _near_cubes(pairs: DataFrame, match: Sequence[str], k: int) -> DataFrame:
    """The pairs of cubes that can hold one of the ``k`` stations nearest a site."""
    least, most = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        gap = F.greatest(F.lit(0.0), F.col(f"site_min_{a}") - F.col(f"station_max_{a}"), F.col(f"station_min_{a}") - F.col(f"site_max_{a}"))
        span = F.greatest(F.col(f"site_max_{a}") - F.col(f"station_min_{a}"), F.col(f"station_max_{a}") - F.col(f"site_min_{a}"))
        least, most = least + gap * gap, most + span * span
    cube = Window.partitionBy(*match, "site_next")
    pairs = pairs.select(*match, "site_next", "station_next", "station_points", least.alias("least"), most.alias("most"))
    pairs = pairs.withColumn("within", F.sum("station_points").over(cube.orderBy("most")))
    enough = F.min(F.when(F.col("within") >= k, F.col("most"))).over(cube)
    return (pairs.withColumn("enough", enough).where(F.col("enough").isNull() | (F.col("least") <= F.col("enough") + _SLACK))
            .select(*match, F.col("site_next").alias("site"), F.col("station_next").alias("station")))


def nearest_stations(sites: DataFrame, stations: DataFrame, work: str, k: int = 5, site_key: str = "localityno",
                     match: Sequence[str] = ()) -> DataFrame:
    """The ``k`` stations nearest each site: ``(*match, site_key, rank, station_id, distance_km)``.

    ``sites`` has ``site_key, lat, lon``; ``stations`` has ``station_id, lat,
    lon`` (rows with null coordinates are ignored).  Both also have the
    columns ``match``, if any: a site then only gets stations that agree in
    them, and is searched for once per combination.  Ranks follow distance,
    then station id; a site gets fewer than ``k`` rows only when fewer
    stations exist.  Both tables are stored under ``work``, a fresh folder on
    shared storage, since every level reads them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    match = list(match)

    def points(df: DataFrame, key: str, prefix: str) -> DataFrame:
        lat, lon = F.radians("lat"), F.radians("lon")
        placed = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
            *match, key, F.col("lat").alias(f"{prefix}_lat"), F.col("lon").alias(f"{prefix}_lon"),
            (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
        return materialize(placed, f"{work}/{prefix}s")

    sites, stations = points(sites, site_key, "site"), points(stations, "station_id", "station")
    pairs = None
    for parent, level in zip(LEVELS, LEVELS[1:]):
        near, far = _boxes(sites, match, "site", parent, level), _boxes(stations, match, "station", parent, level)
        if pairs is None:  # one cube holds everything
            together = near.join(far.withColumn("site", F.col("station")), [*match, "site"])
        else:
            together = pairs.join(near, [*match, "site"]).join(far, [*match, "station"])
        pairs = _near_cubes(together, match, k)
    compared = (pairs.join(sites.withColumn("site", _cube(LEVELS[-1])).drop(*AXES), [*match, "site"])
                .join(stations.withColumn("station", _cube(LEVELS[-1])).drop(*AXES), [*match, "station"]))
    distance = haversine_km("site_lat", "site_lon", "station_lat", "station_lon").alias("distance_km")
    ranking = Window.partitionBy(*match, site_key).orderBy("distance_km", "station_id")
    ranked = compared.select(*match, site_key, "station_id", distance).withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*match, site_key, "rank", "station_id", "distance_km")
