"""The nearest point on the globe for each site, exact, without comparing all pairs.

Points are counted into cells that halve in size from level to level. A site
starts with the largest cells and goes down: at each level it keeps those cells
that could still hold its nearest point, given that each occupied cell has one
point known to it. So few cells stay, however far or dense the points are, and the
last ones hold the answer. Groups, such as times, are searched apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: Sizes of cells in degrees, from the whole globe down.
CELL_DEGREES = (512.0, 8.0, 2.0, 0.5, 0.125)


def haversine(lat1: Column, lat2: Column, lat_gap: Column, lon_gap: Column) -> Column:
    """Squared half chord between points on the unit sphere, which grows with their distance; all in degrees."""
    half = lambda gap: F.pow(F.sin(F.radians(gap) / 2), F.lit(2))
    return half(lat_gap) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon_gap)


def distance_km(chord: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _to_point(lat: Column, lon: Column) -> Column:
    return haversine(F.col("site_latitude"), lat, F.col("site_latitude") - lat, F.col("site_longitude") - lon)


def _to_cell(degrees: float) -> Column:
    """No point of the site's cell (cy, cx) is nearer than this."""
    south, west = F.col("cy") * degrees, F.col("cx") * degrees
    gap = lambda at, low: F.greatest(low - at, at - low - degrees, F.lit(0.0))
    lon_gap = gap(F.col("site_longitude"), west)
    far = F.greatest(F.abs(south), F.abs(south + degrees))  # cosines are least at the latitude next to a pole
    over_date_line = F.when(lon_gap > 0, F.least(lon_gap, F.greatest(F.lit(0.0), 360 - lon_gap - degrees))).otherwise(lon_gap)
    return haversine(F.col("site_latitude"), F.least(far, F.lit(90.0)), gap(F.col("site_latitude"), south), over_date_line)


def nearest_points(sites: DataFrame, points: DataFrame, group: Sequence[str]) -> DataFrame:
    """(site_latitude, site_longitude, *group, latitude, longitude, distance_km) for each place in ``sites`` and each group.

    ``sites`` has site_latitude and site_longitude, ``points`` has latitude,
    longitude and the columns ``group``, which together take few values. Of points at the same distance, to a
    millimetre, the one with the smaller latitude counts, then the smaller longitude.
    """
    ensure_checkpoint_dir(points.sparkSession)
    cell = lambda degrees: [F.floor(F.col(c) / degrees).cast("long").alias(n) for c, n in (("latitude", "cy"), ("longitude", "cx"))]
    places = sites.select("site_latitude", "site_longitude").dropna().distinct()
    points = points.select(*group, "latitude", "longitude").distinct().checkpoint()
    site = ["site_latitude", "site_longitude", *group]

    # Each place has a row for each group, as the result does. Groups are one row here, so nothing is dealt by them.
    groups = points.select(*group).distinct().agg(F.collect_list(F.struct(*group)).alias("group"))
    kept = places.join(F.broadcast(groups)).select("site_latitude", "site_longitude", F.inline("group"), F.lit(0).alias("cy"), F.lit(0).alias("cx"))
    for above, degrees in zip(CELL_DEGREES, CELL_DEGREES[1:], strict=False):
        inner = points.select("*", *cell(degrees)).groupBy(*group, "cy", "cx").agg(F.min(F.struct("latitude", "longitude")).alias("one"))
        outer = F.lit(0), F.lit(0)
        if above != CELL_DEGREES[0]:
            outer = [F.floor(F.col(c) * degrees / above).cast("long") for c in ("cy", "cx")]
        inner = inner.select(*group, F.col("cy").alias("y"), F.col("cx").alias("x"), "one", outer[0].alias("cy"), outer[1].alias("cx"))
        found = kept.join(inner, [*group, "cy", "cx"]).select(*site, F.col("y").alias("cy"), F.col("x").alias("cx"), "one")
        known = F.min(_to_point(F.col("one.latitude"), F.col("one.longitude"))).over(Window.partitionBy(*site))
        kept = found.select("*", known.alias("known")).where(_to_cell(degrees) <= F.col("known") * (1 + 1e-9) + 1e-18).select(*site, "cy", "cx")

    near = kept.join(points.select("*", *cell(CELL_DEGREES[-1])), [*group, "cy", "cx"])
    away = distance_km(_to_point(F.col("latitude"), F.col("longitude")))
    best = F.min(F.struct(F.round(away, 6).alias("rounded"), "latitude", "longitude", away.alias("distance_km")))
    return near.groupBy(*site).agg(best.alias("best")).select(*site, "best.latitude", "best.longitude", "best.distance_km")
