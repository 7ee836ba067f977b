"""Points within a distance of each other, through cells that are as wide as the distance.

The globe is cut into bands of equal latitude and each band into cells, whose width in
degrees grows towards the poles so that it never falls below the distance. A point's
neighbours then lie in the few cells that its circle touches, and an equi-join on band and
cell finds them. Points are expected between 85 degrees south and north, and circles don't
reach across the 180th meridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.geo import KM_PER_DEGREE, distance_km
from parlor.operators.skew import split_join

_MARGIN = 1 + 1e-6  # rounding never puts a neighbour out of reach


def _reach(lat: Column, degrees: float) -> Column:
    """Degrees of longitude that a circle around ``lat`` spans on either side."""
    edge = F.radians(F.least(F.abs(lat) + degrees, F.lit(89.0)))
    return F.lit(degrees) / F.cos(edge)


def near_pairs(points: DataFrame, radius_km: float, carry: list[str]) -> DataFrame:
    """Every ordered pair of different points at most ``radius_km`` apart.

    ``points`` has unique (lat, lon) and the columns ``carry``. Returns lat, lon, near (a struct
    of the other point's ``carry``) and distance_km. Both inputs of the join are exchanged
    for it, so adaptive execution can spread a crowded cell over tasks.
    """
    degrees = radius_km * _MARGIN / KM_PER_DEGREE
    band = F.floor(F.col("lat") / degrees)
    width = lambda number: _reach(F.greatest(F.abs(number * degrees), F.abs((number + 1) * degrees)), degrees)
    placed = points.select("lat", "lon", F.struct(*carry).alias("near"), band.alias("band"))
    there = placed.select(
        F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "near", "band", F.floor(F.col("lon") / width(F.col("band"))).alias("cell")
    )
    here = placed.select("lat", "lon", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    reach, own = _reach(F.col("lat"), degrees), width(F.col("band"))
    cells = F.sequence(F.floor((F.col("lon") - reach) / own), F.floor((F.col("lon") + reach) / own))
    here = here.select("lat", "lon", "band", F.explode(cells).alias("cell"))
    pairs = split_join(here, there, ["band", "cell"]).where((F.col("lat") != F.col("lat2")) | (F.col("lon") != F.col("lon2")))
    apart = pairs.withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
    return apart.where(F.col("distance_km") <= radius_km).select("lat", "lon", "near", "distance_km")
