"""Estimated points for locations that no geocoder placed.

Estimates are published beside the exports, never in the coordinate cache, so the locations
stay pending and a real point replaces the estimate once one is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor import profiles
from parlor.functions.address import building_and_unit, scrub
from parlor.functions.geocode import in_box
from parlor.operators.skew import split_join
from parlor.plans import geocode
from parlor.profiles import KEY
from parlor.session import materialize

STREET = ["state", "city", "street"]


def with_street(rows: DataFrame) -> DataFrame:
    """Adds number, street (null without both), city (upper-cased) and zip5 to location keys."""
    building = building_and_unit(scrub(F.col("address_clean")))["building"]
    named = rows.select("*", F.inline(F.array(F.struct(building.alias("building")))))
    number = F.regexp_extract("building", "^([0-9]{1,9}) (.+)$", 1)
    street = F.nullif(F.regexp_extract("building", "^([0-9]{1,9}) (.+)$", 2), F.lit(""))
    return named.select(
        *rows.columns, F.nullif(number, F.lit("")).cast("int").alias("number"), street.alias("street"), F.upper("city_clean").alias("city"), F.substring("zip_clean", 1, 5).alias("zip5")
    )


def _numbers(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every house number that is wanted, with the nearest known numbers on either side of it.

    A street is sorted by number after all rows of one number are merged, so even the busiest
    street is no longer than its house numbers.
    """
    point = F.struct("lat", "lon")
    every = known.where(F.col("street").isNotNull()).select(*STREET, "number", point.alias("point")).unionByName(
        wanted.where(F.col("street").isNotNull()).select(*STREET, "number"), allowMissingColumns=True
    )
    merged = every.groupBy(*STREET, "number").agg(F.min("point").alias("point"))
    own = F.when(F.col("point").isNotNull(), F.struct("number", "point"))
    line = Window.partitionBy(*STREET).orderBy("number")
    below = F.last(own, ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(own, ignorenulls=True).over(line.rowsBetween(0, Window.unboundedFollowing))
    return merged.select(*STREET, "number", below.alias("below"), above.alias("above"))


def estimate(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """A point for each wanted location key: from its own building, its street or its ZIP code.

    ``known`` has location keys with lat and lon. Where nothing helps, method is 'none' and
    both coordinates are null.
    """
    known, wanted = materialize(with_street(known)), materialize(with_street(wanted.select(*KEY)))
    found = split_join(wanted, _numbers(known, wanted), [*STREET, "number"], "left", spread_nulls_by="address_clean")
    areas = known.groupBy("state", "zip5").agg(F.struct(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).alias("area"))
    found = split_join(found, areas, ["state", "zip5"], "left")
    low, high = F.col("below.number"), F.col("above.number")
    share = (F.col("number") - low) / (high - low)
    between = lambda c: F.col(f"below.point.{c}") + share * (F.col(f"above.point.{c}") - F.col(f"below.point.{c}"))
    result = lambda method, lat, lon: F.struct(F.lit(method).alias("method"), lat.alias("lat"), lon.alias("lon"))
    none = F.lit(None).cast("double")
    best = (
        F.when(low == high, result("building", F.col("below.point.lat"), F.col("below.point.lon")))
        .when(low < high, result("street", between("lat"), between("lon")))
        .when(F.col("area").isNotNull(), result("zip", F.col("area.lat"), F.col("area.lon")))
        .otherwise(result("none", none, none))
    )
    return found.select(*KEY, F.inline(F.array(best)))


def estimated_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated points of all locations that the exports lack."""
    exports = geocode.Exports(spark, tables_dir)
    inside = in_box(F.col("lat"), F.col("lon"), F.col("state"), profiles.BOXES)
    # A key has a refreshed point only if the cache has none, so no key comes twice.
    cached = geocode.dedup_cache(exports.cache).select(*KEY, "lat", "lon")
    known = materialize(cached.unionByName(exports.refreshed.select(*KEY, "lat", "lon")).where(inside))
    wanted = exports.gold_keys.select(*KEY).distinct().join(known, KEY, "left_anti")
    return estimate(known, wanted)
