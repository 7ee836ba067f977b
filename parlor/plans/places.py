"""Where locations lie: crowded trade, misplaced points and misspelled streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.functions.geo import distance_km
from parlor.functions.text import digits5
from parlor.operators.components import component_of
from parlor.operators.near import near_pairs
from parlor.operators.positions import group_medians
from parlor.operators.skew import split_join
from parlor.plans import florida, geocode, history
from parlor.profiles import KEY
from parlor.session import materialize
from parlor.sources import florida as fl_source


def shops(exported: DataFrame) -> DataFrame:
    """Exported locations with a salon or barbershop license."""
    return exported.where(F.col("count_salon") + F.col("count_barbershop") > 0)


# --- competitors --------------------------------------------------------------------------


def neighbours(shops: DataFrame, radius_km: float = 5) -> DataFrame:
    """Per shop: how many others lie within the radius, their licenses and the distance to the nearest.

    Shops at one point, as in a mall, are counted together before points are paired.
    """
    points = shops.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("shops"), F.sum("total_licenses").alias("licenses")
    )
    points = materialize(points)
    around = near_pairs(points, radius_km, ["shops", "licenses"]).groupBy("lat", "lon").agg(
        F.sum("near.shops").alias("near_shops"), F.sum("near.licenses").alias("near_licenses"), F.min("distance_km").alias("near_km")
    )
    counted = points.join(around, ["lat", "lon"], "left")
    found = split_join(shops.select(*KEY, "lat", "lon", "total_licenses"), counted, ["lat", "lon"])
    zero = F.lit(0).cast("bigint")
    return found.select(
        *KEY,
        (F.col("shops") - 1 + F.coalesce("near_shops", zero)).alias("neighbours"),
        (F.col("licenses") - F.col("total_licenses") + F.coalesce("near_licenses", zero)).alias("neighbour_licenses"),
        F.when(F.col("shops") > 1, F.lit(0.0)).otherwise(F.col("near_km")).alias("nearest_km"),
    )


def nearby_competitors(spark: SparkSession, tables_dir: str, radius_km: float = 5) -> DataFrame:
    """How crowded the trade is around every salon and barbershop."""
    return neighbours(materialize(shops(geocode.national_export(spark, tables_dir))), radius_km)


# --- misplaced points ---------------------------------------------------------------------


def far_from_zip(points: DataFrame, min_points: int = 5, max_km: float = 50) -> DataFrame:
    """Points more than ``max_km`` from the centre of their ZIP code, the median of its latitudes and of its longitudes.

    ZIP codes with fewer than ``min_points`` points, and points without one, don't count.
    """
    area = ["state", "zip5"]
    known = points.withColumn("zip5", digits5(F.col("zip_clean"))).where(F.col("zip5").isNotNull())
    known = materialize(known.select(*KEY, "zip5", "lat", "lon"))
    large = known.groupBy(*area).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points).select(*area)
    known = split_join(known, large, area)
    centre = group_medians(known, area, "lat").withColumnRenamed("lat", "lat0").join(group_medians(known, area, "lon").withColumnRenamed("lon", "lon0"), area)
    apart = split_join(known, centre, area).withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("lat0"), F.col("lon0")))
    return apart.where(F.col("distance_km") > max_km).select(*KEY, "lat", "lon", "distance_km")


def misplaced_points(spark: SparkSession, tables_dir: str, min_points: int = 5, max_km: float = 50) -> DataFrame:
    """Cached points inside their state's box but far from the rest of their ZIP code."""
    return far_from_zip(geocode.bounding_box_flags(spark, tables_dir).where("in_box"), min_points, max_km)


# --- misspelled streets -------------------------------------------------------------------

PLACE = ["address_clean", "city", "state", "zip5"]
LONGER = 5  # letters of the longer word, at least


def typo_links(places: DataFrame) -> DataFrame:
    """Edges (a, b) between places whose address differs in one word by one character.

    ``places`` has PLACE and an integer ``id``. Every word gives texts in which one of its
    characters is left out. Two words of one length differ in one place if they agree without
    it; a word that lacks a character equals the longer one without it. So places meet in
    equi-joins on such texts, and a group is linked through one member, never pair by pair.
    """
    words = F.split("address_clean", " ")
    around = lambda i, word: F.array_join(F.transform("words", lambda w, j: F.when(j == i, word).otherwise(w)), " ")
    text = lambda i, kind, word: F.concat_ws("\u0001", F.concat(i.cast("string"), F.lit(" "), kind), around(i, word))
    without = lambda w, p: F.concat(F.substring(w, F.lit(1), p - 1), F.substring(w, p + 1, F.length(w)))
    spread = places.select("id", "city", "state", "zip5", words.alias("words"))
    spread = spread.select("*", F.posexplode("words").alias("i", "word")).where(~F.col("word").rlike("[0-9]") & (F.length("word") >= LONGER - 1))
    word, i = F.col("word"), F.col("i")
    cuts = F.transform(F.sequence(F.lit(1), F.length("word")), lambda p: F.struct(p.alias("p"), without(word, p).alias("rest")))
    area = ["city", "state", "zip5"]
    cut = spread.where(F.length("word") >= LONGER).select("id", *area, "words", "i", F.inline(cuts))
    changed = cut.select("id", *area, text(i, F.col("p").cast("string"), F.col("rest")).alias("text"))
    longer = cut.select(F.col("id").alias("a"), *area, text(i, F.lit("-"), F.col("rest")).alias("text")).distinct()
    shorter = spread.select(F.col("id").alias("b"), *area, text(i, F.lit("-"), word).alias("text"))
    group = [*area, "text"]
    least = changed.groupBy(*group).agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    substituted = split_join(changed.withColumnRenamed("id", "a"), least, group).select("a", "b").where("a != b")
    return substituted.unionByName(split_join(longer, shorter, group).select("a", "b"))


def spelling_groups(places: DataFrame) -> DataFrame:
    """Places linked to another by typing errors, with the spelling that most licenses use.

    ``places`` has PLACE and licenses. Ties go to the least address.
    """
    places = materialize(places.withColumn("id", F.xxhash64(*PLACE)))
    groups = component_of(typo_links(places))
    grouped = materialize(places.join(groups, places["id"] == groups["vertex"]).drop("vertex", "id"))
    best = grouped.groupBy("component").agg(
        F.min(F.struct(-F.col("licenses"), "address_clean"))["address_clean"].alias("suggested_address"), F.count(F.lit(1)).alias("group_size")
    )
    return split_join(grouped, best, "component").select(*PLACE, "licenses", "suggested_address", "group_size")


def misspelled_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Florida locations that typing errors in the street name split, over all daily extracts."""
    parsed = fl_source.parse_extract(history.daily_lines(spark, tables_dir)).withColumnRenamed("line_id", "line_no")
    kept = florida.kept_licenses(florida.license_stages(parsed, ("license_number",))).where(F.col("license_number").isNotNull())
    kept = kept.select("address_clean", "city", "state", F.substring("zip", 1, 5).alias("zip5"), "license_number").distinct()
    return spelling_groups(kept.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("licenses")))
