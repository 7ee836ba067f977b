"""The trade behind the licenses: unlicensed outlets, salon suites, rematched permits and sales territories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.functions.address import building_and_unit, clean_address, join_lines, scrub
from parlor.functions.keys import name_words, permit_key
from parlor.functions.text import digits5, strip
from parlor.operators.positions import with_position
from parlor.operators.skew import split_join
from parlor.plans import florida, geocode, texas
from parlor.plans.places import shops
from parlor.profiles import KEY
from parlor.session import materialize

# Industry codes of barber shops, beauty salons and nail salons.
BEAUTY_CODES = ["812111", "812112", "812113"]


# --- outlets without a license ------------------------------------------------------------


def unlicensed(permits: DataFrame, gold: DataFrame) -> DataFrame:
    """Addresses of beauty outlets, by street and ZIP code, at which no shop is licensed."""
    place = ["address", "zip5"]
    outlets = permits.where(F.col("outlet_naics_code").isin(BEAUTY_CODES)).select(
        clean_address(strip(F.col("outlet_address"))).alias("address"), digits5(F.col("outlet_zip_code")).alias("zip5"), permit_key(F.col("taxpayer_name")).alias("taxpayer")
    )
    found = outlets.groupBy(*place).agg(F.count(F.lit(1)).alias("permit_rows"), F.count_distinct("taxpayer").alias("taxpayers"))
    found = found.where((F.col("address") != "") & F.col("zip5").isNotNull())
    licensed = shops(gold).select(F.col("address_clean").alias("address"), digits5(F.col("zip_clean")).alias("zip5")).distinct()
    return found.join(licensed, place, "left_anti")


def unlicensed_beauty_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with a sales-tax permit for a salon or barber shop but no licensed one."""
    return unlicensed(texas.landed_permits(spark, tables_dir), texas.texas_location_rollup(spark, tables_dir))


# --- permits by words of the name ---------------------------------------------------------


def rematched(licensees: DataFrame, permits: DataFrame) -> DataFrame:
    """Street addresses for licensees (row_no, name, city) from permits with the same words in their name and the same city.

    ``candidates`` counts the different addresses; only a single one is lent. Permits are
    reduced to one row a name and city before they meet licensees.
    """
    town = lambda c: F.upper(strip(F.col(c)))
    address = clean_address(strip(F.col("outlet_address")))
    usable = permits.where(~F.upper("outlet_address").contains("PO BOX")).select(
        name_words(F.col("taxpayer_name")).alias("words"), town("outlet_city").alias("town"), address.alias("address")
    )
    known = usable.groupBy("words", "town").agg(F.count_distinct(F.nullif("address", F.lit(""))).alias("candidates"), F.min(F.nullif("address", F.lit(""))).alias("address"))
    asked = licensees.where(F.col("city") != "").select("row_no", name_words(F.col("name")).alias("words"), town("city").alias("town"))
    found = split_join(asked.where(F.col("words").isNotNull()), known.where("candidates > 0"), ["words", "town"])
    return found.select("row_no", "candidates", F.when(F.col("candidates") == 1, F.col("address")).alias("address_clean"))


def texas_permit_rematch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses for Texas licensees whom the exact name lookup left without one."""
    left = texas.recovered(spark, tables_dir).where(F.col("address_clean").isNull())
    return rematched(left.select("row_no", "name", F.col("own_city").alias("city")), texas.permit_scan(spark, tables_dir))


# --- salon suites -------------------------------------------------------------------------


def suites(licenses: DataFrame) -> DataFrame:
    """Buildings with licenses in at least two units, from rows of state, city, zip, address_clean and name."""
    cut = building_and_unit(scrub(F.col("address_clean")))
    person = strip(F.regexp_replace(F.upper("name"), r"(?U)[,\s]+", " "))
    rows = licenses.select(
        "state", F.upper(strip(F.col("city"))).alias("city"), F.substring("zip", 1, 5).alias("zip5"), F.inline(F.array(cut)), F.nullif(person, F.lit("")).alias("person")
    )
    building = ["state", "city", "zip5", "building"]
    counts = [F.count_distinct("unit").alias("units"), F.count(F.lit(1)).alias("licenses"), F.count_distinct("person").alias("people")]
    return rows.where(F.col("building").rlike("^[0-9]")).groupBy(*building).agg(*counts).where("units > 1")


def salon_suite_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose separate units hold several licensees."""
    parsed = florida.florida_extract_parse(spark, tables_dir)
    fl = florida.kept_licenses(florida.license_stages(parsed, ("licensee_name",))).select("state", "city", "zip", "address_clean", F.col("licensee_name").alias("name"))
    tx = texas.resolve_locality(texas.recovered(spark, tables_dir))
    tx = tx.select(F.lit("TX").alias("state"), F.col("city_clean").alias("city"), F.col("zip_clean").alias("zip"), "address_clean", "name")
    return suites(fl.unionByName(tx))


# --- territories --------------------------------------------------------------------------


def territories(shops: DataFrame, max_shops: int = 50) -> DataFrame:
    """Each state's shops cut in halves, by latitude and longitude in turn, until no part has more than ``max_shops``.

    The parts of a state differ by one shop at most, so its size alone tells how often it is
    cut. Every cut sorts all shops over all tasks, so no state has to fit into one.
    """
    rows = shops.select(*KEY, "lat", "lon", F.lit("").alias("code"))
    sizes = {r["state"]: r["n"] for r in rows.groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a state
    cuts = {state: next(i for i in range(64) if -(-n // 2**i) <= max_shops) for state, n in sizes.items()}
    for i in range(max(cuts.values(), default=0)):
        order = ["state", "code", *(("lat", "lon") if i % 2 == 0 else ("lon", "lat")), "address_clean", "city_clean", "zip_clean"]
        placed = with_position(rows, [*map(F.col, order)])
        spans = placed.groupBy("state", "code").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
        half = F.when(F.col("position") - F.col("first") < F.ceil(F.col("n") / 2), "0").otherwise("1")
        again = F.col("state").isin([state for state, n in cuts.items() if n > i])
        rows = split_join(placed, spans, ["state", "code"]).withColumn("code", F.when(again, F.concat("code", half)).otherwise(F.col("code"))).select(*rows.columns)
    rows = materialize(rows)
    counts = rows.groupBy("state", "code").agg(F.count(F.lit(1)).alias("shops"))
    name = F.concat_ws("-", "state", F.nullif("code", F.lit("")))
    return split_join(rows, counts, ["state", "code"]).select(*KEY, name.alias("territory"), "shops")


def sales_territories(spark: SparkSession, tables_dir: str, max_shops: int = 50) -> DataFrame:
    """Salons and barbershops in compact territories of equal size."""
    return territories(materialize(shops(geocode.national_export(spark, tables_dir))), max_shops)
