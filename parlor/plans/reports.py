"""Reports over both states: address cleaning views, gold summaries and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor import profiles
from parlor.functions.address import DIRECTIONALS, clean_address, join_lines, parse_scrubbed, scrub
from parlor.functions.keys import permit_key
from parlor.operators.topk import top_k_per_group
from parlor.plans import florida as fl_plan
from parlor.plans import geocode as geo_plan
from parlor.plans import texas as tx_plan
from parlor.sources import florida as fl_source


def _florida_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = fl_plan.florida_extract_parse(spark, tables_dir)
    return parsed.select(
        F.lit("FL").alias("state"),
        F.col("line_no").alias("row_id"),
        "source_file",
        join_lines(F.col("line1"), F.col("line2")).alias("raw_address"),
    )


def _texas_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen = tx_plan.texas_source_scan(spark, tables_dir).select(
        "row_no",
        "source_file",
        F.coalesce("business_address_line1", "mailing_address_line1").alias("a1"),
        F.coalesce("business_address_line2", "mailing_address_line2").alias("a2"),
    )
    return chosen.select(
        F.lit("TX").alias("state"),
        F.col("row_no").alias("row_id"),
        "source_file",
        join_lines(F.col("a1"), F.col("a2")).alias("raw_address"),
    )


def raw_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw street address of every Florida and Texas license row."""
    return _florida_rows(spark, tables_dir).unionByName(_texas_rows(spark, tables_dir))


def address_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized address of every license row of both states, null when rejected."""
    return raw_addresses(spark, tables_dir).select(
        "state", "row_id", clean_address(F.col("raw_address")).alias("address_clean")
    )


def address_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled parts of every scrubbed address of both states."""
    scrubbed = raw_addresses(spark, tables_dir).select(
        "state", "row_id", scrub(F.col("raw_address")).alias("scrubbed")
    )
    return scrubbed.select("state", "row_id", "scrubbed", parse_scrubbed(F.col("scrubbed")).alias("p")).select(
        "state", "row_id", "scrubbed", "p.*"
    )


def gold_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Florida and Texas gold rows with the columns both share."""
    cols = profiles.KEY + [
        "total_licenses", "count_barber", "count_cosmetologist", "count_salon", "count_barbershop", "address_type",
    ]
    fl = fl_plan.florida_location_rollup(spark, tables_dir).select(*cols)
    tx = tx_plan.texas_location_rollup(spark, tables_dir).select(*cols)
    return fl.unionByName(tx)


def address_type_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Residential or Commercial label of every gold location."""
    return gold_union(spark, tables_dir).select(
        "state", "address_clean", "city_clean", "zip_clean", "total_licenses", "address_type"
    )


def license_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations and licenses by category per state and city."""
    counts = ["total_licenses", "count_barber", "count_cosmetologist", "count_salon", "count_barbershop"]
    return gold_union(spark, tables_dir).groupBy("state", "city_clean").agg(
        F.count(F.lit(1)).alias("locations"), *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )


def license_counts_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations, licenses and residential locations per state and five-digit ZIP."""
    zip5 = F.when(F.col("zip_clean").rlike("^[0-9]{5}"), F.substring("zip_clean", 1, 5))
    return gold_union(spark, tables_dir).groupBy("state", zip5.alias("zip5")).agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("total_licenses").cast("bigint").alias("total_licenses"),
        F.count_if(F.col("address_type") == "Residential").alias("residential_locations"),
    )


def residential_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of locations labelled Residential per state and city."""
    per_city = gold_union(spark, tables_dir).groupBy("state", "city_clean").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(F.col("address_type") == "Residential").alias("residential"),
    )
    return per_city.withColumn("share", (F.col("residential") / F.col("locations")).cast("double"))


def top_locations_by_licenses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k locations with most licenses per state, ties broken by address, city, ZIP."""
    gold = gold_union(spark, tables_dir)
    order = [F.col("total_licenses").desc(), F.col("address_clean").asc(), F.col("city_clean").asc(), F.col("zip_clean").asc()]
    ranked = top_k_per_group(gold, ["state"], order, k, ["address_clean", "city_clean", "zip_clean"])
    return ranked.select("state", "rank", "address_clean", "city_clean", "zip_clean", "total_licenses")


def po_box_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PO Box addresses per source, and how many escape the leading-PO-BOX filter."""
    raw = raw_addresses(spark, tables_dir)
    upper = F.upper(F.col("raw_address"))
    po_box = F.coalesce(F.regexp_replace(upper, r"\.", "").contains("PO BOX"), F.lit(False))
    filtered = F.coalesce(upper.startswith("PO BOX"), F.lit(False))
    return raw.groupBy("state", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(po_box).alias("po_box_rows"),
        F.count_if(filtered).alias("filtered"),
        F.count_if(po_box & ~filtered).alias("escaped"),
    )


def kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License rows just before each state's rollup: state, city, zip, address and source text."""
    fl = fl_plan.kept_licenses(fl_plan.stages(spark, tables_dir)).select(
        "state", "city", "zip", "address_clean", F.col("raw_address").alias("address_text")
    )
    tx = tx_plan.resolve_locality(tx_plan.recovered(spark, tables_dir)).select(
        F.lit("TX").alias("state"),
        F.col("city_clean").alias("city"),
        F.col("zip_clean").alias("zip"),
        "address_clean",
        "address_text",
    )
    return fl.unionByName(tx)


def directional_merge_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean addresses that merged text differing only in a leading directional.

    Rows are those kept before each state's rollup, labelled by the extract they come
    from (FL or TX), so a Florida row with an out-of-state address counts under FL.
    """
    fl = fl_plan.kept_licenses(fl_plan.stages(spark, tables_dir)).select(
        F.lit("FL").alias("state"), "address_clean", F.col("raw_address").alias("address_text")
    )
    tx = tx_plan.resolve_locality(tx_plan.recovered(spark, tables_dir)).select(
        F.lit("TX").alias("state"), "address_clean", "address_text"
    )
    kept = fl.unionByName(tx)
    second = F.get(F.filter(F.split(scrub(F.col("address_text")), " "), lambda w: w != ""), 1)
    direction = F.when(second.isin(DIRECTIONALS), second).otherwise(F.lit(""))
    return (
        kept.select("state", "address_clean", direction.alias("direction"))
        .groupBy("state", "address_clean")
        .agg(F.count_distinct("direction").alias("directionals"), F.count(F.lit(1)).alias("licenses"))
        .where(F.col("directionals") >= 2)
    )


def approx_distinct_locations_by_city(spark: SparkSession, tables_dir: str, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct (address, ZIP) per state and city.

    With 2 ** 14 registers the standard error is below 1%, and small cities are counted almost exactly.
    """
    location = F.concat_ws("\u0001", "address_clean", "zip")
    return kept_rows(spark, tables_dir).groupBy("state", "city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(location, log_registers)).cast("double").alias("est_locations")
    )


def approx_licenses_per_location_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of licenses per location per state, within 0.01% of rank."""
    gold = geo_plan.gold_for_export(
        fl_plan.florida_location_rollup(spark, tables_dir), tx_plan.texas_location_rollup(spark, tables_dir)
    )
    q = F.percentile_approx("total_licenses", [0.5, 0.9, 0.99], 10000)
    return gold.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state",
        "n",
        F.get("q", 0).cast("bigint").alias("p50"),
        F.get("q", 1).cast("bigint").alias("p90"),
        F.get("q", 2).cast("bigint").alias("p99"),
    )


def approx_top_taxpayers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Taxpayer keys holding at least ``share`` of all permits, with their row counts.

    Counts come from a partial aggregate per key, so even a key holding a third of
    the permits is combined map-side; only the threshold needs the total row count.
    """
    permits = tx_plan.landed_permits(spark, tables_dir)
    total = permits.count()
    keyed = permits.select(permit_key(F.col("taxpayer_name")).alias("match_key")).where(F.col("match_key").isNotNull())
    counts = keyed.groupBy("match_key").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def license_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National export binned into 0.1-degree cells with license totals."""
    exported = geo_plan.national_export(spark, tables_dir)
    cell_lat = (F.floor(F.col("lat") * 10) / 10).cast("double")
    cell_lon = (F.floor(F.col("lon") * 10) / 10).cast("double")
    return exported.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("total_licenses").cast("bigint").alias("total_licenses"),
        F.sum(F.col("count_booth") + F.col("count_owner")).cast("bigint").alias("booth_and_owner"),
    )


# --- further reports on the same stages ---------------------------------------------------


def cache_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached keys with a usable point that no gold location of either state uses.

    They cost storage and every cache scan but can never reach an export; a large
    share means the cache should be compacted against the current gold tables.
    """
    gold = geo_plan.gold_for_export(
        fl_plan.florida_location_rollup(spark, tables_dir), tx_plan.texas_location_rollup(spark, tables_dir)
    )
    cached = geo_plan.dedup_cache(geo_plan.cache_table(spark, tables_dir))
    return cached.join(gold.select(*profiles.KEY).distinct(), profiles.KEY, "left_anti").select(
        *profiles.KEY, "cache_rows"
    )


def _expiry_month(text: F.Column, pattern: str, year_at: int, month_at: int) -> F.Column:
    """'YYYY-MM' from a fixed-layout date text, or null when it does not fit or the month is not 01-12."""
    month = F.substring(text, month_at, 2)
    ok = F.coalesce(text.rlike(pattern), F.lit(False)) & month.between("01", "12")
    return F.when(ok, F.concat(F.substring(text, year_at, 4), F.lit("-"), month))


def license_expiry_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that reach the rollups per state and expiration month, with the number
    of locations they sit at, to see which locations face lapses soon.

    Florida dates are MM/DD/YYYY (position 15), Texas dates MMDDYYYY; a date that does
    not fit its layout falls in the null month.
    """
    raw = fl_source.positional(fl_plan.lines(spark, tables_dir))
    named = raw.select(
        "line_no", "source_file", F.col("f15").alias("expiration_date"),
        *[F.col(f"f{i:02d}").alias(n) for i, n in fl_source.NAMED_POSITIONS.items()],
    )
    fl = fl_plan.kept_licenses(fl_plan.license_stages(named, carry=("expiration_date",))).select(
        "state", "address_clean", "city", "zip",
        _expiry_month(F.col("expiration_date"), r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", 7, 1).alias("expiry_month"),
    )
    recovered = tx_plan.recovered(spark, tables_dir, carry=("license_expiration_date",))
    tx = tx_plan.resolve_locality(recovered).select(
        F.lit("TX").alias("state"), "address_clean", F.col("city_clean").alias("city"), F.col("zip_clean").alias("zip"),
        _expiry_month(F.col("license_expiration_date"), r"^[0-9]{8}$", 5, 1).alias("expiry_month"),
    )
    rows = fl.unionByName(tx)
    per_location = rows.groupBy("state", "expiry_month", "address_clean", "city", "zip").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_location.groupBy("state", "expiry_month").agg(
        F.sum("n").cast("bigint").alias("licenses"), F.count(F.lit(1)).alias("locations")
    )


def texas_county_license_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that reach the Texas rollup and their locations per county.

    The county is the business county when given, else the licensee's county,
    upper-cased and stripped; rows with neither form the null county.
    """
    from parlor.functions.text import blank_to_null, strip

    recovered = tx_plan.recovered(spark, tables_dir, carry=("business_county", "county"))
    county = blank_to_null(F.upper(strip(F.coalesce("business_county", "county"))))
    resolved = tx_plan.resolve_locality(recovered).withColumn("county", county)
    per_location = resolved.groupBy("county", "address_clean", "city_clean", "zip_clean").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_location.groupBy("county").agg(
        F.sum("n").cast("bigint").alias("licenses"), F.count(F.lit(1)).alias("locations")
    )
