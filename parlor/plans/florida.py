"""Florida licenses to street locations, and the reports built on the same stages.

The plan is one scan of the landed lines, a projection that parses and cleans every
line, a filter, and one shuffle on the location key for the rollup (partial
aggregation happens before the shuffle). No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor import profiles
from parlor.functions.address import (
    address_type,
    join_lines,
    reject_reason,
    scrub,
    with_clean_address,
)
from parlor.functions.classify import florida_active, florida_flags
from parlor.sources import florida as fl_source
from parlor.sources.tables import read_table, spread

FLAG_TO_COUNT = {
    "is_barber": "count_barber",
    "is_cosmetologist": "count_cosmetologist",
    "is_salon": "count_salon",
    "is_barbershop": "count_barbershop",
    "is_owner": "count_owner",
    "is_school": "count_school",
}


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "fl_extract_lines"))


# --- scans ------------------------------------------------------------------------------


def florida_extract_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named text columns of every line that fits the sixteen-field layout."""
    return fl_source.parse_extract(lines(spark, tables_dir))


def florida_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-long lines quarantined with their field count and decoded text."""
    return fl_source.rejected_lines(lines(spark, tables_dir))


def florida_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fitting line as f00..f15 before any filter: the raw table."""
    return fl_source.positional(lines(spark, tables_dir))


# --- license stages ---------------------------------------------------------------------


def license_stages(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each parsed license with raw address, clean address, active flag, category flags
    and the stage at which the pipeline keeps or drops it; ``carry`` names extra
    parsed columns to keep."""
    raw = join_lines(F.col("line1"), F.col("line2"))
    flags = florida_flags(F.col("license_type"))
    staged = parsed.select(
        *carry,
        "line_no",
        "source_file",
        "license_type",
        "primary_status",
        "secondary_status",
        "line1",
        "line2",
        "city",
        "state",
        "zip",
        raw.alias("raw_address"),
        florida_active(F.col("primary_status"), F.col("secondary_status")).alias("active"),
        *[v.alias(k) for k, v in flags.items()],
    )
    staged = with_clean_address(staged)
    has_locality = F.col("city").isNotNull() & F.col("state").isNotNull() & F.col("zip").isNotNull()
    stage = (
        F.when(~F.col("active"), F.lit("removed_status"))
        .when(F.col("address_clean").isNull(), F.lit("removed_address"))
        .when(~has_locality, F.lit("removed_locality"))
        .otherwise(F.lit("kept"))
    )
    return staged.withColumn("stage", stage)


def kept_licenses(staged: DataFrame) -> DataFrame:
    """Licenses that reach the rollup: active, with an address and a full locality."""
    return staged.where(F.col("stage") == "kept")


def rollup(staged: DataFrame) -> DataFrame:
    """One row per (address_clean, city, state, zip) of kept licenses, with category sums
    and the address type.

    Rows not kept are grouped under a null key and dropped after the aggregate, so the
    stage test is evaluated once in the aggregation's input instead of being copied
    into a filter pushed down to the scan. Partial aggregation folds them to one row
    per partition before the shuffle.
    """
    kept = F.col("stage") == "kept"
    keys = [F.when(kept, F.col(c)).alias(c) for c in ["address_clean", "city", "state", "zip"]]
    grouped = (
        staged.groupBy(kept.alias("_kept"), *keys)
        .agg(*[F.sum(flag).cast("bigint").alias(count) for flag, count in FLAG_TO_COUNT.items()])
        .where(F.col("_kept"))
    )
    total = sum((F.col(c) for c in profiles.FLORIDA_TOTAL_COUNTS), F.lit(0)).cast("bigint")
    return grouped.select(
        "address_clean",
        F.col("city").alias("city_clean"),
        "state",
        F.col("zip").alias("zip_clean"),
        total.alias("total_licenses"),
        *profiles.FLORIDA_COUNTS,
    ).withColumn("address_type", address_type(F.col("total_licenses"), F.col("address_clean")))


def gold_from_lines(line_df: DataFrame) -> DataFrame:
    return rollup(license_stages(fl_source.parse_extract(line_df)))


def florida_location_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Florida gold: one row per street location with license counts and a type label."""
    return gold_from_lines(lines(spark, tables_dir))


def stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return license_stages(florida_extract_parse(spark, tables_dir))


# --- row-level queries ------------------------------------------------------------------


def florida_active_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current or pending and active licenses."""
    parsed = florida_extract_parse(spark, tables_dir)
    return parsed.where(florida_active(F.col("primary_status"), F.col("secondary_status"))).select(
        "line_no", "license_type", "primary_status", "secondary_status"
    )


def address_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw address of every license and why it is rejected, if it is."""
    parsed = florida_extract_parse(spark, tables_dir)
    raw = parsed.select("line_no", join_lines(F.col("line1"), F.col("line2")).alias("raw_address"))
    return raw.withColumn("reject_reason", reject_reason(F.col("raw_address")))


def address_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw address and its scrubbed form (upper case, only A-Z 0-9 space - #)."""
    parsed = florida_extract_parse(spark, tables_dir)
    raw = parsed.select("line_no", join_lines(F.col("line1"), F.col("line2")).alias("raw_address"))
    return raw.withColumn("scrubbed", scrub(F.col("raw_address")))


def florida_license_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six category flags of every parsed license."""
    parsed = florida_extract_parse(spark, tables_dir)
    flags = florida_flags(F.col("license_type"))
    return parsed.select("line_no", "license_type", *[v.alias(k) for k, v in flags.items()])


# --- reports ----------------------------------------------------------------------------


def florida_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and status pair, and whether the active rule keeps the pair."""
    parsed = florida_extract_parse(spark, tables_dir)
    counts = parsed.groupBy("source_file", "primary_status", "secondary_status").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("kept", florida_active(F.col("primary_status"), F.col("secondary_status")))


def florida_unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes on active rows that count in no category."""
    flags = florida_flags(F.col("license_type"))
    none_set = sum(flags.values(), F.lit(0)) == 0
    parsed = florida_extract_parse(spark, tables_dir)
    active = parsed.where(florida_active(F.col("primary_status"), F.col("secondary_status")))
    return active.where(none_set).groupBy("license_type").agg(F.count(F.lit(1)).alias("rows"))


def florida_out_of_state_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept licenses whose state is not FL: licenses and distinct locations per state."""
    kept = kept_licenses(stages(spark, tables_dir)).where(F.col("state") != "FL")
    per_location = kept.groupBy("state", "address_clean", "city", "zip").agg(F.count(F.lit(1)).alias("n"))
    return per_location.groupBy("state").agg(
        F.sum("n").cast("bigint").alias("licenses"), F.count(F.lit(1)).alias("locations")
    )


def split_location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows that would merge if city case, spacing and ZIP format were ignored."""
    from parlor.functions.text import strip

    gold = florida_location_rollup(spark, tables_dir)
    keyed = gold.select(
        "address_clean",
        F.upper(strip(F.col("city_clean"))).alias("city_norm"),
        "state",
        F.substring("zip_clean", 1, 5).alias("zip5"),
        "total_licenses",
    )
    return (
        keyed.groupBy("address_clean", "city_norm", "state", "zip5")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("total_licenses").cast("bigint").alias("total_licenses"))
        .where(F.col("variants") >= 2)
    )


AUDIT_COLUMNS = [
    "raw_records",
    "rejected_lines",
    "removed_status",
    "removed_address",
    "removed_locality",
    "kept_licenses",
    "gold_locations",
]


def audit(line_df: DataFrame) -> DataFrame:
    """One row of stage counts; raw = removed_status + removed_address + removed_locality + kept.

    Lines are parsed once: they are counted by stage and, where kept, by location, so the
    number of groups of kept lines is that of gold locations.
    """
    parsed = fl_source.named(fl_source.counted(line_df))
    stage = F.when(F.col("field_count") > fl_source.FIELD_COUNT, "rejected_lines").otherwise(F.col("stage"))
    staged = license_stages(parsed, ("field_count",)).select(stage.alias("stage"), "address_clean", "city", "state", "zip")
    return stage_counts(staged)


def stage_counts(staged: DataFrame) -> DataFrame:
    """The audit row from licenses with their stage, address_clean, city, state and zip."""
    kept = F.col("stage") == "kept"
    keys = [F.when(kept, F.col(c)).alias(c) for c in ["address_clean", "city", "state", "zip"]]
    groups = staged.groupBy("stage", *keys).agg(F.count(F.lit(1)).alias("n"))
    rows = lambda *stages: F.coalesce(F.sum(F.when(F.col("stage").isin(*stages), F.col("n"))), F.lit(0)).cast("bigint")
    removed = ["removed_status", "removed_address", "removed_locality"]
    counts = {
        "raw_records": rows(*removed, "kept"),
        "rejected_lines": rows("rejected_lines"),
        **{s: rows(s) for s in removed},
        "kept_licenses": rows("kept"),
        "gold_locations": F.count_if(kept),
    }
    return groups.agg(*[counts[c].alias(c) for c in AUDIT_COLUMNS])


def florida_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Florida stage counts that reconcile from raw lines to gold locations."""
    return audit(lines(spark, tables_dir))
