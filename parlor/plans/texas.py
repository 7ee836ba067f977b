"""Texas licenses to street locations, with addresses recovered from shops and permits.

Plan shape: the five sources are scanned once and cleaned in one projection. Rows
that already have an address bypass both lookups; only rows without one are joined,
first to the shop donors (one row per business name) and then to the permit lookup
(one row per taxpayer key). Both lookups are first-row-per-key aggregates that
combine partially before their shuffle, so a hot business or taxpayer name is
reduced map-side, and both joins are many-to-one so they never fan out. Rows that can
match nothing (no business name, or already filled) are dealt over all tasks, and both
inputs are exchanged for the join itself, so that AQE can broadcast a small lookup and
split the partition of a hot name. One final shuffle on the location key builds the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor import profiles
from parlor.functions.address import address_type, join_lines, with_clean_address
from parlor.functions.classify import texas_flags
from parlor.functions.keys import licensee_key, permit_key
from parlor.functions.locality import city_zip
from parlor.operators.audit import audit_part, combine_parts
from parlor.operators.first import first_per_key
from parlor.operators.skew import split_join
from parlor.session import materialize
from parlor.sources import texas as tx_source
from parlor.sources.permits import PERMIT_TABLE, scan_permits
from parlor.sources.tables import read_optional, read_table, spread, table_path

FLAG_TO_COUNT = {
    "is_barber": "count_barber",
    "is_cosmetologist": "count_cosmetologist",
    "is_salon": "count_salon",
    "is_barbershop": "count_barbershop",
    "is_school": "count_school",
    "is_booth": "count_booth",
}


def _null() -> F.Column:
    return F.lit(None).cast("string")


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "tx_license_rows"))


def landed_permits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_optional(spark, table_path(tables_dir, "tax_permits"), PERMIT_TABLE))


# --- scans ------------------------------------------------------------------------------


def texas_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five sources in load order with a source rank; empty strings become null."""
    return tx_source.scan_sources(landed_rows(spark, tables_dir))


def texas_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unioned rows, all columns as text and unchanged: the raw table."""
    return tx_source.raw_snapshot(landed_rows(spark, tables_dir))


def permit_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four permit columns address recovery needs, as text."""
    return scan_permits(landed_permits(spark, tables_dir))


# --- address choice and cleaning --------------------------------------------------------


def with_addresses(scan: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Business value else mailing value per line and locality, the cleaned address and
    the row's own parsed city and ZIP. ``carry`` names further columns to keep."""
    chosen = scan.select(
        "row_no",
        "source_rank",
        "source_file",
        "license_type",
        "license_subtype",
        "name",
        "business_name",
        *carry,
        F.coalesce("business_address_line1", "mailing_address_line1").alias("a1"),
        F.coalesce("business_address_line2", "mailing_address_line2").alias("a2"),
        F.coalesce("business_city_state_zip", "mailing_city_state_zip").alias("locality"),
    )
    raw = chosen.withColumn("raw_address", join_lines(F.col("a1"), F.col("a2")))
    city, zip5 = city_zip(F.col("locality"), "TX")
    return with_clean_address(raw.withColumns({"own_city": city, "own_zip": zip5}))


def addressed(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return with_addresses(texas_source_scan(spark, tables_dir), carry)


def texas_address_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line 1, line 2 and locality, each the business value or else the mailing value."""
    return addressed(spark, tables_dir).select("row_no", "a1", "a2", "locality")


def texas_locality_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and five-digit ZIP parsed from the chosen locality, or nulls."""
    return addressed(spark, tables_dir).select(
        "row_no", "locality", F.col("own_city").alias("city"), F.col("own_zip").alias("zip")
    )


# --- lookups ----------------------------------------------------------------------------


def donor_candidates(rows: DataFrame) -> DataFrame:
    """Shops and schools with a usable address and a business name."""
    return rows.where(
        F.col("source_file").isin(profiles.TEXAS_DONOR_SOURCES)
        & F.col("address_clean").isNotNull()
        & F.col("business_name").isNotNull()
    )


def shop_donors(rows: DataFrame) -> DataFrame:
    """Per business name, the earliest-loaded candidate's address, city and ZIP."""
    carry = ["address_clean", "own_city", "own_zip", "raw_address"]
    first = first_per_key(donor_candidates(rows), ["business_name"], "row_no", carry)
    return first.select(
        "business_name",
        F.col("row_no").alias("donor_row_no"),
        "address_clean",
        F.col("own_city").alias("city"),
        F.col("own_zip").alias("zip"),
        F.col("raw_address").alias("donor_raw_address"),
    )


def shop_address_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donor per business name that lends its address to licensees without one."""
    return shop_donors(addressed(spark, tables_dir)).select("business_name", "donor_row_no", "address_clean", "city", "zip")


def usable_outlet(address: F.Column) -> F.Column:
    """An outlet address can be lent when present and free of 'PO BOX' anywhere."""
    return address.isNotNull() & ~F.coalesce(F.upper(address).contains("PO BOX"), F.lit(False))


def permit_lookup(permits: DataFrame) -> DataFrame:
    """First permit per taxpayer key and whether its outlet address is usable.

    Later permits of a key are ignored even when the first one is unusable.
    """
    keyed = permits.select(
        permit_key(F.col("taxpayer_name")).alias("match_key"),
        "row_no",
        "outlet_address",
        "outlet_city",
        "outlet_zip_code",
    ).where(F.col("match_key").isNotNull())
    first = first_per_key(keyed, ["match_key"], "row_no", ["outlet_address", "outlet_city", "outlet_zip_code"])
    return first.withColumn("usable", usable_outlet(F.col("outlet_address")))


def permit_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first permit per taxpayer key with its usability."""
    return permit_lookup(permit_scan(spark, tables_dir))


def permit_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys of licensees and permit holders, side by side."""
    licensees = landed_rows(spark, tables_dir).select(
        F.lit("licensee").alias("side"), F.col("row_no").alias("id"), licensee_key(F.col("name")).alias("match_key")
    )
    holders = landed_permits(spark, tables_dir).select(
        F.lit("permit").alias("side"), F.col("row_no").alias("id"), permit_key(F.col("taxpayer_name")).alias("match_key")
    )
    return licensees.unionByName(holders)


# --- recovery ---------------------------------------------------------------------------

RECOVERY_COLUMNS = ["row_no", "address_clean", "enriched_city", "enriched_zip", "address_source"]


def recover_addresses(rows: DataFrame, donors: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Own address, else the shop donor's, else (with ``lookup``) the usable permit's.

    The row count never changes and an own address is never overwritten. Adds
    address_source ('own', 'shop', 'permit' or null), address_text (the raw text the
    address was cleaned from or copied from) and, for rows that reached the permit
    lookup, permit_matched and permit_usable.
    """
    carried = [c for c in rows.columns if c != "address_clean"]
    own = rows.where(F.col("address_clean").isNotNull()).select(
        *carried,
        "address_clean",
        _null().alias("enriched_city"),
        _null().alias("enriched_zip"),
        F.lit("own").alias("address_source"),
        F.col("raw_address").alias("address_text"),
        F.lit(None).cast("boolean").alias("permit_matched"),
        F.lit(None).cast("boolean").alias("permit_usable"),
    )
    missing = rows.where(F.col("address_clean").isNull()).drop("address_clean")
    d = donors.select(
        "business_name",
        F.col("donor_row_no").alias("_d_row"),
        F.col("address_clean").alias("_d_address"),
        F.col("city").alias("_d_city"),
        F.col("zip").alias("_d_zip"),
        F.col("donor_raw_address").alias("_d_raw"),
    )
    joined = split_join(missing, d, "business_name", "left", spread_nulls_by="row_no")
    shop = F.col("_d_row").isNotNull()
    if lookup is None:
        filled = joined.select(
            *carried,
            F.col("_d_address").alias("address_clean"),
            F.col("_d_city").alias("enriched_city"),
            F.col("_d_zip").alias("enriched_zip"),
            F.when(shop, F.lit("shop")).alias("address_source"),
            F.when(shop, F.col("_d_raw")).alias("address_text"),
            F.lit(None).cast("boolean").alias("permit_matched"),
            F.lit(None).cast("boolean").alias("permit_usable"),
        )
        return own.unionByName(filled)
    p = lookup.select(
        F.col("match_key").alias("_key"),
        F.col("outlet_address").alias("_p_address"),
        F.col("outlet_city").alias("_p_city"),
        F.col("outlet_zip_code").alias("_p_zip"),
        F.col("usable").alias("_p_usable"),
    )
    keyed = joined.withColumn("_key", F.when(~shop, licensee_key(F.col("name"))))
    both = split_join(keyed, p, "_key", "left", spread_nulls_by="row_no")
    permit = ~shop & F.coalesce(F.col("_p_usable"), F.lit(False))
    filled = both.select(
        *carried,
        F.when(shop, F.col("_d_address")).when(permit, F.col("_p_address")).alias("address_clean"),
        F.when(shop, F.col("_d_city")).when(permit, F.col("_p_city")).alias("enriched_city"),
        F.when(shop, F.col("_d_zip")).when(permit, F.col("_p_zip")).alias("enriched_zip"),
        F.when(shop, F.lit("shop")).when(permit, F.lit("permit")).alias("address_source"),
        F.when(shop, F.col("_d_raw")).when(permit, F.col("_p_address")).alias("address_text"),
        F.when(~shop, F.col("_p_usable").isNotNull()).alias("permit_matched"),
        F.when(~shop, F.coalesce(F.col("_p_usable"), F.lit(False))).alias("permit_usable"),
    )
    return own.unionByName(filled)


def recovered(
    spark: SparkSession, tables_dir: str, with_permits: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """All rows after recovery. The cleaned rows feed three branches (own address,
    missing address, donors); cleaning is cheap next to writing all rows out, so each
    branch recomputes it from the scan. The daily job stores them once instead."""
    rows = addressed(spark, tables_dir, carry)
    lookup = permit_lookup(permit_scan(spark, tables_dir)) if with_permits else None
    return recover_addresses(rows, shop_donors(rows), lookup)


def texas_shop_address_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without an address take the first shop's address with the same business name."""
    return recovered(spark, tables_dir, with_permits=False).select(*RECOVERY_COLUMNS)


def texas_permit_address_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still without an address take the usable outlet address of their own permit."""
    return recovered(spark, tables_dir).select(*RECOVERY_COLUMNS)


# --- resolution, flags and rollup -------------------------------------------------------


def resolve_locality(rec: DataFrame) -> DataFrame:
    """Rows with an address, city and ZIP from their own locality first, else recovered;
    rows still lacking either are dropped."""
    return (
        rec.where(F.col("address_clean").isNotNull())
        .withColumns(
            {
                "city_clean": F.coalesce("own_city", "enriched_city"),
                "zip_clean": F.coalesce("own_zip", "enriched_zip"),
            }
        )
        .where(F.col("city_clean").isNotNull() & F.col("zip_clean").isNotNull())
    )


def texas_locality_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered licenses with their settled city and ZIP."""
    return resolve_locality(recovered(spark, tables_dir)).select(
        "row_no", "address_clean", "city_clean", "zip_clean", "address_source"
    )


def with_flags(df: DataFrame) -> DataFrame:
    flags = texas_flags(F.col("license_type"), F.col("license_subtype"))
    return df.withColumns(flags)


def texas_license_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six overlapping category flags of every row."""
    rows = landed_rows(spark, tables_dir)
    flags = texas_flags(F.col("license_type"), F.col("license_subtype"))
    return rows.select("row_no", *[v.alias(k) for k, v in flags.items()])


def rollup(resolved: DataFrame) -> DataFrame:
    """One row per (address_clean, city_clean, zip_clean) with six sums; zero totals dropped."""
    grouped = with_flags(resolved).groupBy("address_clean", "city_clean", "zip_clean").agg(
        *[F.sum(flag).cast("bigint").alias(count) for flag, count in FLAG_TO_COUNT.items()]
    )
    total = sum((F.col(c) for c in profiles.TEXAS_COUNTS), F.lit(0)).cast("bigint")
    return (
        grouped.select(
            "address_clean",
            "city_clean",
            F.lit("TX").alias("state"),
            "zip_clean",
            total.alias("total_licenses"),
            *profiles.TEXAS_COUNTS,
        )
        .where(F.col("total_licenses") > 0)
        .withColumn("address_type", address_type(F.col("total_licenses"), F.col("address_clean")))
    )


def texas_location_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texas gold: one row per location with counts by category."""
    return rollup(resolve_locality(recovered(spark, tables_dir)))


# --- audit ------------------------------------------------------------------------------

AUDIT_COLUMNS = [
    "raw_records",
    "missing_initial",
    "shop_matches",
    "missing_before_permits",
    "permits_loaded",
    "permit_matches",
    "missing_after_permits",
    "removed_locality",
    "kept_licenses",
    "gold_locations",
]


def audit(rec: DataFrame, permits: DataFrame, gold: DataFrame | None = None) -> DataFrame:
    """One row of recovery counts.

    missing_after_permits = missing_before_permits - permit_matches and
    raw_records = missing_after_permits + removed_locality + kept_licenses.
    """
    resolved_ok = F.coalesce("own_city", "enriched_city").isNotNull() & F.coalesce("own_zip", "enriched_zip").isNotNull()
    has_address = F.col("address_clean").isNotNull()
    gold = gold if gold is not None else rollup(resolve_locality(rec))
    counters = {
        "raw_records": F.count(F.lit(1)),
        "missing_initial": F.count_if(F.coalesce(F.col("address_source") != "own", F.lit(True))),
        "shop_matches": F.count_if(F.col("address_source") == "shop"),
        "permit_matches": F.count_if(F.col("address_source") == "permit"),
        "missing_after_permits": F.count_if(~has_address),
        "removed_locality": F.count_if(has_address & ~resolved_ok),
        "kept_licenses": F.count_if(has_address & resolved_ok),
    }
    parts = [
        audit_part(rec, counters, AUDIT_COLUMNS),
        audit_part(permits, {"permits_loaded": F.count(F.lit(1))}, AUDIT_COLUMNS),
        audit_part(gold, {"gold_locations": F.count(F.lit(1))}, AUDIT_COLUMNS),
    ]
    combined = combine_parts(parts, AUDIT_COLUMNS)
    return combined.withColumn(
        "missing_before_permits", F.col("missing_initial") - F.col("shop_matches")
    ).select(*AUDIT_COLUMNS)


def texas_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texas recovery counts that reconcile from raw rows to gold locations."""
    needed = ["license_type", "license_subtype", "address_clean", "own_city", "own_zip", "enriched_city", "enriched_zip", "address_source"]
    rec = materialize(recovered(spark, tables_dir).select(*needed))  # counted by stage and by location
    return audit(rec, landed_permits(spark, tables_dir))


# --- reports ----------------------------------------------------------------------------


def texas_missing_address_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, rows missing an address, and how many shops and permits filled."""
    rec = recovered(spark, tables_dir)
    return rec.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("address_source") != "own", F.lit(True))).alias("missing_initial"),
        F.count_if(F.col("address_source") == "shop").alias("shop_filled"),
        F.count_if(F.col("address_source") == "permit").alias("permit_filled"),
        F.count_if(F.col("address_clean").isNull()).alias("still_missing"),
    )


def permit_match_rate_by_license_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upper-cased license type: rows reaching the permit lookup, name matches,
    fills and matches blocked by an unusable (PO Box or empty) first permit."""
    rec = recovered(spark, tables_dir)
    candidates = rec.where(F.col("permit_matched").isNotNull())
    return candidates.groupBy(F.upper("license_type").alias("license_type")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("permit_matched")).alias("name_matches"),
        F.count_if(F.col("address_source") == "permit").alias("filled"),
        F.count_if(F.col("permit_matched") & ~F.col("permit_usable")).alias("blocked_po_box"),
    )


def chain_outlet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxpayer keys with two or more permits: rows, distinct outlet addresses and cities."""
    keyed = landed_permits(spark, tables_dir).select(
        permit_key(F.col("taxpayer_name")).alias("match_key"), "outlet_address", "outlet_city"
    ).where(F.col("match_key").isNotNull())
    return (
        keyed.groupBy("match_key")
        .agg(
            F.count(F.lit(1)).alias("permit_rows"),
            F.countDistinct("outlet_address").alias("distinct_outlet_addresses"),
            F.countDistinct("outlet_city").alias("distinct_cities"),
        )
        .where(F.col("permit_rows") >= 2)
    )


def shared_business_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business names whose shops or schools sit at two or more addresses, with the
    winning donor and how many licensees borrowed its address."""
    rows = addressed(spark, tables_dir)
    names = donor_candidates(rows).groupBy("business_name").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.countDistinct("address_clean").alias("distinct_addresses"),
        F.min("row_no").alias("winner_row_no"),
    ).where(F.col("distinct_addresses") >= 2)
    borrowed = (
        recover_addresses(rows, shop_donors(rows), None)
        .where(F.col("address_source") == "shop")
        .groupBy("business_name")
        .agg(F.count(F.lit(1)).alias("borrowers"))
    )
    return names.join(borrowed, "business_name", "left").select(
        "business_name", "candidate_rows", "distinct_addresses", "winner_row_no",
        F.coalesce("borrowers", F.lit(0)).cast("bigint").alias("borrowers"),
    )


def ambiguous_permit_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose first permit is unusable while a later permit has a usable street.

    One aggregate per key: when the first row is unusable, every usable row is later.
    """
    keyed = landed_permits(spark, tables_dir).select(
        permit_key(F.col("taxpayer_name")).alias("match_key"),
        "row_no",
        "outlet_address",
        usable_outlet(F.col("outlet_address")).alias("usable"),
    ).where(F.col("match_key").isNotNull())
    per_key = keyed.groupBy("match_key").agg(
        F.min(F.struct("row_no", "outlet_address", "usable")).alias("first"),
        F.count_if("usable").alias("usable_rows"),
    )
    return per_key.where(~F.col("first.usable") & (F.col("usable_rows") >= 1)).select(
        "match_key",
        F.col("first.row_no").alias("first_row_no"),
        F.col("first.outlet_address").alias("first_outlet_address"),
        F.col("usable_rows").alias("usable_later_rows"),
    )


def texas_unmapped_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased type and subtype pairs that count in no category."""
    rows = landed_rows(spark, tables_dir)
    flags = texas_flags(F.col("license_type"), F.col("license_subtype"))
    none_set = sum(flags.values(), F.lit(0)) == 0
    return (
        rows.where(none_set)
        .groupBy(
            F.upper(F.coalesce("license_type", F.lit(""))).alias("license_type"),
            F.upper(F.coalesce("license_subtype", F.lit(""))).alias("license_subtype"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("sources"))
    )


def business_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows grouped into entities linked by shared business name or resolved location."""
    from parlor.operators.components import connected_components

    # Null unless address, city and ZIP are all known: the rows that resolve_locality keeps.
    location = F.concat(
        "address_clean", F.lit("\u0001"), F.coalesce("own_city", "enriched_city"), F.lit("\u0001"), F.coalesce("own_zip", "enriched_zip")
    )
    nodes = recovered(spark, tables_dir).select("row_no", "business_name", location.alias("location"))
    return connected_components(nodes, "row_no", ["business_name", "location"])


# --- reference SQL (DuckDB, tables as views under their own names) ---------------------

_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

SOURCE_SCAN_SQL = """
SELECT row_no,
       CAST(CASE source_file WHEN 'barber_schools' THEN 1 WHEN 'cosmo_schools' THEN 2
            WHEN 'practitioners' THEN 3 WHEN 'establishments' THEN 4 WHEN 'ce_providers' THEN 5 END AS INTEGER)
         AS source_rank,
       source_file,
""" + ",\n".join(f"       NULLIF({c}, '') AS {c}" for c in profiles.TEXAS_TEXT_COLUMNS) + """
FROM tx_license_rows
"""

PERMIT_SCAN_SQL = """
SELECT row_no, taxpayer_name, outlet_address, outlet_city, outlet_zip_code FROM tax_permits
"""

ADDRESS_CHOICE_SQL = """
SELECT row_no,
       COALESCE(NULLIF(business_address_line1, ''), NULLIF(mailing_address_line1, '')) AS a1,
       COALESCE(NULLIF(business_address_line2, ''), NULLIF(mailing_address_line2, '')) AS a2,
       COALESCE(NULLIF(business_city_state_zip, ''), NULLIF(mailing_city_state_zip, '')) AS locality
FROM tx_license_rows
"""

LOCALITY_PARSE_SQL = """
WITH chosen AS (
  SELECT row_no, COALESCE(NULLIF(business_city_state_zip, ''), NULLIF(mailing_city_state_zip, '')) AS locality
  FROM tx_license_rows)
SELECT row_no, locality,
       CASE WHEN regexp_matches(locality, '(.*?)\\s*,?\\s*TX\\s*(\\d{5})')
            THEN regexp_replace(regexp_extract(locality, '(.*?)\\s*,?\\s*TX\\s*(\\d{5})', 1), '^\\s+|\\s+$', '', 'g')
       END AS city,
       CASE WHEN regexp_matches(locality, '(.*?)\\s*,?\\s*TX\\s*(\\d{5})')
            THEN regexp_extract(locality, '(.*?)\\s*,?\\s*TX\\s*(\\d{5})', 2) END AS zip
FROM chosen
"""

PERMIT_MATCH_KEYS_SQL = f"""
SELECT 'licensee' AS side, row_no AS id, upper({_STRIP.format("replace(name, ',', '')")}) AS match_key
FROM tx_license_rows
UNION ALL
SELECT 'permit' AS side, row_no AS id, upper({_STRIP.format("taxpayer_name")}) AS match_key
FROM tax_permits
"""

PERMIT_NAME_LOOKUP_SQL = f"""
WITH keyed AS (
  SELECT upper({_STRIP.format("taxpayer_name")}) AS match_key, row_no, outlet_address, outlet_city, outlet_zip_code
  FROM tax_permits WHERE taxpayer_name IS NOT NULL),
firsts AS (SELECT match_key, min(row_no) AS row_no FROM keyed GROUP BY match_key)
SELECT k.match_key, k.row_no, k.outlet_address, k.outlet_city, k.outlet_zip_code,
       (k.outlet_address IS NOT NULL AND NOT contains(upper(k.outlet_address), 'PO BOX')) AS usable
FROM keyed k JOIN firsts f ON k.match_key = f.match_key AND k.row_no = f.row_no
"""

_TX_FLAGS = """
  CAST(contains(t, 'BARBER') AND s IN ('BA', 'BT', 'TE', 'BR') AS INTEGER) AS is_barber,
  CAST(contains(t, 'COSMO') AND s IN ('OP', 'FA', 'MA', 'HW', 'WG', 'SH', 'OR', 'MR', 'FI', 'IN', 'MI', 'WI')
       AS INTEGER) AS is_cosmetologist,
  CAST((contains(t, 'COSMO') OR contains(t, 'SALON') OR contains(t, 'ESTAB'))
       AND s IN ('CS', 'MS', 'FS', 'HS', 'FM', 'WS', 'BS', 'DS') AS INTEGER) AS is_salon,
  CAST((contains(t, 'BARBER') OR contains(t, 'SHOP'))
       AND s IN ('CS', 'MS', 'FS', 'HS', 'FM', 'WS', 'BS', 'DS') AS INTEGER) AS is_barbershop,
  CAST(s IN ('BC', 'VS', 'JC', 'PS') AS INTEGER) AS is_school,
  CAST(contains(t, 'BOOTH') AS INTEGER) AS is_booth
"""

LICENSE_FLAGS_SQL = f"""
WITH ts AS (SELECT row_no, source_file, upper(COALESCE(license_type, '')) AS t,
                   upper(COALESCE(license_subtype, '')) AS s FROM tx_license_rows)
SELECT row_no, {_TX_FLAGS} FROM ts
"""

UNMAPPED_TYPES_SQL = f"""
WITH ts AS (SELECT row_no, source_file, upper(COALESCE(license_type, '')) AS t,
                   upper(COALESCE(license_subtype, '')) AS s FROM tx_license_rows),
flags AS (SELECT t, s, source_file, {_TX_FLAGS} FROM ts)
SELECT t AS license_type, s AS license_subtype, count(*) AS rows, count(DISTINCT source_file) AS sources
FROM flags
WHERE is_barber + is_cosmetologist + is_salon + is_barbershop + is_school + is_booth = 0
GROUP BY t, s
"""

CHAIN_OUTLET_COUNTS_SQL = f"""
SELECT upper({_STRIP.format("taxpayer_name")}) AS match_key, count(*) AS permit_rows,
       count(DISTINCT outlet_address) AS distinct_outlet_addresses, count(DISTINCT outlet_city) AS distinct_cities
FROM tax_permits WHERE taxpayer_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

AMBIGUOUS_PERMIT_NAMES_SQL = f"""
WITH keyed AS (
  SELECT upper({_STRIP.format("taxpayer_name")}) AS match_key, row_no, outlet_address,
         (outlet_address IS NOT NULL AND NOT contains(upper(outlet_address), 'PO BOX')) AS usable
  FROM tax_permits WHERE taxpayer_name IS NOT NULL),
firsts AS (SELECT match_key, min(row_no) AS first_row_no FROM keyed GROUP BY match_key)
SELECT f.match_key, f.first_row_no, k.outlet_address AS first_outlet_address,
       (SELECT count(*) FROM keyed l WHERE l.match_key = f.match_key AND l.row_no > f.first_row_no AND l.usable)
         AS usable_later_rows
FROM firsts f JOIN keyed k ON k.match_key = f.match_key AND k.row_no = f.first_row_no
WHERE NOT k.usable
  AND EXISTS (SELECT 1 FROM keyed l WHERE l.match_key = f.match_key AND l.row_no > f.first_row_no AND l.usable)
"""
