"""From downloaded files to records and to both states' location tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor import profiles
from parlor.plans import florida, texas
from parlor.session import materialize
from parlor.sources import florida as fl_source
from parlor.sources import landing
from parlor.sources import texas as tx_source
from parlor.sources.tables import read_table


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files")


def raw_file_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable record of the downloaded files, with its values in the order the tables need."""
    records = landing.fitting(landing.parse_files(raw_files(spark, tables_dir)))
    return records.select("file_no", "record_no", "dataset", "source_file", "values")


def texas_gold(records: DataFrame) -> DataFrame:
    """Texas locations from landed records; without permit records the permit lookup is simply empty."""
    rows = texas.with_addresses(tx_source.scan_sources(landing.texas_rows(records)))
    recovered = texas.recover_addresses(rows, texas.shop_donors(rows), texas.permit_lookup(landing.permit_rows(records)))
    return texas.rollup(texas.resolve_locality(recovered))


def locations(records: DataFrame) -> DataFrame:
    """Both states' location tables in one, told apart by ``dataset``."""
    florida_gold = florida.rollup(florida.license_stages(fl_source.named(landing.florida_rows(records))))
    zero = F.lit(0).cast("bigint")
    columns = ["dataset", *profiles.KEY, "total_licenses", *profiles.ALL_COUNTS, "address_type"]
    parts = [
        florida_gold.withColumns({"dataset": F.lit("florida"), "count_booth": zero}),
        texas_gold(records).withColumns({"dataset": F.lit("texas"), "count_owner": zero}),
    ]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns))


def location_refresh_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both states' locations, straight from the downloaded files."""
    files = raw_files(spark, tables_dir)
    records = materialize(landing.parse_files(files))  # read by both states and by the lookups
    landing.check_licenses(landing.file_report(files, records))
    return locations(records)
