"""Queries compared with their DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime
import glob
import os
from collections import Counter

import duckdb
import pytest

from parlor.plans import geocode, texas
from tests.helpers import assert_same

CASES = {
    "texas_source_scan": (texas.texas_source_scan, texas.SOURCE_SCAN_SQL),
    "permit_scan": (texas.permit_scan, texas.PERMIT_SCAN_SQL),
    "texas_address_choice": (texas.texas_address_choice, texas.ADDRESS_CHOICE_SQL),
    "texas_locality_parse": (texas.texas_locality_parse, texas.LOCALITY_PARSE_SQL),
    "permit_match_keys": (texas.permit_match_keys, texas.PERMIT_MATCH_KEYS_SQL),
    "permit_name_lookup": (texas.permit_name_lookup, texas.PERMIT_NAME_LOOKUP_SQL),
    "texas_license_flags": (texas.texas_license_flags, texas.LICENSE_FLAGS_SQL),
    "texas_unmapped_types": (texas.texas_unmapped_types, texas.UNMAPPED_TYPES_SQL),
    "chain_outlet_counts": (texas.chain_outlet_counts, texas.CHAIN_OUTLET_COUNTS_SQL),
    "ambiguous_permit_names": (texas.ambiguous_permit_names, texas.AMBIGUOUS_PERMIT_NAMES_SQL),
    "geo_cache_key_normalize": (geocode.geo_cache_key_normalize, geocode.CACHE_KEY_NORMALIZE_SQL),
    "geo_cache_dedup": (geocode.geo_cache_dedup, geocode.CACHE_DEDUP_SQL),
    "cache_conflicting_points": (geocode.cache_conflicting_points, geocode.CACHE_CONFLICTING_POINTS_SQL),
    "bounding_box_flags": (geocode.bounding_box_flags, geocode.BOUNDING_BOX_FLAGS_SQL),
    "reply_redelivery_report": (geocode.reply_redelivery_report, geocode.REPLY_REDELIVERY_SQL),
}


def _plain(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, tables)
    result = duck.execute(sql)
    columns = [d[0] for d in result.description]
    assert columns == df.columns
    expected = Counter(tuple(_plain(v) for v in row) for row in result.fetchall())
    actual = Counter(tuple(_plain(v) for v in row) for row in df.collect())
    assert_same(actual, expected)
