"""Whole-table results compared with the row-by-row model in ``model.py``."""

from __future__ import annotations

from collections import Counter

import pytest

from parlor import profiles
from parlor.plans import florida, geocode, texas
from tests import model
from tests.helpers import assert_same, dicts_of, rows_of

FL_GOLD = profiles.FLORIDA_GOLD_COLUMNS
TX_GOLD = profiles.TEXAS_GOLD_COLUMNS


def test_florida_parse_and_rejects(spark, tables):
    parsed, rejected = model.florida_parse(tables)
    cols = ["line_no", "source_file", *model.FL_NAMES.values()]
    assert_same(rows_of(florida.florida_extract_parse(spark, tables), cols), dicts_of(parsed, cols))
    got = rows_of(florida.florida_rejected_lines(spark, tables), ["line_no", "source_file", "field_count", "line_text"])
    assert_same(got, Counter(rejected))


def test_florida_gold(spark, tables):
    assert_same(rows_of(florida.florida_location_rollup(spark, tables), FL_GOLD), dicts_of(model.florida_gold(tables), FL_GOLD))


def test_florida_audit_reconciles(spark, tables):
    a = florida.florida_audit(spark, tables).first()
    parsed, rejected = model.florida_parse(tables)
    assert a["raw_records"] == len(parsed)
    assert a["rejected_lines"] == len(rejected)
    assert a["raw_records"] == a["removed_status"] + a["removed_address"] + a["removed_locality"] + a["kept_licenses"]
    assert a["gold_locations"] == len(model.florida_gold(tables))


def test_texas_recovery(spark, tables):
    rec, donors = model.texas_recovered(tables)
    cols = ["row_no", "address_clean", "enriched_city", "enriched_zip", "address_source"]
    assert_same(rows_of(texas.texas_permit_address_fill(spark, tables), cols), dicts_of(rec, cols))
    shop_only, _ = model.texas_recovered(tables, with_permits=False)
    assert_same(rows_of(texas.texas_shop_address_fill(spark, tables), cols), dicts_of(shop_only, cols))
    got = rows_of(texas.shop_address_donors(spark, tables), ["business_name", "donor_row_no", "address_clean", "city", "zip"])
    assert_same(got, Counter((k, *v) for k, v in donors.items()))


def test_texas_locality_parse(spark, tables):
    rows = model.texas_rows(tables)
    got = rows_of(texas.texas_locality_parse(spark, tables), ["row_no", "locality", "city", "zip"])
    assert_same(got, Counter((r["row_no"], r["locality"], r["own_city"], r["own_zip"]) for r in rows))


def test_texas_gold(spark, tables):
    assert_same(rows_of(texas.texas_location_rollup(spark, tables), TX_GOLD), dicts_of(model.texas_gold(tables), TX_GOLD))


def test_texas_audit_laws(spark, tables):
    a = texas.texas_audit(spark, tables).first()
    assert a["missing_after_permits"] == a["missing_before_permits"] - a["permit_matches"]
    assert a["raw_records"] == a["missing_after_permits"] + a["removed_locality"] + a["kept_licenses"]
    assert a["kept_licenses"] == len(model.texas_resolved(tables))


def test_permit_lookup(spark, tables):
    lookup = model.permit_lookup(tables)
    cols = ["match_key", "row_no", "outlet_address", "outlet_city", "outlet_zip_code", "usable"]
    expected = Counter((k, v["row_no"], v["outlet_address"], v["outlet_city"], v["outlet_zip_code"], v["usable"]) for k, v in lookup.items())
    assert_same(rows_of(texas.permit_name_lookup(spark, tables), cols), expected)


def test_cache_dedup(spark, tables):
    points = model.cache_points(tables)
    got = rows_of(geocode.geo_cache_dedup(spark, tables), [*model.KEY, "lat", "lon"])
    assert_same(got, Counter((*k, *p) for k, p in points.items()))


def test_hits(spark, tables):
    expected = Counter(
        (rid, req["provider"], *(req[c] for c in model.KEY), p[0], p[1]) for rid, (req, p) in model.hits(tables).items()
    )
    cols = ["request_id", "provider", *model.KEY, "lat", "lon"]
    assert_same(rows_of(geocode.geocode_hits(spark, tables), cols), expected)


def test_pending_and_refresh(spark, tables):
    refreshed, pending = model.refresh(tables)
    assert_same(rows_of(geocode.pending_geocode_keys(spark, tables), list(model.KEY)), Counter(pending))
    got = rows_of(geocode.geo_cache_refresh(spark, tables), [*model.KEY, "lat", "lon"])
    assert_same(got, Counter((*k, *p) for k, p in refreshed.items()))


@pytest.mark.parametrize("state", ["FL", "TX"])
def test_state_exports(spark, tables, state):
    expected = model.exports(tables)[state]
    cols = (FL_GOLD if state == "FL" else TX_GOLD) + ["lat", "lon"]
    fn = geocode.florida_geocoded_export if state == "FL" else geocode.texas_geocoded_export
    assert_same(rows_of(fn(spark, tables), cols), dicts_of(expected, cols))


def test_national_export(spark, tables):
    e = model.exports(tables)
    rows = [dict(r, count_booth=0) for r in e["FL"]] + [dict(r, count_owner=0) for r in e["TX"]]
    cols = FL_GOLD + ["lat", "lon", "count_booth"]
    df = geocode.national_export(spark, tables)
    assert df.columns == cols
    assert_same(rows_of(df, cols), dicts_of(rows, cols))
