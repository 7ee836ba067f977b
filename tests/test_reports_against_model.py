"""Reports compared with the same figures computed from the row-by-row model."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from parlor.plans import florida, geocode, reports, texas
from tests import model
from tests.helpers import assert_same, rows_of


def _fl_kept(tables):
    parsed, _ = model.florida_parse(tables)
    kept = []
    for r in parsed:
        if r["primary_status"] in ("C", "P") and r["secondary_status"] == "A":
            raw = model.join_lines(r["line1"], r["line2"])
            a = model.clean(raw)
            if a is not None and r["city"] is not None and r["state"] is not None and r["zip"] is not None:
                kept.append(dict(r, address_clean=a, raw=raw))
    return kept


def _gold_union(tables):
    return model.florida_gold(tables) + model.texas_gold(tables)


def test_texas_missing_by_source_and_match_rate(spark, tables):
    rec, _ = model.texas_recovered(tables)
    per = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rec:
        p = per[r["source_file"]]
        p[0] += 1
        p[1] += r["address_source"] != "own"
        p[2] += r["address_source"] == "shop"
        p[3] += r["address_source"] == "permit"
        p[4] += r["address_clean"] is None
    got = rows_of(texas.texas_missing_address_by_source(spark, tables),
                  ["source_file", "rows", "missing_initial", "shop_filled", "permit_filled", "still_missing"])
    assert_same(got, Counter((k, *v) for k, v in per.items()))

    lookup = model.permit_lookup(tables)
    shop_only, _ = model.texas_recovered(tables, with_permits=False)
    final = {r["row_no"]: r for r in rec}
    rate = defaultdict(lambda: [0, 0, 0, 0])
    for r in shop_only:
        if r["address_clean"] is not None:
            continue
        key = r["name"].replace(",", "").strip().upper() if r["name"] is not None else None
        hit = lookup.get(key) if key is not None else None
        p = rate[r["license_type"].upper() if r["license_type"] is not None else None]
        p[0] += 1
        p[1] += hit is not None
        p[2] += final[r["row_no"]]["address_source"] == "permit"
        p[3] += hit is not None and not hit["usable"]
    got = rows_of(texas.permit_match_rate_by_license_type(spark, tables),
                  ["license_type", "candidates", "name_matches", "filled", "blocked_po_box"])
    assert_same(got, Counter((k, *v) for k, v in rate.items()))


def test_shared_business_names(spark, tables):
    rows = model.texas_rows(tables)
    rec, donors = model.texas_recovered(tables, with_permits=False)
    cands = defaultdict(list)
    for r in rows:
        if (r["source_file"] in ("establishments", "barber_schools", "cosmo_schools")
                and r["address_clean"] is not None and r["business_name"] is not None):
            cands[r["business_name"]].append(r)
    borrowers = Counter(r["business_name"] for r in rec if r["address_source"] == "shop")
    expected = Counter()
    for name, cs in cands.items():
        distinct = len({c["address_clean"] for c in cs})
        if distinct >= 2:
            expected[(name, len(cs), distinct, donors[name][0], borrowers.get(name, 0))] += 1
    got = rows_of(texas.shared_business_names(spark, tables),
                  ["business_name", "candidate_rows", "distinct_addresses", "winner_row_no", "borrowers"])
    assert_same(got, expected)


def test_florida_reports(spark, tables):
    parsed, _ = model.florida_parse(tables)
    status = Counter((r["source_file"], r["primary_status"], r["secondary_status"]) for r in parsed)
    got = rows_of(florida.florida_status_breakdown(spark, tables), ["source_file", "primary_status", "secondary_status", "rows", "kept"])
    assert_same(got, Counter((*k, n, k[1] in ("C", "P") and k[2] == "A") for k, n in status.items()))

    unmapped = Counter(
        r["license_type"] for r in parsed
        if r["primary_status"] in ("C", "P") and r["secondary_status"] == "A"
        and sum(model.florida_flags(r["license_type"]).values()) == 0
    )
    assert_same(rows_of(florida.florida_unmapped_codes(spark, tables), ["license_type", "rows"]), Counter(unmapped.items()))

    kept = _fl_kept(tables)
    out = defaultdict(lambda: [0, set()])
    for r in kept:
        if r["state"] != "FL":
            out[r["state"]][0] += 1
            out[r["state"]][1].add((r["address_clean"], r["city"], r["zip"]))
    got = rows_of(florida.florida_out_of_state_licenses(spark, tables), ["state", "licenses", "locations"])
    assert_same(got, Counter((s, v[0], len(v[1])) for s, v in out.items()))

    variants = defaultdict(lambda: [0, 0])
    for g in model.florida_gold(tables):
        k = (g["address_clean"], g["city_clean"].strip().upper(), g["state"], g["zip_clean"][:5])
        variants[k][0] += 1
        variants[k][1] += g["total_licenses"]
    got = rows_of(florida.split_location_variants(spark, tables), ["address_clean", "city_norm", "state", "zip5", "variants", "total_licenses"])
    assert_same(got, Counter((*k, *v) for k, v in variants.items() if v[0] >= 2))


def test_address_standardize_both_states(spark, tables):
    parsed, _ = model.florida_parse(tables)
    expected = Counter(("FL", r["line_no"], model.clean(model.join_lines(r["line1"], r["line2"]))) for r in parsed)
    expected += Counter(("TX", r["row_no"], r["address_clean"]) for r in model.texas_rows(tables))
    assert_same(rows_of(reports.address_standardize(spark, tables), ["state", "row_id", "address_clean"]), expected)


def test_gold_summaries(spark, tables):
    gold = _gold_union(tables)
    by_city = defaultdict(lambda: [0] * 6)
    by_zip = defaultdict(lambda: [0] * 3)
    share = defaultdict(lambda: [0, 0])
    for g in gold:
        c = by_city[(g["state"], g["city_clean"])]
        for i, v in enumerate([1, g["total_licenses"], g["count_barber"], g["count_cosmetologist"], g["count_salon"], g["count_barbershop"]]):
            c[i] += v
        z5 = g["zip_clean"][:5] if re.match(r"^[0-9]{5}", g["zip_clean"]) else None
        z = by_zip[(g["state"], z5)]
        z[0] += 1
        z[1] += g["total_licenses"]
        z[2] += g["address_type"] == "Residential"
        s = share[(g["state"], g["city_clean"])]
        s[0] += 1
        s[1] += g["address_type"] == "Residential"
    got = rows_of(reports.license_counts_by_city(spark, tables), ["state", "city_clean", "locations", "total_licenses",
                  "count_barber", "count_cosmetologist", "count_salon", "count_barbershop"])
    assert_same(got, Counter((*k, *v) for k, v in by_city.items()))
    got = rows_of(reports.license_counts_by_zip(spark, tables), ["state", "zip5", "locations", "total_licenses", "residential_locations"])
    assert_same(got, Counter((*k, *v) for k, v in by_zip.items()))
    got = rows_of(reports.residential_share_by_city(spark, tables), ["state", "city_clean", "locations", "residential", "share"])
    assert_same(got, Counter((*k, v[0], v[1], v[1] / v[0]) for k, v in share.items()))

    expected = Counter()
    for state in {g["state"] for g in gold}:
        ranked = sorted((g for g in gold if g["state"] == state),
                        key=lambda g: (-g["total_licenses"], g["address_clean"].encode(), g["city_clean"].encode(), g["zip_clean"].encode()))
        for i, g in enumerate(ranked[:10], start=1):
            expected[(state, i, g["address_clean"], g["city_clean"], g["zip_clean"], g["total_licenses"])] += 1
    got = rows_of(reports.top_locations_by_licenses(spark, tables), ["state", "rank", "address_clean", "city_clean", "zip_clean", "total_licenses"])
    assert_same(got, expected)


def test_po_box_share(spark, tables):
    parsed, _ = model.florida_parse(tables)
    raws = [("FL", r["source_file"], model.join_lines(r["line1"], r["line2"])) for r in parsed]
    raws += [("TX", r["source_file"], model.join_lines(r["a1"], r["a2"])) for r in model.texas_rows(tables)]
    per = defaultdict(lambda: [0, 0, 0, 0])
    for state, src, raw in raws:
        up = raw.upper()
        po = "PO BOX" in up.replace(".", "")
        filt = up.startswith("PO BOX")
        p = per[(state, src)]
        p[0] += 1
        p[1] += po
        p[2] += filt
        p[3] += po and not filt
    got = rows_of(reports.po_box_share_by_source(spark, tables), ["state", "source_file", "rows", "po_box_rows", "filtered", "escaped"])
    assert_same(got, Counter((*k, *v) for k, v in per.items()))


def test_approximations_within_bounds(spark, tables):
    kept = [(r["state"], r["city"], r["address_clean"], r["zip"]) for r in _fl_kept(tables)]
    kept += [("TX", r["city_clean"], r["address_clean"], r["zip_clean"]) for r in model.texas_resolved(tables)]
    exact = defaultdict(set)
    for s, c, a, z in kept:
        exact[(s, c)].add((a, z))
    est = {(r["state"], r["city"]): r["est_locations"] for r in reports.approx_distinct_locations_by_city(spark, tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    gold = [g for g in model.florida_gold(tables) if g["state"] == "FL"] + model.texas_gold(tables)
    for r in reports.approx_licenses_per_location_quantiles(spark, tables).collect():
        values = sorted(g["total_licenses"] for g in gold if g["state"] == r["state"])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

    permits = model.load(tables, "tax_permits")
    n = len(permits)
    counts = Counter(p["taxpayer_name"].strip().upper() for p in permits if p["taxpayer_name"] is not None)
    got = {r["match_key"]: r["est_rows"] for r in reports.approx_top_taxpayers(spark, tables).collect()}
    assert all(k in got for k, c in counts.items() if c >= 0.01 * n)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_geocode_reports(spark, tables):
    hits = model.hits(tables)
    requests = model.load(tables, "geocode_requests")
    by_key = defaultdict(list)
    for r in requests:
        by_key[tuple(r[c] for c in model.KEY)].append(r)
    expected = Counter()
    for k, rs in by_key.items():
        runs = {r["run_id"] for r in rs}
        if len(runs) >= 2 and not any(r["request_id"] in hits for r in rs):
            expected[(*k, len(runs), min(r["requested_at"] for r in rs).replace(tzinfo=None),
                      max(r["requested_at"] for r in rs).replace(tzinfo=None))] += 1
    got = Counter(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and not isinstance(v, str) else v for v in row)
                  for row in geocode.repeated_geocode_misses(spark, tables).select(
                      *model.KEY, "runs_requested", "first_requested_at", "last_requested_at").collect())
    assert_same(got, expected)

    replies = model.load(tables, "geocode_replies")
    distinct = {tuple(r[c] for c in ["run_id", "provider", "chunk_no", "request_id", "http_status", "body", "received_at"]): r for r in replies}
    summary = {}
    for run in {r["run_id"] for r in requests}:
        rs = [r for r in requests if r["run_id"] == run]
        first = min(r["requested_at"] for r in rs)
        reps = [r for r in distinct.values() if r["run_id"] == run]
        summary[run] = (rs[0]["provider"], len(rs), sum(r["request_id"] in hits for r in rs),
                        sum(r["http_status"] != 200 for r in reps),
                        sum((r["received_at"] - first).total_seconds() > 3600 for r in reps))
    got = {r["run_id"]: (r["provider"], r["requests"], r["hits"], r["failed_replies"], r["late_replies"])
           for r in geocode.geocode_run_summary(spark, tables).collect()}
    assert got == summary

    fl, tx = model.gold_keys(tables)
    cached = model.cache_points(tables)
    refreshed, pending = model.refresh(tables)
    backlog = defaultdict(lambda: [0, 0])
    totals = Counter()
    for g in fl + tx:
        totals[model.norm_key(g)] += g["total_licenses"]
    for k in pending:
        b = backlog[(k[2], k[1])]
        b[0] += 1
        b[1] += totals[k]
    got = rows_of(geocode.geocode_backlog_by_city(spark, tables), ["state", "city_clean", "pending_keys", "pending_licenses"])
    assert_same(got, Counter((*k, *v) for k, v in backlog.items()))

    merged = dict(cached)
    answered = {}
    for req, p in hits.values():
        k = model.norm_key(req)
        if k not in answered or p < answered[k]:
            answered[k] = p
    expected = Counter((*k, *p, "cache") for k, p in cached.items())
    expected += Counter((*k, *p, "hit") for k, p in answered.items() if k not in merged)
    got = rows_of(geocode.geo_cache_merge(spark, tables), [*model.KEY, "lat", "lon", "origin"])
    assert_same(got, expected)


def test_business_entity_groups(spark, tables):
    rec, _ = model.texas_recovered(tables)
    resolved = model.texas_resolved(tables)
    parent = {r["row_no"]: r["row_no"] for r in rec}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(ids):
        ids = list(ids)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)

    names, places = defaultdict(list), defaultdict(list)
    for r in rec:
        if r["business_name"] is not None:
            names[r["business_name"]].append(r["row_no"])
    for r in resolved:
        places[(r["address_clean"], r["city_clean"], r["zip_clean"])].append(r["row_no"])
    for ids in list(names.values()) + list(places.values()):
        link(ids)
    group = {r: find(r) for r in parent}
    size = Counter(group.values())
    expected = Counter((r, g, size[g]) for r, g in group.items())
    assert_same(rows_of(texas.business_entity_groups(spark, tables), ["row_no", "group_id", "group_size"]), expected)


def _points_after_refresh(tables):
    refreshed, _ = model.refresh(tables)
    extra = [dict(zip(model.KEY, k), lat=p[0], lon=p[1]) for k, p in refreshed.items()]
    return model.cache_points(tables, extra), refreshed


def _in_box(state, lat, lon):
    box = {"FL": model.FL_BOX, "TX": model.TX_BOX}[state]
    return box[0] <= lat <= box[1] and box[2] <= lon <= box[3]


def test_export_family(spark, tables):
    fl, tx = model.gold_keys(tables)
    gold = fl + tx
    points, refreshed = _points_after_refresh(tables)

    cache_rows = [r for r in model.load(tables, "geo_cache") if r["lat"] is not None and r["lon"] is not None]
    expected = Counter()
    for g in gold:
        k = model.norm_key(g)
        for c in cache_rows:
            if model.norm_key(c) == k:
                expected[(*k, g["total_licenses"], c["lat"], c["lon"])] += 1
    got = rows_of(geocode.attach_coordinates(spark, tables), [*model.KEY, "total_licenses", "lat", "lon"])
    assert_same(got, expected)

    out = Counter()
    coverage = {s: [0, 0, 0] for s in ("FL", "TX")}
    for g in gold:
        k = model.norm_key(g)
        c = coverage[g["state"]]
        c[0] += 1
        if k in points:
            c[1] += 1
            lat, lon = points[k]
            if _in_box(g["state"], lat, lon):
                c[2] += 1
            else:
                out[(*k, g["total_licenses"], lat, lon)] += 1
    got = rows_of(geocode.out_of_box_gold_locations(spark, tables), [*model.KEY, "total_licenses", "lat", "lon"])
    assert_same(got, out)
    got = {r["state"]: (r["gold_rows"], r["with_point"], r["in_box"], r["coverage"])
           for r in geocode.geocode_coverage_by_state(spark, tables).collect()}
    assert got == {s: (*v, v[2] / v[0] if v[0] else None) for s, v in coverage.items()}

    exports = model.exports(tables)
    _, pending = model.refresh(tables)
    national_rows = len(exports["FL"]) + len(exports["TX"])
    expected_audit = {
        s: (coverage[s][0], sum(k[2] == s for k in pending), sum(k[2] == s for k in refreshed), len(exports[s]), national_rows)
        for s in ("FL", "TX")
    }
    got = {r["state"]: (r["gold_rows"], r["pending_keys"], r["new_cache_rows"], r["exported_rows"], r["national_rows"])
           for r in geocode.geocode_audit(spark, tables).collect()}
    assert got == expected_audit

    rows = [dict(r, count_booth=0) for r in exports["FL"]] + [dict(r, count_owner=0) for r in exports["TX"]]
    cols = ["lat", "lon", "state", "address_clean", "city_clean", "zip_clean", "address_type", "total_licenses",
            "count_barber", "count_cosmetologist", "count_salon", "count_barbershop", "count_owner", "count_school", "count_booth"]
    df = geocode.map_points(spark, tables)
    assert df.columns == cols
    assert_same(rows_of(df, cols), Counter(tuple(r[c] for c in cols) for r in rows))

    grid = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        cell = (math.floor(r["lat"] * 10) / 10, math.floor(r["lon"] * 10) / 10)
        grid[cell][0] += 1
        grid[cell][1] += r["total_licenses"]
        grid[cell][2] += r["count_booth"] + r["count_owner"]
    got = rows_of(reports.license_density_grid(spark, tables), ["cell_lat", "cell_lon", "locations", "total_licenses", "booth_and_owner"])
    assert_same(got, Counter((*k, *v) for k, v in grid.items()))


def test_directional_collisions(spark, tables):
    dirs = {"N", "S", "E", "W", "NE", "NW", "SE", "SW"}

    def direction(text):
        words = [w for w in model.scrub(text).split(" ") if w]
        return words[1] if len(words) > 1 and words[1] in dirs else ""

    rows = [("FL", r["address_clean"], direction(r["raw"])) for r in _fl_kept(tables)]
    rec, donors = model.texas_recovered(tables)
    raw_by_row = {r["row_no"]: model.join_lines(r["a1"], r["a2"]) for r in model.texas_rows(tables)}
    donor_raw = {name: raw_by_row[v[0]] for name, v in donors.items()}
    permits = model.permit_lookup(tables)
    for r in model.texas_resolved(tables):
        if r["address_source"] == "own":
            text = raw_by_row[r["row_no"]]
        elif r["address_source"] == "shop":
            text = donor_raw[r["business_name"]]
        else:
            text = permits[r["name"].replace(",", "").strip().upper()]["outlet_address"]
        rows.append(("TX", r["address_clean"], direction(text)))
    per = defaultdict(lambda: [set(), 0])
    for s, a, d in rows:
        per[(s, a)][0].add(d)
        per[(s, a)][1] += 1
    expected = Counter((s, a, len(v[0]), v[1]) for (s, a), v in per.items() if len(v[0]) >= 2)
    got = rows_of(reports.directional_merge_collisions(spark, tables), ["state", "address_clean", "directionals", "licenses"])
    assert_same(got, expected)


def test_added_reports(spark, tables):
    fl, tx = model.gold_keys(tables)
    gold_keys = {model.norm_key(g) for g in fl + tx}
    rows = Counter()
    for r in model.load(tables, "geo_cache"):
        if r["lat"] is not None and r["lon"] is not None:
            rows[model.norm_key(r)] += 1
    expected = Counter((*k, n) for k, n in rows.items() if k not in gold_keys)
    assert_same(rows_of(reports.cache_orphan_keys(spark, tables), [*model.KEY, "cache_rows"]), expected)

    expiry = {}
    for r in model.load(tables, "fl_extract_lines"):
        f = next(iter(__import__("csv").reader([r["line"].decode("latin-1")])))
        expiry[r["line_no"]] = f[15] if len(f) > 15 and f[15] not in model.MISSING else None

    def month(text, pattern, year_at, month_at):
        if text is None or not re.fullmatch(pattern, text):
            return None
        m = text[month_at:month_at + 2]
        return f"{text[year_at:year_at + 4]}-{m}" if "01" <= m <= "12" else None

    per = defaultdict(lambda: [0, set()])
    for r in _fl_kept(tables):
        k = (r["state"], month(expiry[r["line_no"]], r"[0-9]{2}/[0-9]{2}/[0-9]{4}", 6, 0))
        per[k][0] += 1
        per[k][1].add((r["address_clean"], r["city"], r["zip"]))
    tx_dates = {r["row_no"]: r["license_expiration_date"] for r in model.load(tables, "tx_license_rows")}
    counties = {}
    for r in model.load(tables, "tx_license_rows"):
        c = r["business_county"] if r["business_county"] not in (None, "") else r["county"]
        c = None if c in (None, "") else c.strip().upper()
        counties[r["row_no"]] = c or None
    by_county = defaultdict(lambda: [0, set()])
    for r in model.texas_resolved(tables):
        k = ("TX", month(tx_dates[r["row_no"]], r"[0-9]{8}", 4, 0))
        loc = (r["address_clean"], r["city_clean"], r["zip_clean"])
        per[k][0] += 1
        per[k][1].add(loc)
        by_county[counties[r["row_no"]]][0] += 1
        by_county[counties[r["row_no"]]][1].add(loc)
    got = rows_of(reports.license_expiry_by_month(spark, tables), ["state", "expiry_month", "licenses", "locations"])
    assert_same(got, Counter((*k, v[0], len(v[1])) for k, v in per.items()))
    got = rows_of(reports.texas_county_license_counts(spark, tables), ["county", "licenses", "locations"])
    assert_same(got, Counter((k, v[0], len(v[1])) for k, v in by_county.items()))
