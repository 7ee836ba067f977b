"""Single stages of both states and of geocoding, compared with the row-by-row model."""

from __future__ import annotations

from collections import Counter, defaultdict
from urllib.parse import quote

from parlor.plans import florida, geocode, reports, texas
from parlor.sources.tables import read_table
from parlor.streaming import cache as cache_stream
from parlor.streaming import replies as reply_stream
from tests import model
from tests.helpers import assert_same, dicts_of, rows_of

FLAGS = ["is_barber", "is_cosmetologist", "is_salon", "is_barbershop", "is_owner", "is_school"]


def test_florida_stages(spark, tables):
    parsed, _ = model.florida_parse(tables)
    for r in parsed:
        r["raw_address"] = model.join_lines(r["line1"], r["line2"])
        r["reject_reason"] = model.reject(r["raw_address"])
        r["scrubbed"] = model.scrub(r["raw_address"])
        r |= {name.replace("count_", "is_"): v for name, v in model.florida_flags(r["license_type"]).items()}
    active = [r for r in parsed if r["primary_status"] in ("C", "P") and r["secondary_status"] == "A"]
    for query, rows, columns in (
        (florida.florida_active_licenses, active, ["line_no", "license_type", "primary_status", "secondary_status"]),
        (florida.address_reject_reasons, parsed, ["line_no", "raw_address", "reject_reason"]),
        (florida.address_scrub, parsed, ["line_no", "raw_address", "scrubbed"]),
        (florida.florida_license_flags, parsed, ["line_no", "license_type", *FLAGS]),
    ):
        assert_same(rows_of(query(spark, tables), columns), dicts_of(rows, columns))


def test_raw_snapshots_keep_every_row(spark, tables):
    parsed, _ = model.florida_parse(tables)
    raw = florida.florida_raw_snapshot(spark, tables)
    fields = {f"f{i:02d}": name for i, name in model.FL_NAMES.items()}
    assert_same(rows_of(raw, list(fields)), dicts_of(parsed, list(fields.values())))
    landed = read_table(spark, tables, "tx_license_rows")
    kept = texas.texas_raw_snapshot(spark, tables)
    columns = [c for c in landed.columns if c in kept.columns]
    assert set(model.TX_TEXT) <= set(columns)
    as_text = lambda df: rows_of(df.select(*[df[c].cast("string").alias(c) for c in columns]), columns)
    assert_same(as_text(kept), as_text(landed))


def test_texas_locality_resolution(spark, tables):
    columns = ["row_no", "address_clean", "city_clean", "zip_clean", "address_source"]
    assert_same(rows_of(texas.texas_locality_resolution(spark, tables), columns), dicts_of(model.texas_resolved(tables), columns))


def test_address_labels(spark, tables):
    fl, tx = model.florida_gold(tables), model.texas_gold(tables)
    types = reports.address_type_classify(spark, tables)
    columns = ["state", "address_clean", "city_clean", "zip_clean", "total_licenses", "address_type"]
    gold = {r["state"] for r in types.select("state").distinct().collect()}
    assert_same(rows_of(types, columns), dicts_of([r for r in fl + tx if r["state"] in gold], columns))
    parts = reports.address_parse(spark, tables)
    labels = [c for c in parts.columns if c not in ("state", "row_id", "scrubbed")]
    for r in parts.where("scrubbed is not null").limit(5000).collect():
        words = set(r["scrubbed"].replace("#", " ").split())
        for label in labels:  # a label never holds a word that the address lacks
            if isinstance(r[label], str) and label != "address_kind":
                assert set(r[label].replace("#", " ").split()) <= words, (label, r)


def test_requests_of_pending_keys(spark, tables):
    _, pending = model.refresh(tables)
    text = lambda k: f"{k[0] or ''}, {k[1] or ''}, {k[2] or ''} {k[3] or ''}"
    got = rows_of(geocode.point_query_text(spark, tables), [*model.KEY, "query"])
    assert_same(got, Counter((*k, quote(text(k), safe="~/")) for k in pending))
    states = Counter(k[2] for k in pending)
    expected = Counter((s, states[s], "batch" if states[s] else "none") for s in ("FL", "TX"))
    assert_same(rows_of(geocode.geocoder_route(spark, tables), ["state", "pending_keys", "route"]), expected)

    sent = defaultdict(list)
    for r in geocode.batch_request_payloads(spark, tables).collect():
        lines = list(model.csv.reader(r["payload"].splitlines()))
        assert len(lines) == r["line_count"] <= 5000
        sent[r["state"]] += [(int(i), *(v or None for v in key)) for i, *key in lines]
    for state, lines in sent.items():
        assert sorted(i for i, *_ in lines) == list(range(states[state]))
    blank = lambda k: tuple(v or None for v in k)
    assert_same(Counter(tuple(key) for lines in sent.values() for _, *key in lines), Counter(blank(k) for k in pending))


def test_replies_and_streams(spark, tables):
    known = {rid: p for rid, (_, p) in model.hits(tables).items()}
    requests = {r["request_id"] for r in model.load(tables, "geocode_requests")}
    best = {}
    for query in (geocode.batch_reply_parse, geocode.point_reply_parse):
        rows = query(spark, tables).collect()
        assert len(rows) == len({r["request_id"] for r in rows})
        for r in rows:
            if r["request_id"] in requests:
                best[r["request_id"]] = min((r["lat"], r["lon"]), best.get(r["request_id"], (r["lat"], r["lon"])))
    assert best == known
    columns = ["request_id", *model.KEY, "lat", "lon"]
    streamed = rows_of(reply_stream.geocode_reply_stream(spark, tables), columns)
    assert_same(streamed, rows_of(geocode.geocode_hits(spark, tables), columns))
    points = rows_of(cache_stream.geo_cache_stream_dedup(spark, tables), [*model.KEY, "lat", "lon"])
    assert_same(points, Counter((*k, *p) for k, p in model.cache_points(tables).items()))
