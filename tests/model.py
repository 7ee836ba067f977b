"""A plain-Python model of the pipeline, row by row, used as the brute-force reference.

It follows the written rules directly (csv module, re, json) and shares no code with
the Spark implementation, so agreement between the two is meaningful.
"""

from __future__ import annotations

import csv
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
UNIT = {"APT", "UNIT", "STE", "SUITE", "LOT", "TRLR", "BLDG", "RM"}
DIRS = {"N", "S", "E", "W", "NE", "NW", "SE", "SW"}
FL_NAMES = {1: "license_type", 5: "line1", 6: "line2", 8: "city", 9: "state", 10: "zip",
            13: "primary_status", 14: "secondary_status"}
FL_BOX = (24.3, 31.1, -87.7, -79.8)
TX_BOX = (25.8, 36.5, -106.6, -93.5)
KEY = ("address_clean", "city_clean", "state", "zip_clean")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# --- address rules -----------------------------------------------------------------------


def join_lines(a, b):
    return f"{a or ''} {b or ''}".strip()


def reject(raw):
    if len(raw) < 3:
        return "Too Short"
    if raw.upper().startswith("PO BOX"):
        return "PO Box Filter"
    return None


def scrub(raw):
    return re.sub(r"[^A-Z0-9 #-]", "", raw.upper())


def standardize(scrubbed):
    words = [w for w in scrubbed.split(" ") if w]
    if not words or words[0][0] not in "0123456789":
        return " ".join(words)
    u = next((i for i in range(1, len(words)) if words[i] in UNIT or words[i].startswith("#")), len(words))
    street = words[1:u]
    if u == len(words):
        unit = []
    elif words[u].startswith("#"):
        unit = [words[u]]
    else:
        unit = words[u:u + 2]
    start = 1 if street and street[0] in DIRS else 0
    end = len(street) - 1 if street and street[-1] in DIRS else len(street)
    if end - start >= 1:
        street = street[start:end]
    return " ".join([words[0]] + street + unit)


def clean(raw):
    return None if reject(raw) else standardize(scrub(raw))


def address_type(total, address):
    if total <= 1 and any(m in address for m in ("APT", "UNIT", "TRLR", "LOT")):
        return "Residential"
    return "Commercial"


# --- Florida -----------------------------------------------------------------------------


def florida_parse(folder):
    out, rejected = [], []
    for r in load(folder, "fl_extract_lines"):
        text = r["line"].decode("latin-1")
        fields = next(csv.reader([text]))
        if len(fields) > 16:
            rejected.append((r["line_no"], r["source_file"], len(fields), text))
            continue
        fields = fields + [None] * (16 - len(fields))
        vals = [None if f is None or f in MISSING else f for f in fields]
        row = {"line_no": r["line_no"], "source_file": r["source_file"]}
        row.update({name: vals[i] for i, name in FL_NAMES.items()})
        out.append(row)
    return out, rejected


def florida_flags(code):
    c = code
    return {
        "count_barber": int(c in ("BB", "BR", "BA")),
        "count_cosmetologist": int(c in ("CL", "FV", "FB", "FS")),
        "count_salon": int(c in ("CE", "MCS")),
        "count_barbershop": int(c == "BS"),
        "count_owner": int(c == "OR"),
        "count_school": int(c is not None and any(m in c for m in ("PROV", "PVDR", "CRSE", "SPRV", "HIVC"))),
    }


def florida_gold(folder):
    parsed, _ = florida_parse(folder)
    groups = defaultdict(lambda: defaultdict(int))
    for r in parsed:
        if r["primary_status"] not in ("C", "P") or r["secondary_status"] != "A":
            continue
        address = clean(join_lines(r["line1"], r["line2"]))
        if address is None or r["city"] is None or r["state"] is None or r["zip"] is None:
            continue
        g = groups[(address, r["city"], r["state"], r["zip"])]
        for k, v in florida_flags(r["license_type"]).items():
            g[k] += v
    gold = []
    for (a, c, s, z), g in groups.items():
        total = g["count_barber"] + g["count_cosmetologist"] + g["count_salon"] + g["count_barbershop"]
        gold.append({"address_clean": a, "city_clean": c, "state": s, "zip_clean": z, "total_licenses": total,
                     **{k: g[k] for k in ["count_barber", "count_cosmetologist", "count_salon",
                                          "count_barbershop", "count_owner", "count_school"]},
                     "address_type": address_type(total, a)})
    return gold


# --- Texas -------------------------------------------------------------------------------

TX_TEXT = ["license_type", "license_subtype", "name", "business_name", "business_address_line1",
           "business_address_line2", "business_city_state_zip", "mailing_address_line1",
           "mailing_address_line2", "mailing_city_state_zip"]


def city_zip(loc):
    if loc is None:
        return None, None
    m = re.search(r"(.*?)\s*,?\s*TX\s*(\d{5})", loc)
    return (m.group(1).strip(), m.group(2)) if m else (None, None)


def texas_rows(folder):
    rows = []
    for r in sorted(load(folder, "tx_license_rows"), key=lambda r: r["row_no"]):
        v = {c: (None if r[c] == "" else r[c]) for c in TX_TEXT}
        a1 = v["business_address_line1"] if v["business_address_line1"] is not None else v["mailing_address_line1"]
        a2 = v["business_address_line2"] if v["business_address_line2"] is not None else v["mailing_address_line2"]
        loc = v["business_city_state_zip"] if v["business_city_state_zip"] is not None else v["mailing_city_state_zip"]
        city, z = city_zip(loc)
        rows.append({"row_no": r["row_no"], "source_file": r["source_file"], **v, "a1": a1, "a2": a2,
                     "locality": loc, "address_clean": clean(join_lines(a1, a2)), "own_city": city, "own_zip": z})
    return rows


def permit_lookup(folder):
    lookup = {}
    for p in sorted(load(folder, "tax_permits"), key=lambda r: r["row_no"]):
        if p["taxpayer_name"] is None:
            continue
        key = p["taxpayer_name"].strip().upper()
        if key not in lookup:
            addr = p["outlet_address"]
            lookup[key] = {"row_no": p["row_no"], "outlet_address": addr, "outlet_city": p["outlet_city"],
                           "outlet_zip_code": p["outlet_zip_code"],
                           "usable": addr is not None and "PO BOX" not in addr.upper()}
    return lookup


def texas_recovered(folder, with_permits=True):
    rows = texas_rows(folder)
    donors = {}
    for r in rows:
        if (r["source_file"] in ("establishments", "barber_schools", "cosmo_schools")
                and r["address_clean"] is not None and r["business_name"] is not None
                and r["business_name"] not in donors):
            donors[r["business_name"]] = (r["row_no"], r["address_clean"], r["own_city"], r["own_zip"])
    lookup = permit_lookup(folder) if with_permits else {}
    out = []
    for r in rows:
        rec = dict(r, enriched_city=None, enriched_zip=None, address_source=None)
        if r["address_clean"] is not None:
            rec["address_source"] = "own"
        elif r["business_name"] is not None and r["business_name"] in donors:
            _, a, c, z = donors[r["business_name"]]
            rec.update(address_clean=a, enriched_city=c, enriched_zip=z, address_source="shop")
        elif with_permits and r["name"] is not None:
            p = lookup.get(r["name"].replace(",", "").strip().upper())
            if p and p["usable"]:
                rec.update(address_clean=p["outlet_address"], enriched_city=p["outlet_city"],
                           enriched_zip=p["outlet_zip_code"], address_source="permit")
        out.append(rec)
    return out, donors


def texas_flags(t, s):
    t = (t or "").upper()
    s = (s or "").upper()
    places = {"CS", "MS", "FS", "HS", "FM", "WS", "BS", "DS"}
    return {
        "count_barber": int("BARBER" in t and s in {"BA", "BT", "TE", "BR"}),
        "count_cosmetologist": int("COSMO" in t and s in {"OP", "FA", "MA", "HW", "WG", "SH", "OR", "MR", "FI", "IN", "MI", "WI"}),
        "count_salon": int(any(x in t for x in ("COSMO", "SALON", "ESTAB")) and s in places),
        "count_barbershop": int(any(x in t for x in ("BARBER", "SHOP")) and s in places),
        "count_school": int(s in {"BC", "VS", "JC", "PS"}),
        "count_booth": int("BOOTH" in t),
    }


def texas_resolved(folder):
    rec, _ = texas_recovered(folder)
    out = []
    for r in rec:
        if r["address_clean"] is None:
            continue
        city = r["own_city"] if r["own_city"] is not None else r["enriched_city"]
        z = r["own_zip"] if r["own_zip"] is not None else r["enriched_zip"]
        if city is None or z is None:
            continue
        out.append(dict(r, city_clean=city, zip_clean=z))
    return out


def texas_gold(folder):
    groups = defaultdict(lambda: defaultdict(int))
    for r in texas_resolved(folder):
        g = groups[(r["address_clean"], r["city_clean"], r["zip_clean"])]
        for k, v in texas_flags(r["license_type"], r["license_subtype"]).items():
            g[k] += v
    gold = []
    counts = ["count_barber", "count_cosmetologist", "count_salon", "count_barbershop", "count_school", "count_booth"]
    for (a, c, z), g in groups.items():
        total = sum(g[k] for k in counts)
        if total > 0:
            gold.append({"address_clean": a, "city_clean": c, "state": "TX", "zip_clean": z,
                         "total_licenses": total, **{k: g[k] for k in counts},
                         "address_type": address_type(total, a)})
    return gold


# --- geocoding ---------------------------------------------------------------------------


def drop_zero(v):
    return v[:-2] if v is not None and v.endswith(".0") else v


def norm_key(r):
    return tuple(drop_zero(r[c]) for c in KEY)


def cache_points(folder, extra=()):
    points = {}
    for r in list(load(folder, "geo_cache")) + list(extra):
        if r["lat"] is None or r["lon"] is None:
            continue
        k = norm_key(r)
        p = (r["lat"], r["lon"])
        if k not in points or p < points[k]:
            points[k] = p
    return points


def _int(text):
    return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None


def _finite(text):
    try:
        x = float(text)
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def hits(folder):
    best = {}
    for rep in load(folder, "geocode_replies"):
        found = []
        if rep["provider"] == "batch":
            for line in re.split(r"\r?\n", rep["body"]):
                f = next(csv.reader([line]), [])
                if len(f) < 6 or _int(f[0]) is None or f[2] != "Match":
                    continue
                parts = f[5].split(",")
                if len(parts) != 2:
                    continue
                lon, lat = _finite(parts[0]), _finite(parts[1])
                if lon is None or lat is None:
                    continue
                found.append((_int(f[0]), lat, lon))
        elif rep["provider"] == "point" and rep["http_status"] == 200 and rep["request_id"] is not None:
            try:
                body = json.loads(rep["body"])
            except ValueError:
                continue
            feats = body.get("features") if isinstance(body, dict) else None
            if not isinstance(feats, list) or not feats or not isinstance(feats[0], dict):
                continue
            center = feats[0].get("center")
            if not isinstance(center, list) or len(center) < 2:
                continue
            lon, lat = center[0], center[1]
            if not all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in (lon, lat)) or lat == 0:
                continue
            found.append((rep["request_id"], float(lat), float(lon)))
        for rid, lat, lon in found:
            if rid not in best or (lat, lon) < best[rid]:
                best[rid] = (lat, lon)
    requests = {r["request_id"]: r for r in load(folder, "geocode_requests")}
    return {rid: (requests[rid], p) for rid, p in best.items() if rid in requests}


def gold_keys(folder):
    fl = [dict(r) for r in florida_gold(folder) if r["state"] == "FL"]
    tx = texas_gold(folder)
    return fl, tx


def refresh(folder):
    fl, tx = gold_keys(folder)
    cached = cache_points(folder)
    pending = {norm_key(r) for r in fl + tx} - set(cached)
    answered = {}
    for req, p in hits(folder).values():
        k = norm_key(req)
        if k not in answered or p < answered[k]:
            answered[k] = p
    return {k: answered[k] for k in pending if k in answered}, pending


def exports(folder):
    fl, tx = gold_keys(folder)
    refreshed, _ = refresh(folder)
    extra = [dict(zip(KEY, k), lat=p[0], lon=p[1]) for k, p in refreshed.items()]
    points = cache_points(folder, extra)
    out = {}
    for state, gold, box in (("FL", fl, FL_BOX), ("TX", tx, TX_BOX)):
        rows = []
        for g in gold:
            k = norm_key(g)
            if k in points:
                lat, lon = points[k]
                if box[0] <= lat <= box[1] and box[2] <= lon <= box[3]:
                    rows.append(dict(g, **dict(zip(KEY, k)), lat=lat, lon=lon))
        out[state] = rows
    return out
