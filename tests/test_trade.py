"""Trade reports and estimated points, against loops over the model's rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from parlor.plans import estimates, geocode, texas, trade
from tests import model

rows = lambda df: Counter(tuple(r) for r in df.collect())
five = lambda z: z[:5] if z and re.match("[0-9]{5}", z) else None


def test_unlicensed_outlets(spark, tables):
    found = defaultdict(list)
    for p in model.load(tables, "tax_permits"):
        place = model.clean((p["outlet_address"] or "").strip()), five(p["outlet_zip_code"])
        if p["outlet_naics_code"] in ("812111", "812112", "812113") and all(place):
            found[place].append(p["taxpayer_name"] and p["taxpayer_name"].strip().upper())
    shops = {(g["address_clean"], five(g["zip_clean"])) for g in model.texas_gold(tables) if g["count_salon"] + g["count_barbershop"]}
    expected = Counter((*place, len(own), len({*own} - {None})) for place, own in found.items() if place not in shops)
    assert expected and rows(trade.unlicensed_beauty_outlets(spark, tables)) == expected


def words(name):
    found = [w for w in re.split(r"[,\s]+", (name or "").upper()) if len(w) > 1]
    return tuple(sorted(found)) if len(found) > 1 else None


def test_permit_rematch(spark, tables):
    known = defaultdict(set)
    for p in model.load(tables, "tax_permits"):
        address = model.clean((p["outlet_address"] or "").strip())
        if address and "PO BOX" not in p["outlet_address"].upper() and p["outlet_city"] is not None:
            known[words(p["taxpayer_name"]), p["outlet_city"].strip().upper()].add(address)
    expected = Counter()
    for r in model.texas_recovered(tables)[0]:
        if r["address_clean"] is None and r["own_city"] and words(r["name"]):
            found = known.get((words(r["name"]), r["own_city"].strip().upper()))
            if found:
                expected[r["row_no"], len(found), min(found) if len(found) == 1 else None] += 1
    assert rows(trade.texas_permit_rematch(spark, tables)) == expected


def test_rematch_of_made_up_names(spark):
    permits = [("doe  pat j", "5 Oak Ave", " Austin"), ("PAT, DOE", "5 OAK AVE", "AUSTIN"), ("ROE SAM", "PO Box 5", "AUSTIN"), ("ROE SAM", "9 ELM LN", "AUSTIN"),
               ("ROE SAM", "7 ELM LN", "AUSTIN"), ("DOE DOE PAT", "1 X ST", "AUSTIN"), (None, "3 ELM LN", "AUSTIN"), ("X", "4 ELM LN", "AUSTIN"), ("LEE KIM", "...", "AUSTIN")]
    people = [(1, "DOE, PAT", "AUSTIN"), (2, "SAM ROE", "austin "), (3, "DOE, PAT", "DALLAS"), (4, None, "AUSTIN"), (5, "X", "AUSTIN"), (6, "KIM, LEE", "AUSTIN"), (1, "DOE, PAT", "AUSTIN")]
    found = trade.rematched(
        spark.createDataFrame(people, "row_no bigint, name string, city string"), spark.createDataFrame(permits, "taxpayer_name string, outlet_address string, outlet_city string")
    )
    assert rows(found) == Counter({(1, 1, "5 OAK AVE"): 2, (2, 2, None): 1})


def split_building(address):
    own = [w for w in model.scrub(address).split(" ") if w]
    at = next((i for i in range(1, len(own)) if own[i] in model.UNIT or own[i].startswith("#")), len(own))
    return " ".join(own[:at]), " ".join(own[at:]) or None


def test_salon_suites(spark, tables):
    licenses = [("TX", r["city_clean"], r["zip_clean"], r["address_clean"], r["name"]) for r in model.texas_resolved(tables)]
    names = {r.line_no: r.licensee_name for r in spark.read.parquet(f"{tables}/fl_extract_lines.parquet").select("line_no").join(
        trade.florida.florida_extract_parse(spark, tables), "line_no").collect()}
    for r in model.florida_parse(tables)[0]:
        address = model.clean(model.join_lines(r["line1"], r["line2"]))
        if r["primary_status"] in ("C", "P") and r["secondary_status"] == "A" and None not in (address, r["city"], r["state"], r["zip"]):
            licenses.append((r["state"], r["city"], r["zip"], address, names[r["line_no"]]))
    found = defaultdict(list)
    for state, city, zip_code, address, name in licenses:
        building, unit = split_building(address)
        if building[:1].isdigit():
            found[state, city.strip().upper(), zip_code[:5], building].append((unit, " ".join((name or "").upper().replace(",", " ").split()) or None))
    expected = Counter()
    for place, own in found.items():
        units, people = ({x[i] for x in own} - {None} for i in (0, 1))
        if len(units) > 1:
            expected[(*place, len(units), len(own), len(people))] += 1
    assert rows(trade.salon_suite_buildings(spark, tables)) == expected


@pytest.mark.parametrize("most", [50, 3])
def test_territories(spark, data_root, most):
    shops = [s for own in model.exports(f"{data_root}/sf0.01").values() for s in own if s["count_salon"] + s["count_barbershop"]]
    parts = {state: [("", [s for s in shops if s["state"] == state])] for state in ("FL", "TX")}
    for state, own in parts.items():
        turn = 0
        while any(len(part) > most for _, part in own):
            first, second = ("lat", "lon") if turn % 2 == 0 else ("lon", "lat")
            halves = []
            for code, part in own:
                part = sorted(part, key=lambda s: (s[first], s[second], s["address_clean"], s["city_clean"], s["zip_clean"]))
                middle = (len(part) + 1) // 2
                halves += [(code + "0", part[:middle]), (code + "1", part[middle:])]
            own[:], turn = halves, turn + 1
    expected = Counter((*(s[c] for c in model.KEY), f"{state}-{code}".strip("-"), len(part)) for state, own in parts.items() for code, part in own for s in part)
    assert rows(trade.sales_territories(spark, f"{data_root}/sf0.01", most)) == expected


def plain_estimates(known, wanted):
    streets, areas = defaultdict(dict), defaultdict(list)

    def street(key):
        m = re.match("^([0-9]{1,9}) (.+)$", split_building(key[0])[0])
        return m and ((m[2], key[2], key[1].upper()), int(m[1]))

    for key, point in known.items():
        areas[key[2], key[3][:5]].append(point)
        if street(key):
            own, number = streets[street(key)[0]], street(key)[1]
            own[number] = min(own.get(number, point), point)
    for key in wanted:
        own, number = (streets.get(street(key)[0], {}), street(key)[1]) if street(key) else ({}, 0)
        low, high = max((n for n in own if n <= number), default=None), min((n for n in own if n >= number), default=None)
        near = areas.get((key[2], key[3][:5]))
        if number in own:
            yield key, ("building", *own[number])
        elif low is not None and high is not None:
            yield key, ("street", *(a + (b - a) * (number - low) / (high - low) for a, b in zip(own[low], own[high])))
        else:
            yield key, ("zip", *(sum(p[i] for p in near) / len(near) for i in (0, 1))) if near else ("none", None, None)


def same(found, expected):
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    for key, (_, lat, lon) in expected.items():
        assert found[key][1:] == ((None, None) if lat is None else (pytest.approx(lat), pytest.approx(lon)))


def test_estimated_points(spark, tables):
    inside = lambda k, p: (b := {"FL": model.FL_BOX, "TX": model.TX_BOX}.get(k[2])) and b[0] <= p[0] <= b[1] and b[2] <= p[1] <= b[3]
    known = {k: p for k, p in {**model.refresh(tables)[0], **model.cache_points(tables)}.items() if inside(k, p)}
    wanted = {model.norm_key(r) for own in model.gold_keys(tables) for r in own} - set(known)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in estimates.estimated_map_points(spark, tables).collect()}
    same(found, dict(plain_estimates(known, wanted)))


def test_estimates_of_made_up_streets(spark):
    known = {(f"{n} {s}", c, "FL", z): (25 + n / 100, -80 - n / 50) for n, s, c, z in [(10, "OAK AVE", "MIAMI", "33101"), (30, "OAK AVE APT 2", "Miami", "33101-1"), (90, "ELM LN", "TAMPA", "33602")]}
    wanted = {(a, "MIAMI", "FL", z) for a in ("10 OAK AVE # 5", "20 OAK AVE", "40 OAK AVE", "OAK AVE", "20", "20 ELM LN", "1234567890 OAK AVE") for z in ("33101", "99999")}
    table = spark.createDataFrame([(*k, *p) for k, p in known.items()], ", ".join(f"{c} string" for c in model.KEY) + ", lat double, lon double")
    asked = spark.createDataFrame([*wanted], ", ".join(f"{c} string" for c in model.KEY))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in estimates.estimate(table, asked).collect()}
    assert {v[0] for v in found.values()} == {"building", "street", "zip", "none"}
    same(found, dict(plain_estimates(known, wanted)))
