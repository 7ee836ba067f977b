"""Spatial and spelling queries, against all pairs."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from parlor.operators.positions import group_medians
from parlor.plans import geocode, places

SHOPS = "address_clean string, city_clean string, state string, zip_clean string, total_licenses bigint, lat double, lon double"


def apart(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def made_up_shops(n=700):
    rng = random.Random(2)
    crowd = [(round(rng.gauss(26, 0.03), 4), round(rng.gauss(-80.2, 0.03), 4)) for _ in range(n // 3)]
    points = crowd + [(26.0, -80.2)] * 20 + [(rng.uniform(24, 60), rng.uniform(-100, -80)) for _ in range(n // 3)]
    points += [(a + rng.uniform(-0.05, 0.05), b + rng.uniform(-0.09, 0.09)) for a, b in points[-n // 3 :]]
    return [(f"{i} OAK AVE", "MIAMI", "FL", "33101", rng.randrange(5), *p) for i, p in enumerate(points)]


@pytest.mark.parametrize("radius", [5, 0.7, 60])
def test_neighbours_match_all_pairs(spark, radius):
    rows = made_up_shops()
    found = {r.address_clean: r for r in places.neighbours(spark.createDataFrame(rows, SHOPS), radius).collect()}
    assert len(found) == len(rows)
    for i, a in enumerate(rows):
        near = [(apart(a[5:], b[5:]), b[4]) for j, b in enumerate(rows) if i != j]
        near = [x for x in near if x[0] <= radius]
        r = found[a[0]]
        assert (r.neighbours, r.neighbour_licenses) == (len(near), sum(n for _, n in near))
        assert r.nearest_km == (pytest.approx(min(near)[0], abs=1e-6) if near else None)


def test_competitors_of_the_export(spark, tables):
    shops = places.shops(geocode.national_export(spark, tables))
    found = places.nearby_competitors(spark, tables)
    assert found.count() == shops.count()
    assert found.agg({"neighbours": "min"}).first()[0] >= 0


def test_medians_match(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaab"), rng.choice([0.5, rng.random()])) for _ in range(999)] + [("c", 1.0), ("c", 2.0), ("d", 7.0)]
    own = defaultdict(list)
    for key, value in rows:
        own[key].append(value)
    found = {r.key: r.value for r in group_medians(spark.createDataFrame(rows, "key string, value double"), ["key"], "value").collect()}
    assert found == pytest.approx({k: statistics.median(v) for k, v in own.items()})


def test_misplaced_points_match(spark, tables):
    areas = defaultdict(list)
    for r in geocode.bounding_box_flags(spark, tables).where("in_box").collect():
        if len(r.zip_clean) >= 5 and all(c in "0123456789" for c in r.zip_clean[:5]):
            areas[r.state, r.zip_clean[:5]].append(r)
    expected = {}
    for rows in areas.values():
        centre = statistics.median(r.lat for r in rows), statistics.median(r.lon for r in rows)
        for r in rows if len(rows) >= 5 else []:
            if apart((r.lat, r.lon), centre) > 50:
                expected[tuple(r)[:6]] = apart((r.lat, r.lon), centre)
    found = {tuple(r)[:6]: r.distance_km for r in places.misplaced_points(spark, tables).collect()}
    assert expected and found == pytest.approx(expected, abs=1e-6)


def one_typo(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) < 5 or any(c.isdigit() for c in a + b):
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(rows):
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            x, y = a[0].split(" "), b[0].split(" ")
            other = [(v, w) for v, w in zip(x, y) if v != w]
            if a[1:4] == b[1:4] and len(x) == len(y) and len(other) == 1 and one_typo(*other[0]):
                group = [group[j] if g == group[i] else g for g in group]
    members = defaultdict(list)
    for g, row in zip(group, rows):
        members[g].append(row)
    for own in members.values():
        best = min(own, key=lambda r: (-r[4], r[0]))[0]
        yield from ((*r, best, len(own)) for r in own if len(own) > 1)


def test_spelling_groups_match_all_pairs(spark):
    rng = random.Random(9)
    names = ["MAPLE", "MAPLES", "MAPE", "MAPLEE", "NAPLE", "OAK", "OAKS", "ABCDE", "ABXDE", "ABCXDE", "ABCDEE", "1STAB", "2STAB"]
    streets = {f"{rng.choice([1, 12])} {rng.choice(names)}{rng.choice(['', ' ' + rng.choice(names)])} {rng.choice(['ST', 'AVE', 'STREET', 'STRET'])}" for _ in range(220)}
    rows = [(street, rng.choice(["MIAMI", "TAMPA"]), "FL", "33101", rng.randrange(1, 4)) for street in sorted(streets)]
    found = places.spelling_groups(spark.createDataFrame(rows, "address_clean string, city string, state string, zip5 string, licenses bigint"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_groups(rows))


def test_misspelled_locations_of_the_tables(spark, tables):
    found = places.misspelled_locations(spark, tables).collect()
    assert all(r.group_size >= 2 for r in found)
