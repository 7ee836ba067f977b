"""Daily extracts over time, against loops over days and licenses."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from parlor.plans import history
from tests import model
from tests.test_files import plain_records

FIELDS = {"license_type": 1, "primary_status": 13, "secondary_status": 14, "city": 8, "state": 9, "zip": 10}
LINES = "line_id bigint, run_date date, source_file string, line binary"


def made_up_lines(seed=3, days=9, licenses=40):
    rng = random.Random(seed)
    lines, n = [], 0
    state = {i: ["CL", "C", "A", "MIAMI", f"{i} OAK AVE"] for i in range(licenses)}
    for day in range(days):
        for source in ("Barbers", "Cosmetology"):
            if rng.random() < 0.2:
                continue
            broken = rng.random() < 0.25
            for i, own in state.items():
                if rng.random() < 0.1:
                    own[rng.randrange(5)] = rng.choice(["CL", "C", "S", "A", "I", "TAMPA", "9 ELM LN", ""])
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2]) if not broken else rng.randrange(2)):
                    kind, primary, secondary, city, street = own
                    text = f'05,{kind},"DOE, {i}",,,{street},,,{city},FL,33101,,{"" if i == 7 else i},{primary},{secondary},'
                    n += 1
                    lines.append((n, dt.date(2026, 3, 1 + day * 2), source, (text + ",x" * (i == 8)).encode()))
    return lines


def plain_days(lines):
    """Per source: its run dates, and per date the last row of each license."""
    days = defaultdict(lambda: defaultdict(dict))
    for _, date, source, line in sorted(lines):
        found = plain_records(line.decode("latin-1"))
        days[source][date]
        record = found[0] if found else []
        values = [None if v in model.MISSING else v for v in record] + [None] * 16
        if len(record) <= 16 and values[12]:
            row = {name: values[i] for name, i in FIELDS.items()}
            days[source][date][values[12]] = row | {"address_clean": model.clean(model.join_lines(values[5], values[6]))}
    return days


def active(row):
    return bool(row) and row["primary_status"] in ("C", "P") and row["secondary_status"] == "A"


def plain_history(days):
    for source, by_date in days.items():
        dates = sorted(by_date)
        for number in {n for rows in by_date.values() for n in rows}:
            begun = None
            for i, date in enumerate([*dates, None]):
                now = by_date[date].get(number) if date else None
                if begun and (date is None or now != begun[1]):
                    yield source, number, begun[0], date, *(begun[1][c] for c in history.TRACKED)
                    begun = None
                begun = begun or (now and (date, now))


def plain_changes(days):
    place = lambda r: tuple(r[c] for c in history.PLACE)
    for source, by_date in days.items():
        dates = sorted(by_date)
        for old, new in zip(dates, dates[1:]):
            for number in {*by_date[old], *by_date[new]}:
                a, b = by_date[old].get(number), by_date[new].get(number)
                if active(b) and not active(a):
                    yield new, source, number, "new", None, b["address_clean"]
                elif active(a) and not active(b):
                    yield new, source, number, "lapsed", a["address_clean"], None
                elif active(a) and active(b) and place(a) != place(b):
                    yield new, source, number, "moved", a["address_clean"], b["address_clean"]


def plain_gate(days, most=3):
    for source, by_date in days.items():
        base = None
        for date in sorted({d for own in days.values() for d in own}):
            if date not in by_date:
                yield source, date, base, 0, None, "missing"
                continue
            now = {n for n, r in by_date[date].items() if active(r)}
            before = {n for n, r in by_date[base].items() if active(r)} if base else set()
            lost = len(before - now) if base else None
            bad = not now or (base and 100 * lost > most * len(before) * (date - base).days)
            yield source, date, base, len(now), lost, "rejected" if bad else "accepted"
            base = base if bad else date


@pytest.fixture(params=["made up", "tables"])
def lines(request, spark, tables):
    if request.param == "tables":
        return history.daily_lines(spark, tables)
    return spark.createDataFrame(made_up_lines(), LINES)


def test_matches_plain_versions(lines):
    days = plain_days([(r.line_id, r.run_date, r.source_file, bytes(r.line)) for r in lines.collect()])
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(history.history(lines)) == Counter(plain_history(days))
    assert rows(history.changes(lines)) == Counter(plain_changes(days))
    for most in (3, 0.5):
        assert rows(history.gate(lines, most)) == Counter(plain_gate(days, most))


def test_adding_days_equals_a_rebuild(spark, scratch):
    lines = spark.createDataFrame(made_up_lines(5, days=5), LINES)
    table = history.HistoryTable(spark, scratch)
    dates = sorted(r.run_date for r in lines.select("run_date").distinct().collect())
    for date in [*dates, dates[-1]]:  # the last one again
        table.add(lines, str(date))
    assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, history.history(lines).collect()))


def test_last_accepted_lines_stay(spark):
    lines = spark.createDataFrame(made_up_lines(), LINES)
    last = max(r.run_date for r in lines.select("run_date").distinct().collect())
    best = {r.source_file: r.run_date for r in history.gate(lines).where("verdict = 'accepted'").orderBy("run_date").collect()}
    found = {(r.source_file, r.run_date) for r in history.accepted_lines(lines, str(last)).collect()}
    assert found == set(best.items())


def test_no_lines(spark):
    nothing = spark.createDataFrame([], LINES)
    assert [f(nothing).count() for f in (history.history, history.changes, history.gate)] == [0, 0, 0]
