"""Whole CSV files to records, against a parser that reads one character at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from parlor.plans import files as plans
from parlor.sources import landing
from tests import model

WANTED = {"texas": list(landing.TEXAS_HEADERS), "permits": list(landing.PERMIT_HEADERS)}


def plain_records(text: str):
    """Records as lists of values, or None if a quote is never closed."""
    records, record, value, state, raw = [], [], "", "start", ""
    for c in [*text, None]:
        if state == "quoted" and c is not None:
            raw += c
            if c == '"':
                state = "closed"
            else:
                value += c
            continue
        if state == "quoted":
            return None
        if state == "closed" and c == '"':
            value, state, raw = value + c, "quoted", raw + c
        elif state == "start" and c == '"':
            state, raw = "quoted", raw + c
        elif c == ",":
            record, value, state, raw = [*record, value], "", "start", raw + c
        elif c is None or c in "\r\n":
            if raw.strip():
                records.append([*record, value])
            record, value, state, raw = [], "", "start", ""
        else:
            value, state, raw = value + c, "plain", raw + c
    return records


def plain_landing(files):
    for file_no, dataset, source, content in files:
        records = plain_records(content.decode("utf-8" if dataset == "permits" else "latin-1"))
        if not records:
            continue
        header = list(range(16)) if dataset == "florida" else records.pop(0)
        for number, record in enumerate(records, start=1):
            if len(record) > len(header):
                continue
            own = [None if v in model.MISSING else v for v in record] + [None] * (len(header) - len(record))
            named = dict(reversed(list(zip(header, own))))
            yield file_no, number, dataset, source, tuple(named.get(n) for n in WANTED.get(dataset, header))


def landed(df):
    return Counter((r.file_no, r.record_no, r.dataset, r.source_file, tuple(r["values"])) for r in df.collect())


def test_landed_tables_match(spark, tables):
    files = [(r["file_no"], r["dataset"], r["source_file"], r["content"]) for r in model.load(tables, "raw_files")]
    assert landed(plans.raw_file_landing(spark, tables)) == Counter(plain_landing(files))


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_files(spark, monkeypatch, seed):
    monkeypatch.setattr(landing, "RUN_RECORDS", 3)
    rng = random.Random(seed)
    pieces = ['"', '""', ",", ",", "\n", "\r\n", "\r", " ", "a", "é", "NA", '"x, y"', '"two\nlines"', "NAME", "Outlet City"]
    files = [(i, rng.choice(["florida", "texas", "permits"]), "x", "".join(rng.choices(pieces, k=rng.randrange(70)))) for i in range(300)]
    files += [(900, "texas", "x", "NAME,BUSINESS NAME\n" + "A,B\n" * 50), (901, "florida", "x", ""), (902, "florida", "x", " \n \r\n "), (903, "permits", "x", "Taxpayer Name")]
    coded = [(i, d, s, text.encode("utf-8" if d == "permits" else "latin-1")) for i, d, s, text in files]
    table = spark.createDataFrame(coded, landing.FILES_SCHEMA)
    records = landing.parse_files(table)
    assert landed(landing.fitting(records)) == Counter(plain_landing(coded))
    report = {r.file_no: r for r in landing.file_report(table, records).collect()}
    for file_no, dataset, _, text in files:
        found = plain_records(text)
        assert report[file_no].readable == (found is not None)
        assert report[file_no].records == max(0, len(found or []) - (dataset != "florida"))


def test_long_values_and_many_records(spark):
    text = '"' + "x\n" * 200_000 + '",b\n' + "a,b\n" * 100_000
    found = landing.parse_files(spark.createDataFrame([(1, "florida", "x", text.encode())], landing.FILES_SCHEMA))
    assert found.count() == 100_001


def test_locations_from_files(spark, tables, data_root):
    """The same records landed as tables give the same locations; header order and cuts between records don't matter."""
    found = plans.location_refresh_from_files(spark, tables)
    rows = Counter(tuple(r) for r in found.collect())
    assert rows and found.columns[:5] == ["dataset", *model.KEY]
    files = spark.read.parquet(f"{tables}/raw_files.parquet").collect()
    cut = []
    for r in files:
        lines = r.content.split(b"\n")
        middle = len(lines) // 2
        parts = [lines[:middle], lines[middle:]] if b'"' not in b"\n".join(lines[:middle]) and middle > 1 else [lines]
        head = [] if r.dataset == "florida" else lines[:1]
        cut += [(2 * r.file_no + i, r.dataset, r.source_file, bytearray(b"\n".join(head * i + part))) for i, part in enumerate(parts)]
    again = plans.locations(landing.parse_files(spark.createDataFrame(cut, landing.FILES_SCHEMA)))
    assert Counter(tuple(r) for r in again.collect()) == rows


def test_no_license_file_is_an_error(spark):
    files = spark.createDataFrame([(1, "texas", "x", b'NAME\n"never closed'), (2, "permits", "p", b"Taxpayer Name\nA")], landing.FILES_SCHEMA)
    with pytest.raises(RuntimeError):
        landing.check_licenses(landing.file_report(files, landing.parse_files(files)))
