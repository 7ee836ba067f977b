"""Landing raw extract files: round trips against the landed tables and malformed rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from parlor.sources import florida as fl_source
from parlor.sources import landing


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_florida_files_round_trip(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.001/fl_extract_lines.parquet").to_pylist()
    paths = {}
    for source in ("Cosmetology", "Barbers"):
        lines = [r["line"] for r in sorted(table, key=lambda r: r["line_no"]) if r["source_file"] == source]
        paths[source] = f"{scratch}/{source}.csv"
        _write(paths[source], b"\n".join(lines) + b"\n")
    landed, skipped = landing.land_florida(spark, {**paths, "Missing": f"{scratch}/absent.csv"})
    assert skipped == ["Missing"]
    got = [tuple(r)[1:] for r in fl_source.positional(landed).orderBy("line_no").collect()]
    original = spark.read.parquet(f"{data_root}/sf0.001/fl_extract_lines.parquet")
    expected = [tuple(r)[1:] for r in fl_source.positional(original).orderBy("line_no").collect()]
    assert got == expected


def test_texas_and_permit_files(spark, scratch):
    # Made-up rows in the extract layout: a quoted comma, a Latin-1 byte, an empty
    # value, a short row and a row with one field too many.
    header = '"LICENSE TYPE","LICENSE SUBTYPE","NAME","BUSINESS NAME","BUSINESS CITY, STATE ZIP","COUNTY"\n'
    rows = [
        '"Cosmetology Operator","OP","DOE, PAT","","AUSTIN, TX 78701","TRAVIS"\n',
        '"Barber, Class A","BA","PEÑA, JO","SHOP 1","EL PASO TX79901","EL PASO"\n',
        '"Cosmetology Operator","OP","ROE, SAM"\n',
        '"Cosmetology Operator","OP","LEE, KIM","X","Y","Z","EXTRA"\n',
    ]
    _write(f"{scratch}/practitioners.csv", (header + "".join(rows)).encode("latin-1"))
    landed, report = landing.land_texas(spark, {"practitioners": f"{scratch}/practitioners.csv",
                                                "establishments": f"{scratch}/absent.csv"})
    assert report["skipped"] == ["establishments"]
    assert report["overlong_rows"] == {"practitioners": 1}
    got = [r.asDict() for r in landed.orderBy("row_no").collect()]
    assert [r["name"] for r in got] == ["DOE, PAT", "PEÑA, JO", "ROE, SAM"]
    assert got[0]["business_name"] is None or got[0]["business_name"] == ""
    assert got[1]["business_city_state_zip"] == "EL PASO TX79901" and got[1]["county"] == "EL PASO"
    assert got[2]["county"] is None and got[2]["phone"] is None
    assert [r["row_no"] for r in got] == sorted(r["row_no"] for r in got)

    _write(f"{scratch}/permits.csv", (
        "Taxpayer Number,Taxpayer Name,Outlet Address,Outlet City,Outlet Zip Code\n"
        '1,"ZEPHYR, INC",5 OAK AVE,AUSTIN,78701\n'
        "2,doe pat,PO BOX 9,,\n"
    ).encode("utf-8"))
    permits = [r.asDict() for r in landing.land_permits(spark, f"{scratch}/permits.csv").orderBy("row_no").collect()]
    assert [(p["taxpayer_name"], p["outlet_address"], p["outlet_city"]) for p in permits] == [
        ("ZEPHYR, INC", "5 OAK AVE", "AUSTIN"), ("doe pat", "PO BOX 9", None)]
