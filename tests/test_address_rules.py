"""Address rules: edge cases, and the Spark expressions against the model on random input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parlor.functions.address import (
    address_type,
    clean_address,
    join_lines,
    parse_scrubbed,
    reject_reason,
    scrub,
    standardize_scrubbed,
)
from tests import model

WORDS = ["N", "S", "E", "W", "NE", "SW", "NEW", "MAIN", "ST", "OAK", "AVE", "APT", "UNIT", "STE", "SUITE",
         "LOT", "TRLR", "BLDG", "RM", "#4", "#", "4", "100", "12B", "1ST", "B", "-", "APTX", "SOUTH"]


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=7).map(lambda ws: " ".join(ws)), min_size=1, max_size=60),
       st.sampled_from(["", " ", "  "]))
def test_standardize_matches_model(spark, texts, pad):
    texts = [pad + t.replace(" ", " " + pad) for t in texts]
    assert _run(spark, texts, standardize_scrubbed) == [model.standardize(t) for t in texts]


def test_standardize_examples(spark):
    cases = {
        "100 N MAIN ST APT 4": "100 MAIN ST APT 4",
        "100 S MAIN ST": "100 MAIN ST",
        "100 N ST": "100 ST",
        "100 N": "100 N",
        "100 N S": "100 N S",
        "100 N E S": "100 E",
        "100 MAIN ST NW STE 200 REAR": "100 MAIN ST STE 200",
        "5 OAK AVE #12 X": "5 OAK AVE #12",
        "5 OAK AVE APT": "5 OAK AVE APT",
        "12 12 PEA ST": "12 12 PEA ST",
        "PO BOX 12": "PO BOX 12",
        "": "",
        "  7   ELM  LN ": "7 ELM LN",
    }
    assert _run(spark, list(cases), standardize_scrubbed) == list(cases.values())


def test_reject_scrub_and_clean(spark):
    # Made-up addresses covering the rejection and scrubbing rules.
    raws = ["", "AB", "po box 12", "P.O. Box 12", "12 1/2 Peña St.", "...", "100 N. Main St., Apt 4", "  PO BOX 1"]
    assert _run(spark, raws, reject_reason) == [model.reject(r) for r in raws]
    assert _run(spark, raws, scrub) == [model.scrub(r) for r in raws]
    assert _run(spark, raws, clean_address) == [model.clean(r) for r in raws]
    assert _run(spark, ["12 1/2 Peña St.", "..."], scrub) == ["12 12 PEA ST", ""]
    assert _run(spark, ["100 N. Main St., Apt 4"], clean_address) == ["100 MAIN ST APT 4"]


def test_join_lines(spark):
    df = spark.createDataFrame([(None, None), ("5 OAK AVE", None), (None, "APT 2"), (" 5 OAK ", " STE 1 ")], "a string, b string")
    got = [r[0] for r in df.select(join_lines(F.col("a"), F.col("b"))).collect()]
    assert got == ["", "5 OAK AVE", "APT 2", "5 OAK   STE 1"]


def test_address_type(spark):
    df = spark.createDataFrame(
        [(1, "5 CHARLOTTE RD"), (2, "5 OAK AVE APT 1"), (1, "5 OAK AVE APARTMENT 1"), (0, "9 UNITED WAY"), (1, "5 ELM #4")],
        "t bigint, a string",
    )
    got = [r[0] for r in df.select(address_type(F.col("t"), F.col("a"))).collect()]
    assert got == ["Residential", "Commercial", "Commercial", "Residential", "Commercial"]


def test_parse_labels(spark):
    df = spark.createDataFrame([("100 N MAIN ST SW APT 4",), ("MAIN ST",), ("7 ELM #2",)], "s string")
    rows = df.select(parse_scrubbed(F.col("s")).alias("p")).select("p.*").collect()
    assert rows[0].asDict() == {"address_number": "100", "pre_directional": "N", "street_name": "MAIN",
                                "street_suffix": "ST", "post_directional": "SW", "unit_type": "APT", "unit_id": "4"}
    assert rows[1]["address_number"] is None and rows[1]["street_name"] == "MAIN ST"
    assert rows[2]["unit_type"] is None and rows[2]["unit_id"] == "#2" and rows[2]["street_name"] == "ELM"


# Made-up addresses: number, directional, street name, suffix, directional, unit type, unit id.
LABELLED = {
    "1200 W OAK AVE": ("1200", "W", "OAK", "AVE", None, None, None),
    "77 MARTIN LUTHER KING BLVD": ("77", None, "MARTIN LUTHER KING", "BLVD", None, None, None),
    "4501 NW 7TH ST STE 210": ("4501", "NW", "7TH", "ST", None, "STE", "210"),
    "9 ELM CT UNIT B": ("9", None, "ELM", "CT", None, "UNIT", "B"),
    "310 PINE RD E": ("310", None, "PINE", "RD", "E", None, None),
    "12B N LAKE DR #4": ("12B", "N", "LAKE", "DR", None, None, "#4"),
    "500 BROADWAY": ("500", None, "BROADWAY", None, None, None, None),
    "500 BROADWAY APT 3": ("500", None, "BROADWAY", None, None, "APT", "3"),
    "8 AVE": ("8", None, "AVE", None, None, None, None),
    "8 N": ("8", None, "N", None, None, None, None),
    "100 S ST": ("100", "S", "ST", None, None, None, None),
    "15  GRAND   PKWY": ("15", None, "GRAND", "PKWY", None, None, None),
    "6 ST JOHNS LN": ("6", None, "ST JOHNS", "LN", None, None, None),
    "22 CEDAR ST SUITE": ("22", None, "CEDAR", "ST", None, "SUITE", None),
    "SUNSET MALL KIOSK 3": (None, None, "SUNSET MALL KIOSK 3", None, None, None, None),
    "42": ("42", None, None, None, None, None, None),
    "": (None,) * 7,
}


def test_parse_matches_labelled_list(spark):
    found = _run(spark, list(LABELLED), parse_scrubbed)
    assert {text: tuple(labels) for text, labels in zip(LABELLED, found)} == LABELLED
