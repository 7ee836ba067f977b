"""Edge cases on small rows built here; every name, address and reply is made up for the test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from parlor.functions.geocode import batch_reply_hits, point_query, point_reply_hits
from parlor.operators.dense_ids import dense_ids
from parlor.operators.first import least_point
from parlor.operators.topk import top_k_per_group
from parlor.plans import florida, geocode, texas
from parlor.sources import florida as fl_source
from parlor.sources import texas as tx_source
from parlor.sources.geocache import REPLY_SCHEMA

TX_SCHEMA = "row_no bigint, source_file string, " + ", ".join(f"{c} string" for c in [
    "license_type", "license_subtype", "license_number", "license_expiration_date", "county", "name",
    "business_name", "business_address_line1", "business_address_line2", "business_city_state_zip",
    "business_county", "mailing_address_line1", "mailing_address_line2", "mailing_city_state_zip", "phone"])


def fl_lines(spark, texts):
    rows = [(i, "Cosmetology", t.encode("latin-1")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_no bigint, source_file string, line binary")


def fl_line(code="CL", a1="100 MAIN ST", a2="", city="MIAMI", state="FL", zip5="33101", p="C", s="A"):
    return f'05,{code},"DOE, PAT",,01/01/2000,{a1},{a2},,{city},{state},{zip5},13,X1,{p},{s},01/01/2030'


def test_florida_parse_short_long_and_latin1(spark):
    lines = fl_lines(spark, [
        "05,CL,x,y,z,5 OAK AVE,,,MIAMI,FL,02134",            # short: 11 fields
        "05,CL,x,STUDIO, LLC,z,5 OAK AVE,,,MIAMI,FL,1,2,3,C,A,9",  # 17 fields
        '05,CL,"PEÉA, JO",,z,"1 ""Q"" ST",,,NA,FL,33101.0,1,2,C,A,3',
    ])
    parsed = {r["line_no"]: r for r in fl_source.parse_extract(lines).collect()}
    assert set(parsed) == {0, 2}
    assert parsed[0]["zip"] == "02134" and parsed[0]["primary_status"] is None
    assert parsed[2]["licensee_name"] == "PEÉA, JO" and parsed[2]["line1"] == '1 "Q" ST'
    assert parsed[2]["city"] is None and parsed[2]["zip"] == "33101.0"
    rejected = fl_source.rejected_lines(lines).collect()
    assert [(r["line_no"], r["field_count"]) for r in rejected] == [(1, 17)]


def test_florida_status_rule_and_owner_total(spark):
    lines = fl_lines(spark, [
        fl_line(p="C", s="A"), fl_line(p="P", s="A"), fl_line(p="C", s="I"), fl_line(p="S", s="A"),
        fl_line(p="c", s="A"), fl_line(p="", s="A"),
        fl_line(code="OR", a1="9 ELM LN"),
        fl_line(code="CL", a1="7 PINE RD", city=""),
    ])
    gold = {r["address_clean"]: r for r in florida.gold_from_lines(lines).collect()}
    assert gold["100 MAIN ST"]["count_cosmetologist"] == 2
    assert gold["9 ELM LN"]["count_owner"] == 1 and gold["9 ELM LN"]["total_licenses"] == 0
    assert "7 PINE RD" not in gold
    audit = florida.audit(lines).first()
    assert (audit["removed_status"], audit["removed_locality"], audit["kept_licenses"]) == (4, 1, 3)


def test_florida_flags(spark):
    lines = fl_lines(spark, [fl_line(code=c) for c in ["BB", "bb", "BBX", "XPROV", " BB"]] + ["05,,x"])
    flags = {r["line_no"]: r for r in florida.license_stages(fl_source.parse_extract(lines)).collect()}
    assert flags[0]["is_barber"] == 1
    assert all(flags[i]["is_barber"] == 0 for i in (1, 2, 4, 5))
    assert flags[3]["is_school"] == 1 and flags[5]["is_school"] == 0


def tx_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {k.split(" ")[0]: None for k in TX_SCHEMA.split(", ")}
        base.update(row_no=i, source_file="practitioners")
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, TX_SCHEMA)


def test_texas_choice_locality_and_recovery(spark):
    rows = tx_rows(spark, [
        dict(source_file="barber_schools", business_name="SHOP 7", business_address_line1="1 SCHOOL RD",
             business_city_state_zip="AUSTIN, TX 78701-1234", license_type="School", license_subtype="BC"),
        dict(source_file="establishments", business_name="SHOP 7", business_address_line1="2 SHOP RD",
             business_city_state_zip="DALLAS, TX 75001", license_type="Cosmetology Salon", license_subtype="CS"),
        dict(name="DOE, PAT", business_name="SHOP 7", mailing_address_line1="PO BOX 9",
             mailing_city_state_zip="WACO TX 76701", license_type="Cosmetology Operator", license_subtype="OP"),
        dict(name="ROE, SAM", business_address_line1="", mailing_address_line1="PO BOX 3",
             license_type="Barber, Class A", license_subtype="BA"),
        dict(name="ROE, ANN", business_address_line1="5 OAK AVE", mailing_address_line2="APT 2",
             business_city_state_zip="TX 78701", license_type="Barber Establishment", license_subtype="bs"),
        dict(name=None, business_name=None, license_type="Cosmetology Operator", license_subtype="OP"),
        dict(name="LEE, KIM", mailing_address_line1="PO BOX 4", mailing_city_state_zip="Austin, tx 78701",
             license_type="Cosmetology Operator", license_subtype="OP"),
    ])
    permits = spark.createDataFrame(
        [(0, "roe sam", "77 PERMIT WAY", "HOUSTON", "77001"), (1, "LEE KIM", "PO BOX 1", "HOUSTON", "77002"),
         (2, "LEE KIM", "8 LATER ST", "HOUSTON", "77003"), (3, "DOE, PAT", "9 COMMA ST", "HOUSTON", "77004")],
        "row_no bigint, taxpayer_name string, outlet_address string, outlet_city string, outlet_zip_code string",
    )
    addressed = texas.with_addresses(tx_source.scan_sources(rows))
    choice = {r["row_no"]: r for r in addressed.collect()}
    assert (choice[4]["a1"], choice[4]["a2"]) == ("5 OAK AVE", "APT 2")
    assert (choice[0]["own_city"], choice[0]["own_zip"]) == ("AUSTIN", "78701")
    assert (choice[2]["own_city"], choice[2]["own_zip"]) == ("WACO", "76701")
    assert (choice[4]["own_city"], choice[4]["own_zip"]) == ("", "78701")
    assert choice[6]["own_city"] is None and choice[6]["own_zip"] is None
    rec = {r["row_no"]: r for r in texas.recover_addresses(addressed, texas.shop_donors(addressed), texas.permit_lookup(permits)).collect()}
    assert rec[2]["address_source"] == "shop" and rec[2]["address_clean"] == "1 SCHOOL RD"
    assert rec[3]["address_source"] == "permit" and rec[3]["address_clean"] == "77 PERMIT WAY"
    assert rec[5]["address_source"] is None
    assert rec[6]["address_source"] is None
    assert len(rec) == 7
    resolved = {r["row_no"]: r for r in texas.resolve_locality(texas.recover_addresses(
        addressed, texas.shop_donors(addressed), texas.permit_lookup(permits))).collect()}
    assert (resolved[2]["city_clean"], resolved[2]["zip_clean"]) == ("WACO", "76701")
    assert (resolved[3]["city_clean"], resolved[3]["zip_clean"]) == ("HOUSTON", "77001")
    gold = {r["address_clean"]: r for r in texas.rollup(texas.resolve_locality(texas.recover_addresses(
        addressed, texas.shop_donors(addressed), texas.permit_lookup(permits)))).collect()}
    assert gold["5 OAK AVE APT 2"]["count_salon"] == 1 and gold["5 OAK AVE APT 2"]["count_barbershop"] == 1
    assert gold["5 OAK AVE APT 2"]["total_licenses"] == 2


def replies(spark, rows):
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_batch_and_point_replies(spark):
    t = datetime.datetime(2026, 1, 1)
    body = "\n".join([
        '"1","A","Match","Exact","A","-80.19,25.77","9","L"',
        '"2","B","No_Match"',
        '"3","C","Tie"',
        '"4","D","Match","Exact","D","-80.1,25.7,3","9","L"',
        '"5","E","Match","Exact","E","-80.1,abc","9","L"',
        '<html>oops</html>',
        '"6","F","Match","Non_Exact","F","-81.5,26.5","9","R"',
    ])
    batch = batch_reply_hits(replies(spark, [(0, "batch", 1, None, 200, body, t), (0, "batch", 1, None, 200, body, t)]))
    assert sorted((r["request_id"], r["lat"], r["lon"]) for r in batch.collect()) == [
        (1, 25.77, -80.19), (1, 25.77, -80.19), (6, 26.5, -81.5), (6, 26.5, -81.5)]
    assert geocode.one_hit_per_request(batch).count() == 2
    points = point_reply_hits(replies(spark, [
        (1, "point", None, 10, 200, '{"features":[{"center":[-80.5,25.5]},{"center":[0,0]}]}', t),
        (1, "point", None, 11, 200, '{"features":[]}', t),
        (1, "point", None, 12, 429, "Too Many Requests", t),
        (1, "point", None, 13, 200, '{"features":[{"center":[-80.5,0]}]}', t),
        (1, "point", None, 14, 200, "not json", t),
    ]))
    assert [(r["request_id"], r["lat"], r["lon"]) for r in points.collect()] == [(10, 25.5, -80.5)]


def test_request_ids_chunks_and_route(spark, monkeypatch):
    keys = spark.range(5001).select(
        F.concat(F.col("id").cast("string"), F.lit(" MAIN ST")).alias("address_clean"),
        F.lit("MIAMI").alias("city_clean"), F.lit("FL").alias("state"), F.lit("33101").alias("zip_clean"))
    numbered = geocode.number_requests(keys)
    ids = sorted(r["request_id"] for r in numbered.collect())
    assert ids == list(range(5001))
    chunks = {r["chunk_no"]: r["n"] for r in numbered.groupBy("chunk_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert chunks == {1: 5000, 2: 1}
    monkeypatch.setattr(geocode, "KEYS_PER_BUCKET", 10)  # many keys are numbered in more buckets
    assert sorted(r["request_id"] for r in geocode.number_requests(keys).collect()) == ids
    route = {r["state"]: r["route"] for r in geocode.route(keys.limit(3000), True).collect()}
    assert route == {"FL": "point", "TX": "none"}
    assert {r["route"] for r in geocode.route(keys.limit(3001), True).where("state = 'FL'").collect()} == {"batch"}
    assert {r["route"] for r in geocode.route(keys.limit(1), False).where("state = 'FL'").collect()} == {"batch"}


def test_dense_ids_per_group_with_hot_group(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("g"),
                                   F.col("id"))
    out = dense_ids(df, "g", ["id"], 16, "rid")
    hot = sorted(r["rid"] for r in out.where("g = 'HOT'").collect())
    assert hot == list(range(len(hot)))
    assert out.where("g != 'HOT'").agg(F.max("rid")).first()[0] == 0


def test_top_k_matches_global_sort(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7919) % 101).alias("v"), "id")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, ["id"], buckets=7)
    rows = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    local = sorted(df.collect(), key=lambda r: (r["g"], -r["v"], r["id"]))
    expected = []
    for g in (0, 1):
        part = [r for r in local if r["g"] == g][:5]
        expected += [(g, i + 1, r["id"]) for i, r in enumerate(part)]
    assert rows == sorted(expected)


def test_point_query_encoding(spark):
    df = spark.createDataFrame([("5 OAK AVE #2", "SAN JOSÉ", "TX", "78701")], "a string, c string, s string, z string")
    q = df.select(point_query(F.col("a"), F.col("c"), F.col("s"), F.col("z"))).first()[0]
    assert q == "5%20OAK%20AVE%20%232%2C%20SAN%20JOS%C3%89%2C%20TX%2078701"


def test_exports_box_dedup_and_national_fill(spark):
    gold_fl = spark.createDataFrame(
        [("1 A ST", "MIAMI", "FL", "33101.0", 1, 1, 0, 0, 0, 0, 0, "Commercial"),
         ("2 B ST", "MIAMI", "FL", "33101", 1, 1, 0, 0, 0, 0, 0, "Commercial")],
        "address_clean string, city_clean string, state string, zip_clean string, total_licenses bigint, "
        "count_barber bigint, count_cosmetologist bigint, count_salon bigint, count_barbershop bigint, "
        "count_owner bigint, count_school bigint, address_type string")
    cache = spark.createDataFrame(
        [("1 A ST", "MIAMI", "FL", "33101", 24.3, -87.7), ("1 A ST", "MIAMI", "FL", "33101", 25.0, -80.0),
         ("2 B ST", "MIAMI", "FL", "33101", 24.29, -80.0)],
        "address_clean string, city_clean string, state string, zip_clean string, lat double, lon double")
    points = least_point(cache, ["address_clean", "city_clean", "state", "zip_clean"])
    exported = geocode.state_export(gold_fl, points, "FL").collect()
    assert [(r["address_clean"], r["zip_clean"], r["lat"]) for r in exported] == [("1 A ST", "33101", 24.3)]
    national = geocode.national(geocode.state_export(gold_fl, points, "FL"), None).collect()
    assert national[0]["count_booth"] == 0 and isinstance(national[0]["count_booth"], int)
