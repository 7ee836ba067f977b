"""Request senders with in-process fake services; every reply here is made up for the test."""

from __future__ import annotations

import json
import urllib.parse

from pyspark.sql import functions as F

from parlor.plans import geocode, geocoder
from parlor.profiles import KEY


def _keys(spark, n):
    return spark.range(n).select(
        F.concat(F.col("id").cast("string"), F.lit(" OAK AVE, REAR")).alias("address_clean"),
        F.lit("MIAMI").alias("city_clean"), F.lit("FL").alias("state"), F.lit("33101").alias("zip_clean"))


def fake_batch(payload: str):
    """Answer every line with a match placed by its request id; id 3 fails to match."""
    import csv

    out = []
    for line in csv.reader(payload.splitlines()):
        rid = line[0]
        if rid == "3":
            out.append(f'"{rid}","x","No_Match"')
        else:
            out.append(f'"{rid}","x","Match","Exact","x","-80.{rid},25.{rid}","1","L"')
    return 200, "\n".join(out)


def fake_point(query: str):
    """A JSON reply whose center encodes the key's number; one key gets a rate limit."""
    text = urllib.parse.unquote(query)
    number = int(text.split(" ")[0])
    if number == 2:
        return 429, "Too Many Requests"
    return 200, json.dumps({"features": [{"center": [-80.0 - number / 100, 25.0 + number / 100]}]})


def test_batch_round_trip(spark):
    numbered = geocode.number_requests(_keys(spark, 12), chunk_size=5)
    payloads = geocode.request_payloads(numbered)
    replies = geocoder.send_batch_chunks(payloads, fake_batch, run_id=7, parallelism=3).cache()
    assert replies.count() == 3
    requests = geocoder.request_rows(numbered, 7, "batch")
    hits = {r["request_id"]: (r["lat"], r["lon"]) for r in geocode.hits_with_keys(requests, replies).collect()}
    assert set(hits) == set(range(12)) - {3}
    assert hits[10] == (25.10, -80.10)


def test_point_round_trip_and_failures(spark):
    numbered = geocode.number_requests(_keys(spark, 6))

    def flaky(query):
        if query.startswith("4%20"):
            raise TimeoutError("no answer")
        return fake_point(query)

    replies = geocoder.send_point_queries(numbered, flaky, run_id=8, parallelism=2).cache()
    statuses = {r["request_id"]: r["http_status"] for r in replies.join(
        numbered.select("request_id", *KEY), "request_id").collect()}
    assert len(statuses) == 6
    requests = geocoder.request_rows(numbered, 8, "point")
    hits = geocode.hits_with_keys(requests, replies)
    numbers = {int(r["address_clean"].split(" ")[0]) for r in hits.collect()}
    assert numbers == {0, 1, 3, 5}
