"""Geocoder request text and reply parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.exchange import finite, reply_points

POINT_REPLY_SCHEMA = "struct<features: array<struct<center: array<double>>>>"


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text, keeping A-Z, a-z, 0-9 and '_.-~/' (space is %20)."""
    encoded = F.url_encode(text)
    for plain, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(plain), F.lit(wanted))
    return encoded


def point_query(address: Column, city: Column, state: Column, zip5: Column) -> Column:
    """Search text '{address}, {city}, {state} {zip}' percent-encoded."""
    text = F.concat(
        F.coalesce(address, F.lit("")), F.lit(", "),
        F.coalesce(city, F.lit("")), F.lit(", "),
        F.coalesce(state, F.lit("")), F.lit(" "),
        F.coalesce(zip5, F.lit("")),
    )
    return percent_encode(text)


def batch_reply_hits(replies: DataFrame) -> DataFrame:
    """Hits of batch replies: one row per matched line with request_id, run_id, lat, lon.

    Lines that don't match or can't be read drop alone; the rest of the reply is kept.
    """
    batch = replies.where(F.col("provider") == "batch")
    return batch.select("run_id", F.inline(reply_points(F.col("body")))).select("request_id", "run_id", "lat", "lon")


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def point_reply_hits(replies: DataFrame) -> DataFrame:
    """Hits of single-address replies: status 200 and a first feature whose center is
    [lon, lat] with a non-zero latitude."""
    whole = F.col("body").rlike(r"\}\s*$")  # the parser itself accepts text after the object
    parsed = replies.where((F.col("provider") == "point") & (F.col("http_status") == 200) & whole).select(
        "request_id",
        "run_id",
        F.from_json(F.col("body"), POINT_REPLY_SCHEMA, STRICT_JSON).alias("reply"),
    )
    center = F.get(F.col("reply.features"), 0).getField("center")
    lon = F.get(center, 0)
    lat = F.get(center, 1)
    return parsed.select("request_id", "run_id", lat.alias("lat"), lon.alias("lon")).where(
        F.col("request_id").isNotNull()
        & finite(F.col("lat"))
        & finite(F.col("lon"))
        & (F.col("lat") != 0)
    )


def in_box(lat: Column, lon: Column, state: Column, boxes: dict) -> Column:
    """True inside the state's inclusive box, false outside, null for other states."""
    expr = None
    for code, box in boxes.items():
        inside = lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)
        inside = F.coalesce(inside, F.lit(False))
        expr = F.when(state == code, inside) if expr is None else expr.when(state == code, inside)
    return expr
