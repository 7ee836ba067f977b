"""Batch geocoding calls: what a payload asked and what its reply answered, matched inside a row.

Request ids mean something only within their own payload, so payload and reply of a call are
turned into maps by id and merged there. Nothing is exploded or shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlor.functions.address import let
from parlor.functions.csv import split_record
from parlor.functions.records import split_records
from parlor.profiles import KEY


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def reply_points(body: Column) -> Column:
    """Hits of a batch reply: an array of (request_id, lat, lon), one for each matched line.

    A line is a hit when its first field is an integer, its third is exactly 'Match' and its
    sixth splits on commas into exactly two finite numbers, longitude first. Other lines drop
    alone. Each line and each pair of coordinates is split once.
    """

    def point(fields: Column, parts: Column) -> Column:
        number = lambda text, kind: text.try_cast(kind)
        sound = (F.get(fields, 2) == "Match") & (F.size(parts) == 2)
        return F.when(
            sound,
            F.struct(
                number(F.get(fields, 0), "bigint").alias("request_id"), number(F.get(parts, 1), "double").alias("lat"), number(F.get(parts, 0), "double").alias("lon")
            ),
        )

    line = lambda text: let(split_record(text), lambda f: let(F.split(F.get(f, 5), ",", -1), lambda c: point(f, c)))
    usable = lambda p: p.isNotNull() & p["request_id"].isNotNull() & finite(p["lat"]) & finite(p["lon"])
    return F.filter(F.transform(F.split(body, "\r?\n"), line), lambda p: F.coalesce(usable(p), F.lit(False)))


def _by_id(entries: Column, name: str) -> Column:
    """A map from the id of each (id, value) to all values that carry it, in order."""

    def grouped(rows: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: (i == 0) | (F.get(rows, i - 1)[name] != F.get(rows, i)[name]))
        return let(
            begins,
            lambda starts: F.map_from_entries(
                F.transform(
                    starts, lambda i, j: F.struct(F.get(rows, i)[name], F.slice(rows, i + 1, F.coalesce(F.get(starts, j + 1), F.size(rows)) - i))
                )
            ),
        )

    return let(F.array_sort(entries), lambda rows: F.when(F.size(rows) > 0, grouped(rows)))


def payload_records(payload: Column) -> Column:
    """Map from request id to the payload's records with it: structs of request_id and the key columns.

    Records without exactly five values or an integer id don't count; an empty map is null.
    """

    def record(fields: Column) -> Column:
        values = [F.get(fields, i + 1).alias(c) for i, c in enumerate(KEY)]
        return F.when(F.size(fields) == 5, F.struct(F.get(fields, 0).try_cast("bigint").alias("request_id"), *values))

    rows = F.transform(split_records(payload), lambda text: let(split_record(text), record))
    return _by_id(F.filter(rows, lambda r: F.coalesce(r["request_id"].isNotNull(), F.lit(False))), "request_id")


def answered_records(payload: Column, body: Column) -> Column:
    """Array of the payload's records that the reply found, each with its least point (lat, then lon)."""
    merged = F.map_zip_with(
        payload_records(payload), _by_id(reply_points(body), "request_id"), lambda request_id, records, points: F.struct(records.alias("records"), F.get(points, 0).alias("point"))
    )
    both = F.filter(F.map_values(merged), lambda m: m["records"].isNotNull() & m["point"].isNotNull())
    placed = lambda m: F.transform(m["records"], lambda r: F.struct(*[r[c].alias(c) for c in KEY], m["point"]["lat"].alias("lat"), m["point"]["lon"].alias("lon")))
    return F.flatten(F.transform(both, placed))


def moved_ids(before: Column, payload: Column) -> Column:
    """How many ids stand for another record than in the payload before; ids that repeat don't count."""
    merged = F.map_zip_with(
        payload_records(before), payload_records(payload), lambda request_id, old, new: (F.size(old) == 1) & (F.size(new) == 1) & (F.get(old, 0) != F.get(new, 0))
    )
    return F.coalesce(F.size(F.filter(F.map_values(merged), lambda m: F.coalesce(m, F.lit(False)))), F.lit(0)).cast("bigint")
