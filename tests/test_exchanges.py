"""Archived batch calls, against loops over calls."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections import Counter, defaultdict

import pytest

from parlor.plans import exchanges
from tests import model

CALLS = (
    "exchange_no bigint, run_id bigint, state string, chunk_no int, sent_at timestamp, payload string, http_status int, body string, received_at timestamp"
)


def records(payload):
    found = defaultdict(list)
    for row in csv.reader(io.StringIO(payload)):
        if len(row) == 5 and model._int(row[0]) is not None:
            found[model._int(row[0])].append(tuple(row[1:]))
    return found


def plain_cache(calls):
    points = {}
    for call in calls:
        asked = records(call["payload"])
        for line in (call["body"] or "").split("\n"):
            row = next(csv.reader([line.rstrip("\r")]), [])
            pair = row[5].split(",") if len(row) > 5 and row[2] == "Match" else []
            lon, lat = map(model._finite, pair) if len(pair) == 2 else (None, None)
            if model._int(row[0] if row else "") is None or lat is None or lon is None:
                continue
            for key in asked.get(model._int(row[0]), []):
                key = tuple(model.drop_zero(v) for v in key)
                points[key] = min(points.get(key, (lat, lon)), (lat, lon))
    return Counter((*key, *point) for key, point in points.items())


def plain_resends(calls):
    chunks = defaultdict(list)
    for call in sorted(calls, key=lambda c: (c["sent_at"], c["exchange_no"])):
        chunk = (call["run_id"], call["state"], call["chunk_no"])
        earlier = chunks[chunk]
        if earlier:
            same = [all(call[c] == e[c] for c in ("sent_at", "payload", "http_status", "body", "received_at")) for e in earlier]
            kind = "copy" if any(same) else "retry" if any(call["payload"] == e["payload"] for e in earlier) else "changed"
            old, new = records(earlier[-1]["payload"]), records(call["payload"])
            moved = sum(len(old[i]) == len(new[i]) == 1 and old[i] != new[i] for i in {*old} & {*new})
            yield call["exchange_no"], *chunk, kind, moved
        earlier.append(call)


def made_up_calls(n=200):
    rng = random.Random(6)
    calls = []
    for i in range(n):
        if calls and rng.random() < 0.3:
            old = rng.choice(calls)
            calls.append({**old, "exchange_no": i} if rng.random() < 0.5 else {**old, "exchange_no": i, "sent_at": old["sent_at"] + dt.timedelta(hours=1), "body": None})
            continue
        keys = [(f"{rng.randrange(9)} OAK AVE", rng.choice(["MIAMI", "", 'A "B", C']), "FL", rng.choice(["33101", "33101.0"])) for _ in range(rng.randrange(6))]
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerows([rng.choice([k, k, k, 0, "x"]), *key] for k, key in enumerate(keys))
        out.write(rng.choice(["", "7,too,short\n"]))
        lines = [f'{k},"in, put",{rng.choice(["Match", "Match", "No_Match"])},Exact,"a, b","{rng.choice(["-80.5,25.5", "-80.4,25.5", "-81,n/a", "1,2,3"])}",7,L' for k in range(6)]
        body = rng.choice([None, "", "<html>", "\n".join(rng.sample(lines, 5)), "\r\n".join(lines + lines[:2])])
        sent = dt.datetime(2026, 3, rng.randrange(1, 9))
        calls.append({"exchange_no": i, "run_id": rng.randrange(3), "state": "FL", "chunk_no": rng.randrange(1, 4), "sent_at": sent, "payload": out.getvalue(),
                      "http_status": None if body is None else 200, "body": body, "received_at": None if body is None else sent})
    return calls


@pytest.fixture(params=["made up", "tables"])
def calls(request, spark, tables):
    if request.param == "tables":
        return exchanges.archived_calls(spark, tables)
    return spark.createDataFrame(made_up_calls(), CALLS)


def test_matches_plain_versions(calls):
    rows = [r.asDict() for r in calls.collect()]
    assert Counter(map(tuple, exchanges.rebuilt_cache(calls).collect())) == plain_cache(rows)
    assert Counter(map(tuple, exchanges.resends(calls).collect())) == Counter(plain_resends(rows))


def test_rebuilt_cache_is_a_cache_layer(spark, scratch):
    from parlor.sources.geocache import read_cache

    calls = spark.createDataFrame(made_up_calls(), CALLS)
    exchanges.write_rebuilt_cache(calls, f"{scratch}/cache")
    assert read_cache(spark, f"{scratch}/cache").count() == exchanges.rebuilt_cache(calls).count() > 0


def test_payload_and_reply_meet_without_a_shuffle(spark):
    plan = exchanges.rebuilt_cache(spark.createDataFrame(made_up_calls(5), CALLS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_no_calls(spark):
    nothing = spark.createDataFrame([], CALLS)
    assert exchanges.rebuilt_cache(nothing).count() == exchanges.resends(nothing).count() == 0
