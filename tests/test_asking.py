"""The daily job from downloaded files, and requests to geocoders that fail or stop midway."""

from __future__ import annotations

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parlor.plans import files, refresh
from parlor.plans.asking import Asking, Services
from parlor.profiles import KEY
from parlor.sources.geocache import REQUEST_SCHEMA, read_cache
from parlor.sources.store import Store
from parlor.streaming import replies as reply_stream


def test_daily_job_from_files(spark, tables, scratch):
    job = refresh.RefreshJob(spark, refresh.inputs_from_tables(tables, scratch, from_files=True), scratch, "day-1")
    assert job.run().count() >= 0
    expected = files.location_refresh_from_files(spark, tables)
    for dataset, name in (("florida", "florida_gold"), ("texas", "texas_gold")):
        gold = spark.read.parquet(f"{scratch}/{name}")
        own = expected.where(F.col("dataset") == dataset).select(*gold.columns)
        assert Counter(map(tuple, gold.collect())) == Counter(map(tuple, own.collect()))
    audit = job.reports["florida"]["audit"]
    assert audit["gold_locations"] == expected.where("dataset = 'florida'").count()
    records = spark.read.parquet(f"{scratch}/landed_records")
    assert audit["rejected_lines"] == records.where("dataset = 'florida' and extra_values > 0").count()


def _pending(spark, n):
    return spark.range(n).select(F.concat("id", F.lit(" OAK AVE")).alias("address_clean"), F.lit("MIAMI").alias("city_clean"), F.lit("FL").alias("state"), F.lit("33101").alias("zip_clean"))


def _batch(payload):
    """Made-up service: every address has its house number in its point; one chunk always fails."""
    rows = list(csv.reader(payload.splitlines()))
    if any(address.startswith("7 ") for _, address, *_ in rows):
        return 500, "broken"
    return 200, "\n".join(f'"{i}","x","Match","Exact","x","-80,{address.split()[0]}.5"' for i, address, *_ in rows)


def test_stopped_run_asks_for_the_rest(spark, scratch, monkeypatch):
    monkeypatch.setattr("parlor.profiles.BATCH_CHUNK_SIZE", 5)
    store, sent = Store(spark, scratch), []

    class Stopping(Services):
        def send_batches(self, payloads, run):
            if len(sent) == 2:
                raise ConnectionError("stopped")
            sent.append(payloads.count())
            return super().send_batches(payloads, run)

    known = lambda: spark.createDataFrame([], REQUEST_SCHEMA)
    asking = lambda kind: Asking(store, kind(_batch, chunks_per_write=1), "day-1", known, f"{scratch}/cache")
    with pytest.raises(ConnectionError):
        asking(Stopping).ask(_pending(spark, 20))
    before = read_cache(spark, f"{scratch}/cache").count()
    assert 5 <= before <= 10  # points are cached as they come
    asking(Services).ask(_pending(spark, 20))
    cached = read_cache(spark, f"{scratch}/cache").collect()
    assert len(cached) == len({r.address_clean for r in cached}) == 15  # the failed chunk stays pending
    assert all(r.lat == int(r.address_clean.split()[0]) + 0.5 for r in cached)
    answers = asking(Services).answers().collect()
    assert len(answers) == 20 and sum(r.found for r in answers) == 15
    failed = [store.done(f"day-1/replies_FL_{i}")["failed_requests"] for i in range(1, 5)]
    assert sorted(failed) == [0, 0, 0, 5]


def test_groups_sent_side_by_side_read_their_own_requests(spark, scratch, monkeypatch):
    monkeypatch.setattr("parlor.profiles.BATCH_CHUNK_SIZE", 5)
    store, read = Store(spark, scratch), []

    class Noting(Services):
        def send_batches(self, payloads, run):
            read.append(set(payloads.inputFiles()))
            return super().send_batches(payloads, run)

    known = lambda: spark.createDataFrame([], REQUEST_SCHEMA)
    run = Asking(store, Noting(_batch, chunks_per_write=2, groups_at_once=3), "day-1", known, f"{scratch}/cache")
    run.ask(_pending(spark, 33))
    assert len(read) == 4 and sum(map(len, read)) == len(set.union(*read))
    answers = run.answers().collect()
    assert len({r.request_id for r in answers}) == len(answers) == 33
    assert all(r.lat == int(r.address_clean.split()[0]) + 0.5 for r in answers if r.found)
    assert read_cache(spark, f"{scratch}/cache").count() == sum(r.found for r in answers) >= 28


def test_replies_wait_for_their_requests(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    requests = spark.read.parquet(f"{tables}/geocode_requests.parquet")
    common = dict(cache_layers=[f"{scratch}/none"], cache_append=f"{scratch}/cache", out_root=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
    landed = [requests.limit(0)]
    replies = spark.read.parquet(f"{tables}/geocode_replies.parquet")
    replies.write.parquet(f"{scratch}/replies")
    query, log = reply_stream.start(spark, f"{scratch}/replies", lambda: landed[0], **common)
    query.awaitTermination()
    assert log.current().count() == 0
    landed[0] = requests
    replies.limit(1).write.mode("append").parquet(f"{scratch}/replies")
    query, log = reply_stream.start(spark, f"{scratch}/replies", lambda: landed[0], **common)
    query.awaitTermination()
    expected = reply_stream.batch_reply_hits(replies).unionByName(reply_stream.point_reply_hits(replies)).select("request_id").distinct()
    assert log.current().count() == expected.join(requests, "request_id").count() > 0
    assert read_cache(spark, f"{scratch}/cache").select(*KEY).distinct().count() > 0
