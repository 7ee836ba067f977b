"""The keyed change log: latest rows, replays and whole tables written on the way."""

from __future__ import annotations

import pytest

from parlor.streaming.changelog import KeyedChangeLog


def _log(spark, folder, every):
    return KeyedChangeLog(spark, f"{folder}/log", ["k"], "k string, v bigint", compact_every=every)


@pytest.mark.parametrize("every", [1, 3, 100])
def test_latest_rows_at_every_batch(spark, scratch, every):
    log, expected = _log(spark, scratch, every), {}
    for batch_id in range(7):
        changed = {f"k{i}": batch_id * 10 + i for i in range(5) if (batch_id + i) % 3 == 0}
        expected |= changed
        rows = spark.createDataFrame(list(changed.items()), "k string, v bigint")
        for _ in range(2 if batch_id in (2, 5) else 1):  # a stopped stream replays its last batch
            log.write(rows, batch_id)
        assert {r["k"]: r["v"] for r in log.current().collect()} == expected
    assert log.compacted() == {1: 6, 3: 5, 100: -1}[every]


def test_only_batches_after_the_whole_table_are_read(spark, scratch):
    log = _log(spark, scratch, 4)
    for batch_id in range(6):
        log.write(spark.createDataFrame([("a", batch_id), (None, -batch_id)], "k string, v bigint"), batch_id)
    read = {f.split("/log")[1].split("/")[1] for f in log.current().inputFiles()}
    assert "upto-3" in read
    assert _log(spark, scratch, 4).current().where("k is null").first()["v"] == -5
    plan = log.current()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan


def test_empty_log_and_unfinished_table(spark, scratch):
    log = _log(spark, scratch, 2)
    assert log.current().count() == 0
    log.write(spark.createDataFrame([("a", 1)], "k string, v bigint"), 0)
    # Made up for the test: a table whose writing was cut off is not marked as done.
    spark.createDataFrame([("b", 9)], "k string, v bigint").write.parquet(log._table(1))
    assert [tuple(r) for r in log.current().collect()] == [("a", 1)]
    log.write(spark.createDataFrame([("a", 2)], "k string, v bigint"), 1)
    assert [tuple(r) for r in log.current().collect()] == [("a", 2)]
