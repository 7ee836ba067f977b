"""Archived batch geocoding calls: rebuilding a lost cache, and telling changed resends from copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor.functions.exchange import answered_records, moved_ids
from parlor.functions.keys import normalize_location_key
from parlor.operators.first import least_point
from parlor.profiles import KEY
from parlor.sources.geocache import append_cache
from parlor.sources.tables import read_table, spread

CHUNK = ["run_id", "state", "chunk_no"]


def archived_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "geocode_exchanges"))


def rebuilt_cache(calls: DataFrame) -> DataFrame:
    """One point per location key that any archived call found: the least lat, then lon.

    A reply's ids are looked up in the payload of the same call only. The one shuffle is the
    final one, on the key.
    """
    answered = calls.where(F.col("body").isNotNull()).select(F.inline(answered_records(F.col("payload"), F.col("body"))))
    return least_point(normalize_location_key(answered), KEY)


def geo_cache_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coordinate cache as the archived batch calls tell it."""
    return rebuilt_cache(archived_calls(spark, tables_dir))


def write_rebuilt_cache(calls: DataFrame, path: str) -> None:
    """Write the rebuilt cache in the layout of the coordinate cache, for a job to use as a layer."""
    append_cache(rebuilt_cache(calls), path, "rebuilt")


def resends(calls: DataFrame) -> DataFrame:
    """Each call but the first of its chunk: kind ('copy', 'retry' or 'changed') and moved_ids.

    A call has an earlier equal one exactly if it isn't the first of its equals, so no two
    calls are paired; only the ids are compared with the call just before.
    """
    order = [F.col("sent_at"), F.col("exchange_no")]
    body = F.sha2(F.coalesce(F.col("body"), F.lit("")), 256)  # long, and only compared
    own = calls.select("exchange_no", *CHUNK, "sent_at", "payload", "http_status", "received_at", F.col("body").isNull().alias("no_body"), body.alias("body"))
    chunk = Window.partitionBy(*CHUNK).orderBy(*order)
    nth = lambda *same: F.row_number().over(Window.partitionBy(*CHUNK, *same).orderBy(*order))
    placed = own.withColumns({"call": F.row_number().over(chunk), "before": F.lag("payload").over(chunk), "payload_hash": F.sha2("payload", 256)})
    ranked = placed.withColumns(
        {"copies": nth("sent_at", "payload_hash", "http_status", "no_body", "body", "received_at"), "repeats": nth("payload_hash")}
    )
    kind = F.when(F.col("copies") > 1, "copy").when(F.col("repeats") > 1, "retry").otherwise("changed")
    moved = F.when(F.col("before") == F.col("payload"), F.lit(0).cast("bigint")).otherwise(moved_ids(F.col("before"), F.col("payload")))
    return ranked.where("call > 1").select("exchange_no", *CHUNK, kind.alias("kind"), moved.alias("moved_ids"))


def changed_chunk_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated batch calls, told apart by whether their locations changed."""
    return resends(archived_calls(spark, tables_dir))
