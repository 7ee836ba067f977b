"""Geocoder replies consumed continuously into the hit table and the cache.

Replies arrive in any order and batching, with redelivered and late rows. Each
micro-batch parses its replies, and a streaming aggregation keeps the least point per
request id. There is no watermark: late replies are never dropped, and the state holds one
small row per answered request. A hit gets its location key from the request table, which is
read anew for every micro-batch; one whose request hasn't landed yet waits for a later one. Changed hits go to a keyed change log; hits for keys not yet cached are
appended to the cache in a folder named by the batch id, which a replayed batch
replaces, so every key is appended once. Progress is checkpointed, so a restart
resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.functions.geocode import batch_reply_hits, point_reply_hits
from parlor.functions.keys import normalize_location_key
from parlor.plans.geocode import usable_cache_rows
from parlor.profiles import KEY
from parlor.session import run_folder
from parlor.sources.geocache import REPLY_SCHEMA, read_cache, read_requests
from parlor.sources.tables import read_optional, table_path
from parlor.streaming.changelog import KeyedChangeLog, stream_source

HIT_SCHEMA = (
    "request_id bigint, provider string, address_clean string, city_clean string, state string, "
    "zip_clean string, lat double, lon double"
)
HIT_COLUMNS = [c.split()[0] for c in HIT_SCHEMA.split(", ")]


def hits_stream(replies: DataFrame) -> DataFrame:
    """Least point per request id over all replies seen so far (update mode)."""
    hits = batch_reply_hits(replies).unionByName(point_reply_hits(replies))
    best = hits.groupBy("request_id").agg(F.min(F.struct("lat", "lon")).alias("_h"))
    return best.select("request_id", "_h.lat", "_h.lon")


def start(
    spark: SparkSession,
    replies_path: str,
    requests: DataFrame | Callable[[], DataFrame],
    cache_layers: list[str],
    cache_append: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the reply stream; returns the query and the hit change log.

    ``requests`` may be a function that reads the requests landed so far.
    """
    log = KeyedChangeLog(spark, f"{out_root}/hits", ["request_id"], HIT_SCHEMA)
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source, base = stream_source(replies_path)
    reader = reader.option("basePath", base)
    replies = reader.parquet(source)

    def upsert(points: DataFrame, batch_id: int) -> None:
        landed = requests() if callable(requests) else requests
        waiting = read_optional(spark, f"{out_root}/waiting/batch={batch_id - 1}", "request_id bigint, lat double, lon double")
        known = points.unionByName(waiting).groupBy("request_id").agg(F.min(F.struct("lat", "lon")).alias("_h")).persist()
        early = known.join(landed, "request_id", "left_anti").select("request_id", "_h.lat", "_h.lon")
        early.write.mode("overwrite").parquet(f"{out_root}/waiting/batch={batch_id}")
        batch = landed.select("request_id", "provider", *KEY).join(known, "request_id").select(*HIT_COLUMNS[:-2], "_h.lat", "_h.lon").persist()
        log.write(batch, batch_id)
        earlier = read_optional(spark, cache_append, "address_clean string, city_clean string, state string, "
                                "zip_clean string, lat double, lon double, cached_at timestamp, batch bigint")
        cache = read_cache(spark, *cache_layers).unionByName(
            earlier.where(F.col("batch") < batch_id).drop("batch")
        )
        cached = usable_cache_rows(cache).select(*KEY).distinct()
        new = normalize_location_key(batch).join(cached, KEY, "left_anti")
        best = new.groupBy(*KEY).agg(F.min(F.struct("lat", "lon")).alias("_p"))
        rows = best.select(*KEY, "_p.lat", "_p.lon", F.current_timestamp().alias("cached_at"))
        rows.write.mode("overwrite").parquet(f"{cache_append}/batch={batch_id}")
        batch.unpersist()
        known.unpersist()

    writer = (
        hits_stream(replies)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), log


def geocode_reply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the stored replies as a stream and return the maintained hit table."""
    root = run_folder(spark, "reply-stream")
    requests = lambda: read_requests(spark, table_path(tables_dir, "geocode_requests"))
    query, log = start(
        spark,
        table_path(tables_dir, "geocode_replies"),
        requests,
        [table_path(tables_dir, "geo_cache")],
        f"{root}/geo_cache_appended",
        root,
        f"{root}/_checkpoint",
    )
    query.awaitTermination()
    return log.current()
