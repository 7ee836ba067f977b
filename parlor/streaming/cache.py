"""One point per key maintained from the append-only cache read as a stream.

Cache appends arrive as new files. A streaming aggregation keeps, per normalized
key, the least (lat, lon) and the number of usable rows; each micro-batch writes the
keys it changed to a keyed change log, and the current table is the latest row per
key. The checkpoint lets a stopped stream resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.plans.geocode import usable_cache_rows
from parlor.profiles import KEY
from parlor.session import run_folder
from parlor.sources.geocache import CACHE_SCHEMA
from parlor.sources.tables import table_path
from parlor.streaming.changelog import KeyedChangeLog, stream_source

POINT_SCHEMA = (
    "address_clean string, city_clean string, state string, zip_clean string, "
    "lat double, lon double, cache_rows bigint"
)


def dedup_stream(cache_rows: DataFrame) -> DataFrame:
    usable = usable_cache_rows(cache_rows)
    best = usable.groupBy(*KEY).agg(
        F.min(F.struct("lat", "lon")).alias("_p"), F.count(F.lit(1)).alias("cache_rows")
    )
    return best.select(*KEY, "_p.lat", "_p.lon", "cache_rows")


def start(spark: SparkSession, cache_path: str, out_root: str, checkpoint: str, available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the compaction stream; returns the query and the point change log."""
    log = KeyedChangeLog(spark, f"{out_root}/points", KEY, POINT_SCHEMA)
    reader = spark.readStream.schema(CACHE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source, base = stream_source(cache_path)
    reader = reader.option("basePath", base)
    writer = (
        dedup_stream(reader.parquet(source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), log


def geo_cache_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the cache table and return the maintained one-point-per-key table."""
    root = run_folder(spark, "cache-stream")
    query, log = start(spark, table_path(tables_dir, "geo_cache"), root, f"{root}/_checkpoint")
    query.awaitTermination()
    return log.current()
