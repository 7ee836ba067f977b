"""The shared coordinate cache and the stored geocoder traffic.

The cache is append-only and has no unique key. A job reads it from one or more
layers (the shared table, plus the rows this job appended) and only ever appends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.sources.tables import read_optional

CACHE_SCHEMA = (
    "address_clean string, city_clean string, state string, zip_clean string, "
    "lat double, lon double, cached_at timestamp"
)
REQUEST_SCHEMA = (
    "request_id bigint, run_id bigint, provider string, chunk_no int, address_clean string, "
    "city_clean string, state string, zip_clean string, requested_at timestamp"
)
REPLY_SCHEMA = (
    "run_id bigint, provider string, chunk_no int, request_id bigint, http_status int, "
    "body string, received_at timestamp"
)


def read_cache(spark: SparkSession, *paths: str) -> DataFrame:
    """Union of the cache layers; an absent layer is empty, a corrupt one raises."""
    columns = [c.split()[0] for c in CACHE_SCHEMA.split(", ")]
    layers = [read_optional(spark, p, CACHE_SCHEMA).select(*columns) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), layers)


def append_cache(rows: DataFrame, path: str, batch: str) -> None:
    """Add points (location key, lat, lon) to a cache layer under the name of their batch.

    Appending a batch again replaces what it wrote before, so a repeated step adds nothing twice.
    """
    named = rows.select(*rows.columns, F.current_timestamp().alias("cached_at"), F.lit(batch).alias("batch"))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("state", "batch").parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_optional(spark, path, REQUEST_SCHEMA)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    return read_optional(spark, path, REPLY_SCHEMA)
