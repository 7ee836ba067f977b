"""Coordinates for gold locations: cache compaction, pending keys, requests, replies,
cache refresh and the state and national exports.

The cache has no unique key, so every consumer first reduces it to one point per
normalized key (least lat, then lon) with a partial aggregate. Gold keys and cache
keys meet in equi-joins on the four key columns; AQE broadcasts the cache side when
its run-time size allows and otherwise shuffles both sides on the key. Geocoder
replies are parsed with built-in CSV and JSON expressions, so a malformed line or
body drops alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor import profiles
from parlor.functions.csv import csv_line
from parlor.functions.geocode import batch_reply_hits, in_box, point_query, point_reply_hits
from parlor.functions.keys import normalize_location_key
from parlor.operators.dense_ids import dense_ids
from parlor.operators.first import least_point
from parlor.plans import florida as fl_plan
from parlor.plans import texas as tx_plan
from parlor.profiles import KEY
from parlor.session import materialize
from parlor.sources.geocache import read_cache, read_replies, read_requests
from parlor.sources.tables import spread, table_path

# Pending keys are numbered in hash buckets of about this many, and in no fewer buckets than the second number.
KEYS_PER_BUCKET = 50_000
LEAST_BUCKETS = 64
NUMBERED_BY = ["address_clean", "city_clean", "zip_clean"]


def cache_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cache(spark, table_path(tables_dir, "geo_cache"))


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "geocode_requests"))


def replies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_replies(spark, table_path(tables_dir, "geocode_replies")))


# --- cache ------------------------------------------------------------------------------


def usable_cache_rows(cache: DataFrame) -> DataFrame:
    """Cache rows with normalized keys and both coordinates present."""
    return normalize_location_key(cache).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def dedup_cache(cache: DataFrame) -> DataFrame:
    """One point per normalized key: least lat, then lon, and the number of usable rows."""
    return least_point(usable_cache_rows(cache), KEY, [F.count(F.lit(1)).alias("cache_rows")])


def geo_cache_key_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cache row with a trailing '.0' removed from each key column."""
    return normalize_location_key(cache_table(spark, tables_dir)).select(*KEY, "lat", "lon", "cached_at")


def geo_cache_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one cached point per key."""
    return dedup_cache(cache_table(spark, tables_dir))


def cache_conflicting_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys appended more than once with different coordinates, and how far apart."""
    rows = usable_cache_rows(cache_table(spark, tables_dir))
    return (
        rows.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("cache_rows"),
            F.count_distinct("lat", "lon").alias("distinct_points"),
            (F.max("lat") - F.min("lat")).alias("lat_spread"),
            (F.max("lon") - F.min("lon")).alias("lon_spread"),
        )
        .where(F.col("distinct_points") >= 2)
    )


def bounding_box_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated cached point flagged inside or outside its state's box."""
    points = dedup_cache(cache_table(spark, tables_dir))
    return points.select(
        *KEY, "lat", "lon", in_box(F.col("lat"), F.col("lon"), F.col("state"), profiles.BOXES).alias("in_box")
    )


# --- gold and pending keys --------------------------------------------------------------


def florida_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl_plan.florida_location_rollup(spark, tables_dir)


def texas_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx_plan.texas_location_rollup(spark, tables_dir)


def export_gold(gold: DataFrame, state: str) -> DataFrame:
    """Gold rows of ``state`` read for export, keys normalized."""
    return normalize_location_key(
        gold.where((F.col("state") == state) & F.col("address_clean").isNotNull())
    )


def gold_for_export(fl_gold: DataFrame, tx_gold: DataFrame) -> DataFrame:
    """Both states' gold keys with their totals, as read for geocoding and export."""
    cols = KEY + ["total_licenses"]
    return export_gold(fl_gold, "FL").select(*cols).unionByName(export_gold(tx_gold, "TX").select(*cols))


def pending_keys(gold_keys: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct gold keys with no usable cache row."""
    cached = usable_cache_rows(cache).select(*KEY).distinct()
    return gold_keys.select(*KEY).distinct().join(cached, KEY, "left_anti")


def _gold_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_for_export(florida_gold(spark, tables_dir), texas_gold(spark, tables_dir))


def pending_geocode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold locations without a cached coordinate, once per key."""
    return pending_keys(_gold_keys(spark, tables_dir), cache_table(spark, tables_dir))


def request_buckets(pending: DataFrame) -> int:
    return max(LEAST_BUCKETS, pending.count() // KEYS_PER_BUCKET)


def number_requests(pending: DataFrame, chunk_size: int = profiles.BATCH_CHUNK_SIZE) -> DataFrame:
    """Dense request ids 0..n-1 per state and consecutive chunks of ``chunk_size``.

    The pending keys are materialized first: ids must stay fixed once requests are
    built from them, and numbering reads its input twice (rows and bucket sizes).
    """
    pending = materialize(pending)
    numbered = dense_ids(pending, "state", NUMBERED_BY, request_buckets(pending), "request_id")
    return numbered.withColumn("chunk_no", (F.floor(F.col("request_id") / chunk_size) + 1).cast("int"))


def geocode_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending keys numbered densely per state and cut into chunks of 5,000."""
    return number_requests(pending_geocode_keys(spark, tables_dir)).select(*KEY, "request_id", "chunk_no")


def route(pending: DataFrame, has_token: bool, limit: int = profiles.POINT_ROUTE_LIMIT) -> DataFrame:
    """Per state: pending key count and the provider to use ('none', 'point', 'batch')."""
    states = pending.sparkSession.createDataFrame([(s,) for s in profiles.BOXES], "state string")
    counts = pending.groupBy("state").agg(F.count(F.lit(1)).alias("pending_keys"))
    joined = states.join(counts, "state", "left").withColumn(
        "pending_keys", F.coalesce("pending_keys", F.lit(0)).cast("bigint")
    )
    choice = F.when(F.col("pending_keys") == 0, F.lit("none"))
    if has_token:
        choice = choice.when(F.col("pending_keys") <= limit, F.lit("point"))
    return joined.withColumn("route", choice.otherwise(F.lit("batch")))


def geocoder_route(spark: SparkSession, tables_dir: str, has_token: bool = False) -> DataFrame:
    """The geocoder each state uses this run; a miss is not retried on the other one."""
    return route(pending_geocode_keys(spark, tables_dir), has_token)


def request_payloads(numbered: DataFrame) -> DataFrame:
    """One headerless CSV payload per (state, chunk), lines ordered by request id.

    A chunk holds at most the chunk size of lines, so the per-chunk list is bounded.
    """
    lines = numbered.select(
        "state",
        "chunk_no",
        F.struct(
            "request_id",
            csv_line(F.col("request_id"), *[F.col(c) for c in KEY]).alias("line"),
        ).alias("entry"),
    )
    grouped = lines.groupBy("state", "chunk_no").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return grouped.select(
        "state",
        "chunk_no",
        F.size("entries").cast("int").alias("line_count"),
        F.array_join(F.transform("entries", lambda e: e["line"]), "").alias("payload"),
    )


def batch_request_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch geocoder request bodies, one per chunk of pending keys."""
    return request_payloads(number_requests(pending_geocode_keys(spark, tables_dir)))


def point_query_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent-encoded search text per pending key for single-address lookups."""
    pending = pending_geocode_keys(spark, tables_dir)
    return pending.select(*KEY, point_query(*[F.col(c) for c in KEY]).alias("query"))


# --- replies and hits -------------------------------------------------------------------


def one_hit_per_request(hits: DataFrame) -> DataFrame:
    """Least lat, then lon, per request id; redelivered copies add nothing."""
    best = hits.groupBy("request_id").agg(F.min(F.struct("lat", "lon", "run_id")).alias("_h"))
    return best.select("request_id", "_h.run_id", "_h.lat", "_h.lon")


def batch_reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched coordinates of batch replies, one row per request id."""
    return one_hit_per_request(batch_reply_hits(replies_table(spark, tables_dir)))


def point_reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-candidate coordinates of single-address replies, one row per request id."""
    return one_hit_per_request(point_reply_hits(replies_table(spark, tables_dir)))


def hits_with_keys(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every hit with its request's provider and key; one row per matched request."""
    return key_hits(requests, batch_reply_hits(replies).unionByName(point_reply_hits(replies)))


def key_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """The least hit of each request, with the request's provider and key."""
    best = hits.groupBy("request_id").agg(F.min(F.struct("lat", "lon")).alias("_h"))
    return requests.select("request_id", "provider", *KEY).join(best, "request_id", "inner").select(
        "request_id", "provider", *KEY, "_h.lat", "_h.lon"
    )


def geocode_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoder hits given their location key back through the request they answer."""
    return hits_with_keys(requests_table(spark, tables_dir), replies_table(spark, tables_dir))


def merge_cache(cache: DataFrame, hits: DataFrame) -> DataFrame:
    """One point per key: the cached point when the key is cached, else the least hit."""
    cached = dedup_cache(cache).select(*KEY, "lat", "lon").withColumn("origin", F.lit("cache"))
    new = least_point(normalize_location_key(hits), KEY).join(cached.select(*KEY), KEY, "left_anti")
    return cached.unionByName(new.withColumn("origin", F.lit("hit")))


def geo_cache_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted cache: existing points win over new hits."""
    return merge_cache(cache_table(spark, tables_dir), geocode_hits(spark, tables_dir))


def refresh_rows(gold_keys: DataFrame, cache: DataFrame, hits: DataFrame) -> DataFrame:
    """Pending keys that some hit answers, with the least hit point; misses stay pending."""
    return answered_keys(pending_keys(gold_keys, cache), hits)


def answered_keys(pending: DataFrame, hits: DataFrame) -> DataFrame:
    """Those of the pending keys that some hit answers, with the least hit point."""
    answered = least_point(normalize_location_key(hits), KEY)
    return pending.join(answered, KEY, "inner").select(*KEY, "lat", "lon")


def geo_cache_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the refresh appends to the cache: newly answered pending keys."""
    return refresh_rows(_gold_keys(spark, tables_dir), cache_table(spark, tables_dir), geocode_hits(spark, tables_dir))


def repeated_geocode_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys requested in two or more runs that never got a hit."""
    requests = requests_table(spark, tables_dir)
    hit_ids = geocode_hits(spark, tables_dir).select("request_id")
    missed = requests.join(hit_ids, "request_id", "left_anti")
    hit_keys = requests.join(hit_ids, "request_id", "left_semi").select(*KEY).distinct()
    per_key = missed.groupBy(*KEY).agg(
        F.count_distinct("run_id").alias("runs_requested"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return per_key.where(F.col("runs_requested") >= 2).join(hit_keys, KEY, "left_anti")


def reply_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: reply rows, distinct whole rows and duplicate deliveries."""
    replies = replies_table(spark, tables_dir)
    copies = replies.groupBy(*replies.columns).agg(F.count(F.lit(1)).alias("n"))
    counts = copies.groupBy("provider").agg(F.sum("n").alias("reply_rows"), F.count(F.lit(1)).alias("distinct_replies"))
    return counts.withColumn("duplicate_rows", F.col("reply_rows") - F.col("distinct_replies"))


def geocode_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per past run: provider, requests, hits, failed and late replies."""
    requests = requests_table(spark, tables_dir)
    hit_ids = geocode_hits(spark, tables_dir).select("request_id", F.lit(1).alias("_hit"))
    runs = requests.join(hit_ids, "request_id", "left").groupBy("run_id").agg(
        F.min("provider").alias("provider"),
        F.count(F.lit(1)).alias("requests"),
        F.count("_hit").alias("hits"),
        F.min("requested_at").alias("first_requested_at"),
    )
    replies = replies_table(spark, tables_dir).distinct()
    late_after = runs.select("run_id", (F.col("first_requested_at") + F.expr("INTERVAL 3600 SECONDS")).alias("_late"))
    reply_counts = replies.join(late_after, "run_id", "inner").groupBy("run_id").agg(
        F.count_if(F.col("http_status") != 200).alias("failed_replies"),
        F.count_if(F.col("received_at") > F.col("_late")).alias("late_replies"),
    )
    return runs.join(reply_counts, "run_id", "left").select(
        "run_id",
        "provider",
        "requests",
        "hits",
        F.coalesce("failed_replies", F.lit(0)).cast("bigint").alias("failed_replies"),
        F.coalesce("late_replies", F.lit(0)).cast("bigint").alias("late_replies"),
        "first_requested_at",
    )


# --- exports ----------------------------------------------------------------------------


def points_after_refresh(cache: DataFrame, refreshed: DataFrame) -> DataFrame:
    """One point per key from the cache plus the refresh rows."""
    rows = usable_cache_rows(cache).select(*KEY, "lat", "lon").unionByName(
        normalize_location_key(refreshed).select(*KEY, "lat", "lon")
    )
    return least_point(rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), KEY)


def state_export(gold: DataFrame, points: DataFrame, state: str) -> DataFrame:
    """Gold rows of ``state`` whose key has a point inside the state's box."""
    box = profiles.BOXES[state]
    columns = profiles.FLORIDA_GOLD_COLUMNS if state == "FL" else profiles.TEXAS_GOLD_COLUMNS
    joined = export_gold(gold, state).select(*columns).join(points, KEY, "inner")
    return joined.where(
        F.col("lat").between(box.lat_min, box.lat_max) & F.col("lon").between(box.lon_min, box.lon_max)
    ).select(*columns, "lat", "lon")


def national(fl_export: DataFrame | None, tx_export: DataFrame | None) -> DataFrame | None:
    """Bag union of the state exports with zero for the counts a state lacks."""
    parts = []
    if fl_export is not None:
        parts.append(fl_export.withColumn("count_booth", F.lit(0).cast("bigint")))
    if tx_export is not None:
        parts.append(tx_export.withColumn("count_owner", F.lit(0).cast("bigint")))
    if not parts:
        return None
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(*profiles.FLORIDA_GOLD_COLUMNS, "lat", "lon", "count_booth")


MAP_COLUMNS = ["lat", "lon", "state", "address_clean", "city_clean", "zip_clean", "address_type", "total_licenses"]


def map_table(fl_export: DataFrame | None, tx_export: DataFrame | None) -> DataFrame | None:
    """The zero-filled point table a map viewer loads, from the state exports."""
    merged = national(fl_export, tx_export)
    if merged is None:
        return None
    return merged.select(*MAP_COLUMNS, *profiles.ALL_COUNTS)


class Exports:
    """Lazy state exports over one set of inputs, sharing gold, cache and hits.

    A key's refreshed point depends only on whether that key is pending and answered,
    so an export of one state needs only that state's gold; ``states`` limits the
    work to the states asked for.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, states: tuple[str, ...] = ("FL", "TX")):
        # Gold feeds both the pending keys and the exports: computed once.
        self.fl_gold = materialize(florida_gold(spark, tables_dir)) if "FL" in states else None
        self.tx_gold = materialize(texas_gold(spark, tables_dir)) if "TX" in states else None
        self.cache = cache_table(spark, tables_dir)
        self.hits = geocode_hits(spark, tables_dir)
        cols = KEY + ["total_licenses"]
        parts = [export_gold(g, s).select(*cols) for g, s in ((self.fl_gold, "FL"), (self.tx_gold, "TX")) if g is not None]
        self.gold_keys = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        # Read by both states' exports; replies are parsed once for it.
        self.refreshed = materialize(refresh_rows(self.gold_keys, self.cache, self.hits))
        self.points = points_after_refresh(self.cache, self.refreshed)

    def florida(self) -> DataFrame:
        return state_export(self.fl_gold, self.points, "FL")

    def texas(self) -> DataFrame:
        return state_export(self.tx_gold, self.points, "TX")

    def national(self) -> DataFrame:
        return national(self.florida(), self.texas())


def florida_geocoded_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Florida locations with an in-box point after the cache refresh."""
    return Exports(spark, tables_dir, ("FL",)).florida()


def texas_geocoded_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texas locations with an in-box point after the cache refresh."""
    return Exports(spark, tables_dir, ("TX",)).texas()


def national_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both state exports in one table with every state's counts."""
    return Exports(spark, tables_dir).national()


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point table for the map viewer."""
    e = Exports(spark, tables_dir)
    return map_table(e.florida(), e.texas())


def attach_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows joined to every usable cache row of their key (a plain inner join)."""
    gold = _gold_keys(spark, tables_dir)
    cache = usable_cache_rows(cache_table(spark, tables_dir)).select(*KEY, "lat", "lon")
    return gold.join(cache, KEY, "inner").select(*KEY, "total_licenses", "lat", "lon")


def out_of_box_gold_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose point lies outside the state box and so never reaches the export."""
    e = Exports(spark, tables_dir)
    joined = e.gold_keys.join(e.points, KEY, "inner")
    inside = in_box(F.col("lat"), F.col("lon"), F.col("state"), profiles.BOXES)
    return joined.where(~inside).select(*KEY, "total_licenses", "lat", "lon")


def geocode_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: gold rows, rows with a point and rows inside the box."""
    e = Exports(spark, tables_dir)
    joined = e.gold_keys.join(e.points, KEY, "left")
    inside = in_box(F.col("lat"), F.col("lon"), F.col("state"), profiles.BOXES)
    per_state = joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count("lat").alias("with_point"),
        F.count_if(F.col("lat").isNotNull() & inside).alias("in_box"),
    )
    states = spark.createDataFrame([(s,) for s in profiles.BOXES], "state string")
    full = states.join(per_state, "state", "left").select(
        "state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["gold_rows", "with_point", "in_box"]]
    )
    return full.withColumn(
        "coverage", F.when(F.col("gold_rows") > 0, F.col("in_box") / F.col("gold_rows"))
    )


def geocode_backlog_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where ungeocoded locations and their licenses concentrate."""
    gold = _gold_keys(spark, tables_dir)
    pending = pending_keys(gold, cache_table(spark, tables_dir))
    totals = gold.groupBy(*KEY).agg(F.sum("total_licenses").alias("licenses"))
    return pending.join(totals, KEY, "inner").groupBy("state", "city_clean").agg(
        F.count(F.lit(1)).alias("pending_keys"), F.sum("licenses").cast("bigint").alias("pending_licenses")
    )


def geocode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: gold rows read, keys pending, cache rows appended, rows exported, national rows."""
    e = Exports(spark, tables_dir)
    pending = pending_keys(e.gold_keys, e.cache)
    fl_export, tx_export = e.florida(), e.texas()
    parts = [
        e.gold_keys.select("state", F.lit(1).alias("gold_rows")),
        pending.select("state", F.lit(1).alias("pending_keys")),
        e.refreshed.select("state", F.lit(1).alias("new_cache_rows")),
        fl_export.select("state", F.lit(1).alias("exported_rows")),
        tx_export.select("state", F.lit(1).alias("exported_rows")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    cols = ["gold_rows", "pending_keys", "new_cache_rows", "exported_rows"]
    per_state = union.groupBy("state").agg(*[F.count(c).alias(c) for c in cols])
    states = spark.createDataFrame([(s,) for s in profiles.BOXES], "state string")
    full = states.join(per_state, "state", "left").select(
        "state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    # One row per configured state, so this window spans a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    return full.withColumn("national_rows", F.sum("exported_rows").over(everything).cast("bigint"))


# --- reference SQL (DuckDB, tables as views under their own names) ---------------------


def _drop_zero_sql(c: str) -> str:
    return f"CASE WHEN suffix({c}, '.0') THEN left({c}, length({c}) - 2) ELSE {c} END AS {c}"


_NORMALIZED_CACHE = "SELECT " + ", ".join(_drop_zero_sql(c) for c in KEY) + ", lat, lon, cached_at FROM geo_cache"

CACHE_KEY_NORMALIZE_SQL = _NORMALIZED_CACHE

CACHE_DEDUP_SQL = f"""
WITH n AS ({_NORMALIZED_CACHE})
SELECT address_clean, city_clean, state, zip_clean,
       first(lat ORDER BY lat, lon) AS lat, first(lon ORDER BY lat, lon) AS lon, count(*) AS cache_rows
FROM n WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY address_clean, city_clean, state, zip_clean
"""

CACHE_CONFLICTING_POINTS_SQL = f"""
WITH n AS ({_NORMALIZED_CACHE})
SELECT address_clean, city_clean, state, zip_clean, count(*) AS cache_rows,
       count(DISTINCT [lat, lon]) AS distinct_points, max(lat) - min(lat) AS lat_spread, max(lon) - min(lon) AS lon_spread
FROM n WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY address_clean, city_clean, state, zip_clean
HAVING count(DISTINCT [lat, lon]) >= 2
"""

BOUNDING_BOX_FLAGS_SQL = f"""
WITH d AS ({CACHE_DEDUP_SQL})
SELECT address_clean, city_clean, state, zip_clean, lat, lon,
       CASE state
         WHEN 'FL' THEN COALESCE(lat BETWEEN 24.3 AND 31.1 AND lon BETWEEN -87.7 AND -79.8, false)
         WHEN 'TX' THEN COALESCE(lat BETWEEN 25.8 AND 36.5 AND lon BETWEEN -106.6 AND -93.5, false)
       END AS in_box
FROM d
"""

REPLY_REDELIVERY_SQL = """
SELECT provider, count(*) AS reply_rows,
       count(DISTINCT {'r': run_id, 'c': chunk_no, 'q': request_id, 'h': http_status, 'b': body, 't': received_at})
         AS distinct_replies,
       count(*) - count(DISTINCT {'r': run_id, 'c': chunk_no, 'q': request_id, 'h': http_status, 'b': body,
                                  't': received_at}) AS duplicate_rows
FROM geocode_replies GROUP BY provider
"""
