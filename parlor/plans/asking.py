"""Asking geocoding services for missing coordinates, so that a stopped run loses little.

Requests are numbered and stored before the first call, in groups of a few calls. A group is then
sent and its replies are stored as received; the points found go to the cache before its place is
taken by the next one. Each group reads its own requests only, however many a run has. A
run that is started again skips what it has finished. A later run asks for what the cache still
lacks: misses aren't cached, and neither are requests that failed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from parlor import profiles
from parlor.functions.geocode import batch_reply_hits, point_reply_hits
from parlor.functions.keys import normalize_location_key
from parlor.operators.first import least_point
from parlor.plans import geocode, geocoder
from parlor.profiles import KEY
from parlor.sources.geocache import REPLY_SCHEMA, REQUEST_SCHEMA, append_cache
from parlor.sources.store import Store

log = logging.getLogger("parlor.asking")


@dataclass
class Services:
    """How to reach the geocoders; without ``point`` every request goes to the batch service.

    A subclass may send whole tables of requests in its own way, as long as it returns
    replies in the stored layout.
    """

    batch: geocoder.Transport | None = None
    point: geocoder.Transport | None = None
    parallel_calls: int = 4
    chunks_per_write: int = 4  # batch chunks sent between two writes of replies and points
    points_per_write: int = 500
    groups_at_once: int = 1  # groups sent side by side, each with its own parallel calls

    def takes_points(self) -> bool:
        return self.point is not None

    def send_batches(self, payloads: DataFrame, run: int) -> DataFrame:
        return geocoder.send_batch_chunks(payloads, self.batch, run, self.parallel_calls)

    def send_points(self, requests: DataFrame, run: int) -> DataFrame:
        return geocoder.send_point_queries(requests, self.point, run, self.parallel_calls)


@dataclass
class Asking:
    """One run's requests. ``name`` tells it from all other runs in the store."""

    store: Store
    services: Services
    name: str
    known: Callable[[], DataFrame]  # all requests stored before
    cache_append: str
    step: Callable[[str, Callable[[], dict]], dict] | None = None

    def __post_init__(self):
        self.part = f"run={self.name}"
        self.step = self.step or (lambda name, body: self.store.step(f"{self.name}/{name}", body))

    def _chunks_per_group(self, route: str) -> int:
        return 1 if route == "point" else self.services.chunks_per_write

    def _number(self, pending: DataFrame) -> dict:
        """Store this run's requests; returns its number and each state's route and chunks.

        Ids go on after the greatest one ever used, first for one state, then for the next.
        """
        known = self.known().agg(F.max("request_id").alias("id"), F.max("run_id").alias("run")).first()
        next_id = 0 if known["id"] is None else known["id"] + 1
        run = 0 if known["run"] is None else known["run"] + 1
        numbered, requests, sent = geocode.number_requests(pending), [], {}
        for r in geocode.route(pending, self.services.takes_points()).orderBy("state").collect():  # one row a state
            if r["route"] == "none":
                continue
            size = self.services.points_per_write if r["route"] == "point" else profiles.BATCH_CHUNK_SIZE
            rows = numbered.where(F.col("state") == r["state"]).withColumns(
                {"request_id": F.col("request_id") + next_id, "chunk_no": (F.floor(F.col("request_id") / size) + 1).cast("int")}
            )
            step = self._chunks_per_group(r["route"])
            first = F.col("chunk_no") - F.pmod(F.col("chunk_no") - 1, F.lit(step))
            requests.append(geocoder.request_rows(rows, run, r["route"]).withColumn("part", F.concat_ws("-", "state", first.cast("string"))))
            sent[r["state"]] = {"route": r["route"], "chunks": -(-r["pending_keys"] // size), "step": step}
            next_id += r["pending_keys"]
        if requests:
            self.store.replace(reduce(DataFrame.unionByName, requests), f"geocode_requests/{self.part}", ["part"])
        return {"run": run, "sent": sent}

    def _send(self, point: bool, run: int, name: str) -> dict:
        """Send a group's requests, store the replies and add the points found to the cache."""
        requests = self.store.spark.read.schema(REQUEST_SCHEMA).parquet(self.store.path(f"geocode_requests/{self.part}/part={name}"))
        if point:
            replies = self.services.send_points(requests, run)
        else:
            replies = self.services.send_batches(geocode.request_payloads(requests), run)
        replies = self.store.replace(replies, f"geocode_replies/{self.part}/chunk={name}")
        hits = point_reply_hits(replies) if point else batch_reply_hits(replies)
        found = least_point(normalize_location_key(geocode.key_hits(requests, hits)), KEY)
        append_cache(found, self.cache_append, f"{self.name}-{name}")
        failure, lost = F.coalesce(F.col("http_status") != 200, F.lit(True)), 0
        counts = replies.agg(F.count(F.lit(1)).alias("replies"), F.count_if(failure).alias("failed")).first()
        if counts["failed"]:
            failed = replies.where(failure).select("request_id" if point else "chunk_no").distinct()
            lost = requests.join(failed, failed.columns[0], "left_semi").count()
            log.warning("%s: %s requests failed and stay pending", name, lost)
        return {"replies": counts["replies"], "failed_requests": lost}

    def ask(self, pending: DataFrame) -> None:
        """Send requests for all ``pending`` location keys (distinct, normalized).

        When a group can't be sent, those under way are finished and no other is begun.
        """
        plan = self.step("requests", lambda: self._number(pending))

        def send(state: str, first: int, point: bool) -> None:
            self.step(f"replies_{state}_{first}", lambda: self._send(point, plan["run"], f"{state}-{first}"))

        with ThreadPoolExecutor(self.services.groups_at_once) as pool:
            groups = [
                pool.submit(inheritable_thread_target(self.store.spark)(send), state, first, sent["route"] == "point")
                for state, sent in plan["sent"].items()
                for first in range(1, sent["chunks"] + 1, sent["step"])
            ]
            try:
                for group in as_completed(groups):
                    group.result()
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)
                raise

    def requests(self) -> DataFrame:
        return self.store.read(f"geocode_requests/{self.part}", REQUEST_SCHEMA)

    def answers(self) -> DataFrame:
        """Each request of this run with its key and provider, whether a point was found, and the point."""
        replies = self.store.read(f"geocode_replies/{self.part}", REPLY_SCHEMA).select(*[c.split()[0] for c in REPLY_SCHEMA.split(", ")])
        hits = geocode.hits_with_keys(self.requests(), replies).select("request_id", "lat", "lon")
        found = self.requests().join(hits, "request_id", "left")
        return found.select(*KEY, "provider", "request_id", F.col("lat").isNotNull().alias("found"), "lat", "lon")
