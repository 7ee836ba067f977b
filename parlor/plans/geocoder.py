"""Sending geocoding requests through a pluggable transport.

The batch service takes one CSV payload per chunk; the single-address service takes
one percent-encoded query per key. Both senders run as ``mapInPandas`` over a
repartitioned request table, so the number of partitions bounds the concurrent calls,
and they return rows in the stored reply layout, which the reply parsers already read.
A transport is a plain function (payload or query text in, HTTP status and body out),
so tests and reruns need no network. Replies must be written once before they are
used: every re-evaluation of a sender repeats its remote calls.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.functions.geocode import point_query
from parlor.profiles import KEY
from parlor.sources.geocache import REPLY_SCHEMA

Transport = Callable[[str], tuple[int, str]]


def _call(transport: Transport, text: str) -> tuple[int, str]:
    """A failed call is a reply with status 0 and the error text, never a lost row."""
    try:
        status, body = transport(text)
        return int(status), body if body is not None else ""
    except Exception as err:
        return 0, f"{type(err).__name__}: {err}"


def send_batch_chunks(payloads: DataFrame, transport: Transport, run_id: int, parallelism: int) -> DataFrame:
    """One reply row per (state, chunk) payload, posted through ``transport``."""

    def send(batches):
        for pdf in batches:
            rows = []
            for chunk_no, payload in zip(pdf["chunk_no"], pdf["payload"]):
                status, body = _call(transport, payload)
                rows.append((run_id, "batch", int(chunk_no), None, status, body,
                             datetime.datetime.now(datetime.timezone.utc)))
            yield pd.DataFrame(rows, columns=["run_id", "provider", "chunk_no", "request_id", "http_status",
                                              "body", "received_at"])

    return payloads.select("chunk_no", "payload").repartition(parallelism).mapInPandas(send, REPLY_SCHEMA)


def send_point_queries(numbered: DataFrame, transport: Transport, run_id: int, parallelism: int) -> DataFrame:
    """One reply row per numbered key, its percent-encoded query sent through ``transport``."""
    queries = numbered.select("request_id", point_query(*[F.col(c) for c in KEY]).alias("query"))

    def send(batches):
        for pdf in batches:
            rows = []
            for request_id, query in zip(pdf["request_id"], pdf["query"]):
                status, body = _call(transport, query)
                rows.append((run_id, "point", None, int(request_id), status, body,
                             datetime.datetime.now(datetime.timezone.utc)))
            yield pd.DataFrame(rows, columns=["run_id", "provider", "chunk_no", "request_id", "http_status",
                                              "body", "received_at"])

    return queries.repartition(parallelism).mapInPandas(send, REPLY_SCHEMA)


def request_rows(numbered: DataFrame, run_id: int, provider: str) -> DataFrame:
    """The requests of a run in the stored request layout."""
    return numbered.select(
        F.col("request_id").cast("bigint"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(provider).alias("provider"),
        F.col("chunk_no").cast("int"),
        *KEY,
        F.current_timestamp().alias("requested_at"),
    )
