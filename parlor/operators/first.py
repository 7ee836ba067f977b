"""First row per key by an explicit load order.

Spark has no row order, so "first wins" lookups take the row with the least order
value per key. ``min`` of a struct whose first field is the order value keeps all
carried columns from that one row and aggregates partially on the map side, so a
hot key is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: str, carry: list[str]) -> DataFrame:
    """One row per key: the key columns, ``order`` and ``carry`` from the least-ordered row."""
    packed = F.min(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carry])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, f"_first.{order}", *[f"_first.{c}" for c in carry])


def least_point(df: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """One row per key with the least lat, then least lon, among its rows.

    ``extra`` aggregates (for example a row count) are computed in the same pass.
    """
    aggs = [F.min(F.struct("lat", "lon")).alias("_p")] + list(extra or [])
    out = df.groupBy(*keys).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "_p"]
    return out.select(*keys, "_p.lat", "_p.lon", *rest)
