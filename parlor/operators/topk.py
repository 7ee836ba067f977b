"""Top-k rows per group without one window task per group.

A group may hold a third of all rows, so ranking it in a single window partition
would put that third in one task. Rows are first ranked inside (group, hash bucket)
partitions and cut to k per bucket; the final ranking then sees at most
buckets x k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, spread: list[str], buckets: int = 64
) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must be a total order), with ``rank``."""
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pruned = bucketed.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        pruned.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_bucket", "_local")
    )
