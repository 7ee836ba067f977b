"""Dense ids 0..n-1 per group without a single-partition window.

Rows are spread over a given number of hash buckets derived from their own values,
so the assignment does not depend on how Spark partitions the data at run time and a
retried task reproduces it. Row numbers are taken inside each (group, bucket); a
running offset per bucket comes from a table of at most groups x buckets rows,
which is broadcast. A caller whose rows grow raises the number of buckets with them, at
tens of thousands of rows a bucket, so that no task sorts many and the table stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(order: list[str], buckets: int) -> Column:
    """The bucket a row is numbered in; ids follow the buckets, so rows with near ids share few of them."""
    return F.pmod(F.xxhash64(*order), F.lit(buckets))


def dense_ids(df: DataFrame, group: str, order: list[str], buckets: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col``: 0..n-1 within each value of ``group``, each id once.

    ``order`` must identify a row within its group (ties are broken arbitrarily).
    """
    bucketed = df.withColumn("_bucket", bucket_of(order, buckets))
    cell = Window.partitionBy(group, "_bucket")
    numbered = bucketed.withColumns(
        {"_rn": F.row_number().over(cell.orderBy(*order)) - 1, "_n": F.count(F.lit(1)).over(cell)}
    )
    # Bucket sizes come from the numbered rows themselves, so both branches share one
    # shuffle and the input is computed once.
    sizes = numbered.groupBy(group, "_bucket").agg(F.max("_n").alias("_n"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).select(
        group, "_bucket", "_offset"
    )
    return (
        numbered.join(F.broadcast(offsets), [group, "_bucket"], "inner")
        .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_n", "_offset")
    )
