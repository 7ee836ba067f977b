"""Places in a total order, and exact medians, without a window over a whole group.

Spark range-partitions the rows by the order, so a group that holds a third of them is spread
over many tasks. A row's place is its place in its partition after all rows of the partitions
before, whose sizes (one number a partition) pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id holds the partition above, the row below


def with_position(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """The rows with their place, from 0, in ``order``. Ties get places in no fixed order."""
    rows = materialize(rows)  # the range partitioning reads its input twice
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS).cast("int")
    counts = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = [], 0
    for i in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(i, 0)
    place = F.get(F.lit(before).cast("array<bigint>"), part) + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn(name, place).drop("_at")


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group; for an even number of rows the mean of the two middle ones.

    ``keys`` and ``value`` must not be null.
    """
    placed = with_position(rows.select(*keys, value), [*map(F.col, keys), F.col(value)])
    spans = placed.groupBy(*keys).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    low, high = (F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))
    middles = spans.select(*keys, F.explode(F.array(F.col("_first") + low, F.col("_first") + high)).alias("position"))
    return middles.join(placed.select("position", value), "position").groupBy(*keys).agg(F.avg(value).alias(value))
