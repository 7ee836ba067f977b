"""One-row audit tables built from several counts without joining single rows.

Each part contributes a one-row aggregate with its own counters set and the others
zero; the parts are unioned and summed once. No cross join is needed and every part
is an ordinary distributed aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_part(df: DataFrame, counters: dict[str, Column], columns: list[str]) -> DataFrame:
    """A one-row aggregate of ``counters`` (Column aggregates), zero for the other columns."""
    aggs = [
        (counters[c] if c in counters else F.lit(0)).cast("bigint").alias(c) for c in columns
    ]
    return df.agg(*aggs)


def combine_parts(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Sum the one-row parts column by column into a single row."""
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])
