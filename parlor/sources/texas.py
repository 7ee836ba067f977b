"""Texas extracts: five landed sources unioned in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlor.functions.text import blank_to_null
from parlor.profiles import TEXAS_SOURCES, TEXAS_TEXT_COLUMNS


def source_rank():
    """1-based load position of the row's source; null for an unknown source."""
    rank = None
    for i, name in enumerate(TEXAS_SOURCES, start=1):
        cond = F.col("source_file") == name
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return rank


def scan_sources(rows: DataFrame) -> DataFrame:
    """row_no, source_rank, source_file and the text columns, exactly empty strings as null.

    A column a source lacks is null for that source's rows.
    """
    present = set(rows.columns)
    cols = [
        blank_to_null(F.col(c)).alias(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in TEXAS_TEXT_COLUMNS
    ]
    return rows.select("row_no", source_rank().cast("int").alias("source_rank"), "source_file", *cols)


def raw_snapshot(rows: DataFrame) -> DataFrame:
    """Every landed row, all columns as text and unchanged, for the raw table."""
    present = set(rows.columns)
    cols = [
        F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in TEXAS_TEXT_COLUMNS
    ]
    return rows.select("row_no", "source_file", *cols)


def missing_sources(scan: DataFrame) -> list[str]:
    """Sources that produced no rows, in load order (one small aggregate)."""
    seen = {r["source_file"] for r in scan.select("source_file").distinct().collect()}
    return [s for s in TEXAS_SOURCES if s not in seen]
