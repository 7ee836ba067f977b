"""Florida extract: headerless Latin-1 CSV lines landed one per row.

Each landed line is decoded and split with built-in expressions. Lines with more
than the layout's sixteen fields are quarantined with their field count; short lines
are padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.address import let
from parlor.functions.csv import split_record
from parlor.functions.text import missing_to_null

FIELD_COUNT = 16
ENCODING = "ISO-8859-1"
SOURCES = ["Cosmetology", "Barbers"]

# Zero-based positions of the fields the pipeline names.
NAMED_POSITIONS = {
    1: "license_type",
    2: "licensee_name",
    3: "business_name",
    5: "line1",
    6: "line2",
    8: "city",
    9: "state",
    10: "zip",
    12: "license_number",
    13: "primary_status",
    14: "secondary_status",
}


def _keep_parsed(lines: DataFrame, record, keep) -> DataFrame:
    """Parse each line once into ``record(text, fields)`` and keep it when ``keep`` holds.

    The record is exploded from a one-element array filtered by ``keep``, so a line
    yields zero or one row from a single evaluation of the parse; a plain filter on
    the parsed columns would be pushed below the parse and evaluate it twice. Other columns
    of the lines, such as a run date, stay.
    """
    rec = let(
        F.decode(F.col("line"), ENCODING),
        lambda text: let(F.transform(split_record(text), missing_to_null), lambda f: record(text, f)),
    )
    return lines.select(*[c for c in lines.columns if c != "line"], F.inline(F.filter(F.array(rec), keep)))


def _fields(values: Column) -> list[Column]:
    return [F.get(values, i).alias(f"f{i:02d}") for i in range(FIELD_COUNT)]


def counted(lines: DataFrame) -> DataFrame:
    """All lines as f00 to f15, over-long ones too, with their field_count."""
    return _keep_parsed(lines, lambda text, f: F.struct(F.size(f).alias("field_count"), *_fields(f)), lambda r: F.lit(True))


def positional(lines: DataFrame) -> DataFrame:
    """Lines that fit the layout as line_no, source_file and f00 to f15, missing values null."""
    return _keep_parsed(lines, lambda text, f: F.struct(F.size(f).alias("_n"), *_fields(f)), lambda r: r["_n"] <= FIELD_COUNT).drop("_n")


def parse_extract(lines: DataFrame) -> DataFrame:
    """Lines that fit the layout with the named fields as text columns."""
    return named(positional(lines))


def named(raw: DataFrame) -> DataFrame:
    """Named fields of the positional raw table (f00..f15)."""
    fields = {f"f{i:02d}" for i in range(FIELD_COUNT)}
    return raw.select(
        *[c for c in raw.columns if c not in fields], *[F.col(f"f{i:02d}").alias(name) for i, name in NAMED_POSITIONS.items()]
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Over-long lines: line_no, source_file, field_count and the decoded line text."""
    return _keep_parsed(
        lines,
        lambda text, f: F.struct(F.size(f).cast("int").alias("field_count"), text.alias("line_text")),
        lambda r: r["field_count"] > FIELD_COUNT,
    )
