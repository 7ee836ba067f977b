"""Text helpers shared by every scan and cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing whitespace by Unicode rules (no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Field values read as missing in the extracts (the usual spreadsheet and dataframe
# spellings of "no value"); an empty field is missing as well.
MISSING_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Exactly empty strings become null; whitespace-only values stay."""
    return F.nullif(c, F.lit(""))


def missing_to_null(c: Column) -> Column:
    """Empty fields and the missing-value tokens become null; other text is kept as is."""
    return F.when((c == "") | c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def digits5(zip_text: Column) -> Column:
    """The first five characters if all are digits 0 to 9, else null."""
    return F.nullif(F.regexp_extract(zip_text, "^[0-9]{5}", 0), F.lit(""))


def drop_trailing_zero(c: Column) -> Column:
    """Remove one trailing '.0' left by numeric imports: 33101.0 -> 33101, 33101.00 stays."""
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - F.lit(2))).otherwise(c)
