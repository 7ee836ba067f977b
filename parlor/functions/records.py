"""Records of whole CSV files held in a text column.

A record may span lines, because a value in quotes may hold line breaks, so record ends can't
be found line by line. The expressions here walk a file once, value by value. All loops are
possessive: they never give back what they took, which keeps the walk linear in the file's
length and its depth independent of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes enclose a value only at its start; a doubled quote inside stands for one, and text
# after the closing quote belongs to the value.
_VALUE = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
_SPACE = r"[\s&&[^\r\n]]"
_BLANK_LINES = rf"(?:{_SPACE}*+[\r\n])*+"
# One record (group 1), its line end and the lines of white space after it.
_RECORD = rf"(?U)(?!\z)((?:{_VALUE},)*+{_VALUE})(?:\r\n?|\n|\z){_BLANK_LINES}(?:{_SPACE}++\z)?"


def without_leading_blanks(text: Column) -> Column:
    """The text from its first line on that isn't only white space; a byte order mark goes too."""
    return F.regexp_replace(text, rf"(?U)\A\uFEFF?{_BLANK_LINES}(?:{_SPACE}++\z)?", "")


def record_runs(text: Column, records: int) -> Column:
    """The text cut into runs of exactly ``records`` records each, the last one shorter.

    Together the runs make up the whole text, unless a quote is never closed.
    """
    return F.regexp_extract_all(text, F.lit(f"(?:{_RECORD}){{1,{records}}}+"), 0)


def split_records(text: Column) -> Column:
    """The records of a text, without line ends; lines of white space only don't count."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def first_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD, 1)
