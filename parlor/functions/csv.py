"""CSV records held in a text column, split and quoted with built-in expressions.

Extract lines and geocoder replies arrive as CSV text inside a column. Splitting
them with a regular expression keeps the work in the JVM and gives the exact field
count, which a fixed-width CSV reader cannot report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted run (doubled quotes inside) or plain text.
# The record is prefixed with a comma so every field, empty ones included, is one
# non-empty match and the scan stays linear in the line length. The loops never give back
# what they took, so their depth doesn't grow with the text.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*+)$'


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and turn a doubled quote into one; text after the closing quote stays."""
    inner, rest = F.regexp_extract(field, _QUOTED, 1), F.regexp_extract(field, _QUOTED, 2)
    quoted = field.startswith('"') & field.rlike(_QUOTED)
    return F.when(quoted, F.concat(F.regexp_replace(inner, '""', '"'), rest)).otherwise(field)


def split_record(text: Column) -> Column:
    """Fields of one CSV record (comma separator, optional double-quote enclosure)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), unquote)


def quote_field(value: Column) -> Column:
    """Quote a value for CSV output when it holds a comma, a quote or a line break."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*values: Column) -> Column:
    """One CSV line with a trailing newline, quoting only where needed."""
    return F.concat(F.concat_ws(",", *[quote_field(v) for v in values]), F.lit("\n"))
