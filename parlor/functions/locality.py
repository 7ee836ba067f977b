"""City and ZIP from a free-text locality such as 'AUSTIN, TX 78701-1234'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlor.functions.text import strip


def locality_pattern(state: str) -> str:
    """First match of 'city [,] STATE zip5', case-sensitive, searched anywhere."""
    return r"(?U)(.*?)\s*,?\s*" + state + r"\s*(\d{5})"


def city_zip(locality: Column, state: str = "TX") -> tuple[Column, Column]:
    """(city, zip5); both null when the pattern does not match. City may be ''."""
    pattern = locality_pattern(state)
    matched = F.coalesce(locality.rlike(pattern), F.lit(False))
    city = F.when(matched, strip(F.regexp_extract(locality, pattern, 1)))
    zip5 = F.when(matched, F.regexp_extract(locality, pattern, 2))
    return city, zip5
