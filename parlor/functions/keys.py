"""Join keys: licensee and taxpayer name keys, and comparable location keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.address import let
from parlor.functions.text import drop_trailing_zero, strip
from parlor.profiles import KEY


def licensee_key(name: Column) -> Column:
    """Licensee name with commas removed, stripped and upper-cased ('DOE, PAT' -> 'DOE PAT')."""
    return F.upper(strip(F.regexp_replace(name, ",", "")))


def permit_key(taxpayer_name: Column) -> Column:
    """Taxpayer name stripped and upper-cased; commas are kept."""
    return F.upper(strip(taxpayer_name))


def name_words(name: Column) -> Column:
    """The words of a name in alphabetical order, upper-cased, without single letters; null with fewer than two.

    Names that differ in word order, commas or initials only get the same text.
    """
    words = F.filter(F.split(F.upper(name), r"(?U)[,\s]+"), lambda w: F.length(w) > 1)
    return let(words, lambda own: F.when(F.size(own) > 1, F.array_join(F.array_sort(own), " ")))


def normalize_location_key(df: DataFrame) -> DataFrame:
    """Cast the four key columns to text and remove one trailing '.0' from each."""
    return df.withColumns({c: drop_trailing_zero(F.col(c).cast("string")) for c in KEY})
