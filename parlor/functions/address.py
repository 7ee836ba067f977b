"""Street address cleaning: rejection, scrubbing, standardization and part labels.

Every function returns a ``Column`` so the whole cleaning chain compiles into the
same stage as the scan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.text import strip

# Words that open a unit designator (type followed by its id).
UNIT_WORDS = ["APT", "UNIT", "STE", "SUITE", "LOT", "TRLR", "BLDG", "RM"]
# Compass directionals that may precede or follow a street name.
DIRECTIONALS = ["N", "S", "E", "W", "NE", "NW", "SE", "SW"]
# Substrings of a cleaned address that suggest a home rather than a business.
RESIDENTIAL_MARKERS = ["APT", "UNIT", "TRLR", "LOT"]
# Common street suffixes (USPS Publication 28 abbreviations and their long forms).
STREET_SUFFIXES = [
    "ALY", "ALLEY", "AVE", "AVENUE", "BLVD", "BOULEVARD", "BND", "BEND", "CIR", "CIRCLE",
    "CT", "COURT", "CV", "COVE", "CRES", "CRESCENT", "DR", "DRIVE", "EXPY", "EXPRESSWAY",
    "FWY", "FREEWAY", "HWY", "HIGHWAY", "LN", "LANE", "LOOP", "PATH", "PIKE", "PKWY",
    "PARKWAY", "PL", "PLACE", "PLZ", "PLAZA", "PT", "POINT", "RD", "ROAD", "ROW", "RUN",
    "SQ", "SQUARE", "ST", "STREET", "TER", "TERRACE", "TRL", "TRAIL", "WAY", "XING",
    "CROSSING",
]

REASON_TOO_SHORT = "Too Short"
REASON_PO_BOX = "PO Box Filter"


def join_lines(line1: Column, line2: Column) -> Column:
    """Address lines joined by one space, a null line counting as empty, then stripped."""
    return strip(F.concat_ws(" ", line1, line2))


def reject_reason(raw: Column) -> Column:
    """'Too Short' under three characters, 'PO Box Filter' for a leading PO BOX, else null."""
    return F.when(F.length(raw) < 3, F.lit(REASON_TOO_SHORT)).when(
        F.upper(raw).startswith("PO BOX"), F.lit(REASON_PO_BOX)
    )


def scrub(raw: Column) -> Column:
    """Upper-case and delete every character other than A-Z, 0-9, space, '-' and '#'."""
    return F.regexp_replace(F.upper(raw), "[^A-Z0-9 #-]", "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column function).

    Catalyst inlines a column referenced several times into each reference; binding
    it as the single element of a lambda keeps one evaluation per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _words(scrubbed: Column) -> Column:
    return F.filter(F.split(scrubbed, " "), lambda w: w != "")


def _empty_words(words: Column) -> Column:
    return F.slice(words, 1, 0)


def _unit_at(words: Column) -> Column:
    """Index of the first word after the first that opens a unit; the word count if none."""
    n = F.size(words)
    return F.coalesce(
        F.array_min(
            F.transform(
                words,
                lambda w, i: F.when((i >= 1) & (w.isin(UNIT_WORDS) | w.startswith("#")), i).otherwise(n),
            )
        ),
        n,
    )


def _layout(words: Column, unit_at: Column) -> dict[str, Column]:
    """Number, street words and unit of a word array, given the unit position."""
    n = F.size(words)
    first = F.get(words, 0)
    has_number = F.coalesce(first.rlike("^[0-9]"), F.lit(False))
    street = F.slice(words, 2, F.greatest(unit_at - 1, F.lit(0)))
    unit_word = F.get(words, unit_at)
    unit = F.when(
        unit_at < n,
        F.when(unit_word.startswith("#"), F.array(unit_word)).otherwise(F.slice(words, unit_at + 1, 2)),
    ).otherwise(_empty_words(words))
    return {"first": first, "has_number": has_number, "street": street, "unit": unit}


_UNIT_ALT = "|".join(UNIT_WORDS)
_DIR_ALT = "|".join(DIRECTIONALS)
_SEP = "\u0001"
# number, then street words (none a unit word, none starting with '#'), then an
# optional unit (type plus one word, or a '#' word); anything after the unit is dropped.
_LAYOUT = (
    r"^([^ ]+)((?: (?!(?:" + _UNIT_ALT + r")(?: |$))[^ #][^ ]*+)*+)"
    r"(?: ((?:" + _UNIT_ALT + r")(?: [^ ]+)?|#[^ ]*))?.*$"
)
# A directional right after the number and one right before the unit or end, around
# the street words in between (each street word carries its leading space).
_AROUND_DIRECTIONALS = r"^(?: (?:" + _DIR_ALT + r")(?= |$))?(.*?)(?: (?:" + _DIR_ALT + r"))?$"


def _assemble(layout: Column) -> Column:
    number = F.substring_index(layout, _SEP, 1)
    street = F.substring_index(F.substring_index(layout, _SEP, 2), _SEP, -1)
    unit = F.substring_index(layout, _SEP, -1)
    inner = F.regexp_replace(street, _AROUND_DIRECTIONALS, "$1")
    kept = F.coalesce(F.nullif(inner, F.lit("")), street)
    return F.concat(number, kept, F.when(unit != "", F.concat(F.lit(" "), unit)).otherwise(F.lit("")))


def standardize_scrubbed(scrubbed: Column) -> Column:
    """Number, street words, unit type and unit id of a scrubbed address.

    Words are the space-separated parts. With a leading number, a unit starts at the
    first later word that is a unit type (taking the next word as its id) or begins
    with '#' (an id alone), and words after it are dropped; a directional right after
    the number and one right before the unit or end are dropped unless no street word
    would remain. Text without a leading number keeps all its words. Never null for
    a non-null input. Built from regular expressions so it runs in generated code.
    """
    words = F.trim(F.regexp_replace(scrubbed, " +", " "))
    split = "$1" + _SEP + "$2" + _SEP + "$3"
    return let(
        words,
        lambda w: F.when(w.rlike("^[0-9]"), let(F.regexp_replace(w, _LAYOUT, split), _assemble)).otherwise(w),
    )


def clean_address(raw: Column) -> Column:
    """Standardized address of a raw address, or null when the raw address is rejected."""
    return let(raw, lambda r: F.when(reject_reason(r).isNull(), standardize_scrubbed(scrub(r))))


def with_clean_address(rows: DataFrame) -> DataFrame:
    """The rows with address_clean, cleaned from raw_address.

    The column comes out of a one-element array, so that later tests on it read the result
    instead of being pushed below the cleaning and repeating it.
    """
    return rows.select("*", F.inline(F.array(F.struct(clean_address(F.col("raw_address")).alias("address_clean")))))


def _parse_words(words: Column, unit_at: Column) -> Column:
    p = _layout(words, unit_at)
    return let(p["street"], lambda st: let(p["unit"], lambda un: _parse_parts(words, p, st, un)))


def _parse_parts(words: Column, p: dict, street: Column, unit: Column) -> Column:
    m = F.size(street)
    d_first = (m >= 2) & F.coalesce(F.get(street, 0).isin(DIRECTIONALS), F.lit(False))
    d_last = (m - F.when(d_first, 1).otherwise(0) >= 2) & F.coalesce(
        F.get(street, m - 1).isin(DIRECTIONALS), F.lit(False)
    )
    start = F.when(d_first, 2).otherwise(1)
    length = m - F.when(d_first, 1).otherwise(0) - F.when(d_last, 1).otherwise(0)
    core = F.slice(street, start, F.greatest(length, F.lit(0)))
    k = F.size(core)
    has_suffix = (k >= 2) & F.coalesce(F.get(core, k - 1).isin(STREET_SUFFIXES), F.lit(False))
    name_words = F.when(has_suffix, F.slice(core, 1, F.greatest(k - 1, F.lit(0)))).otherwise(core)
    unit_is_id_only = F.coalesce(F.get(unit, 0).startswith("#"), F.lit(False))
    numbered = F.struct(
        p["first"].alias("address_number"),
        F.when(d_first, F.get(street, 0)).alias("pre_directional"),
        F.nullif(F.array_join(name_words, " "), F.lit("")).alias("street_name"),
        F.when(has_suffix, F.get(core, k - 1)).alias("street_suffix"),
        F.when(d_last, F.get(street, m - 1)).alias("post_directional"),
        F.when(~unit_is_id_only, F.get(unit, 0)).alias("unit_type"),
        F.when(unit_is_id_only, F.get(unit, 0)).otherwise(F.get(unit, 1)).alias("unit_id"),
    )
    none = F.lit(None).cast("string")
    unnumbered = F.struct(
        none.alias("address_number"),
        none.alias("pre_directional"),
        F.nullif(F.array_join(words, " "), F.lit("")).alias("street_name"),
        none.alias("street_suffix"),
        none.alias("post_directional"),
        none.alias("unit_type"),
        none.alias("unit_id"),
    )
    return F.when(p["has_number"], numbered).otherwise(unnumbered)


def parse_scrubbed(scrubbed: Column) -> Column:
    """Label the parts of a scrubbed address as a struct.

    Fields: address_number, pre_directional, street_name, street_suffix,
    post_directional, unit_type, unit_id. A grammar over the word sequence
    ``number [dir] name [suffix] [dir] [unit-type unit-id]``: the unit is split off
    first, a leading or trailing directional is labelled only when a street word
    remains, and the last remaining street word is the suffix when it is a known one
    and not the only word. Text without a leading number is all street name.
    """
    return let(_words(scrubbed), lambda w: let(_unit_at(w), lambda u: _parse_words(w, u)))


def building_and_unit(scrubbed: Column) -> Column:
    """(building, unit) of a scrubbed address: the words before its unit designator, and those from there on.

    ``unit`` is null if there is none. The first word never opens a unit.
    """

    def cut(words: Column, at: Column) -> Column:
        rest = F.array_join(F.slice(words, at + 1, F.size(words)), " ")
        return F.struct(F.array_join(F.slice(words, 1, at), " ").alias("building"), F.when(at < F.size(words), rest).alias("unit"))

    return let(_words(scrubbed), lambda words: let(_unit_at(words), lambda at: cut(words, at)))


def address_type(total: Column, address: Column) -> Column:
    """'Residential' for at most one license at an address with a unit marker, else 'Commercial'."""
    marked = F.lit(False)
    for marker in RESIDENTIAL_MARKERS:
        marked = marked | F.coalesce(F.instr(address, marker) > 0, F.lit(False))
    return F.when((total <= 1) & marked, F.lit("Residential")).otherwise(F.lit("Commercial"))
