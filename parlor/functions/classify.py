"""License category flags from type codes, as 0/1 integer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parlor import profiles


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def _contains_any(text: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for needle in needles:
        cond = cond | (F.instr(text, needle) > 0)
    return cond


def florida_flags(code: Column) -> dict[str, Column]:
    """Six flags from a Florida license code, exact and case-sensitive."""
    codes = profiles.FLORIDA_CODES
    return {
        "is_barber": _flag(code.isin(codes["barber"])),
        "is_cosmetologist": _flag(code.isin(codes["cosmetologist"])),
        "is_salon": _flag(code.isin(codes["salon"])),
        "is_barbershop": _flag(code.isin(codes["barbershop"])),
        "is_owner": _flag(code.isin(codes["owner"])),
        "is_school": _flag(_contains_any(code, profiles.FLORIDA_SCHOOL_MARKERS)),
    }


def texas_flags(license_type: Column, license_subtype: Column) -> dict[str, Column]:
    """Six overlapping flags from upper-cased Texas type text and subtype code."""
    t = F.upper(F.coalesce(license_type, F.lit("")))
    s = F.upper(F.coalesce(license_subtype, F.lit("")))
    sub = profiles.TEXAS_SUBTYPES
    return {
        "is_barber": _flag(_contains_any(t, ["BARBER"]) & s.isin(sub["barbers"])),
        "is_cosmetologist": _flag(_contains_any(t, ["COSMO"]) & s.isin(sub["cosmo"])),
        "is_salon": _flag(_contains_any(t, ["COSMO", "SALON", "ESTAB"]) & s.isin(sub["places"])),
        "is_barbershop": _flag(_contains_any(t, ["BARBER", "SHOP"]) & s.isin(sub["places"])),
        "is_school": _flag(s.isin(sub["schools"])),
        "is_booth": _flag(_contains_any(t, ["BOOTH"])),
    }


def florida_active(primary: Column, secondary: Column) -> Column:
    """Current or pending and active; exact comparison, null is not active."""
    return F.coalesce(
        primary.isin(profiles.FLORIDA_PRIMARY_STATUSES) & (secondary == profiles.FLORIDA_SECONDARY_STATUS),
        F.lit(False),
    )
