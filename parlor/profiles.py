"""Per-state configuration: category rules, totals and bounding boxes.

A state is described by data, not by code, so adding a state means adding a
profile. The values below are the business rules of the license pipeline and must
stay exactly as written for results to be comparable across runs.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Inclusive latitude and longitude bounds of a state."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Bounding boxes, inclusive, used to reject geocoder points outside the state.
FLORIDA_BOX = Box(lat_min=24.3, lat_max=31.1, lon_min=-87.7, lon_max=-79.8)
TEXAS_BOX = Box(lat_min=25.8, lat_max=36.5, lon_min=-106.6, lon_max=-93.5)

BOXES = {"FL": FLORIDA_BOX, "TX": TEXAS_BOX}

# Florida license type codes per category (exact, case-sensitive, untrimmed).
FLORIDA_CODES = {
    "barber": ["BB", "BR", "BA"],
    "cosmetologist": ["CL", "FV", "FB", "FS"],
    "salon": ["CE", "MCS"],
    "barbershop": ["BS"],
    "owner": ["OR"],
}
# Florida codes that mark a school when they occur anywhere in the code.
FLORIDA_SCHOOL_MARKERS = ["PROV", "PVDR", "CRSE", "SPRV", "HIVC"]
# Florida primary statuses kept (current, pending) and the secondary status kept (active).
FLORIDA_PRIMARY_STATUSES = ["C", "P"]
FLORIDA_SECONDARY_STATUS = "A"
# Florida total: only these four counts add up to total_licenses.
FLORIDA_TOTAL_COUNTS = ["count_barber", "count_cosmetologist", "count_salon", "count_barbershop"]
FLORIDA_COUNTS = [
    "count_barber",
    "count_cosmetologist",
    "count_salon",
    "count_barbershop",
    "count_owner",
    "count_school",
]

# Texas subtype codes per group.
TEXAS_SUBTYPES = {
    "barbers": ["BA", "BT", "TE", "BR"],
    "cosmo": ["OP", "FA", "MA", "HW", "WG", "SH", "OR", "MR", "FI", "IN", "MI", "WI"],
    "places": ["CS", "MS", "FS", "HS", "FM", "WS", "BS", "DS"],
    "schools": ["BC", "VS", "JC", "PS"],
}
TEXAS_COUNTS = [
    "count_barber",
    "count_cosmetologist",
    "count_salon",
    "count_barbershop",
    "count_school",
    "count_booth",
]
# Texas sources in load order; the position is the source rank (1-based).
TEXAS_SOURCES = ["barber_schools", "cosmo_schools", "practitioners", "establishments", "ce_providers"]
# Texas sources whose rows may lend their address to licensees sharing the business name.
TEXAS_DONOR_SOURCES = ["establishments", "barber_schools", "cosmo_schools"]
# Texas text columns as landed.
TEXAS_TEXT_COLUMNS = [
    "license_type",
    "license_subtype",
    "license_number",
    "license_expiration_date",
    "county",
    "name",
    "business_name",
    "business_address_line1",
    "business_address_line2",
    "business_city_state_zip",
    "business_county",
    "mailing_address_line1",
    "mailing_address_line2",
    "mailing_city_state_zip",
    "phone",
]

# Location key shared by gold tables, the coordinate cache and geocoding requests.
KEY = ["address_clean", "city_clean", "state", "zip_clean"]

# Batch geocoder chunk size and the ceiling for single-address lookups per state and run.
BATCH_CHUNK_SIZE = 5000
POINT_ROUTE_LIMIT = 3000

# Export column orders.
FLORIDA_GOLD_COLUMNS = KEY + ["total_licenses"] + FLORIDA_COUNTS + ["address_type"]
TEXAS_GOLD_COLUMNS = KEY + ["total_licenses"] + TEXAS_COUNTS + ["address_type"]
ALL_COUNTS = [
    "count_barber",
    "count_cosmetologist",
    "count_salon",
    "count_barbershop",
    "count_owner",
    "count_school",
    "count_booth",
]
