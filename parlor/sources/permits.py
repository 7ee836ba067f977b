"""Sales-tax permit outlets: the four columns address recovery needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

PERMIT_COLUMNS = ["row_no", "taxpayer_name", "outlet_address", "outlet_city", "outlet_zip_code"]

# All columns of the landed table; a run without one goes on with no permits.
PERMIT_TABLE = (
    "row_no bigint, taxpayer_number string, taxpayer_name string, outlet_number string, outlet_name string, "
    "outlet_address string, outlet_city string, outlet_state string, outlet_zip_code string, outlet_county_code string, "
    "outlet_naics_code string, outlet_permit_issue_date string"
)


def scan_permits(permits: DataFrame) -> DataFrame:
    """row_no and the four text columns, unchanged."""
    return permits.select(*PERMIT_COLUMNS)
