"""parlor: barber and cosmetology license records turned into location analytics on Spark.

The package reads state license extracts, standardizes street addresses, recovers
missing addresses from shop and sales-tax permit records, rolls licenses up to one
row per street location, attaches cached coordinates and publishes map-ready state
and national tables, all as DataFrame transforms.
"""

__all__ = ["functions", "operators", "plans", "profiles", "session", "sources", "streaming"]
