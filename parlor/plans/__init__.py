"""Query plans over the landed tables, one function per published query or job."""
