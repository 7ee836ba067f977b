"""Continuous versions of the geocoder reply intake and the cache compaction."""
