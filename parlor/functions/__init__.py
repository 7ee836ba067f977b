"""Column-level functions: text, CSV fields, addresses, localities, categories, keys, geocoding."""
