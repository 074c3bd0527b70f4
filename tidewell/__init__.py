"""Load, validate and analyse geolocated, timestamped sensor observations with PySpark."""
