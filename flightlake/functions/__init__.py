"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from flightlake.functions.columns import (
    EARTH_RADIUS_KM, WHITESPACE, aircraft_key, clean_callsign, compute_once, finite, has_date,
    haversine_km, hour_start, strip_ws, to_ts, utc_date_text, utc_day, utc_hour_text)

__all__ = [
    "EARTH_RADIUS_KM", "WHITESPACE", "aircraft_key", "clean_callsign", "compute_once", "finite",
    "has_date", "haversine_km", "hour_start", "strip_ws", "to_ts", "utc_date_text",
    "utc_day", "utc_hour_text",
]
