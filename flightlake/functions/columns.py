"""Reusable column expressions.

Times in the data are whole seconds since 1970 (UTC).  Day and hour helpers
work on those numbers directly, so results do not depend on the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every character whose
# str.isspace() is true (ASCII controls 9-13 and 28-31, space, NEL, NBSP,
# Ogham space mark, the U+2000..U+200A spaces, line and paragraph separators,
# narrow NBSP, medium math space, ideographic space).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; NULL stays NULL."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def aircraft_key(col: Column | str = "icao24") -> Column:
    """Transponder address as a join key: trimmed and lower-cased."""
    return F.lower(strip_ws(col))


def clean_callsign(col: Column | str = "callsign") -> Column:
    """Callsign for grouping: trimmed and upper-cased ('' when all blank)."""
    return F.upper(strip_ws(col))


def finite(col: Column | str) -> Column:
    """NaN becomes NULL, so rules and means skip it like a missing value."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def has_date(seconds: Column | str) -> Column:
    """Whether epoch seconds lie in the years 1 to 9999.  Times in other units,
    such as microseconds, do not."""
    return _c(seconds).between(-62_135_596_800, 253_402_300_799)


def to_ts(seconds: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP; NULL outside the years 1 to 9999."""
    return F.when(has_date(seconds), F.timestamp_seconds(_c(seconds)))


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999."""
    return F.when(has_date(seconds), F.date_from_unix_date(F.floor(_c(seconds) / 86400).cast("int")))


def utc_date_text(seconds: Column | str) -> Column:
    """UTC date of epoch seconds as 'yyyy-MM-dd' text."""
    return utc_day(seconds).cast("string")


def utc_hour_text(seconds: Column | str) -> Column:
    """UTC hour of day of epoch seconds as two-digit text."""
    hour = F.floor(F.pmod(_c(seconds), F.lit(86400)) / 3600).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def hour_start(seconds: Column | str) -> Column:
    """Epoch seconds truncated to the whole UTC hour, as a TIMESTAMP; NULL outside the years 1 to 9999."""
    return F.when(has_date(seconds), F.timestamp_seconds(F.floor(_c(seconds) / 3600) * 3600))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values later steps read instead of computing them again.

    The optimiser copies the expression of an ordinary column to every place that
    uses it, where it may run many times per row.  It leaves the output of a
    generator alone, here one with a single element.
    """
    made = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(made)))
