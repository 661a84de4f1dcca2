"""Proximity pairs: airborne aircraft closer than a distance and height at
the same second, found with a grid join instead of comparing all pairs.

Each observation is placed in a cell keyed by (second, latitude band,
longitude cell).  Latitude bands are higher than the search distance, and
each band's longitude cells are wide enough that any point within the search
distance of a point in that band lies in the same or a neighbouring cell,
however close to a pole the band is (bands near the poles are one cell).
Cells wrap at the antimeridian.  One side is placed in its own cell, the
other probes the up to nine cells around it in the band above, its own and
below; an equi-join on the cell key then yields only nearby candidates,
which the exact haversine and altitude tests filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import EARTH_RADIUS_KM, finite, haversine_km, to_ts


def _band_height(max_km: float) -> float:
    """Height of a latitude band in degrees, a little over the search distance."""
    return max(0.05, math.degrees(max_km / EARTH_RADIUS_KM) * 1.01)


def _band_cells(band: Column, max_km: float) -> tuple[Column, Column]:
    """(number of longitude cells, cell width in degrees) for a latitude band."""
    height = _band_height(max_km)
    lo = band * height - height
    hi = band * height + 2 * height
    worst = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    cmin = F.cos(F.radians(worst))
    s = math.sin(max_km / (2 * EARTH_RADIUS_KM))
    ratio = F.lit(s) / cmin
    width = F.degrees(2 * F.asin(F.least(F.lit(1.0), ratio))) * 1.01
    n = F.when((cmin <= 0) | (ratio >= 1) | (width >= 120), F.lit(1)).otherwise(
        F.floor(F.lit(360.0) / width).cast("int"))
    return n, F.lit(360.0) / n


def _lon_cell(lon: Column, n: Column, w: Column) -> Column:
    return F.pmod(F.floor((lon + 180.0) / w).cast("int"), n)


def proximity_pairs(dedup: DataFrame, max_km: float = 5.0, max_alt_m: float = 300.0) -> DataFrame:
    """Unordered pairs (icao24_a < icao24_b) of airborne observations at the
    same second within ``max_km`` horizontally and ``max_alt_m`` vertically."""
    pts = (dedup.where((F.col("on_ground") == F.lit(False))
                       & finite("latitude").isNotNull() & finite("longitude").isNotNull()
                       & finite("baro_altitude").isNotNull()
                       & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
           .select("icao24", "last_contact", "latitude", "longitude", "baro_altitude",
                   F.floor(F.col("latitude") / _band_height(max_km)).cast("int").alias("band")))
    n, w = _band_cells(F.col("band"), max_km)
    home = pts.select(F.col("last_contact").alias("t"), "band",
                      _lon_cell(F.col("longitude"), n, w).alias("cell"),
                      F.col("icao24").alias("icao24_a"), F.col("latitude").alias("lat_a"),
                      F.col("longitude").alias("lon_a"), F.col("baro_altitude").alias("alt_a"))
    # The probe side: the band above, its own band and the band below, then
    # in each the cell under the point and its two neighbours.  Done as two
    # small explodes so the generated code stays compact.
    by_band = pts.select("last_contact", "icao24", "latitude", "longitude", "baro_altitude",
                         F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))
                         .alias("pband"))
    nb, wb = _band_cells(F.col("pband"), max_km)
    c = _lon_cell(F.col("longitude"), nb, wb)
    probe = by_band.select(
        F.col("last_contact").alias("t"), F.col("pband").alias("band"),
        F.explode(F.array_distinct(F.array(F.pmod(c - 1, nb), c, F.pmod(c + 1, nb))))
        .alias("cell"),
        F.col("icao24").alias("icao24_b"), F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"), F.col("baro_altitude").alias("alt_b"))
    cand = home.join(probe, ["t", "band", "cell"]).where(F.col("icao24_a") < F.col("icao24_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    dalt = F.abs(F.col("alt_a") - F.col("alt_b"))
    return (cand.select(to_ts("t").alias("at"), "icao24_a", "icao24_b",
                        dist.alias("distance_km"), dalt.alias("altitude_diff_m"))
            .where((F.col("distance_km") < max_km) & (F.col("altitude_diff_m") < max_alt_m)))
