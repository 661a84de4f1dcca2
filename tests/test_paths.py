"""Simplified tracks against plain recursion, hourly peaks, and times without a date."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlake.operators.airborne import peak_airborne
from flightlake.operators.simplify import simplified_tracks
from flightlake.plans import queries as q
from flightlake.schemas import FLIGHT_SCHEMA
from oracle import data_dir


def off_km(a, b, p):
    """Distance of ``p`` from where an even flight from ``a`` to ``b`` would be then."""
    part = (p[0] - a[0]) / (b[0] - a[0])
    lat, lon = [math.radians(a[i] + (b[i] - a[i]) * part) for i in (1, 2)]
    lat2, lon2 = math.radians(p[1]), math.radians(p[2])
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def simplified(path, tolerance):
    if len(path) < 3:
        return path
    far, i = max((off_km(path[0], path[-1], p), -i) for i, p in enumerate(path[1:-1], 1))
    if far <= tolerance:
        return [path[0], path[-1]]
    return simplified(path[:1 - i], tolerance)[:-1] + simplified(path[-i:], tolerance)


@pytest.mark.parametrize("gathered", [20_000, 4])
def test_simplified_tracks_equal_recursion(spark, gathered):
    """Also with stretches of four positions, so that whole paths are split by aggregation."""
    dedup = q._flown(spark, data_dir("sf0.001"), "latitude", "longitude", "baro_altitude")
    tracks = defaultdict(list)
    for r in dedup.orderBy("last_contact").collect():
        if None in (r.latitude, r.longitude) or math.isnan(r.latitude + r.longitude) or r.latitude == r.longitude == 0:
            continue
        paths = tracks[r.icao24]
        if not paths or r.last_contact - paths[-1][-1][0] > 7200:
            paths.append([])
        paths[-1].append((r.last_contact, r.latitude, r.longitude))
    want = {(a, path[0][0], *p) for a, paths in tracks.items() for path in paths for p in simplified(path, 5.0)}
    rows = simplified_tracks(spark, dedup, tolerance_km=5.0, gap=7200, gathered_positions=gathered).select(
        "icao24", F.unix_seconds("path_start"), F.unix_seconds("event_time"), "latitude", "longitude").collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert max(len(p) for paths in tracks.values() for p in paths) > 20


def test_peak_carries_aircraft_over_quiet_hours(spark):
    """Made-up contacts: a flies from 10:00 to 13:30 with one long silence, b for a moment."""
    h = 3600
    rows = [("a", 10 * h, False), ("a", 13 * h + 1800, False), ("b", 11 * h + 5, False), ("b", 11 * h + 9, True),
            ("c", 13 * h + 1800, False), ("c", 20 * h, False), ("d", 10**15, False)]
    found = peak_airborne(spark.createDataFrame(rows, "icao24 string, last_contact long, on_ground boolean"), max_gap=4 * h)
    assert [(r[0] // h, r[1], r[2]) for r in found.select(
        F.unix_seconds("hour_start"), "peak_aircraft", F.unix_seconds("peak_time")).orderBy("hour_start").collect()] == [
        (10, 1, 10 * h), (11, 2, 11 * h + 5), (12, 1, 12 * h), (13, 2, 13 * h + 1800), (20, 1, 20 * h)]


@pytest.mark.parametrize("name", [
    "arrival_latency_by_day", "stale_positions_by_day", "position_source_mix", "grid_density", "emergency_squawks",
    "aircraft_daily_activity", "heavy_hitter_aircraft", "daily_distance", "windowed_country_metrics", "flight_legs",
    "airport_hourly_movements", "peak_airborne", "simplified_tracks"])
def test_a_contact_time_in_microseconds_changes_no_other_row(spark, tmp_path, name):
    """The extra row is made up: one aircraft's contact times in another unit."""
    for table in ("flight", "tracks"):
        rows = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        odd = rows.where("on_ground = false and latitude > 1").limit(1).withColumns({
            "icao24": F.lit("ffffff"), "squawk": F.lit("7700"), "origin_country": F.lit("Nowhere"),
            "last_contact": F.col("last_contact") * 1_000_000})
        rows.unionByName(odd).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = [sorted(map(str, getattr(q, name)(spark, root).collect())) for root in (data_dir("sf0.001"), str(tmp_path))]
    extra = [r for r in after if "ffffff" in r or "Nowhere" in r]
    assert [r for r in after if r not in extra] == before and len(extra) <= 1
