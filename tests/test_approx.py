"""Approximate queries against exact answers, within their stated bounds."""

import bisect
import math

import pytest

from flightlake.plans import queries as q
from oracle import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_aircraft_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {(r.origin_country, r.flight_date): (r.approx_aircraft, r.total_flights)
           for r in q.approx_unique_aircraft(spark, root).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(root).execute(
        "SELECT origin_country, ingestion_date, count(DISTINCT icao24), count(*) "
        "FROM flight_metrics GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for k, (n, rows) in exact.items():
        approx, total = got[k]
        assert total == rows
        assert abs(approx - n) <= (1 if n <= 20 else 0.05 * n), (k, approx, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_altitude_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    values = {}
    for country, alt in duck(root).execute(
            "SELECT origin_country, baro_altitude FROM flight WHERE on_ground = false "
            "AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)").fetchall():
        values.setdefault(country, []).append(alt)
    rows = q.altitude_quantiles_approx(spark, root).collect()
    assert {r.origin_country for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.origin_country])
        n = len(vals)
        assert r.n == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(vals, got) + 1
            hi = bisect.bisect_right(vals, got)
            assert lo <= hi, "returned value is not from the group"
            best = min(abs(rank - qv * n) for rank in (lo, hi, min(max(qv * n, lo), hi)))
            assert best <= 0.01 * n + 1, (r.origin_country, qv, got)


def test_heavy_hitters_bounds(spark):
    root = data_dir("sf0.01")
    got = {(r.day, r.icao24): r.observations for r in q.heavy_hitter_aircraft(spark, root).collect()}
    rows = duck(root).execute("""
        SELECT DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day,
               lower(trim(icao24)) AS ac, count(*) AS c,
               sum(count(*)) OVER (PARTITION BY 1) AS n
        FROM flight WHERE last_contact IS NOT NULL AND icao24 IS NOT NULL
          AND trim(icao24) <> '' GROUP BY 1, 2""").fetchall()
    totals = {}
    for day, ac, c, _ in rows:
        totals[day] = totals.get(day, 0) + c
    for day, ac, c, _ in rows:
        n = totals[day]
        if c >= 0.01 * n:
            assert (day, ac) in got and abs(got[(day, ac)] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (day, ac) not in got
    assert not math.isnan(sum(got.values()))
