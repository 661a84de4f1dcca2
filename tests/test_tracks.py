"""Track operators against brute-force versions on made-up tracks whose
points straddle the time buckets the skew-safe lookups partition by."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from flightlake.operators import proximity, sequence, tracks
from flightlake.schemas import FLIGHT_SCHEMA


def _flight(spark, pts):
    """pts: (icao24, last_contact, lat, lon, alt, on_ground, callsign)."""
    rows = []
    for i, (ac, t, lat, lon, alt, og, cs) in enumerate(pts):
        rows.append((f"e{i}", ac, cs, "Spain", t, t, lon, lat, alt, og, 200.0, 0.0, 0.0, None,
                     alt, "1000", False, 0, t + 5, "2025-05-01", "00"))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def _random_tracks(seed=7, n=300):
    rnd = random.Random(seed)
    pts, used = [], set()
    for _ in range(n):
        ac = rnd.choice(["aa0001", "aa0002", "aa0003"])
        t = 1746057600 + rnd.choice([rnd.randrange(0, 20000), rnd.randrange(0, 400) * 60])
        if (ac, t) in used:
            continue
        used.add((ac, t))
        pts.append((ac, t, rnd.uniform(-60, 60), rnd.uniform(-170, 170),
                    rnd.choice([None, float("nan"), rnd.uniform(0, 12000)]),
                    rnd.choice([True, False, None]), rnd.choice(["AB1 ", "ab1", "CD2", "", None])))
    return pts


def _by_aircraft(pts):
    out = {}
    for p in sorted(pts, key=lambda p: (p[0], p[1])):
        out.setdefault(p[0], []).append(p)
    return out


@pytest.mark.parametrize("bucket", [60, 900, 86400])
def test_with_previous_matches_brute_force(spark, bucket):
    pts = _random_tracks()
    df = _flight(spark, pts).select("icao24", "last_contact", "latitude")
    got = {(r.icao24, r.last_contact): (r.prev_last_contact, r.prev_latitude) for r in
           sequence.with_previous(df, ["latitude"], bucket_seconds=bucket).collect()}
    want = {}
    for ac, seq in _by_aircraft(pts).items():
        for i, p in enumerate(seq):
            want[(ac, p[1])] = (seq[i - 1][1], seq[i - 1][2]) if i else (None, None)
    assert got == want


def test_running_max_matches_brute_force(spark):
    pts = _random_tracks(seed=3)
    df = _flight(spark, pts).select(
        "icao24", "last_contact",
        F.when(F.col("last_contact") % 3 == 0, F.col("last_contact")).alias("v"))
    got = {(r.icao24, r.last_contact): r.m for r in
           sequence.running_max(df, "v", "m", bucket_seconds=120).collect()}
    for ac, seq in _by_aircraft(pts).items():
        best = None
        for p in seq:
            if p[1] % 3 == 0:
                best = p[1] if best is None else max(best, p[1])
            assert got[(ac, p[1])] == best


def test_flight_legs_brute_force(spark):
    pts = _random_tracks(seed=11)
    got = {(r.icao24, r.leg_start.replace(tzinfo=None)): (r.observations, r.callsign)
           for r in tracks.flight_legs(_flight(spark, pts), gap=1800, bucket_seconds=300).collect()}
    want = {}
    for ac, seq in _by_aircraft(pts).items():
        legs, cur = [], []
        for p in seq:
            if cur and p[1] - cur[-1][1] > 1800:
                legs.append(cur)
                cur = []
            cur.append(p)
        legs.append(cur)
        for leg in legs:
            votes = {}
            for p in leg:
                cs = (p[6] or "").strip().upper()
                if cs:
                    votes[cs] = votes.get(cs, 0) + 1
            top = min(votes, key=lambda c: (-votes[c], c)) if votes else None
            start = dt.datetime.fromtimestamp(leg[0][1], dt.timezone.utc).replace(tzinfo=None)
            want[(ac, start)] = (len(leg), top)
    assert got == want


def test_minute_tracks_brute_force(spark):
    pts = [("aa0001", 1746057600 + t, 10 + t / 1000, 20 - t / 500, a, False, "X")
           for t, a in [(0, 100.0), (50, None), (170, 300.0), (700, 400.0), (960, 500.0),
                        (1150, float("nan")), (1260, 600.0)]]
    got = {r.minute.replace(tzinfo=None): (r.latitude, r.longitude, r.baro_altitude)
           for r in tracks.minute_tracks(_flight(spark, pts), max_gap=300,
                                         bucket_seconds=120).collect()}
    fixes = [(p[1], p[2], p[3], None if p[4] is None or math.isnan(p[4]) else p[4]) for p in pts]
    want = {}
    for m in range(1746057600, 1746057600 + 1400, 60):
        a = max((f for f in fixes if f[0] <= m), default=None, key=lambda f: f[0])
        b = min((f for f in fixes if f[0] >= m), default=None, key=lambda f: f[0])
        if a is None or b is None or m - a[0] > 300 or b[0] - m > 300:
            continue
        if a[0] == m:
            val = (a[1], a[2], a[3])
        else:
            k = (m - a[0]) / (b[0] - a[0])
            alt = a[3] + (b[3] - a[3]) * k if a[3] is not None and b[3] is not None else None
            val = (a[1] + (b[1] - a[1]) * k, a[2] + (b[2] - a[2]) * k, alt)
        want[dt.datetime.fromtimestamp(m, dt.timezone.utc).replace(tzinfo=None)] = val
    assert got.keys() == want.keys()
    for k in want:
        for x, y in zip(got[k], want[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9)


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_proximity_pairs_brute_force(spark):
    # Made-up clusters of aircraft near the equator, the antimeridian and the
    # poles, where longitude cells are widest.
    rnd = random.Random(5)
    centres = [(0.0, 10.0), (45.0, 179.99), (45.0, -179.99), (89.97, 0.0), (-89.99, 120.0),
               (70.0, -30.0), (0.0, 0.01)]
    pts = []
    for i in range(160):
        c = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.06, 0.06)))
        lon = ((c[1] + rnd.uniform(-0.1, 0.1) + 180) % 360) - 180
        pts.append((f"b{i:05d}", 1746057600 + (i % 2), lat, lon, rnd.uniform(1000, 1600),
                    False, "X"))
    got = {(r.icao24_a, r.icao24_b) for r in
           proximity.proximity_pairs(_flight(spark, pts)).collect()}
    want = set()
    for a in pts:
        for b in pts:
            if a[0] < b[0] and a[1] == b[1] and abs(a[4] - b[4]) < 300 \
                    and _hav((a[2], a[3]), (b[2], b[3])) < 5:
                want.add((a[0], b[0]))
    assert len(want) > 20
    assert got == want


def test_airport_clusters_brute_force(spark):
    from flightlake.operators.clusters import airport_clusters
    # Made-up ground fixes: busy cells forming an L, a diagonal pair, a lone
    # cell, and a quiet cell that must not join anything.
    busy = [(100, 200), (100, 201), (101, 201), (102, 201), (300, 300), (301, 301), (500, 10)]
    quiet = [(101, 202)]
    pts, i = [], 0
    for cells, n in ((busy, 25), (quiet, 5)):
        for la, lo in cells:
            for k in range(n):
                pts.append((f"c{i % 7:05d}", 1746057600 + i, (la + 0.5) / 100, (lo + 0.5) / 100,
                            None, True, "X"))
                i += 1
    got = {r.cluster_key: (r.cells, r.observations) for r in
           airport_clusters(spark, _flight(spark, pts), min_obs=20).collect()}
    assert got == {"100_200": (4, 100), "300_300": (2, 50), "500_10": (1, 25)}


def test_airport_traffic_daily(spark):
    from flightlake.operators.clusters import airport_traffic_daily
    from flightlake.operators.observations import dedup_observations
    # Made-up traffic: a parked transponder makes cells (100,200) and (101,201)
    # busy; two aircraft land there and one takes off again; a landing far
    # away belongs to no cluster.
    t0 = 1746057600
    pts = [("park01", t0 + i, 1.005 if i % 2 else 1.015, 2.005 if i % 2 else 2.015, None,
            True, None) for i in range(60)]
    pts += [("ac0001", t0 + 100, 1.2, 2.2, 900.0, False, "A"),
            ("ac0001", t0 + 200, 1.006, 2.006, None, True, "A"),
            ("ac0001", t0 + 900, 1.016, 2.016, None, True, "A"),
            ("ac0001", t0 + 1000, 1.1, 2.1, 300.0, False, "A"),
            ("ac0002", t0 + 86400 + 50, 1.3, 2.3, 900.0, False, "B"),
            ("ac0002", t0 + 86400 + 150, 1.0155, 2.0155, None, True, "B"),
            ("ac0003", t0 + 10, 40.0, 40.0, 900.0, False, "C"),
            ("ac0003", t0 + 20, 40.0, 40.0, None, True, "C")]
    dedup = dedup_observations(_flight(spark, pts))
    got = {(r.cluster_key, r.day.isoformat()): (r.takeoffs, r.landings, r.aircraft)
           for r in airport_traffic_daily(spark, dedup).collect()}
    assert got == {("100_200", "2025-05-01"): (1, 1, 1), ("100_200", "2025-05-02"): (0, 1, 1)}, got


def test_airport_ground_times(spark):
    from flightlake.operators.clusters import airport_ground_times
    from flightlake.operators.observations import dedup_observations
    # Made-up traffic: a parked transponder makes a busy cluster; ac0001
    # lands there and leaves 800 s later, ac0002 lands and stays.
    t0 = 1746057600
    pts = [("park01", t0 + i, 1.005, 2.005, None, True, None) for i in range(40)]
    pts += [("ac0001", t0 + 100, 1.2, 2.2, 900.0, False, "A"),
            ("ac0001", t0 + 200, 1.006, 2.006, None, True, "A"),
            ("ac0001", t0 + 1000, 1.1, 2.1, 300.0, False, "A"),
            ("ac0002", t0 + 50, 1.3, 2.3, 900.0, False, "B"),
            ("ac0002", t0 + 150, 1.0055, 2.0055, None, True, "B")]
    rows = airport_ground_times(spark, dedup_observations(_flight(spark, pts))).collect()
    assert [(r.cluster_key, r.turnarounds, r.aircraft, r.max_ground_minutes) for r in rows] == [
        ("100_200", 1, 1, 800 / 60)]
