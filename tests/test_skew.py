"""One aircraft holding a large share of all rows: track lookups stay
correct and the hot aircraft's rows are spread over many tasks."""

import random

from pyspark.sql import functions as F

from flightlake.operators import sequence, summary
from flightlake.schemas import FLIGHT_METRICS_SCHEMA
from test_tracks import _by_aircraft, _flight


def _hot_tracks(n=3000, seed=2):
    # Made-up tracks: "hot001" reports every 10 s for most of a day, the
    # others sparsely.
    rnd = random.Random(seed)
    pts = [("hot001", 1746057600 + 10 * i, 50.0, 8.5, None, True, None) for i in range(n)]
    for k in range(40):
        for j in range(40):
            pts.append((f"ac{k:04d}", 1746057600 + rnd.randrange(0, 10 * n), 10.0, 10.0, 1000.0,
                        False, "X"))
    return list({(p[0], p[1]): p for p in pts}.values())


def test_previous_row_spreads_hot_aircraft(spark):
    pts = _hot_tracks()
    df = _flight(spark, pts).select("icao24", "last_contact")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sequence.with_previous(df, [], bucket_seconds=900)
        sizes = [r["count"] for r in out.where(F.col("icao24") == "hot001")
                 .groupBy(F.spark_partition_id().alias("p")).count().collect()]
        got = {(r.icao24, r.last_contact): r.prev_last_contact for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)
    for ac, seq in _by_aircraft(pts).items():
        for i, p in enumerate(seq):
            assert got[(ac, p[1])] == (seq[i - 1][1] if i else None)


def test_country_summary_with_hot_aircraft(spark):
    import datetime as dt
    t = dt.datetime(2025, 5, 2, tzinfo=dt.timezone.utc)
    day = dt.date(2025, 5, 1)
    rows = [("hot001", None, "Germany", 0.0, 1.0, "ground", False, day, t, 8.5, 50.0)] * 3000
    rows += [(f"ac{i:03d}", "X", "Germany", 10.0, 800.0, "cruise", False, day, t, 1.0, 1.0)
             for i in range(100)]
    out = summary.country_summary(spark.createDataFrame(rows, FLIGHT_METRICS_SCHEMA), day)
    r = out.collect()[0]
    assert (r.unique_aircraft, r.total_flights) == (101, 3100)
    assert abs(r.avg_altitude_km - 1000 / 3100) < 1e-12
