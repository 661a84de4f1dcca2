"""Column functions against plain Python on generated inputs."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlake.functions import haversine_km, strip_ws, to_ts, utc_date_text, utc_hour_text

WS = [chr(i) for i in range(0x3001) if chr(i).isspace()]
texts = st.lists(st.text(alphabet=st.sampled_from(WS + list("aZé0 _")), max_size=8),
                 min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [v.strip() for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=4 * 10**9), min_size=1, max_size=30))
def test_utc_day_and_hour(spark, secs):
    df = spark.createDataFrame([(s,) for s in secs], "t bigint")
    got = [(r[0], r[1]) for r in df.select(utc_date_text("t"), utc_hour_text("t")).collect()]
    want = []
    for s in secs:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
        want.append((t.date().isoformat(), f"{t.hour:02d}"))
    assert got == want


def test_absurd_times_are_null(spark):
    df = spark.createDataFrame([(0,), (2**62,), (-2**62,), (None,)], "t bigint")
    assert [r[0] is None for r in df.select(to_ts("t")).collect()] == [False, True, True, True]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90),
                          st.floats(-180, 180)), min_size=1, max_size=20))
def test_haversine(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                F.col("d"))).collect()]
    for (la1, lo1, la2, lo2), g in zip(pts, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
        want = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
        assert math.isclose(g, want, rel_tol=1e-9, abs_tol=1e-9)
