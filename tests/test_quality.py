"""Quality checks on both sides of every boundary, on made-up metrics rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.operators import quality as qo
from flightlake.schemas import FLIGHT_METRICS_SCHEMA

DAY = dt.date(2025, 5, 20)
T = dt.datetime(2025, 5, 21, tzinfo=dt.timezone.utc)


def _rows(n, nulls=None, day=DAY):
    """Made-up metrics rows; the first ``nulls[col]`` rows have ``col`` NULL."""
    nulls = nulls or {}
    out = []
    for i in range(n):
        out.append((None if i < nulls.get("icao24", 0) else f"a{i:05x}", "CS", "Spain",
                    None if i < nulls.get("altitude_km", 0) else 10.0, 800.0, "cruise", False,
                    day, T, None if i < nulls.get("longitude", 0) else 1.0,
                    None if i < nulls.get("latitude", 0) else 2.0))
    return out


def _report(spark, rows, run_date=DAY, as_of=DAY + dt.timedelta(days=1), df=None):
    df = df if df is not None else spark.createDataFrame(rows, FLIGHT_METRICS_SCHEMA)
    return {(r.check, r.subject): r for r in
            qo.quality_report(spark, df, run_date, as_of).collect()}


def test_budgets_at_and_over_the_limit(spark):
    at = {"icao24": 5, "longitude": 10, "latitude": 10, "altitude_km": 15}
    rep = _report(spark, _rows(40, at))
    assert all(r.passed for r in rep.values())
    assert rep[("nulls", "altitude_km")].observed == "15"
    for col in at:
        over = dict(at, **{col: at[col] + 1})
        rep = _report(spark, _rows(40, over))
        failed = [k for k, r in rep.items() if not r.passed]
        assert failed == [("nulls", col)]


def test_row_count_zero_then_one(spark):
    other = _rows(1, day=DAY - dt.timedelta(days=1))
    rep = _report(spark, other, as_of=DAY)
    assert rep[("row_count", "rows")].passed is False
    assert rep[("row_count", "rows")].observed == "0"
    rep = _report(spark, other + _rows(1))
    assert rep[("row_count", "rows")].passed is True


def test_schema_contract(spark):
    base = spark.createDataFrame(_rows(3), FLIGHT_METRICS_SCHEMA)
    extra = base.withColumn("extra", F.lit(1)).select("extra", *reversed(base.columns))
    assert all(r.passed for k, r in _report(spark, None, df=extra).items() if k[0] == "schema")
    nine = base.drop("longitude", "latitude")
    rep = _report(spark, None, df=nine)
    assert rep[("schema", "longitude")].observed == "missing"
    assert not rep[("schema", "latitude")].passed
    typed = base.withColumn("ingestion_date", F.col("ingestion_date").cast("string"))
    rep = _report(spark, None, df=typed)
    assert rep[("schema", "ingestion_date")].observed == "string"
    assert not rep[("schema", "ingestion_date")].passed


@pytest.mark.parametrize("age,ok", [(-1, True), (0, True), (1, True), (2, False)])
def test_freshness(spark, age, ok):
    as_of = DAY + dt.timedelta(days=age)
    rep = _report(spark, _rows(1), as_of=as_of)
    assert rep[("freshness", "ingestion_date")].passed is ok


def test_empty_table_is_stale_and_run_fails(spark):
    empty = spark.createDataFrame([], FLIGHT_METRICS_SCHEMA)
    rows = qo.quality_report(spark, empty, DAY, DAY).collect()
    fresh = [r for r in rows if r.check == "freshness"][0]
    assert fresh.observed is None and fresh.passed is False
    with pytest.raises(qo.QualityCheckFailed):
        qo.raise_on_failure(rows)


def test_null_budgets_by_day_counts_repeats_and_not_nan(spark):
    rows = _rows(3, {"altitude_km": 1}) * 2
    rows.append(rows[0][:3] + (float("nan"),) + rows[0][4:])
    out = qo.null_budgets_by_day(spark.createDataFrame(rows, FLIGHT_METRICS_SCHEMA)).collect()
    assert len(out) == 1
    assert (out[0].total_rows, out[0].null_altitude, out[0].within_budgets) == (7, 2, True)
