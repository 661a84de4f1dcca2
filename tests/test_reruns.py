"""Reruns and odd values: what an earlier run left must not show through."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightlake.operators.components import connected_components
from flightlake.operators.decode import decode_messages, message_field_profile, message_quarantine, snapshot_states
from flightlake.operators.model import fit_profile, score
from flightlake.operators.proximity import proximity_pairs
from flightlake.operators.quality import schema_report
from flightlake.operators.summary import country_summary
from flightlake.plans import jobs, tables
from flightlake.schemas import FLIGHT_METRICS_SCHEMA, FLIGHT_SCHEMA
from flightlake.sources.tables import read_flight, read_metrics
from oracle import data_dir

DAY = dt.date(2025, 5, 5)


def test_publishing_an_empty_date_leaves_no_rows(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    tables.publish_partition(metrics, DAY, tmp_out)
    assert spark.read.parquet(tmp_out).count() > 0
    tables.publish_partition(metrics.limit(0), DAY, tmp_out)
    assert spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(tmp_out).count() == 0


def test_daily_job_without_accepted_rows_empties_the_date(spark, tmp_out):
    flight = read_flight(spark, data_dir("sf0.001"))
    out, bad = os.path.join(tmp_out, "metrics"), os.path.join(tmp_out, "bad")
    clock = dt.datetime(2025, 6, 1)
    assert jobs.run_daily_metrics(flight, DAY, clock, out, bad)["rows"] > 0
    none = flight.withColumn("icao24", F.lit(None).cast("string"))
    assert jobs.run_daily_metrics(none, DAY, clock, out, bad)["rows"] == 0
    assert spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(out).count() == 0


def test_table_load_replaces_an_empty_date_and_keeps_others(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    spark.sql(f"CREATE DATABASE rerun LOCATION '{tmp_out}/db'")
    other = dt.date(2025, 5, 6)
    for day in (DAY, other):
        tables.load_metrics_table(spark, metrics, day, "rerun.metrics", location=f"{tmp_out}/table")
    kept = spark.table("rerun.metrics").where(F.col("ingestion_date") == other).count()
    report = tables.load_metrics_table(spark, metrics.limit(0), DAY, "rerun.metrics").first()
    assert report.rows_loaded == 0
    assert spark.table("rerun.metrics").count() == kept > 0


def test_backfill_rerun_does_not_double_the_quarantine(spark, tmp_out):
    flight = read_flight(spark, data_dir("odd"))
    counts = []
    for _ in range(2):
        jobs.run_metrics_backfill(flight, dt.datetime(2025, 6, 1), f"{tmp_out}/m", f"{tmp_out}/q")
        counts.append(spark.read.parquet(f"{tmp_out}/q").count())
    assert counts[0] == counts[1]


def test_csv_export_keeps_every_text(spark, tmp_out):
    # Deliberately awkward texts made up for the test.
    texts = ["a\nb", "\\N", "", None, "\\\\n", "\\\n", 'say "x", \\', " pad ", "\r\n", "\\"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    tables.export_table(rows, f"{tmp_out}/csv", "csv")
    back = tables.read_export(spark, f"{tmp_out}/csv", rows.schema, "csv").orderBy("i").collect()
    assert [r.t for r in back] == texts


# Corrupted records made up for the test, with the reason why each is refused.
BAD = [
    ('{"icao24":"a"} xyz', "not_object"), ('{"icao24":"a"}{"icao24":"b"}', "not_object"),
    ('{"icao24":"a"},{"icao24":"b"}', "not_object"), ('{"icao24":{"x":1}}', "bad_type"),
    ('{"icao24":"a","velocity":"NaN"}', "bad_type"), ('{"icao24":"a","velocity":NaN}', None),
    ('{"icao24":"[a]"}', None), ('{"icao24":12}', None), ("{'icao24':'abc'}", "not_object"),
    ('{"icao24":"a","velocity":+INF}', "not_object"), ('{"icao24":"+INF","velocity":-Infinity}', None),
    ('{"icao24":12.50,"callsign":1e2,"squawk":"7.0"}', None),
    ('{"icao24":"a","velocity":NaN,"note":{"velocity":"x"}}', None), ('{"icao24":NaN,"callsign":"[x","squawk":[1]}', "bad_type")]


def test_strict_messages(spark):
    df = spark.createDataFrame([(t.encode(), 0, i) for i, (t, _) in enumerate(BAD)], "value binary, partition int, offset long")
    reasons = {r.offset: r.reason for r in message_quarantine(df).collect()}
    assert [reasons.get(i) for i in range(len(BAD))] == [r for _, r in BAD]
    got = decode_messages(df, keep=["offset"]).orderBy("offset").collect()
    assert [r.icao24 for r in got] == [None, None, None, None, "a", "a", "[a]", "12", None, None, "+INF", "12.50", "a", "NaN"]
    assert got[4].velocity is None and got[5].velocity != got[5].velocity and got[12].velocity != got[12].velocity
    assert (got[10].velocity, got[11].callsign, got[11].squawk) == (float("-inf"), "1e2", "7.0")
    assert (got[13].callsign, got[13].squawk) == ("[x", None)


def test_fields_of_odd_messages(spark):
    """Made-up records: repeated keys, bare and quoted words, nested keys."""
    texts = ['{"a":1,"a":"x","velocity":NaN}', '{"velocity":"NaN","n":{"a":1},"":[null]," a":true}', '{"velocity":-Infinity}',
             '{"a":null}', '{"velocity":"\\"NaN\\""}', "[1]", "{'a':1}", '{"a":1}}', None]
    df = spark.createDataFrame([(t and t.encode(), dt.datetime(2025, 5, 1, 0, i)) for i, t in enumerate(texts)],
                               "value binary, timestamp timestamp")
    found = {(r.field, r.json_type): (r.records, r.declared) for r in message_field_profile(df).collect()}
    repeated = found.pop(("a", "number"), None) or found.pop(("a", "string"))
    assert repeated == (1, False) and found == {
        ("velocity", "number"): (2, True), ("velocity", "string"): (2, True), ("n", "object"): (1, False),
        ("", "array"): (1, False), (" a", "boolean"): (1, False), ("a", "null"): (1, False)}


def test_one_odd_item_keeps_the_other_vectors(spark):
    df = spark.createDataFrame([('{"states":[5,["a",1],null]}',), ('{"states":[[1]]} x',)], "body string")
    got = [r.s for r in df.select(snapshot_states("body").alias("s")).collect()]
    assert [v is None for v in got[0]] == [True, False, True] and len(got[0][1]) == 2
    assert got[1] is None


@pytest.mark.parametrize("values, mean", [([1e13, 3e13], 2e13), ([1e-7, 3e-7], 2e-7), ([1.0, float("inf")], float("inf"))])
def test_summary_means_are_arithmetic(spark, values, mean):
    rows = [("a", None, "X", v, v, "cruise", False, DAY, None, None, None) for v in values]
    names = ["icao24", "callsign", "origin_country", "altitude_km", "speed_kmh", "flight_phase", "is_anomaly",
             "ingestion_date", "processing_time", "longitude", "latitude"]
    df = spark.createDataFrame([dict(zip(names, r)) for r in rows], FLIGHT_METRICS_SCHEMA)
    assert country_summary(df, DAY).first().avg_altitude_km == pytest.approx(mean, rel=1e-12)


def test_missing_stored_column_is_reported(spark):
    df = spark.createDataFrame([("a",)], "icao24 string")
    report = {r.subject: r.observed for r in schema_report(spark, df).collect()}
    assert "missing" in report.values()


def test_long_chain_is_one_component(spark):
    links = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    got = connected_components(links).agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (2001, 0)


def test_wide_search_finds_far_pairs(spark):
    rows = [("a", 100, False, 50.0, 8.0, 1000.0), ("b", 100, False, 50.2, 8.0, 1000.0)]
    df = spark.createDataFrame(rows, "icao24 string, last_contact bigint, on_ground boolean, latitude double, "
                                     "longitude double, baro_altitude double")
    assert proximity_pairs(df, max_km=30).count() == 1
    assert proximity_pairs(df, max_km=5).count() == 0


def test_phase_without_spread_still_flags_extremes(spark):
    base = dict.fromkeys(FLIGHT_SCHEMA.fieldNames())
    calm = base | {"icao24": "a", "on_ground": True, "baro_altitude": 0.0, "velocity": 0.0, "vertical_rate": 0.0}
    air = [base | {"icao24": "b", "on_ground": False, "baro_altitude": 1000.0 * k, "velocity": 200.0 + k,
                   "vertical_rate": 0.0} for k in range(12)]
    flight = spark.createDataFrame([calm] * 40 + air, FLIGHT_SCHEMA)
    odd = spark.createDataFrame([calm | {"baro_altitude": 20000.0}], FLIGHT_SCHEMA)
    assert score(odd, fit_profile(flight), dt.datetime(2025, 6, 1)).first().score > 0
