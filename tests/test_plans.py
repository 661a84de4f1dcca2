"""Plan properties: analytic queries stay on the JVM (no Python UDFs) and
read only the columns they use."""

import pytest

from flightlake.plans import queries as q
from oracle import data_dir

ANALYTIC = [
    "country_summary", "country_summary_all_days", "approx_unique_aircraft", "summary_rollup",
    "top_countries_daily", "null_budgets_by_day", "arrival_latency_by_day",
    "stale_positions_by_day", "position_source_mix", "grid_density", "top_callsigns",
    "emergency_squawks", "sensor_coverage", "altitude_gap_by_aircraft",
    "aircraft_daily_activity", "heavy_hitter_aircraft", "altitude_quantiles_approx",
    "anomaly_records", "anomaly_summary", "windowed_country_metrics", "sliding_country_metrics",
    "ground_transitions", "position_jumps", "daily_distance", "callsign_changes", "flight_legs",
    "minute_tracks", "message_quarantine", "topic_partition_lag", "ingest_reconciliation",
    "snapshot_coverage", "proximity_pairs", "anomaly_confidence_model", "ground_turnarounds",
    "squawk_changes", "callsign_leg_stats", "receiver_gaps",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_udf(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_country_variants_sends_only_distinct_spellings_to_python(spark):
    plan = _plan(q.country_variants(spark, data_dir("sf0.001")))
    # The Python step sits above the per-spelling aggregate.
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")


@pytest.mark.parametrize("name,cols", [
    ("position_jumps", {"icao24", "last_contact", "latitude", "longitude", "event_id",
                        "ingestion_timestamp"}),
    ("country_summary", {"icao24", "origin_country", "altitude_km", "speed_kmh",
                         "ingestion_date"}),
    ("arrival_latency_by_day", {"last_contact", "ingestion_timestamp"}),
])
def test_scans_read_only_needed_columns(spark, name, cols):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for line in plan.split("\n"):
        if "ReadSchema: struct<" in line or "ReadSchema" in line:
            schema = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
            read = {f.split(":")[0] for f in schema.split(",")}
            assert read <= cols, sorted(read - cols)
