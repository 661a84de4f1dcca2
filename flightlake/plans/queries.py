"""Named queries, each a function of ``(spark, data_root)``.

``data_root`` is a folder holding the landed tables as ``<name>.parquet``.
Each function runs one job over the whole of its input tables and returns a
DataFrame.  Where a job has a run date, the latest date present in its input
is used; clocks (processing, detection time) default to ``RUN_CLOCK`` so that
results repeat.  Jobs that write stage their output under the session's
checkpoint folder and return the rows read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import airborne, clusters, decode, feeds, landing_time, model, proximity, simplify
from flightlake.operators import observations as obs
from flightlake.operators import quality as quality_ops
from flightlake.operators import summary as summary_ops
from flightlake.operators import tracks
from flightlake.plans import batch, jobs, publish, tables
from flightlake.plans import files as file_ops
from flightlake.schemas import (ANOMALY_SCHEMA, COUNTRY_METRICS_SCHEMA, FLIGHT_METRICS_SCHEMA,
                                FLIGHT_SCHEMA)
from flightlake.session import work_path
from flightlake.sinks.files import read_partition, write_parquet
from flightlake.sinks.state import merge_state
from flightlake.sources.tables import (read_flight, read_landed_files, read_messages,
                                      read_metrics, read_snapshots, stream_table, table_path)
from flightlake.streaming import feed
from flightlake.streaming import messages as msg_stream
from flightlake.streaming import snapshots as snap_stream

# Processing / detection clock used when a job is run without one.
RUN_CLOCK = dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def sql_text(name: str) -> str:
    """The SQL statement kept beside the queries as ``sql/<name>.sql``."""
    return resources.files("flightlake.plans").joinpath("sql", f"{name}.sql").read_text()


def latest_date(df: DataFrame, column: str, text: bool = False) -> dt.date:
    """Latest date in ``column`` (a DATE, or 'yyyy-MM-dd' text when ``text``);
    an input without any date has no run date to work on and is an error."""
    found = latest_date_or_none(df, column, text)
    if found is None:
        raise ValueError(f"no {column} in the input: nothing to run")
    return found


def latest_date_or_none(df: DataFrame, column: str, text: bool = False) -> dt.date | None:
    c = F.try_to_date(F.col(column), "yyyy-MM-dd") if text else F.col(column)
    return df.agg(F.max(c)).first()[0]


# --- summaries over flight_metrics -------------------------------------------------

def country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per origin country on the latest date: distinct aircraft, rows, mean
    altitude (km) and speed (km/h)."""
    metrics = read_metrics(spark, root)
    run_date = latest_date_or_none(metrics, "ingestion_date")
    # An empty table has no run date and gives no rows.
    return summary_ops.country_summary(metrics, run_date)


def country_summary_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Country summary for every date in one pass."""
    return summary_ops.country_summary(read_metrics(spark, root))


def approx_unique_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Country summary per date with sketch-based distinct aircraft."""
    return summary_ops.approx_country_summary(read_metrics(spark, root))


def summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals per date and country, per date, and overall."""
    return summary_ops.summary_rollup(read_metrics(spark, root))


def top_countries_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the five countries with the most distinct aircraft."""
    return summary_ops.top_countries_daily(read_metrics(spark, root), k=5)


def null_budgets_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Null profile and budget verdict per ingestion date."""
    return quality_ops.null_budgets_by_day(read_metrics(spark, root))


def quality_run(spark: SparkSession, root: str) -> DataFrame:
    """Quality report for the latest date, checked on the following day: written
    first, then returned as read back."""
    metrics = read_metrics(spark, root)
    # An empty table is checked as of the run clock (and fails row count and
    # freshness).
    run_date = latest_date_or_none(metrics, "ingestion_date") or (
        RUN_CLOCK.date() - dt.timedelta(days=1))
    report = work_path(spark, "quality_report")
    jobs.write_quality_report(spark, metrics, run_date, run_date + dt.timedelta(days=1), report,
                              stored=spark.read.parquet(table_path(root, "flight_metrics")))
    return spark.read.schema(quality_ops.REPORT_SCHEMA).json(report)


# --- metrics jobs ------------------------------------------------------------------

def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest ingestion date's flight_metrics partition into a
    staged metrics folder and return that partition as read back."""
    flight = read_flight(spark, root)
    run_date = latest_date(flight, "ingestion_date", text=True)
    out = work_path(spark, "flight_metrics")
    jobs.run_daily_metrics(flight, run_date, RUN_CLOCK, out, work_path(spark, "quarantine"))
    return read_partition(spark, out, FLIGHT_METRICS_SCHEMA, "ingestion_date", run_date)


def metrics_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild flight_metrics for every ingestion date; return the table."""
    out = work_path(spark, "flight_metrics")
    jobs.run_metrics_backfill(read_flight(spark, root), RUN_CLOCK, out,
                              work_path(spark, "quarantine"))
    return spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(out)


# --- observation analytics over flight ---------------------------------------------

def _dedup(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """De-duplicated observations carrying only ``columns`` (all when none)."""
    return obs.dedup_observations(read_flight(spark, root), list(columns) or None)


def observation_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Remove copies and replays; write the result partitioned by
    ingestion_date and return it as read back."""
    out = work_path(spark, "observations")
    write_parquet(_dedup(spark, root), out, mode="overwrite")
    return spark.read.schema(FLIGHT_SCHEMA).parquet(out)


def latest_aircraft_state(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's latest observation, merged into a fresh state table."""
    state = work_path(spark, "aircraft_state")
    updates = obs.latest_state(read_flight(spark, root))
    return merge_state(spark, state, updates, obs.latest_of)


def arrival_latency_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How late observations reached the landing table, per event day."""
    return obs.arrival_latency_by_day(read_flight(spark, root))


def stale_positions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose position is over a minute old, per day."""
    return obs.stale_positions_by_day(read_flight(spark, root), limit=60)


def position_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of positions by source."""
    return obs.position_source_mix(read_flight(spark, root))


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Observations and aircraft per one-degree cell per hour."""
    return obs.grid_density(_dedup(spark, root, "latitude", "longitude"))


def top_callsigns(spark: SparkSession, root: str) -> DataFrame:
    """The twenty callsigns flown by the most distinct aircraft."""
    return obs.top_callsigns(read_flight(spark, root), k=20)


def emergency_squawks(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft squawking emergency codes, per day."""
    return obs.emergency_squawks(_dedup(spark, root, "squawk"))


def sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observations, aircraft and activity span per receiver."""
    return obs.sensor_coverage(_dedup(spark, root, "sensors"))


def country_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country names stored in several spellings."""
    return obs.country_variants(read_flight(spark, root))


def altitude_gap_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Satellite minus barometric altitude in flight, per aircraft."""
    return obs.altitude_gap_by_aircraft(
        _dedup(spark, root, "on_ground", "baro_altitude", "geo_altitude"))


def aircraft_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and day: positions, contact span, top altitude, callsigns."""
    return obs.aircraft_daily_activity(_dedup(spark, root, "callsign", "baro_altitude"))


def heavy_hitter_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Per day, aircraft holding at least 1% of the day's observations."""
    return obs.heavy_hitters(read_flight(spark, root), share=0.01)


def altitude_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 altitude in flight per country."""
    return obs.altitude_quantiles(read_flight(spark, root))


def anomaly_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per observation and broken rule."""
    return obs.anomaly_records(read_flight(spark, root), RUN_CLOCK)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily anomaly records per country and rule."""
    return obs.anomaly_summary(obs.anomaly_records(read_flight(spark, root), RUN_CLOCK))


def windowed_country_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly traffic per origin country on event time."""
    return obs.country_window_metrics(read_flight(spark, root), RUN_CLOCK, "1 hour")


def sliding_country_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Country traffic in one-hour windows sliding every 15 minutes."""
    return obs.country_window_metrics(read_flight(spark, root), RUN_CLOCK, "1 hour",
                                      "15 minutes")


# --- tracks ------------------------------------------------------------------------

def ground_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Take-offs and landings from changes of the on-ground flag."""
    return tracks.ground_transitions(
        _dedup(spark, root, "on_ground", "latitude", "longitude"))


def position_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive positions implying more than 1200 km/h."""
    return tracks.position_jumps(_dedup(spark, root, "latitude", "longitude"), limit_kmh=1200.0)


def daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance flown per aircraft and day."""
    return tracks.daily_distance(_dedup(spark, root, "latitude", "longitude"))


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each time an aircraft starts broadcasting a different callsign."""
    return tracks.callsign_changes(_dedup(spark, root, "callsign"))


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    """Flight legs separated by silences longer than 30 minutes."""
    return tracks.flight_legs(_dedup(spark, root, "callsign", "baro_altitude"), gap=1800)


def minute_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks resampled to whole UTC minutes."""
    return tracks.minute_tracks(
        _dedup(spark, root, "latitude", "longitude", "baro_altitude"), max_gap=300)


# --- messages, snapshots and feed health -------------------------------------------

def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that do not decode to a usable vector, with the reason."""
    return decode.message_quarantine(read_messages(spark, root))


def message_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field and JSON type that the topic's messages carry."""
    return decode.message_field_profile(read_messages(spark, root))


def topic_partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and hour: records, decodable, late, lag, offsets."""
    return feeds.topic_partition_lag(read_messages(spark, root))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day: decodable messages carried vs observations landed."""
    return feeds.ingest_reconciliation(read_messages(spark, root), read_flight(spark, root))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed health from the landed snapshots."""
    return feeds.snapshot_coverage(read_snapshots(spark, root))


def snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Decode every landed snapshot, publish one message per vector and
    return the published rows."""
    out = work_path(spark, "snapshot_publish")
    publish.publish_vectors(read_snapshots(spark, root), out)
    return spark.read.parquet(f"{out}/vectors")


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def feed_to_summary(spark: SparkSession, root: str) -> DataFrame:
    """The live chain over every landed snapshot: topic, landing, metrics, country summaries."""
    base = work_path(spark, "feed")
    return feed.run_feed(spark, stream_table(spark, root, "snapshots"), f"{base}/topic", f"{base}/output", RUN_CLOCK)


# --- streams over landed observations ----------------------------------------------


# --- tables, exports and files -------------------------------------------------------

def _namespace(spark: SparkSession, name: str) -> str:
    """Make sure that the namespace exists; a new one is placed under the
    checkpoint folder rather than the working directory."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_path(spark, name)}'")
    return name


def raw_flights_load(spark: SparkSession, root: str) -> DataFrame:
    """Conform landed observations and append them to a raw_flights table in a
    namespace of this run's own."""
    table = _namespace(spark, f"aviation_{uuid.uuid4().hex[:12]}") + ".raw_flights"
    tables.load_raw_flights(spark, read_flight(spark, root), table,
                            quarantine_path=work_path(spark, "raw_flights_rejected"),
                            location=work_path(spark, "raw_flights"))
    return spark.table(table)


def partition_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest date of flight_metrics to an export folder and
    return that partition as read back."""
    metrics = read_metrics(spark, root)
    run_date = latest_date(metrics, "ingestion_date")
    out = work_path(spark, "publish")
    tables.publish_partition(metrics, run_date, out)
    return read_partition(spark, out, FLIGHT_METRICS_SCHEMA, "ingestion_date", run_date)


def metrics_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest date of metrics into aviation.flight_metrics, replacing
    that date; return the load report."""
    metrics = read_metrics(spark, root)
    run_date = latest_date(metrics, "ingestion_date")
    table = _namespace(spark, "aviation") + ".flight_metrics"
    return tables.load_metrics_table(spark, metrics, run_date, table,
                                     location=work_path(spark, "flight_metrics_table"))


def table_export(spark: SparkSession, root: str) -> DataFrame:
    """Export flight_metrics as CSV with header and read it back."""
    out = work_path(spark, "export")
    tables.export_table(read_metrics(spark, root), out, "CSV")
    return tables.read_export(spark, out, FLIGHT_METRICS_SCHEMA, "csv")


# Default landing root of the stream and metrics folders in the listing.
PROCESSED_PREFIX = "hdfs://nn1.example.internal:8020/aviation/processed/"


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files under the processed-data prefix."""
    return file_ops.file_inventory(read_landed_files(spark, root), PROCESSED_PREFIX)


def partition_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per date partition of the metrics folder: files, bytes, newest write."""
    return file_ops.partition_file_stats(read_landed_files(spark, root),
                                         PROCESSED_PREFIX + "flight_metrics/")


def scheduled_batch(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled batch for the latest landed date."""
    flight = read_flight(spark, root)
    run_date = latest_date(flight, "ingestion_date", text=True)
    table = _namespace(spark, "aviation") + ".flight_metrics"
    return batch.run_scheduled_batch(
        spark, flight, run_date, RUN_CLOCK, work_path(spark, "flight_metrics"),
        work_path(spark, "quarantine"), work_path(spark, "publish"), table,
        table_location=work_path(spark, "flight_metrics_table"))


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """An analyst query over flight and flight_metrics, its start date bound to
    the earliest one."""
    flight = read_flight(spark, root)
    since = flight.agg(F.min(F.try_to_date("ingestion_date", "yyyy-MM-dd"))).first()[0]
    return batch.landed_vs_loaded(spark, flight, read_metrics(spark, root), since)


# --- spatial and learned operators -----------------------------------------------------

def proximity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft within 5 km and 300 m of each other at the same second."""
    dedup = _dedup(spark, root, "on_ground", "latitude", "longitude", "baro_altitude")
    return proximity.proximity_pairs(dedup, max_km=5.0, max_alt_m=300.0)


def airport_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of busy 0.01-degree ground cells."""
    dedup = _dedup(spark, root, "on_ground", "latitude", "longitude")
    return clusters.airport_clusters(spark, dedup, min_obs=20)


def anomaly_confidence_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn per-phase normal ranges from all observations and score each one."""
    flight = read_flight(spark, root)
    return model.score(flight, model.fit_profile(flight), RUN_CLOCK)


def ground_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Ground time between each landing and the next take-off."""
    return tracks.ground_turnarounds(
        _dedup(spark, root, "on_ground", "latitude", "longitude"))


def squawk_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of transponder code per aircraft."""
    return tracks.squawk_changes(_dedup(spark, root, "squawk"))


def callsign_leg_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per callsign: legs, aircraft, active days, mean leg length and top altitude."""
    legs = tracks.flight_legs(_dedup(spark, root, "callsign", "baro_altitude"), gap=1800)
    return tracks.callsign_leg_stats(legs)


def airport_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Take-offs and landings per airport cluster and day."""
    dedup = _dedup(spark, root, "on_ground", "latitude", "longitude")
    return clusters.airport_traffic_daily(spark, dedup, min_obs=20)


def _flown(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """De-duplicated observations of whole flights between airports."""
    return obs.dedup_observations(spark.read.schema(FLIGHT_SCHEMA).parquet(table_path(root, "tracks")), list(columns))


def airport_hourly_movements(spark: SparkSession, root: str) -> DataFrame:
    """Take-offs and landings per airport cluster and hour, over whole flights."""
    dedup = _flown(spark, root, "on_ground", "latitude", "longitude")
    return clusters.airport_hourly_movements(spark, dedup, min_obs=20)


def airport_routes(spark: SparkSession, root: str) -> DataFrame:
    """Flights, aircraft and median duration per origin and destination airport."""
    dedup = _flown(spark, root, "on_ground", "latitude", "longitude")
    return clusters.airport_routes(spark, dedup, min_obs=20)


def landing_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Seconds until landing of each observation of the latest week, predicted
    by a model of the weeks before; the model and its error are staged beside."""
    staged = work_path(spark, "landing_time")
    return jobs.run_landing_time_model(spark, _flown(spark, root, *landing_time.OBSERVED), f"{staged}/model", f"{staged}/report")


def simplified_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The few positions of each path that preserve its shape and timing to 1 km."""
    return simplify.simplified_tracks(spark, _flown(spark, root, "latitude", "longitude", "baro_altitude"))


def peak_airborne(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, the most aircraft in the air at one second and when that was."""
    return airborne.peak_airborne(_flown(spark, root, "on_ground"))


def receiver_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Receiver outages: silences longer than an hour per sensor id."""
    return tracks.receiver_gaps(_dedup(spark, root, "sensors"), min_gap=3600)


def airport_ground_times(spark: SparkSession, root: str) -> DataFrame:
    """Turnarounds and time on the ground per airport cluster."""
    dedup = _dedup(spark, root, "on_ground", "latitude", "longitude")
    return clusters.airport_ground_times(spark, dedup, min_obs=20)
