"""Operators over landed observations (the ``flight`` table).

Exact distinct counts next to other aggregates are done in two levels (per
group and aircraft first, then per group), so a transponder that dominates
the data is collapsed by the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flightlake.functions import (WHITESPACE, aircraft_key, clean_callsign,
                                  finite, has_date, hour_start, strip_ws, to_ts, utc_day)
from flightlake.operators.metrics import anomaly_rules
from flightlake.schemas import FLIGHT_SCHEMA

# --- de-duplication and current state ---------------------------------------------


# Columns that break remaining ties between rows of one key and time, so the
# row kept is the same on every run.
TIEBREAK = ["_raw_icao24", "callsign", "origin_country", "time_position", "longitude",
            "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
            "vertical_rate", "sensors", "geo_altitude", "squawk", "spi", "position_source",
            "ingestion_date", "ingestion_hour"]


def keyed(flight: DataFrame) -> DataFrame:
    """Rows with a usable aircraft key and contact time; icao24 holds the key
    and ``_raw_icao24`` the text as landed."""
    return (flight.withColumn("_raw_icao24", F.col("icao24"))
            .withColumn("icao24", aircraft_key("icao24"))
            .where(F.col("icao24").isNotNull() & (F.col("icao24") != "")
                   & F.col("last_contact").isNotNull()))


def dedup_observations(flight: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (aircraft, last_contact): the earliest arrival, then the
    smallest event_id.  Copies and replays of a vector collapse to one row.

    ``columns`` limits the output (besides icao24 and last_contact) to what a
    caller needs, so the scan and the shuffle carry only those.  Rows still
    tied are ordered by the landed icao24 text and then by the kept columns,
    so the kept values are the same on every run.

    A ``row_number() = 1`` filter lets Spark cut each group down before the
    shuffle (window group limit), so repeats cost little network."""
    keep = FLIGHT_SCHEMA.fieldNames() if columns is None else (
        ["icao24", "last_contact"] + [c for c in columns if c not in ("icao24", "last_contact")])
    ties = [c for c in TIEBREAK if c == "_raw_icao24" or c in keep]
    needed = keep + [c for c in ("ingestion_timestamp", "event_id") if c not in keep]
    rows = keyed(flight.select(*needed))
    w = Window.partitionBy("icao24", "last_contact").orderBy(
        F.col("ingestion_timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ties])
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*keep))


LATEST_STATE_COLUMNS = ["icao24", "last_contact", "callsign", "origin_country", "longitude",
                        "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
                        "vertical_rate", "squawk", "ingestion_timestamp", "event_id"]


def latest_state(flight: DataFrame) -> DataFrame:
    """Each aircraft's most recent observation (greatest last_contact, then
    ingestion_timestamp, then event_id)."""
    rows = keyed(flight.select(*LATEST_STATE_COLUMNS))
    ties = [c for c in TIEBREAK if c == "_raw_icao24" or c in LATEST_STATE_COLUMNS]
    w = Window.partitionBy("icao24").orderBy(
        F.col("last_contact").desc_nulls_last(), F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties])
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*LATEST_STATE_COLUMNS))


def latest_of(state_rows: DataFrame) -> DataFrame:
    """Reduce rows in the latest-state layout to one per icao24 (used to
    merge new rows into a stored state; ties keep the same row every run)."""
    w = Window.partitionBy("icao24").orderBy(
        F.col("last_contact").desc_nulls_last(), F.col("ingestion_timestamp").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in LATEST_STATE_COLUMNS])
    return (state_rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


# --- per-day health of the feed ----------------------------------------------------


def arrival_latency_by_day(flight: DataFrame) -> DataFrame:
    """Per UTC day of last_contact: rows, late beyond 10 min and 1 day,
    early arrivals, and the largest latency in seconds."""
    lat = F.col("ingestion_timestamp") - F.col("last_contact")
    return (flight.where(has_date("last_contact"))
            .groupBy(utc_day("last_contact").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(lat > 600).alias("late_10m"),
                 F.count_if(lat > 86400).alias("late_1d"),
                 F.count_if(lat < 0).alias("early"),
                 F.max(lat).alias("max_latency_s")))


def stale_positions_by_day(flight: DataFrame, limit: int = 60) -> DataFrame:
    """Per UTC day: rows whose position is older than ``limit`` seconds at
    last contact, and the largest staleness."""
    st = F.col("last_contact") - F.col("time_position")
    return (flight.where(has_date("last_contact") & F.col("time_position").isNotNull())
            .groupBy(utc_day("last_contact").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(st > limit).alias("stale"),
                 F.max(st).alias("max_staleness_s")))


def position_source_mix(flight: DataFrame) -> DataFrame:
    """Per UTC day and position source: rows, distinct aircraft, share of the day."""
    per = (flight.where(has_date("last_contact"))
           .groupBy(utc_day("last_contact").alias("day"), "position_source",
                    aircraft_key("icao24").alias("_ac"))
           .agg(F.count(F.lit(1)).alias("_rows")))
    mix = per.groupBy("day", "position_source").agg(
        F.sum("_rows").alias("rows"), F.count("_ac").alias("aircraft"))
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return mix.withColumn("share", F.col("rows") / day_total)


# --- maps and rankings -------------------------------------------------------------


def with_position(df: DataFrame) -> DataFrame:
    return df.where(finite("latitude").isNotNull() & finite("longitude").isNotNull())


def grid_density(dedup: DataFrame) -> DataFrame:
    """Observations and distinct aircraft per one-degree cell and UTC hour."""
    per = (with_position(dedup).where(has_date("last_contact"))
           .groupBy(hour_start("last_contact").alias("hour_start"),
                    F.floor("latitude").cast("int").alias("cell_lat"),
                    F.floor("longitude").cast("int").alias("cell_lon"), "icao24")
           .agg(F.count(F.lit(1)).alias("_rows")))
    return per.groupBy("hour_start", "cell_lat", "cell_lon").agg(
        F.sum("_rows").alias("observations"), F.count("icao24").alias("aircraft"))


def top_callsigns(flight: DataFrame, k: int = 20) -> DataFrame:
    """The k callsigns flown by the most distinct aircraft (ties: more rows,
    then callsign by code point).  A top-k sort keeps only k rows per task."""
    cs = clean_callsign("callsign")
    per = (flight.where(cs.isNotNull() & (cs != ""))
           .groupBy(cs.alias("callsign"), aircraft_key("icao24").alias("_ac"))
           .agg(F.count(F.lit(1)).alias("_rows")))
    ranked = (per.groupBy("callsign")
              .agg(F.count("_ac").alias("aircraft"), F.sum("_rows").alias("observations"))
              .orderBy(F.col("aircraft").desc(), F.col("observations").desc(),
                       F.col("callsign").asc())
              .limit(k))
    w = Window.orderBy(F.col("aircraft").desc(), F.col("observations").desc(),
                       F.col("callsign").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "callsign", "aircraft", "observations")


# Emergency transponder codes and what they mean.
EMERGENCY_SQUAWKS = {"7500": "hijack", "7600": "radio_failure", "7700": "emergency"}


def emergency_squawks(dedup: DataFrame) -> DataFrame:
    """Aircraft squawking an emergency code, per code and UTC day."""
    sq = strip_ws("squawk")
    meaning = F.create_map(*[F.lit(x) for kv in EMERGENCY_SQUAWKS.items() for x in kv])
    return (dedup.where(sq.isin(list(EMERGENCY_SQUAWKS)) & has_date("last_contact"))
            .groupBy("icao24", sq.alias("squawk"), utc_day("last_contact").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 to_ts(F.min("last_contact")).alias("first_seen"),
                 to_ts(F.max("last_contact")).alias("last_seen"))
            .select("icao24", "squawk", "day", meaning[F.col("squawk")].alias("meaning"),
                    "observations", "first_seen", "last_seen"))


def sensor_coverage(dedup: DataFrame) -> DataFrame:
    """Per receiver id: observations listing it, aircraft, first and last contact."""
    ids = F.array_distinct(F.filter("sensors", lambda x: x.isNotNull()))
    per = (dedup.where(F.col("sensors").isNotNull())
           .select("icao24", "last_contact", F.explode(ids).alias("sensor_id"))
           .groupBy("sensor_id", "icao24")
           .agg(F.count(F.lit(1)).alias("_rows"), F.min("last_contact").alias("_first"),
                F.max("last_contact").alias("_last")))
    return per.groupBy("sensor_id").agg(
        F.sum("_rows").alias("observations"), F.count("icao24").alias("aircraft"),
        to_ts(F.min("_first")).alias("first_seen"), to_ts(F.max("_last")).alias("last_seen"))


@F.pandas_udf(StringType())
def _normalize_country(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else
                     unicodedata.normalize("NFC", s).strip(WHITESPACE).lower())


def country_variants(flight: DataFrame) -> DataFrame:
    """Country names stored in several spellings.  Rows are counted per
    stored text on the JVM first; only the few distinct texts pass through
    the Unicode (NFC) normaliser."""
    per_text = (flight.where(F.col("origin_country").isNotNull())
                .groupBy("origin_country").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_text.withColumn("normalized", _normalize_country("origin_country"))
            .groupBy("normalized")
            .agg(F.array_sort(F.collect_set("origin_country")).alias("spellings"),
                 F.sum("_rows").alias("rows"))
            .select("normalized", F.size("spellings").cast("bigint").alias("variants"),
                    "spellings", "rows"))


def altitude_gap_by_aircraft(dedup: DataFrame) -> DataFrame:
    """Per aircraft in flight: satellite minus barometric altitude."""
    gap = finite("geo_altitude") - finite("baro_altitude")
    return (dedup.where((F.col("on_ground") == F.lit(False)) & gap.isNotNull())
            .select("icao24", gap.alias("gap"))
            .groupBy("icao24")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("gap").alias("mean_gap_m"),
                 F.max(F.abs("gap")).alias("max_abs_gap_m")))


def aircraft_daily_activity(dedup: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: positions, first and last contact, highest
    altitude and the sorted distinct callsigns flown."""
    cs = clean_callsign("callsign")
    return (dedup.where(has_date("last_contact")).groupBy("icao24", utc_day("last_contact").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 to_ts(F.min("last_contact")).alias("first_seen"),
                 to_ts(F.max("last_contact")).alias("last_seen"),
                 F.max(finite("baro_altitude")).alias("max_altitude"),
                 F.array_sort(F.collect_set(F.when(cs != "", cs))).alias("callsigns")))


def heavy_hitters(flight: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, aircraft with at least ``share`` of the day's rows.

    Counts are exact: one aggregation pass whose map side keeps one counter
    per aircraft and day (memory bounded by distinct aircraft, spilling if
    needed), then a window over the small per-day result."""
    ac = aircraft_key("icao24")
    counts = (flight.where(has_date("last_contact") & ac.isNotNull() & (ac != ""))
              .groupBy(utc_day("last_contact").alias("day"), ac.alias("icao24"))
              .agg(F.count(F.lit(1)).alias("observations")))
    total = F.sum("observations").over(Window.partitionBy("day"))
    return (counts.withColumn("_n", total)
            .where(F.col("observations") >= F.col("_n") * share)
            .select("day", "icao24", "observations"))


def altitude_quantiles(flight: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 altitude in flight per origin country."""
    alt = finite("baro_altitude")
    q = F.percentile_approx(alt, [0.5, 0.9, 0.99], accuracy)
    return (flight.where((F.col("on_ground") == F.lit(False)) & alt.isNotNull())
            .groupBy("origin_country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("origin_country", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# --- anomalies ---------------------------------------------------------------------


def anomaly_records(flight: DataFrame, detection_time: dt.datetime) -> DataFrame:
    """One record per observation and rule broken, with a confidence score
    min(1, 0.5 + (x - limit) / limit).  One generator pass, no unions."""
    records = []
    for name, x, limit in anomaly_rules():
        conf = F.least(F.lit(1.0), F.lit(0.5) + (x - F.lit(limit)) / F.lit(limit))
        records.append(F.when(x > limit, F.struct(F.lit(name).alias("anomaly_type"),
                                                 conf.alias("confidence"))))
    return (flight.select("icao24", "callsign", "origin_country", "last_contact",
                          "baro_altitude", "velocity", "vertical_rate",
                          F.inline(F.array_compact(F.array(*records))))
            .select("icao24", "callsign", "origin_country",
                    to_ts("last_contact").alias("timestamp"),
                    F.col("baro_altitude").alias("altitude"),
                    F.col("velocity").alias("speed"), "vertical_rate", "anomaly_type",
                    "confidence",
                    F.lit(detection_time).cast("timestamp").alias("detection_time")))


def anomaly_summary(records: DataFrame) -> DataFrame:
    """Per UTC day, country and rule: records, distinct aircraft, top confidence."""
    per = (records.where(F.col("timestamp").isNotNull())
           .groupBy(F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400)
                                          .cast("int")).alias("day"),
                    "origin_country", "anomaly_type", aircraft_key("icao24").alias("_ac"))
           .agg(F.count(F.lit(1)).alias("_rows"), F.max("confidence").alias("_max")))
    return per.groupBy("day", "origin_country", "anomaly_type").agg(
        F.sum("_rows").alias("records"), F.count("_ac").alias("aircraft"),
        F.max("_max").alias("max_confidence"))


# --- event-time windows ------------------------------------------------------------


def country_window_metrics(flight: DataFrame, processing_time: dt.datetime,
                           size: str = "1 hour", slide: str | None = None,
                           watermark: str | None = None) -> DataFrame:
    """Traffic per event-time window and origin country.

    Works on batch and streaming input; ``watermark`` bounds streaming state
    and drops rows later than that behind the newest event time.
    """
    df = (flight.where(F.col("last_contact").isNotNull())
          .withColumn("_event_time", to_ts("last_contact")))
    if watermark:
        df = df.withWatermark("_event_time", watermark)
    win = F.window("_event_time", size, slide) if slide else F.window("_event_time", size)
    out = df.groupBy(win.alias("_w"), "origin_country").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg(finite("baro_altitude")).alias("avg_altitude"),
        F.avg(finite("velocity")).alias("avg_speed"),
        F.count_if(F.col("on_ground")).alias("grounded_count"),
        F.count_if(~F.col("on_ground")).alias("airborne_count"))
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      "origin_country", "flight_count", "avg_altitude", "avg_speed",
                      "grounded_count", "airborne_count",
                      F.lit(processing_time).cast("timestamp").alias("processing_time"))
