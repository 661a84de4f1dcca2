"""Track operators: consecutive observations of each aircraft.

All take de-duplicated observations (one row per aircraft and contact time)
and use the skew-safe lookups of ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import clean_callsign, finite, has_date, haversine_km, strip_ws, to_ts, utc_day
from flightlake.operators.sequence import (DEFAULT_BUCKET_SECONDS, running_max,
                                           with_previous)


def positions(dedup: DataFrame, drop_null_island: bool = True) -> DataFrame:
    """Rows with finite coordinates; optionally without the (0, 0) fixes."""
    ok = finite("latitude").isNotNull() & finite("longitude").isNotNull()
    if drop_null_island:
        ok = ok & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    return dedup.where(ok)


def ground_transitions(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Take-offs and landings: changes of on_ground between consecutive rows."""
    rows = dedup.where(F.col("on_ground").isNotNull()).select(
        "icao24", "last_contact", "on_ground", "latitude", "longitude")
    p = with_previous(rows, ["on_ground"], bucket_seconds=bucket_seconds)
    return (p.where(F.col("prev_on_ground") != F.col("on_ground"))
            .select("icao24", to_ts("last_contact").alias("event_time"),
                    to_ts("prev_last_contact").alias("previous_time"),
                    F.when(F.col("prev_on_ground"), "takeoff").otherwise("landing")
                    .alias("transition"),
                    "latitude", "longitude"))


def flights(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each take-off with the same aircraft's next landing.

    ``took_off`` and ``landed`` are the contact times of the later observation of
    each change; the coordinates are those of the observation on the ground, the
    earlier one of a take-off and the later one of a landing.
    """
    place = ["latitude", "longitude"]
    rows = dedup.where(F.col("on_ground").isNotNull() & has_date("last_contact")).select(
        "icao24", "last_contact", "on_ground", *place)
    changes = with_previous(rows, ["on_ground", *place], bucket_seconds=bucket_seconds).where(
        F.col("prev_on_ground") != F.col("on_ground")).select(
        "icao24", "last_contact", "on_ground",
        *[F.when(F.col("on_ground"), F.col(c)).otherwise(F.col(f"prev_{c}")).alias(c) for c in place])
    # Changes alternate, so a landing's previous change is its take-off.
    pairs = with_previous(changes, place, bucket_seconds=bucket_seconds)
    return pairs.where(F.col("on_ground") & F.col("prev_last_contact").isNotNull()).select(
        "icao24", F.col("prev_last_contact").alias("took_off"), F.col("last_contact").alias("landed"),
        F.col("prev_latitude").alias("from_latitude"), F.col("prev_longitude").alias("from_longitude"),
        F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"))


def _steps(dedup: DataFrame, bucket_seconds: int) -> DataFrame:
    rows = positions(dedup).select("icao24", "last_contact", "latitude", "longitude")
    p = with_previous(rows, ["latitude", "longitude"], bucket_seconds=bucket_seconds)
    return p.withColumn("_km", haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                                            F.col("latitude"), F.col("longitude")))


def position_jumps(dedup: DataFrame, limit_kmh: float = 1200.0,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive positions implying a ground speed above ``limit_kmh``."""
    s = _steps(dedup, bucket_seconds)
    secs = F.col("last_contact") - F.col("prev_last_contact")
    kmh = F.col("_km") / secs * 3600
    return (s.where(F.col("prev_last_contact").isNotNull())
            .select("icao24", to_ts("prev_last_contact").alias("from_time"),
                    to_ts("last_contact").alias("to_time"),
                    F.col("_km").alias("distance_km"), kmh.alias("implied_kmh"))
            .where(F.col("implied_kmh") > limit_kmh))


def daily_distance(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Great-circle distance per aircraft and UTC day; steps across midnight
    count for neither day."""
    s = _steps(dedup, bucket_seconds)
    same_day = utc_day("prev_last_contact") == utc_day("last_contact")
    step = F.when(same_day, F.col("_km")).otherwise(F.lit(0.0))
    return (s.where(has_date("last_contact")).groupBy("icao24", utc_day("last_contact").alias("day"))
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km")))


def callsign_changes(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each time an aircraft starts broadcasting a different callsign."""
    cs = clean_callsign("callsign")
    rows = (dedup.select("icao24", "last_contact", cs.alias("cs"))
            .where(F.col("cs").isNotNull() & (F.col("cs") != "")))
    p = with_previous(rows, ["cs"], bucket_seconds=bucket_seconds)
    return (p.where(F.col("prev_cs").isNotNull() & (F.col("prev_cs") != F.col("cs")))
            .select("icao24", to_ts("last_contact").alias("changed_at"),
                    F.col("prev_cs").alias("old_callsign"), F.col("cs").alias("new_callsign")))


def with_start(rows: DataFrame, gap: int, out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the contact time that opened the row's stretch of track.

    A new stretch opens at an aircraft's first row and after each silence of
    more than ``gap`` seconds.
    """
    p = with_previous(rows, [], bucket_seconds=bucket_seconds)
    opens = (F.col("prev_last_contact").isNull()
             | (F.col("last_contact") - F.col("prev_last_contact") > gap))
    flagged = p.withColumn("_open", F.when(opens, F.col("last_contact")))
    return running_max(flagged, "_open", out, bucket_seconds=bucket_seconds).select(*rows.columns, out)


def flight_legs(dedup: DataFrame, gap: int = 1800,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Split tracks at silences longer than ``gap`` seconds; one row per leg.

    A leg is named by its start time: the latest leg-opening contact at or
    before each row (a running maximum), so legs are found without ever
    holding one aircraft's whole track in a task.
    """
    cs = clean_callsign("callsign")
    rows = dedup.select("icao24", "last_contact", "baro_altitude",
                        F.when(cs != "", cs).alias("cs"))
    legged = with_start(rows, gap, "leg_start_s", bucket_seconds)
    stats = legged.groupBy("icao24", "leg_start_s").agg(
        F.max("last_contact").alias("_end"), F.count(F.lit(1)).alias("observations"),
        F.max(finite("baro_altitude")).alias("max_altitude"),
        F.mode("cs", deterministic=True).alias("callsign"))
    return stats.select("icao24", to_ts("leg_start_s").alias("leg_start"), to_ts("_end").alias("leg_end"),
                        "observations", "max_altitude", "callsign")


def minute_tracks(dedup: DataFrame, max_gap: int = 300,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Resample tracks to whole UTC minutes by linear interpolation.

    A minute gets a row when the last fix at or before it and the first at
    or after it are both within ``max_gap`` seconds.  Each pair of
    consecutive fixes emits at most ``2 * max_gap / 60`` minutes.
    """
    rows = positions(dedup, drop_null_island=False).select(
        "icao24", "last_contact", "latitude", "longitude",
        finite("baro_altitude").alias("alt"))
    on_minute = (rows.where(F.pmod("last_contact", F.lit(60)) == 0)
                 .select("icao24", to_ts("last_contact").alias("minute"), "latitude",
                         "longitude", F.col("alt").alias("baro_altitude")))
    p = (with_previous(rows, ["latitude", "longitude", "alt"], bucket_seconds=bucket_seconds)
         .where(F.col("prev_last_contact").isNotNull()
                & (F.col("last_contact") - F.col("prev_last_contact") <= 2 * max_gap)))
    a, b = F.col("prev_last_contact"), F.col("last_contact")
    first = F.greatest(F.floor(a / 60) * 60 + 60, F.ceil((b - max_gap) / 60) * 60)
    last = F.least(F.ceil(b / 60) * 60 - 60, F.floor((a + max_gap) / 60) * 60)
    between = (p.where(first <= last)
               .select("*", F.explode(F.sequence(first, last, F.lit(60).cast("bigint")))
                       .alias("_m")))
    frac = (F.col("_m") - a) / (b - a)

    def lerp(c):
        return F.col(f"prev_{c}") + (F.col(c) - F.col(f"prev_{c}")) * frac

    interp = between.select(
        "icao24", to_ts("_m").alias("minute"), lerp("latitude").alias("latitude"),
        lerp("longitude").alias("longitude"),
        F.when(F.col("prev_alt").isNotNull() & F.col("alt").isNotNull(), lerp("alt"))
        .alias("baro_altitude"))
    return on_minute.unionByName(interp)


def ground_turnarounds(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Time on the ground between a landing and the aircraft's next take-off,
    with the landing position.  Built on consecutive on-ground changes, so a
    turnaround is only counted when no other change lies between."""
    changes = ground_transitions(dedup, bucket_seconds).select(
        "icao24", F.unix_seconds("event_time").alias("t"), "transition", "latitude", "longitude")
    p = with_previous(changes, ["transition", "latitude", "longitude"], order="t",
                      bucket_seconds=bucket_seconds)
    return (p.where((F.col("transition") == "takeoff") & (F.col("prev_transition") == "landing"))
            .select("icao24", to_ts("prev_t").alias("landed_at"), to_ts("t").alias("took_off_at"),
                    (F.col("t") - F.col("prev_t")).alias("ground_seconds"),
                    F.col("prev_latitude").alias("latitude"),
                    F.col("prev_longitude").alias("longitude")))


def squawk_changes(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each change of transponder code per aircraft (codes trimmed; rows
    without a code skipped), flagging changes into an emergency code."""
    rows = (dedup.select("icao24", "last_contact", strip_ws("squawk").alias("sq"))
            .where(F.col("sq").isNotNull() & (F.col("sq") != "")))
    p = with_previous(rows, ["sq"], bucket_seconds=bucket_seconds)
    return (p.where(F.col("prev_sq").isNotNull() & (F.col("prev_sq") != F.col("sq")))
            .select("icao24", to_ts("last_contact").alias("changed_at"),
                    F.col("prev_sq").alias("old_squawk"), F.col("sq").alias("new_squawk"),
                    F.col("sq").isin("7500", "7600", "7700").alias("to_emergency")))


def callsign_leg_stats(legs: DataFrame) -> DataFrame:
    """Per callsign (the legs' most frequent one): legs flown, distinct
    aircraft, UTC days with a leg start, mean leg duration in minutes and
    mean of the legs' top altitudes.  Legs are first summed per callsign,
    aircraft and day, so the distinct counts run over few rows."""
    named = legs.where(F.col("callsign").isNotNull())
    dur = (F.unix_seconds("leg_end") - F.unix_seconds("leg_start")) / 60.0
    per = named.groupBy("callsign", "icao24", utc_day(F.unix_seconds("leg_start")).alias("_day")).agg(
        F.count(F.lit(1)).alias("_legs"), F.sum(dur).alias("_dur"),
        F.sum("max_altitude").alias("_alt"), F.count("max_altitude").alias("_alt_n"))
    return per.groupBy("callsign").agg(
        F.sum("_legs").alias("legs"), F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct("_day").alias("active_days"),
        (F.sum("_dur") / F.sum("_legs")).alias("avg_leg_minutes"),
        (F.sum("_alt") / F.nullif(F.sum("_alt_n"), F.lit(0))).alias("avg_max_altitude"))


def receiver_gaps(dedup: DataFrame, min_gap: int = 3600,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Silent periods of each receiver: consecutive contact times (over all
    observations listing the receiver) more than ``min_gap`` seconds apart."""
    heard = (dedup.where(F.col("sensors").isNotNull())
             .select(F.explode(F.array_distinct(F.filter("sensors", lambda x: x.isNotNull())))
                     .alias("sensor_id"), "last_contact")
             .distinct())
    p = with_previous(heard, [], key="sensor_id", bucket_seconds=bucket_seconds)
    gap = F.col("last_contact") - F.col("prev_last_contact")
    return (p.where(gap > min_gap)
            .select("sensor_id", to_ts("prev_last_contact").alias("silent_from"),
                    to_ts("last_contact").alias("heard_again"), gap.alias("gap_seconds")))
