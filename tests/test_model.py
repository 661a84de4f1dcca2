"""The learned anomaly confidence, fitted on some days and checked on
held-out days: rows that break a fixed physical limit must rank above
ordinary rows."""

import datetime as dt

from pyspark.sql import functions as F

from flightlake.operators import model
from flightlake.functions import finite
from flightlake.sources.tables import read_flight
from oracle import data_dir

CLOCK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def is_anomaly_of_scored():
    """The fixed rules, applied to the scored output's columns."""
    return (F.coalesce(finite("altitude") > 15000, F.lit(False))
            | F.coalesce(finite("speed") > 340, F.lit(False))
            | F.coalesce(F.abs(finite("vertical_rate")) > 25, F.lit(False)))


def test_held_out_ranking(spark):
    flight = read_flight(spark, data_dir("sf0.1"))
    day = F.dayofmonth(F.to_date("ingestion_date"))
    train, test = flight.where(day % 2 == 0), flight.where(day % 2 == 1)
    prof = model.fit_profile(train)
    assert prof.count() == 5
    scored = model.score(test, prof, CLOCK)
    assert scored.count() == test.count()
    labelled = scored.withColumn("_rule", is_anomaly_of_scored())
    stats = labelled.groupBy("_rule").agg(F.avg("confidence").alias("c")).collect()
    by = {r["_rule"]: r.c for r in stats}
    assert by[True] > 0.3 and by[True] > 3 * by[False]
    bounds = scored.agg(F.min("confidence"), F.max("confidence")).first()
    assert bounds[0] >= 0.0 and bounds[1] < 1.0
