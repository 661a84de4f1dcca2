"""Repair of repeated loads, the backfill's replaced dates, and the landing time model."""

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightlake.operators import landing_time
from flightlake.plans import jobs, tables
from flightlake.plans import queries as q
from flightlake.schemas import FLIGHT_METRICS_SCHEMA, FLIGHT_SCHEMA
from flightlake.sinks.catalog import folder_files
from flightlake.sinks.files import write_parquet
from oracle import data_dir

NAN = float("nan")


def test_repair_rewrites_only_dates_with_repeats(spark, tmp_out):
    def row(day, run, **values):
        blank = dict.fromkeys(FLIGHT_METRICS_SCHEMA.fieldNames())
        return blank | {"ingestion_date": dt.date(2025, 5, day), "processing_time": dt.datetime(2025, 6, run)} | values

    rows = [row(1, 2, icao24="a", altitude_km=NAN), row(1, 1, icao24="a", altitude_km=NAN), row(1, 3, icao24="a"),
            row(1, 4, icao24="A"), row(1, 5, icao24="z", speed_kmh=0.0), row(1, 6, icao24="z", speed_kmh=-0.0),
            row(2, 1, icao24="a", speed_kmh=-0.0), row(2, 1, icao24="b"), row(3, 1), row(3, 1), row(3, 1)]
    path = f"{tmp_out}/metrics"
    write_parquet(spark.createDataFrame(rows, FLIGHT_METRICS_SCHEMA), path)
    before = folder_files(spark, path)
    report = tables.repair_reruns(spark, path)
    assert {(r.ingestion_date.day, r.rows_removed) for r in report.collect()} == {(1, 2), (3, 2)}
    after = folder_files(spark, path)
    assert {p for p in before if p in after} == {p for p in before if "2025-05-02" in p}
    kept = spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(path).collect()
    assert sorted((r.ingestion_date.day, r.icao24 or "", str(r.altitude_km), r.processing_time.day) for r in kept) == [
        (1, "A", "None", 4), (1, "a", "None", 3), (1, "a", "nan", 1), (1, "z", "None", 5), (2, "a", "None", 1),
        (2, "b", "None", 1), (3, "", "None", 1)]
    assert tables.repair_reruns(spark, path).count() == 0 and folder_files(spark, path) == after


def test_backfill_empties_dates_without_rows_on_either_side(spark, tmp_out):
    def run(*rows):
        blank = dict.fromkeys(FLIGHT_SCHEMA.fieldNames())
        flight = spark.createDataFrame([blank | {"event_id": "e", "icao24": a, "ingestion_date": f"2025-05-0{d}"}
                                        for d, a in rows], FLIGHT_SCHEMA)
        jobs.run_metrics_backfill(flight, dt.datetime(2025, 6, 1), f"{tmp_out}/m", f"{tmp_out}/q")
        metrics, refused = spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(f"{tmp_out}/m"), spark.read.parquet(f"{tmp_out}/q")
        return [sorted(str(r[0])[-1] for r in df.select("ingestion_date").collect()) for df in (metrics, refused)]

    assert run((1, "a"), (1, None), (2, "b"), (3, None)) == [["1", "2"], ["1", "3"]]
    assert run((1, None), (3, "c")) == [["2", "3"], ["1"]]


def test_landing_times_beat_the_constant_guess(spark, tmp_out):
    dedup = q._flown(spark, data_dir("sf0.01"), *landing_time.OBSERVED).checkpoint()
    found = jobs.run_landing_time_model(spark, dedup, f"{tmp_out}/model", f"{tmp_out}/report")
    report = json.loads(spark.read.text(f"{tmp_out}/report").first()[0])
    assert report["observations"] == found.count() > 1000 and report["learnt_from"] > 1000
    assert report["median_error_s"] < 0.5 * report["median_error_of_guess_s"]
    assert found.where("predicted_s is null or isnan(predicted_s) or predicted_s < 0 or actual_s < 0").count() == 0

    # The saved model predicts the same from earlier observations alone.
    until = found.agg(F.expr("percentile_approx(unix_seconds(event_time), 0.5)")).first()[0]
    model = PipelineModel.load(f"{tmp_out}/model")
    later = F.col("last_contact") > until
    blurred = dedup.withColumns({c: F.when(~later, F.col(c)) for c in landing_time.OBSERVED if c != "on_ground"})
    again = landing_time.predict(model, landing_time.observed_flights(blurred).where(~later)).select(
        "icao24", F.timestamp_seconds("last_contact").alias("event_time"), F.col("predicted_s").alias("again"))
    same = found.join(again, ["icao24", "event_time"]).select(F.abs(F.col("again") - F.col("predicted_s")) < 1e-6).collect()
    assert len(same) > 500 and all(r[0] for r in same)


def test_landing_times_without_flights(spark, tmp_out):
    rows = spark.createDataFrame([("a", 5, False, 1.0, 1.0, None, NAN, None)],
                                 "icao24 string, last_contact long, on_ground boolean, latitude double, longitude double, "
                                 "baro_altitude double, velocity double, vertical_rate double")
    assert jobs.run_landing_time_model(spark, rows, f"{tmp_out}/m", f"{tmp_out}/r").collect() == []
