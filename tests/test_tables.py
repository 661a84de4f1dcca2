"""Writes, loads and exports: reruns are safe, other dates survive, the
date filter prunes partitions, and exports round-trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightlake.plans import jobs, tables
from flightlake.plans.files import file_inventory, list_files
from flightlake.schemas import FLIGHT_METRICS_SCHEMA
from flightlake.sinks.files import read_partition, write_parquet
from flightlake.sources.tables import read_flight, read_metrics
from oracle import data_dir

CLOCK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_daily_metrics_rerun_replaces_only_its_date(spark, tmp_out):
    flight = read_flight(spark, data_dir("sf0.001"))
    out, quarantine = os.path.join(tmp_out, "m"), os.path.join(tmp_out, "q")
    d1, d2 = dt.date(2025, 5, 3), dt.date(2025, 5, 4)
    jobs.run_daily_metrics(flight, d1, CLOCK, out, quarantine)
    r2 = jobs.run_daily_metrics(flight, d2, CLOCK, out, quarantine)
    before = _rows(spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(out))
    again = jobs.run_daily_metrics(flight, d2, CLOCK, out, quarantine)
    assert again["rows"] == r2["rows"] > 0
    assert _rows(spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(out)) == before
    dates = {r.ingestion_date for r in spark.read.parquet(out).select("ingestion_date")
             .distinct().collect()}
    assert dates == {d1, d2}


def test_date_filter_prunes_partitions(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    write_parquet(metrics, tmp_out, mode="overwrite")
    day = read_partition(spark, tmp_out, FLIGHT_METRICS_SCHEMA, "ingestion_date",
                         dt.date(2025, 5, 5))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert day.count() == metrics.where(F.col("ingestion_date") == dt.date(2025, 5, 5)).count()


def test_publish_partition_keeps_other_dates(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    a, b = dt.date(2025, 5, 6), dt.date(2025, 5, 7)
    tables.publish_partition(metrics, a, tmp_out)
    tables.publish_partition(metrics, b, tmp_out)
    keep = _rows(read_partition(spark, tmp_out, FLIGHT_METRICS_SCHEMA, "ingestion_date", a))
    tables.publish_partition(metrics, b, tmp_out)
    assert _rows(read_partition(spark, tmp_out, FLIGHT_METRICS_SCHEMA, "ingestion_date", a)) == keep
    got = read_partition(spark, tmp_out, FLIGHT_METRICS_SCHEMA, "ingestion_date", b)
    assert _rows(got) == _rows(metrics.where(F.col("ingestion_date") == b))


def test_metrics_table_load_modes(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    a, b = dt.date(2025, 5, 8), dt.date(2025, 5, 9)
    na = metrics.where(F.col("ingestion_date") == a).count()
    nb = metrics.where(F.col("ingestion_date") == b).count()
    table = "aviation.modes_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    loc = os.path.join(tmp_out, "t")
    rep = tables.load_metrics_table(spark, metrics, a, table, "error_if_not_empty", loc).first()
    assert (rep.rows_loaded, rep.bytes_written > 0) == (na, True)
    with pytest.raises(RuntimeError):
        tables.load_metrics_table(spark, metrics, b, table, "error_if_not_empty", loc)
    tables.load_metrics_table(spark, metrics, b, table, "append", loc)
    tables.load_metrics_table(spark, metrics, b, table, "append", loc)
    assert spark.table(table).count() == na + 2 * nb
    tables.load_metrics_table(spark, metrics, b, table, "replace_partition", loc)
    assert spark.table(table).count() == na + nb
    tables.load_metrics_table(spark, metrics, b, table, "overwrite", loc)
    assert spark.table(table).count() == nb
    # Columns are matched by name: the table keeps its own order.
    assert spark.table(table).columns[-1] == "ingestion_date"
    got = spark.table(table).select(*metrics.columns)
    assert _rows(got) == _rows(metrics.where(F.col("ingestion_date") == b))


def test_raw_flights_load_sorted_and_quarantined(spark, tmp_out):
    flight = read_flight(spark, data_dir("odd"))
    table = "aviation.raw_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    res = tables.load_raw_flights(spark, flight, table, os.path.join(tmp_out, "q"),
                                  location=os.path.join(tmp_out, "t"))
    bad = flight.where(F.col("event_id").isNull() | F.col("icao24").isNull()).count()
    assert res["rejected"] == bad > 0
    assert spark.table(table).count() == flight.count() - bad
    assert len(spark.table(table).columns) == 17


@pytest.mark.parametrize("fmt", ["parquet", "CSV", "Json"])
def test_export_round_trip(spark, tmp_out, fmt):
    metrics = read_metrics(spark, data_dir("odd"))
    # Made-up rows with NaN, blanks and NULLs that must survive the trip.
    extra = spark.createDataFrame(
        [("  x ", "", None, float("nan"), None, "Ground ", None, dt.date(2025, 5, 1),
          CLOCK, None, float("nan"))], FLIGHT_METRICS_SCHEMA)
    src = metrics.unionByName(extra)
    out = os.path.join(tmp_out, "export")
    tables.export_table(src, out, fmt)
    back = tables.read_export(spark, out, FLIGHT_METRICS_SCHEMA, fmt)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_export_refuses_unknown_format(spark, tmp_out):
    out = os.path.join(tmp_out, "export")
    with pytest.raises(ValueError):
        tables.export_table(read_metrics(spark, data_dir("sf0.001")), out, "xml")
    assert not os.path.exists(out)


def test_file_inventory_on_live_folder(spark, tmp_out):
    spark.range(10).write.parquet(os.path.join(tmp_out, "a"))
    listing = list_files(spark, tmp_out)
    assert listing.count() >= 1
    assert file_inventory(listing, "file:" + tmp_out + "/a/").count() == listing.count()
    assert file_inventory(listing, "").count() == listing.count()


def test_latest_state_merge_by_date_in_any_order(spark, tmp_out):
    import random

    from flightlake.operators.observations import latest_of, latest_state
    from flightlake.sinks.state import merge_state, read_state
    flight = read_flight(spark, data_dir("odd"))
    full = latest_state(flight)
    dates = [r[0] for r in flight.select("ingestion_date").distinct().collect()]
    random.Random(1).shuffle(dates)
    path = os.path.join(tmp_out, "state")
    for d in dates + dates[:2]:  # the last two dates are merged a second time
        merge_state(spark, path, latest_state(flight.where(F.col("ingestion_date") == d)),
                    latest_of)
    got = read_state(spark, path, full.schema)
    assert _rows(got) == _rows(full)


def test_scheduled_batch_reruns_and_fails_on_empty_date(spark, tmp_out):
    from flightlake.plans.batch import EmptyRunDate, run_scheduled_batch
    flight = read_flight(spark, data_dir("sf0.001"))
    table = "aviation.batch_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    paths = [os.path.join(tmp_out, x) for x in ("m", "q", "p")]
    day = dt.date(2025, 5, 10)
    kw = dict(table=table, table_location=os.path.join(tmp_out, "t"), view="batch_view")
    first = _rows(run_scheduled_batch(spark, flight, day, CLOCK, *paths, **kw))
    second = _rows(run_scheduled_batch(spark, flight, day, CLOCK, *paths, **kw))
    assert first == second and len(first) > 0
    assert _rows(spark.table("batch_view")) == first
    assert spark.table(table).count() == spark.read.parquet(paths[2]).count()
    with pytest.raises(EmptyRunDate):
        run_scheduled_batch(spark, flight, dt.date(2024, 1, 1), CLOCK, *paths, **kw)


def test_quality_job_writes_report_then_fails(spark, tmp_out):
    from flightlake.operators.quality import QualityCheckFailed
    metrics = read_metrics(spark, data_dir("sf0.01"))
    out = os.path.join(tmp_out, "report")
    with pytest.raises(QualityCheckFailed):
        jobs.run_quality(spark, metrics, dt.date(2025, 5, 10), dt.date(2025, 5, 11), out)
    assert spark.read.json(out).count() == 14


def test_compaction_keeps_rows_and_switches_atomically(spark, tmp_out):
    from flightlake.schemas import FLIGHT_SCHEMA
    flight = read_flight(spark, data_dir("odd"))
    loc = os.path.join(tmp_out, "landed")
    flight.repartition(16).write.partitionBy("ingestion_date").parquet(loc)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS aviation LOCATION '{tmp_out}/db'")
    table = "aviation.compact_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FLIGHT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (ingestion_date) "
              f"LOCATION '{loc}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    day = "2025-05-03"
    before = _rows(spark.table(table))
    rows_in_folder = spark.read.parquet(loc).count()
    info = tables.compact_partition(spark, table, "ingestion_date", day, target_bytes=1 << 20)
    assert info["input_files"] > info["files"] >= 1
    assert _rows(spark.table(table)) == before
    assert os.path.isdir(info["old_location"].replace("file:", ""))
    files = [f for f in os.listdir(info["new_location"].replace("file:", ""))
             if f.endswith(".parquet")]
    assert len(files) == info["files"]
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    assert _rows(spark.table(table)) == before
    assert spark.read.parquet(loc).count() == rows_in_folder


def test_country_summary_reads_only_the_run_date(spark, tmp_out):
    from flightlake.operators.summary import country_summary
    write_parquet(read_metrics(spark, data_dir("sf0.001")), tmp_out, mode="overwrite")
    table = spark.read.schema(FLIGHT_METRICS_SCHEMA).parquet(tmp_out)
    summary = country_summary(table, dt.date(2025, 5, 5))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert "ingestion_date = 2025-05-05" in plan.replace("(", "").replace(")", "") or \
        "= 2025-05-05" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_state_merge_skips_an_unfinished_version(spark, tmp_out):
    from flightlake.sinks.state import latest_version, merge_state, read_state
    path = os.path.join(tmp_out, "state")
    first = spark.createDataFrame([("a", 1)], "k string, v int")

    def newest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    merge_state(spark, path, first, newest)
    os.makedirs(os.path.join(path, "version=1"))  # as left by a merge that died
    merge_state(spark, path, spark.createDataFrame([("a", 5), ("b", 2)], "k string, v int"),
                newest)
    assert latest_version(spark, path) == 2
    assert sorted(map(tuple, read_state(spark, path, first.schema).collect())) == [
        ("a", 5), ("b", 2)]


def test_append_date_creates_then_appends(spark, tmp_out):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS appendtest LOCATION '{tmp_out}/db'")
    metrics = read_metrics(spark, data_dir("sf0.001"))
    day = dt.date(2025, 5, 12)
    n = metrics.where(F.col("ingestion_date") == day).count()
    first = tables.append_date(spark, metrics, day, "appendtest.m")
    second = tables.append_date(spark, metrics, day, "appendtest.m")
    assert first["rows"] == second["rows"] == n and first["bytes"] > 0 and second["bytes"] > 0
    assert spark.table("appendtest.m").count() == 2 * n


def test_conform_orders_casts_and_fills(spark):
    from flightlake.schemas import RAW_FLIGHTS_SCHEMA, conform
    flight = read_flight(spark, data_dir("sf0.001")).drop("geo_altitude")
    out = conform(flight, RAW_FLIGHTS_SCHEMA)
    assert out.schema == RAW_FLIGHTS_SCHEMA or [f.name for f in out.schema] == \
        RAW_FLIGHTS_SCHEMA.fieldNames()
    assert [f.dataType for f in out.schema] == [f.dataType for f in RAW_FLIGHTS_SCHEMA]
    assert out.where(F.col("geo_altitude").isNotNull()).count() == 0


def test_avro_export_when_available(spark, tmp_out):
    metrics = read_metrics(spark, data_dir("sf0.001"))
    out = os.path.join(tmp_out, "avro")
    try:
        tables.export_table(metrics, out, "AVRO")
    except Exception as ex:
        if "avro" in str(ex).lower():
            pytest.skip("Avro data source is not on the classpath")
        raise
    back = tables.read_export(spark, out, FLIGHT_METRICS_SCHEMA, "avro")
    assert back.exceptAll(metrics).count() == 0 and metrics.exceptAll(back).count() == 0
