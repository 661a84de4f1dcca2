"""The live chain in parts: restarts, chosen dates, empty input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.plans import queries as q
from flightlake.plans.batch import EmptyRunDate
from flightlake.schemas import FLIGHT_SCHEMA, schema_for
from flightlake.sources.tables import read_snapshots, stream_path
from flightlake.streaming.feed import run_feed
from oracle import compare, data_dir, duck

NOW = dt.datetime(2025, 6, 1)


def test_feed_resumes_and_replaces_dates(spark, tmp_out):
    """Snapshots arrive in two parts, the second with copies from the first."""
    rows = read_snapshots(spark, data_dir("sf0.001"))
    feed = f"{tmp_out}/snapshots"

    def run(**options):
        return run_feed(spark, stream_path(spark, feed, "snapshots"), f"{tmp_out}/topic", f"{tmp_out}/out", NOW, **options)

    rows.where("snapshot_id % 2 = 0").write.parquet(feed)
    part = run().agg(F.sum("total_flights")).first()[0]
    rows.where("snapshot_id % 2 = 1 or snapshot_id % 5 = 0").write.mode("append").parquet(feed)
    whole = run()
    ok, message = compare(whole, duck(data_dir("sf0.001")), q.sql_text("feed_to_summary"))
    assert ok, message
    assert 0 < part < whole.agg(F.sum("total_flights")).first()[0]
    preview, landed = spark.read.parquet(f"{tmp_out}/out/preview"), spark.read.schema(FLIGHT_SCHEMA).parquet(f"{tmp_out}/out/landed")
    assert preview.count() == landed.count() == spark.read.parquet(f"{tmp_out}/topic").count()

    # Collected now, as the date's files are replaced below.
    before = whole.collect()
    date = max(r.flight_date for r in before)
    assert {r[:4] for r in run(dates=[date]).collect()} == {r[:4] for r in before if r.flight_date == date}
    assert {r[:4] for r in spark.table("country_summary").select(*whole.columns).collect()} == {r[:4] for r in before}
    with pytest.raises(EmptyRunDate):
        run(dates=[dt.date(1999, 1, 1)])


@pytest.mark.parametrize("name", ["feed_to_summary"])
def test_streams_over_empty_tables(spark, tmp_out, name):
    for table in ("snapshots", "messages", "flight"):
        spark.createDataFrame([], schema_for(table)).write.parquet(f"{tmp_out}/{table}.parquet")
    assert getattr(q, name)(spark, tmp_out).count() == 0
