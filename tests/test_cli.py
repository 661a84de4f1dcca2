"""The command line runs queries and the daily jobs."""

import datetime as dt
import os

import pytest

from flightlake.__main__ import main
from oracle import data_dir


def test_query_to_folder(spark, tmp_out):
    out = os.path.join(tmp_out, "q")
    assert main(["query", "top_callsigns", data_dir("sf0.001"), "--output", out,
                 "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() == 20


def test_unknown_query_is_refused(spark):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", data_dir("sf0.001")])


def test_daily_metrics_then_quality(spark, tmp_out):
    m, q, r = (os.path.join(tmp_out, x) for x in ("m", "q", "r"))
    assert main(["daily-metrics", data_dir("sf0.001"), "--date", "2025-05-03",
                 "--metrics", m, "--quarantine", q]) == 0
    day = dt.date(2025, 5, 3)
    code = main(["quality", m, "--date", day.isoformat(), "--as-of", "2025-05-04",
                 "--report", r])
    assert code in (0, 1)
    assert spark.read.json(r).count() == 14


def test_saved_profile_scores_the_same(spark, tmp_out):
    from flightlake.operators import model
    from flightlake.sources.tables import read_flight
    flight = read_flight(spark, data_dir("sf0.001"))
    prof = model.fit_profile(flight)
    model.save_profile(prof, os.path.join(tmp_out, "p"))
    clock = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    a = model.score(flight, prof, clock)
    b = model.score(flight, model.load_profile(spark, os.path.join(tmp_out, "p")), clock)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_local_session_without_checkpoint_setting(tmp_out):
    """A local session with no checkpoint folder configured gets a private one."""
    import subprocess
    import sys
    conf_dir = os.path.join(tmp_out, "conf")
    os.makedirs(conf_dir)
    code = (
        "import sys; sys.path.insert(0, %r)\n"
        "from flightlake.session import build_session, checkpoint_root\n"
        "s = build_session(master='local[1]')\n"
        "root = checkpoint_root(s)\n"
        "assert s.range(5).checkpoint().count() == 5\n"
        "print('ROOT', root)\n" % os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROOT " in out.stdout


def test_stream_lands_and_previews(spark, tmp_out):
    from flightlake.sources.tables import read_messages
    records = read_messages(spark, data_dir("sf0.001"))
    records.write.parquet(f"{tmp_out}/in")
    assert main(["stream", f"{tmp_out}/in", "--output", f"{tmp_out}/landed", "--checkpoint", f"{tmp_out}/ck",
                 "--preview", f"{tmp_out}/shown", "--once"]) == 0
    assert spark.read.parquet(f"{tmp_out}/landed").count() == records.count()
    assert spark.read.parquet(f"{tmp_out}/shown").count() == records.count()


def test_publish_documents(spark, tmp_out):
    os.makedirs(f"{tmp_out}/docs")
    with open(f"{tmp_out}/docs/a.json", "w") as file:
        file.write('{"time": 1, "states": [' + str(["a1b2c3"] + [None] * 16).replace("'", '"').replace("None", "null") + "]}")
    assert main(["publish", f"{tmp_out}/docs", "--output", f"{tmp_out}/out"]) == 0
    assert spark.read.text(f"{tmp_out}/out/messages").count() == 1


def test_scheduled_batch(spark, tmp_out):
    spark.sql(f"CREATE DATABASE cli LOCATION '{tmp_out}/db'")
    assert main(["batch", data_dir("sf0.001"), "--date", "2025-05-03", "--metrics", f"{tmp_out}/m", "--quarantine",
                 f"{tmp_out}/q", "--publish", f"{tmp_out}/p", "--table", "cli.metrics"]) == 0
    assert spark.table("cli.metrics").count() == spark.read.parquet(f"{tmp_out}/p").count() > 0
