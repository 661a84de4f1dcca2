"""Streaming jobs: restarts add nothing twice, late rows are dropped by the
watermark, and results do not depend on how input falls into batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from flightlake.operators.observations import anomaly_records, country_window_metrics
from flightlake.sources.tables import  stream_path
from flightlake.streaming import messages as ms

CLOCK = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _split_into(df, folder, parts):
    """Write ``df`` as ``parts`` files, one write per file, into ``folder``."""
    df = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for k in range(parts):
        df.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_checkpoint_inside_output_is_refused(spark, tmp_out):
    import pytest
    with pytest.raises(ValueError):
        ms.start_landing(stream_path(spark, tmp_out, "messages"), tmp_out + "/out",
                         tmp_out + "/out/_checkpoint")
