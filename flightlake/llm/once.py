"""Results that are computed once: columns per row, and tables per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import work_path


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values later steps read instead of computing them again.

    The optimiser copies the expression of an ordinary column into filters and
    lambda functions that use it, where it may run once per array element.  It
    leaves the output of a generator alone, here one with a single element.
    """
    made = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(made)))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    Later steps start from the files, also when an executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
