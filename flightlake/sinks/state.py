"""Current-state tables kept as versioned Parquet folders, upserted by key.

The state lives in ``<path>/version=<n>/``.  A merge unions the newest
version with the new rows, keeps the newest row per key and writes the
result as the next version; readers always take the highest complete
version.  Nothing is rewritten in place, so a reader never sees a half
written state and a failed merge leaves the previous version intact.  The
state holds one row per key (one per aircraft), so its size is bounded by
the fleet, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version number, completed) for each version folder."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name.split("=", 1)[1]), done))
    return out


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest version folder holding a completed write (_SUCCESS marker)."""
    done = [n for n, ok in _versions(spark, path) if ok]
    return max(done) if done else None


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest stored state, or an empty frame when none was written yet."""
    v = latest_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={v}")


def merge_state_version(spark: SparkSession, path: str, updates: DataFrame,
                        reduce: Callable[[DataFrame], DataFrame]) -> int:
    """Upsert ``updates`` into the state at ``path``; returns the new version.

    ``reduce`` keeps one row per key (the newest); applying it to the union
    of the stored state and the updates makes the merge idempotent and
    independent of the order batches arrive in.
    """
    current = read_state(spark, path, updates.schema)
    # Numbered past every folder, complete or not: a merge that died part
    # way leaves an incomplete folder that readers skip and nobody reuses.
    taken = [n for n, _ in _versions(spark, path)]
    version = max(taken) + 1 if taken else 0
    reduce(current.unionByName(updates)).write.mode("errorifexists").parquet(
        f"{path.rstrip('/')}/version={version}")
    return version


def merge_state(spark: SparkSession, path: str, updates: DataFrame,
                reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Upsert ``updates`` into the state at ``path`` and return the new state."""
    version = merge_state_version(spark, path, updates, reduce)
    return spark.read.schema(updates.schema).parquet(f"{path.rstrip('/')}/version={version}")


def drop_version(spark: SparkSession, path: str, version: int) -> None:
    """Remove one version folder.  Callers pass only versions they wrote
    themselves in the same run, and never the newest one."""
    jpath, fs = _fs(spark, f"{path.rstrip('/')}/version={version}")
    fs.delete(jpath, True)
