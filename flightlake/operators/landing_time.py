"""Time until landing, learnt from past flights.

An aircraft in the air is described by its observation, by how its flight went so
far, and by its flight before: aircraft that go to and fro head for where they
came from, and take about as long again.  A forest of regression trees learns the
logarithm of the remaining time, so that errors count in proportion to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import haversine_km
from flightlake.operators.sequence import DEFAULT_BUCKET_SECONDS, running_max, with_previous
from flightlake.operators.tracks import flights
from flightlake.session import checkpoint_root

OBSERVED = ["on_ground", "latitude", "longitude", "baro_altitude", "velocity", "vertical_rate"]
FEATURES = ["elapsed_s", "altitude_m", "speed_ms", "climb_ms", "flown_km", "home_km", "home_s", "as_last_time_s"]
#: At most about so many observations are learnt from, the same ones in every run.
TRAIN_ROWS = 2_000_000
#: Stands for what is not known; no feature is this small otherwise.
_UNKNOWN = -1e6


def _known(value: Column) -> Column:
    """Missing and absurd values get one number of their own."""
    return F.coalesce(F.when(F.abs(value) < -_UNKNOWN, value), F.lit(_UNKNOWN))


def observed_flights(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every observation in the air of each finished flight, with its features,
    ``took_off``, ``landed`` and ``actual_s``, the seconds left until landing.

    Features use the observation and earlier ones of the aircraft only.
    """
    checkpoint_root(dedup.sparkSession)
    trips = with_previous(flights(dedup, bucket_seconds), ["from_latitude", "from_longitude", "landed"], order="took_off",
                          bucket_seconds=bucket_seconds).select(
        "icao24", "took_off", "landed", "from_latitude", "from_longitude",
        F.col("prev_from_latitude").alias("home_latitude"), F.col("prev_from_longitude").alias("home_longitude"),
        (F.col("prev_landed") - F.col("prev_took_off")).alias("last_s")).checkpoint()
    # The latest take-off of a finished flight names the flight of each row.
    marks = trips.select("icao24", F.col("took_off").alias("last_contact"), F.col("took_off").alias("mark"))
    rows = running_max(dedup.select("icao24", "last_contact", *OBSERVED).join(marks, ["icao24", "last_contact"], "left"),
                       "mark", "took_off", bucket_seconds=bucket_seconds)
    flown = rows.where("not on_ground and took_off is not null").join(trips, ["icao24", "took_off"]).where(
        "last_contact < landed")

    here = [F.col("latitude"), F.col("longitude")]
    elapsed = F.col("last_contact") - F.col("took_off")
    home = haversine_km(*here, F.col("home_latitude"), F.col("home_longitude"))
    return flown.select(
        "icao24", "last_contact", "took_off", "landed", (F.col("landed") - F.col("last_contact")).alias("actual_s"),
        *[_known(x).alias(name) for name, x in zip(FEATURES, (
            elapsed, F.col("baro_altitude"), F.col("velocity"), F.col("vertical_rate"),
            haversine_km(*here, F.col("from_latitude"), F.col("from_longitude")), home,
            home * 1000 / F.greatest("velocity", F.lit(30.0)), F.col("last_s") - elapsed))])


def train(learnt: DataFrame, rows: int, most: int = TRAIN_ROWS) -> PipelineModel:
    """Fit on ``learnt``, which has ``rows`` rows; of more than ``most``, on that share by hash."""
    if rows > most:
        learnt = learnt.where(F.pmod(F.xxhash64("icao24", "last_contact"), F.lit(1_000_000)) < 1_000_000 * most // rows)
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = RandomForestRegressor(labelCol="log_s", predictionCol="log_predicted", numTrees=20, maxDepth=9,
                                  minInstancesPerNode=5, featureSubsetStrategy="0.6", seed=1)
    labelled = features.transform(learnt.withColumn("log_s", F.log1p("actual_s")))
    return PipelineModel([features, trees.fit(labelled)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_s``, the seconds until landing."""
    return model.transform(rows).withColumn("predicted_s", F.greatest(F.expm1("log_predicted"), F.lit(0.0))).select(
        *rows.columns, "predicted_s")
