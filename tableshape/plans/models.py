"""Radiation model: learn solar radiation from the other fields of a reading.

Features are derived with native expressions: local time of day and day of year of the
recorded instant, time since sunrise and until sunset, and the weather fields. Missing
values are imputed with training medians inside the pipeline, so the saved model scores
new readings as they come. Training is Spark ML's distributed random forest, which keeps its rows in
memory with one weight for each tree. Where there are many rows, they are dealt into lots and each
lot grows its share of the trees, so that every row is used and one lot at a time is in memory.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.functions.time import HONOLULU_OFFSET_SECONDS, local_to_epoch
from tableshape.operators.readings import dedup_readings
from tableshape.plans._runtime import fresh_folder
from tableshape.sources.tables import read_table

FEATURES = ["hour", "day_of_year", "since_sunrise", "until_sunset", "Temperature",
            "Pressure", "Humidity", "WindDirection", "Speed"]
HELD_OUT_MODULUS = 10
TREES = 40
# More training rows than this are dealt into so many lots.
LOT_ROWS, LOTS = 2_000_000, 8


def _clock_seconds(text: Column) -> Column:
    """Seconds since local midnight of ``H:mm:ss`` text, NULL when it does not parse."""
    parts = F.split(text, ":")
    h, m, s = [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3)]
    ok = text.rlike(r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$") & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s).cast("double")


def features(readings: DataFrame) -> DataFrame:
    """Readings with the model's feature columns added (NULL where a source is missing)."""
    epoch = local_to_epoch(F.col("RecordedDate"), F.col("RecordedTime"))
    local_secs = F.pmod(epoch + F.lit(HONOLULU_OFFSET_SECONDS), F.lit(86400)).cast("double")
    local_day = F.date_from_unix_date(
        ((epoch + F.lit(HONOLULU_OFFSET_SECONDS) - local_secs) / 86400).cast("int"))
    return readings.select(
        "*",
        (local_secs / 3600.0).alias("hour"),
        F.dayofyear(local_day).cast("double").alias("day_of_year"),
        (local_secs - _clock_seconds(F.col("TimeSunRise"))).alias("since_sunrise"),
        (_clock_seconds(F.col("TimeSunSet")) - local_secs).alias("until_sunset"),
    ).select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in FEATURES])


def preparation() -> Pipeline:
    """Missing values filled with medians, and all features in one vector."""
    raw = [f"_f_{c}" for c in FEATURES]
    filled = [f"_i_{c}" for c in FEATURES]
    return Pipeline(stages=[Imputer(inputCols=raw, outputCols=filled, strategy="median"),
                            VectorAssembler(inputCols=filled, outputCol="features")])


def train_and_save(readings: DataFrame, model_path: str, seed: int = 7) -> PipelineModel:
    """Train on labelled readings outside the held-out set and save the fitted pipeline."""
    labelled = features(dedup_readings(readings)).where(F.col("Radiation").isNotNull())
    # Stored once: training passes over its rows many times.
    folder = fresh_folder(readings.sparkSession, "radiation_features")
    (labelled.where(F.col("reading_id") % HELD_OUT_MODULUS != 0)
     .select("Radiation", *[f"_f_{c}" for c in FEATURES], F.pmod(F.xxhash64("reading_id"), F.lit(LOTS)).alias("lot"))
     .write.partitionBy("lot").parquet(folder))
    train = readings.sparkSession.read.parquet(folder)
    lots = [train.where(F.col("lot") == k) for k in range(LOTS)] if train.count() > LOT_ROWS else [train]
    prepared = preparation().fit(train)
    forests = [RandomForestRegressor(featuresCol="features", labelCol="Radiation", predictionCol=f"_p_{k}",
                                     numTrees=TREES // len(lots), maxDepth=10, subsamplingRate=0.8, seed=seed + k)
               .fit(prepared.transform(lot).select("features", "Radiation")) for k, lot in enumerate(lots)]
    mean = f"({' + '.join(f'_p_{k}' for k in range(len(lots)))}) / {len(lots)}"
    model = PipelineModel([*prepared.stages, *forests, SQLTransformer(
        statement=f"SELECT *, {mean} AS predicted_radiation FROM __THIS__")])
    model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """``(reading_id, predicted_radiation)`` for each given reading."""
    return model.transform(features(readings)).select("reading_id", "predicted_radiation")


def radiation_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, save, reload and score the held-out labelled readings."""
    readings = read_table(spark, root, "readings")
    path = fresh_folder(spark, "radiation_model")
    train_and_save(readings, path)
    model = PipelineModel.load(path)
    held_out = (dedup_readings(readings).where(F.col("Radiation").isNotNull()
                                               & (F.col("reading_id") % HELD_OUT_MODULUS == 0)))
    return score(model, held_out)
