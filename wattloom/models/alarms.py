"""Predict from a reading's metrics whether its device was in an alarm state."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import ALARM, GRID_FREQUENCY, GRID_VOLTAGE, NORMAL, POWER
from wattloom.functions.numbers import finite_or_null, safe_divide
from wattloom.functions.readings import dc_input
from wattloom.operators.frames import repartition_across_cores
from wattloom.schemas import KEY
from wattloom.sources.scratch import cached

PROBABILITY = "alarm_probability"

# Impute missing features with typical values so that they do not signal an alarm.
_FEATURE_DEFAULTS = {
    "voltage": 230.0,
    "frequency_drift": 0.0,
    "efficiency": 0.95,
    "load": 0.25,
    "loss": 0.01,
}


def _with_features(readings: DataFrame) -> DataFrame:
    power = finite_or_null(POWER)
    rated_power = finite_or_null("rated_power")
    dc_power = F.col("dc_input")
    raw_features = {
        "voltage": F.nullifzero(GRID_VOLTAGE),
        "frequency_drift": F.abs(F.nullifzero(GRID_FREQUENCY) - 50),
        "efficiency": safe_divide(power, dc_power),
        "load": safe_divide(power, rated_power),
        "loss": safe_divide(dc_power - power, rated_power),
    }
    imputed = {
        name: F.coalesce(finite_or_null(name), F.lit(default))
        for name, default in _FEATURE_DEFAULTS.items()
    }
    return (
        readings.withColumn("dc_input", dc_input())
        .withColumns(raw_features)
        .withColumns(imputed)
    )


def has_label() -> Column:
    return F.col("device_state").isin(NORMAL, ALARM)


def fit_alarm_model(
    readings: DataFrame, seed: int = 0, max_rows: int = 1_000_000
) -> PipelineModel:
    """Fit a random forest in which each leaf predicts the alarm rate of its labelled readings.

    Labelled readings are downsampled to about `max_rows` if there are more. Sampling is by key hash, which preserves
    the class proportions. With no labelled readings, the model always predicts 0.5.
    """
    label = (F.col("device_state") == ALARM).cast("double").alias("label")
    is_sampled = (
        F.pmod(F.xxhash64(*KEY), F.lit(max(readings.where(has_label()).count(), 1)))
        < max_rows
    )
    labelled = _with_features(readings.where(has_label() & is_sampled)).select(
        label, *_FEATURE_DEFAULTS
    )
    # Alarms occur in the sparse tails of the voltage and frequency distributions, so many bins are needed.
    forest = RandomForestRegressor(
        predictionCol=PROBABILITY,
        numTrees=12,
        maxDepth=6,
        maxBins=256,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.8",
        seed=seed,
    )
    with cached(repartition_across_cores(labelled)) as training_data:
        if training_data.count() == 0:
            return PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, 0.5d AS {PROBABILITY} FROM __THIS__"
                    )
                ]
            )
        assembler = VectorAssembler(
            inputCols=list(_FEATURE_DEFAULTS), outputCol="features"
        )
        return Pipeline(stages=[assembler, forest]).fit(training_data)


def with_alarm_probability(readings: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(_with_features(readings)).selectExpr(
        *readings.columns, PROBABILITY
    )
