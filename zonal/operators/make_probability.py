"""Chance that a shot is made, learned from earlier shots.

Training rows are the usable shots (finite features, known outcome) before a
cutoff date.  Each shooter's earlier make rate is shrunk towards the overall
rate (a beta prior worth ``prior_shots`` shots) so that shooters with few
earlier shots are not over-trusted; a logistic regression then combines that
rate with the distance, the defender distance and the shot clock.  The model
is Spark ML's distributed logistic regression; the per-shooter table is one
partially aggregated ``groupBy``.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.constants import SHOT_FEATURES
from zonal.functions.vectors import all_finite

FEATURES = list(SHOT_FEATURES)
DEFAULT_CUTOFF = dt.date(2024, 3, 1)


class MakeModel(NamedTuple):
    """A trained pipeline, each shooter's rate, and the rate of a shooter without one."""

    pipeline: PipelineModel
    rates: DataFrame
    base: float


def usable(shots: DataFrame) -> DataFrame:
    return shots.filter(all_finite([F.col(f) for f in FEATURES]) & F.col("fgm").isNotNull())


def _logit(p: F.Column) -> F.Column:
    return F.log(p / (F.lit(1.0) - p))


def _with_inputs(rows: DataFrame, rates: DataFrame, base: float) -> DataFrame:
    logit = _logit
    joined = rows.join(rates, "player_name", "left")
    rate = F.coalesce(F.col("player_rate"), F.lit(base))
    return joined.select(
        "*",
        logit(rate).alias("_rate_logit"),
        (F.col("shot_dist") * F.col("shot_dist")).alias("_dist_sq"),
        # Recorded distances can be slightly negative; clamp before the log.
        F.log1p(F.greatest(F.col("close_def_dist"), F.lit(0.0))).alias("_log_def"),
    )


def train(shots: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, prior_shots: float = 20.0) -> MakeModel:
    """Fit on rows before ``cutoff``."""
    training = usable(shots).filter(F.col("game_date") < F.lit(cutoff))
    base_row = training.agg(F.avg(F.col("fgm").cast("double")).alias("p")).first()
    base = float(base_row["p"]) if base_row and base_row["p"] is not None else 0.5
    base = min(max(base, 1e-6), 1 - 1e-6)
    rates = training.groupBy("player_name").agg(
        ((F.sum(F.col("fgm").cast("double")) + F.lit(prior_shots * base)) / (F.count(F.lit(1)) + F.lit(prior_shots))).alias("player_rate")
    )
    inputs = _with_inputs(training, rates, base)
    assembler = VectorAssembler(
        inputCols=["shot_dist", "_dist_sq", "close_def_dist", "_log_def", "shot_clock", "_rate_logit"],
        outputCol="_raw",
    )
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", regParam=1e-4, maxIter=100)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(inputs.withColumn("_label", F.col("fgm").cast("double")))
    return MakeModel(model, rates, base)


def save_make_model(model: MakeModel, folder: str) -> None:
    """Write all that scoring needs into ``folder``, which must not hold a model yet."""
    model.pipeline.write().save(f"{folder}/pipeline")
    model.rates.write.parquet(f"{folder}/shooter_rates")
    spark = model.rates.sparkSession
    spark.createDataFrame([(model.base,)], "base_rate double").write.parquet(f"{folder}/base_rate")


def load_make_model(spark: SparkSession, folder: str) -> MakeModel:
    base = spark.read.parquet(f"{folder}/base_rate").first()["base_rate"]
    rates = spark.read.parquet(f"{folder}/shooter_rates")
    return MakeModel(PipelineModel.load(f"{folder}/pipeline"), rates, base)


def score_shots(shots: DataFrame, model: MakeModel) -> DataFrame:
    """p_made for every usable shot; a shooter new to the model gets the base rate."""
    scored = model.pipeline.transform(_with_inputs(usable(shots), model.rates, model.base))
    return scored.select(
        "game_id", "shot_number", "player_id", "fgm", vector_to_array(F.col("probability")).getItem(1).alias("p_made")
    )


def shot_make_probability(shots: DataFrame, model_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """p_made for every usable shot on or after ``cutoff``; the model is saved to ``model_dir``."""
    save_make_model(train(shots, cutoff), model_dir)
    model = load_make_model(shots.sparkSession, model_dir)
    return score_shots(shots.filter(F.col("game_date") >= F.lit(cutoff)), model)
