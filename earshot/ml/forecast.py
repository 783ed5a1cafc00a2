"""Forecast episode downloads, completion, engagement and rating.

Each label has its own ridge regression, which Spark solves in a single pass over the data.
Durations, lengths, counts and downloads are long-tailed, so they are log-transformed.
"""

from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.functions.keys import in_holdout
from earshot.functions.numeric import clip, fill_null
from earshot.functions.utc import utc_date
from earshot.ml.episode_features import (
    EPISODE_FEATURES,
    HISTORY_FEATURES,
    LABEL_DEFAULTS,
    read_training_set,
    with_features,
)
from earshot.ml.preparation import Scales, fit_scales, standardise_columns
from earshot.ml.registry import ModelRegistry, SavedModel
from earshot.plans.ingestion.feeds import read_parsed_fetches
from earshot.session import run_concurrently, materialize, persisted
from earshot.sources.feeds import clock_seconds, feed_episodes, rfc_2822_time
from earshot.sources.raw import Source
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

NEW_FORECASTS_TABLE = TableSpec("gold", "new_episode_forecast")

MODEL_NAME = "episode_forecast"
REG_PARAM = 0.002

LONG_TAILED_FEATURES = (
    "duration_minutes",
    "episode_number",
    *(name for name in EPISODE_FEATURES if name.endswith(("_length", "_count"))),
    *(
        name
        for name in HISTORY_FEATURES
        if name.startswith(("episodes_", "avg_downloads_"))
    ),
)

# Knots, in minutes, for the piecewise linear duration terms. The last knot also caps outliers.
DURATION_KNOTS = (30, 60, 120)

# Zero downloads means "not reported" and says little about the true count, so it is down-weighted.
UNREPORTED_WEIGHT = 0.001

DOWNLOADS_MARGIN = 0.2
COMPLETION_MARGIN = 0.1
HIGH_ENGAGEMENT_THRESHOLD = 0.7
EXCELLENT_RATING_THRESHOLD = 0.8
R2_TARGET = 0.7
NUM_LEADING_FEATURES = 10


def _model_inputs() -> dict[str, str]:
    """Return the SQL for each model input, including indicators for missing history (mean of 0)."""
    inputs = {
        name: f"log1p(greatest({name}, 0))" if name in LONG_TAILED_FEATURES else name
        for name in EPISODE_FEATURES
    }
    rolling_means = [name for name in HISTORY_FEATURES if name.startswith("avg_")]
    inputs |= {f"has_{name}": f"{name} > 0" for name in rolling_means}
    inputs |= {
        f"minutes_to_{knot}": f"least(greatest(duration_minutes, 0), {knot})"
        for knot in DURATION_KNOTS
    }
    # Shrink means based on few episodes, since they are less reliable.
    shrinkage = inputs["trust"] = "episodes_last_90d / (episodes_last_90d + 1)"
    long_term_means = (name for name in rolling_means if name.endswith("_90d"))
    inputs |= {
        f"trusted_{name}": f"{inputs[name]} * {shrinkage}" for name in long_term_means
    }
    return {f"input_{name}": sql for name, sql in inputs.items()}


def _fit_regression(examples: DataFrame, label: str) -> LinearRegressionModel:
    return LinearRegression(
        featuresCol="scaled",
        labelCol=label,
        weightCol="downloads_weight" if label == "downloads" else "",
        predictionCol=f"raw_{label}",
        regParam=REG_PARAM,
        solver="normal",
    ).fit(examples)


def _train(episodes: DataFrame, path: str) -> dict:
    inputs = _model_inputs()
    select_list = ", ".join(f"double({sql}) AS {name}" for name, sql in inputs.items())
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(inputs), outputCol="inputs"),
            StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        ]
    ).fit(episodes)

    downloads = F.greatest("downloads", F.lit(0))
    targets = {
        "downloads": F.log1p(downloads),
        "downloads_weight": F.when(downloads > 0, 1.0).otherwise(UNREPORTED_WEIGHT),
    }
    prepared = (
        preprocessor.transform(episodes)
        .select("scaled", *LABEL_DEFAULTS)
        .withColumns(targets)
    )
    with persisted(prepared) as examples:
        models = run_concurrently(
            episodes.sparkSession, partial(_fit_regression, examples), LABEL_DEFAULTS
        )
    PipelineModel([*preprocessor.stages, *models]).save(path)
    return {"features": EPISODE_FEATURES}


def predict(episodes: DataFrame, saved: SavedModel | None) -> DataFrame:
    """Add ``predicted_<label>`` for each label, using the label defaults if there is no model."""
    if saved:
        scored = PipelineModel.load(saved.path).transform(episodes)
        predictions = {
            label: clip(F.col(f"raw_{label}"), 0.0, 1.0) for label in LABEL_DEFAULTS
        }
        predictions["downloads"] = F.greatest(F.expm1("raw_downloads"), F.lit(0.0))
    else:
        scored, predictions = episodes, {
            label: F.lit(value) for label, value in LABEL_DEFAULTS.items()
        }
    predictions["downloads"] = F.floor(predictions["downloads"] + 0.5)
    return scored.select(
        *episodes.columns,
        *(predictions[label].alias(f"predicted_{label}") for label in LABEL_DEFAULTS),
    )


def _forecast_bounds() -> list[Column]:
    downloads = F.col("predicted_downloads")
    completion = F.col("predicted_completion_rate")
    return [
        (downloads * (1 - DOWNLOADS_MARGIN)).alias("downloads_lower"),
        (downloads * (1 + DOWNLOADS_MARGIN)).alias("downloads_upper"),
        clip(completion - COMPLETION_MARGIN, 0.0, 1.0).alias("completion_lower"),
        clip(completion + COMPLETION_MARGIN, 0.0, 1.0).alias("completion_upper"),
    ]


def _load_training_set_and_model(
    warehouse: Warehouse, source: Source, run_date: date, retrain: bool
) -> tuple[DataFrame, SavedModel | None]:
    """Return the training set with an ``is_holdout`` flag and a model fit on non-holdout rows."""
    episodes = materialize(
        read_training_set(warehouse.spark, source, run_date), "episodes"
    )
    episodes = episodes.withColumn("is_holdout", in_holdout(F.md5("episode_id")))
    training_data = episodes.filter("NOT is_holdout")
    registry = ModelRegistry(warehouse, MODEL_NAME)
    if training_data.isEmpty():
        return episodes, registry.latest()
    return episodes, registry.reuse_or_train(partial(_train, training_data), retrain)


def _forecast(
    warehouse: Warehouse, source: Source, run_date: date, retrain: bool
) -> DataFrame:
    return predict(*_load_training_set_and_model(warehouse, source, run_date, retrain))


def episode_performance_forecast(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    retrain: bool = False,
) -> DataFrame:
    """Forecast all four metrics for the past year's episodes, with bounds and category labels.

    Reuses the model saved in the warehouse unless none exists or ``retrain`` is set.
    """
    downloads, completion, engagement, rating = (
        F.col(f"predicted_{label}") for label in LABEL_DEFAULTS
    )
    return _forecast(Warehouse(spark, warehouse_dir), source, run_date, retrain).select(
        "episode_id",
        "is_holdout",
        downloads,
        completion,
        engagement,
        rating,
        *_forecast_bounds(),
        F.when(engagement > HIGH_ENGAGEMENT_THRESHOLD, "High")
        .otherwise("Medium")
        .alias("engagement_label"),
        F.when(rating > EXCELLENT_RATING_THRESHOLD, "Excellent")
        .otherwise("Good")
        .alias("rating_label"),
    )


def forecast_evaluation(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    retrain: bool = False,
) -> DataFrame:
    """Evaluate the forecast on the holdout set against a training-mean baseline."""
    episodes = _forecast(Warehouse(spark, warehouse_dir), source, run_date, retrain)
    is_holdout = F.col("is_holdout")
    training_means = (
        episodes.filter(~is_holdout).agg(*map(F.avg, LABEL_DEFAULTS)).first()
    )

    def compute_metrics(label: str, training_mean: float | None):
        actual = F.when(
            is_holdout & F.lit(training_mean is not None), F.col(label).cast("double")
        )
        error = F.col(f"predicted_{label}") - actual
        mse = F.avg(error * error)
        return F.struct(
            F.lit(label).alias("target"),
            F.count_if(~is_holdout).alias("train_rows"),
            F.count_if(is_holdout).alias("holdout_rows"),
            F.avg(F.abs(actual - F.lit(training_mean))).alias("baseline_mae"),
            F.avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            (1 - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
        )

    return (
        episodes.agg(
            F.array(*map(compute_metrics, LABEL_DEFAULTS, training_means)).alias(
                "targets"
            )
        )
        .select(F.inline("targets"))
        .withColumn("meets_r2_goal", fill_null(F.col("r2") >= R2_TARGET, False))
    )


def _with_leading_features(
    episodes: DataFrame, scales: Scales, num_features: int
) -> DataFrame:
    """Add ``leading_features``, the top features as (``feature_name``, ``importance``) structs.

    Importance is a feature's share of the sum of the episode's absolute z-scores. Features are
    ranked within each row to avoid a shuffle.
    """
    deviations = (
        F.struct((-F.abs(z_score)).alias("negated"), F.lit(name).alias("feature_name"))
        for name, z_score in standardise_columns(scales).items()
    )

    def to_importance(feature: Column) -> Column:
        importance = fill_null(F.abs(F.try_divide(feature.negated, "_total")), 0.0)
        return F.struct(
            feature.feature_name.alias("feature_name"), importance.alias("importance")
        )

    return (
        episodes.withColumn("_ranked", F.sort_array(F.array(*deviations)))
        .withColumn(
            "_total", F.aggregate("_ranked.negated", F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn(
            "leading_features",
            F.transform(F.slice("_ranked", 1, num_features), to_importance),
        )
        .drop("_ranked", "_total")
    )


def forecast_explanations(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    size: int = NUM_LEADING_FEATURES,
) -> DataFrame:
    """Return each episode's top ``size`` features, ranked by absolute z-score."""
    episodes = materialize(read_training_set(spark, source, run_date), "episodes")
    explained = _with_leading_features(
        episodes, fit_scales(episodes, EPISODE_FEATURES), size
    )
    ranked = explained.select("episode_id", F.posexplode_outer("leading_features"))
    return ranked.select("episode_id", (F.col("pos") + 1).alias("rank"), "col.*")


def new_episode_forecast(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Forecast episodes from newly fetched feeds, which are not in the catalogue yet.

    Uses the saved model, training one only if none exists. Unparseable dates default to the
    ingestion timestamp and unparseable durations to 30 minutes; malformed feeds are skipped.
    The published table also includes each episode's top ten features.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    training_set, saved = _load_training_set_and_model(
        warehouse, source, run_date, retrain=False
    )
    release_time = F.coalesce(rfc_2822_time(F.col("pub_date")), "ingestion_timestamp")
    items = feed_episodes(read_parsed_fetches(spark, source)).select(
        "fetch_id",
        "item_position",
        "episode_id",
        F.col("podcast_feed_url").alias("feed_url"),
        "title",
        "description",
        "episode_number",
        clock_seconds(F.col("duration")).alias("duration_seconds"),
        release_time.alias("release_time"),
    )
    items = materialize(
        items.withColumn("published_date", utc_date("release_time")), "items"
    )
    forecasts = predict(
        materialize(with_features(spark, source, items), "features"), saved
    )
    scales = fit_scales(training_set, EPISODE_FEATURES)
    explained = _with_leading_features(forecasts, scales, NUM_LEADING_FEATURES).select(
        "fetch_id",
        "item_position",
        "episode_id",
        "release_time",
        "duration_minutes",
        "episode_number",
        "episodes_last_90d",
        *(f"predicted_{label}" for label in LABEL_DEFAULTS),
        *_forecast_bounds(),
        "leading_features",
    )
    return warehouse.publish(NEW_FORECASTS_TABLE, explained).drop("leading_features")
