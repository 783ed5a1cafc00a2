"""Scorecard comparing model evaluation metrics with their targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import fill_null
from earshot.ml.episode_features import LABEL_DEFAULTS
from earshot.ml.forecast import R2_TARGET, forecast_evaluation
from earshot.ml.recommendations import QUALITY_TARGET, recommendation_evaluation
from earshot.ml.segments import segment_count_selection
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

SCORECARD = TableSpec("artifacts", "model_scorecard")

SILHOUETTE_GOAL = 0.5

# Maximum acceptable mean absolute error for labels in the range [0, 1].
MAE_GOAL = 0.3

AT_LEAST, AT_MOST = "at least", "at most"


def model_scorecard(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the recommendation, forecast and segmentation models against their targets.

    A missed target is reported in ``meets_goal`` and does not fail the job.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def evaluate_recommender() -> list[tuple]:
        metrics = ("precision_at_10", "recall_at_10")
        user_metrics = recommendation_evaluation(spark, source, warehouse.root)
        means = user_metrics.agg(*(F.avg(name).alias(name) for name in metrics)).first()
        return [(name, means[name], AT_LEAST, QUALITY_TARGET) for name in metrics]

    def evaluate_forecast() -> list[tuple]:
        rows = forecast_evaluation(spark, source, warehouse.root).take(
            len(LABEL_DEFAULTS)
        )
        r2_metrics = [(f"{row.target}_r2", row.r2, AT_LEAST, R2_TARGET) for row in rows]
        rate_rows = (row for row in rows if row.target != "downloads")
        return r2_metrics + [
            (f"{row.target}_mae", row.mae, AT_MOST, MAE_GOAL) for row in rate_rows
        ]

    def evaluate_segments() -> list[tuple]:
        best_score = (
            segment_count_selection(spark, source).agg(F.max("silhouette")).first()[0]
        )
        return [("silhouette", best_score, AT_LEAST, SILHOUETTE_GOAL)]

    evaluators = {
        "recommendations": evaluate_recommender,
        "forecast": evaluate_forecast,
        "segments": evaluate_segments,
    }
    results = run_concurrently(
        spark, lambda name: [(name, *row) for row in evaluators[name]()], evaluators
    )
    scorecard = create_local_dataframe(
        spark,
        [row for rows in results for row in rows],
        "model string, metric string, value double, direction string, goal double",
    )
    value, goal = F.col("value"), F.col("goal")
    meets_goal = F.when(F.col("direction") == AT_LEAST, value >= goal).otherwise(
        value <= goal
    )
    with_status = scorecard.withColumn("meets_goal", fill_null(meets_goal, False))
    return warehouse.publish(SCORECARD, with_status.coalesce(1))
