"""Generate and evaluate podcast recommendations for each listener."""

import logging
from dataclasses import replace
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import first_match, fill_null
from earshot.ml.collaborative import RatingModel, load_or_train_rating_model
from earshot.ml.content import recommend_by_content
from earshot.ml.ratings import listener_ratings, read_listens, split_ratings
from earshot.ml.term_weights import read_podcast_corpus
from earshot.operators.joins import lookup
from earshot.operators.ranking import first_per_key, top_n_per_key
from earshot.operators.reshape import union_by_name
from earshot.session import run_concurrently, materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CONTENT_RECOMMENDATIONS_TABLE = TableSpec("gold", "content_recommendations")
HYBRID_RECOMMENDATIONS_TABLE = TableSpec("gold", "hybrid_recommendations")
SERVED_RECOMMENDATIONS_TABLE = TableSpec("gold", "served_recommendations")
MODEL_QUALITY_TABLE = TableSpec("artifacts", "recommendation_quality")

NUM_RECOMMENDATIONS = 10
QUALITY_TARGET = 0.5

# User-facing explanation for each recommendation type.
REASONS = {
    "collaborative": "Going by what you and others hear to the end, you will probably finish this",
    "content_based": "Its topics overlap with shows that you got more than halfway through",
    "fallback": "One of the three shows with the largest audience at your publisher",
}

# Confidence scores for a tenant's most popular podcasts, in rank order.
FALLBACK_SCORES = (0.5, 0.4, 0.3)


def _materialize_ratings(
    spark: SparkSession, source: Source, tenant: str | None = None
) -> DataFrame:
    return materialize(listener_ratings(spark, source, tenant=tenant), "ratings")


def _materialize_train_test_split(
    spark: SparkSession, source: Source
) -> list[DataFrame]:
    """Materialize the train and test ratings so that consumers don't rehash every pair."""
    splits = split_ratings(_materialize_ratings(spark, source))
    return run_concurrently(spark, lambda split: materialize(split, "split"), splits)


def _build_candidate_recommendations(
    warehouse: Warehouse, source: Source, size: int, retrain: bool
) -> list[DataFrame]:
    """Build the collaborative and content-based recommendations concurrently."""
    spark = warehouse.spark
    ratings = _materialize_ratings(spark, source)
    recommenders = [
        lambda: load_or_train_rating_model(
            warehouse, ratings, retrain=retrain
        ).recommend(ratings, size),
        lambda: recommend_by_content(read_podcast_corpus(spark, source), ratings, size),
    ]
    return run_concurrently(spark, call, recommenders)


def collaborative_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    tenant: str | None = None,
    size: int = NUM_RECOMMENDATIONS,
    retrain: bool = False,
) -> DataFrame:
    """Recommend unheard podcasts to each listener based on what similar listeners finish.

    A model saved in the warehouse within the last day is reused unless ``retrain`` is set.
    """
    ratings = _materialize_ratings(spark, source, tenant)
    model = load_or_train_rating_model(
        Warehouse(spark, warehouse_dir), ratings, tenant, retrain
    )
    return model.recommend(ratings, size)


def content_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    size: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend unheard podcasts by text similarity to podcasts the listener liked."""
    readers = [read_podcast_corpus, _materialize_ratings]
    corpus, ratings = run_concurrently(spark, lambda read: read(spark, source), readers)
    recommendations = recommend_by_content(corpus, ratings, size)
    return Warehouse(spark, warehouse_dir).publish(
        CONTENT_RECOMMENDATIONS_TABLE, recommendations
    )


def build_hybrid_recommendations(
    collaborative: DataFrame, content: DataFrame, size: int
) -> DataFrame:
    """Take each user's top ``size // 2`` collaborative results and pad with content-based ones."""
    top_collaborative = materialize(
        collaborative.filter(F.col("rank") <= size // 2), "first-halves"
    )
    content_only = content.join(
        top_collaborative, ["user_id", "podcast_id"], "left_anti"
    )
    candidates = union_by_name(
        df.withColumn("recommendation_type", F.lit(rec_type))
        for rec_type, df in {
            "collaborative": top_collaborative,
            "content_based": content_only,
        }.items()
    )
    is_content_based = F.col("recommendation_type") == "content_based"
    selected = top_n_per_key(candidates, ["user_id"], [is_content_based, "rank"], size)
    ranked = top_n_per_key(
        selected, ["user_id"], [F.desc("confidence_score"), "podcast_id"], size
    )
    return ranked.select(*collaborative.columns, "recommendation_type")


def _with_reason(lists: DataFrame) -> DataFrame:
    rec_type = F.col("recommendation_type")
    return lists.withColumn(
        "reason", first_match((rec_type == key, REASONS[key]) for key in REASONS)
    )


def hybrid_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    size: int = NUM_RECOMMENDATIONS,
    retrain: bool = False,
) -> DataFrame:
    """Publish recommendations per listener: half collaborative, the rest content-based.

    The published table also includes a ``reason`` column.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    hybrid = build_hybrid_recommendations(
        *_build_candidate_recommendations(warehouse, source, size, retrain), size
    )
    return warehouse.publish(HYBRID_RECOMMENDATIONS_TABLE, _with_reason(hybrid)).drop(
        "reason"
    )


def blend_recommendations(
    collaborative: DataFrame, content: DataFrame, weight: float, size: int
) -> DataFrame:
    """Merge both inputs and rank by ``weight * collaborative + (1 - weight) * content``."""
    score_dfs = {"collaborative_score": collaborative, "content_score": content}
    combined = union_by_name(
        df.withColumnRenamed("confidence_score", name) for name, df in score_dfs.items()
    )
    collaborative_score, content_score = (fill_null(name, 0.0) for name in score_dfs)
    candidates = (
        combined.groupBy("user_id", "podcast_id")
        .agg(*(F.max(name).alias(name) for name in score_dfs))
        .withColumn(
            "blended_score", weight * collaborative_score + (1 - weight) * content_score
        )
    )
    ranked = top_n_per_key(
        candidates, ["user_id"], [F.desc("blended_score"), "podcast_id"], size
    )
    return ranked.select("user_id", "rank", "podcast_id", *score_dfs, "blended_score")


def blended_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    collaborative_weight: float = 0.7,
    size: int = NUM_RECOMMENDATIONS,
    retrain: bool = False,
) -> DataFrame:
    """Merge collaborative and content recommendations into one list by a weighted score."""
    if not 0 <= collaborative_weight <= 1:
        raise ValueError("collaborative_weight must be from 0 to 1")
    candidates = _build_candidate_recommendations(
        Warehouse(spark, warehouse_dir), source, size, retrain
    )
    return blend_recommendations(*candidates, collaborative_weight, size)


def popular_fallback_recommendations(
    spark: SparkSession, source: Source, *, tenant: str | None = None
) -> DataFrame:
    """Return each tenant's three most popular podcasts, for listeners no model can serve."""
    listener_counts = (
        read_listens(spark, source, tenant)
        .groupBy("tenant_id", "podcast_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    order_by = [F.desc("listeners"), "podcast_id"]
    score = F.element_at(F.lit(list(FALLBACK_SCORES)), F.col("rank"))
    return top_n_per_key(
        listener_counts, ["tenant_id"], order_by, len(FALLBACK_SCORES)
    ).select(
        "tenant_id", "rank", "podcast_id", "listeners", score.alias("confidence_score")
    )


def served_recommendations(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    size: int = NUM_RECOMMENDATIONS,
    retrain: bool = False,
) -> DataFrame:
    """Publish the recommendations shown to each listener: hybrid, with a popularity fallback.

    A listener whom neither model can serve gets the popular podcasts of the tenant they use most.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    personalized = hybrid_recommendations(
        spark, source, warehouse.root, size=size, retrain=retrain
    )
    event_counts = (
        read_table(spark, source, "listening_events")
        .groupBy("user_id", "tenant_id")
        .count()
    )
    unserved = event_counts.join(personalized, "user_id", "left_anti")
    primary_tenants = first_per_key(
        unserved, ["user_id"], [F.desc("count"), "tenant_id"]
    )
    popular_by_tenant = (
        popular_fallback_recommendations(spark, source)
        .groupBy("tenant_id")
        .agg(
            F.collect_list(F.struct("rank", "podcast_id", "confidence_score")).alias(
                "offers"
            )
        )
    )
    fallback = lookup(
        primary_tenants, popular_by_tenant, ["tenant_id"], "inner"
    ).select(
        "user_id", F.inline("offers"), F.lit("fallback").alias("recommendation_type")
    )
    return warehouse.publish(
        SERVED_RECOMMENDATIONS_TABLE, _with_reason(personalized.unionByName(fallback))
    )


def collaborative_rating_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a 20% holdout of the ratings with a model trained on the rest."""
    train_df, test_df = _materialize_train_test_split(spark, source)
    return (
        RatingModel.train(train_df)
        .predict(test_df)
        .select(
            *test_df.columns,
            F.col("predicted_rating").isNull().alias("is_cold"),
            "predicted_rating",
        )
    )


def _discounted_gain(positions: Column) -> Column:
    return F.aggregate(
        positions, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
    )


def with_ranking_metrics(lists: DataFrame) -> DataFrame:
    """Add precision, recall and NDCG at 10, comparing ``recommended`` with ``relevant``."""
    hits = F.array_intersect("recommended", "relevant")
    positions = F.transform(
        hits, lambda podcast: F.array_position("recommended", podcast)
    )
    num_relevant = F.array_size("relevant")
    ideal_positions = F.sequence(
        F.lit(1), F.least(num_relevant, F.lit(NUM_RECOMMENDATIONS))
    )
    return lists.withColumns(
        {
            "precision_at_10": F.array_size(hits) / NUM_RECOMMENDATIONS,
            "recall_at_10": F.array_size(hits) / num_relevant,
            "ndcg_at_10": _discounted_gain(positions)
            / _discounted_gain(ideal_positions),
        }
    )


def recommendation_evaluation(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure precision, recall, NDCG and coverage of top-10 recommendations on the test set.

    Writes the means over all users to ``artifacts/recommendation_quality``, along with whether
    they meet the target. A missed target is logged but does not fail the job.
    """
    train_df, test_df = _materialize_train_test_split(spark, source)
    model = RatingModel.train(train_df)
    relevant = materialize(
        test_df.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("podcast_id")).alias("relevant"))
        .join(model.users, "user_id", "left_semi"),
        "relevant",
    )
    test_users = materialize(
        model.users.join(relevant, "user_id", "left_semi"), "evaluated"
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "podcast_id")))[
        "podcast_id"
    ]
    predictions = materialize(
        replace(model, users=test_users).recommend(train_df, NUM_RECOMMENDATIONS),
        "offers",
    )
    recommended = predictions.groupBy("user_id").agg(ranked_ids.alias("recommended"))

    num_covered = predictions.select("podcast_id").distinct().count()
    num_podcasts = model.podcasts.count()
    results = materialize(
        relevant.join(recommended, "user_id", "left")
        .withColumn("recommended", F.coalesce("recommended", F.array()))
        .transform(with_ranking_metrics)
        .withColumn("coverage", F.lit(num_covered / max(num_podcasts, 1))),
        "evaluation",
    )
    _log_quality_metrics(Warehouse(spark, warehouse_dir), results)
    return results


def _log_quality_metrics(warehouse: Warehouse, results: DataFrame) -> None:
    metrics = ("precision_at_10", "recall_at_10", "ndcg_at_10", "coverage")
    quality = results.agg(
        F.count("*").alias("user_count"),
        *(F.avg(name).alias(name) for name in metrics),
        (F.avg("precision_at_10") >= QUALITY_TARGET).alias("meets_precision_goal"),
        (F.avg("recall_at_10") >= QUALITY_TARGET).alias("meets_recall_goal"),
    )
    summary = warehouse.publish(MODEL_QUALITY_TABLE, quality).first()
    logger.info(
        "recommendation quality against a goal of %s: %s",
        QUALITY_TARGET,
        summary.asDict(),
    )
