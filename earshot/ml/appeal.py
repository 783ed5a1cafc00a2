"""Predict the probability that a listen exceeds 50% completion, using podcast metadata only."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.keys import in_holdout
from earshot.functions.numeric import fill_null
from earshot.functions.text import tokenize, append_bigrams
from earshot.ml.preparation import repartition_for_training
from earshot.ml.ratings import LIKE_THRESHOLD, read_listens
from earshot.ml.registry import ModelRegistry
from earshot.ml.term_weights import PODCAST_TERMS, STOP_WORDS, Corpus, podcast_documents
from earshot.plans.current import get_latest_episodes
from earshot.plans.warehouse.dimensions import read_podcasts
from earshot.session import materialize, persisted
from earshot.sources.raw import Source, read_table
from earshot.sources.warehouse import Warehouse

MODEL_NAME = "podcast_appeal"

# L2 regularisation strength, relative to the sample weight of one podcast with many listens.
REG_PARAM = 1.0

MAX_ITER = 30
LISTENS_FOR_HALF_WEIGHT = 10

# Imputed mean duration for podcasts with no known episode durations.
TYPICAL_DURATION_SECONDS = 1800


def _read_podcast_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each podcast's text, episode statistics, listen counts and holdout flag."""
    episode_stats = (
        get_latest_episodes(read_table(spark, source, "rss_episodes"))
        .groupBy(F.md5("feed_url").alias("podcast_id"))
        .agg(
            F.count("*").alias("episodes"),
            F.avg("duration_seconds").alias("mean_seconds"),
        )
    )
    listen_counts = (
        read_listens(spark, source)
        .groupBy("podcast_id")
        .agg(
            F.count("*").alias("example_count"),
            F.count_if(F.col("rating") > LIKE_THRESHOLD).alias("liked_count"),
        )
    )
    return (
        podcast_documents(read_podcasts(spark, source))
        .join(episode_stats, "podcast_id", "left")
        .join(listen_counts, "podcast_id", "left")
        .fillna(0, ["episodes", "example_count", "liked_count"])
        .withColumn("is_holdout", in_holdout("podcast_id"))
    )


def _with_model_inputs(podcasts: DataFrame) -> DataFrame:
    # asinh acts like log for valid durations but also handles the zero and negative ones in feeds.
    numeric_features = F.array(
        F.log1p("episodes"),
        F.asinh(fill_null("mean_seconds", TYPICAL_DURATION_SECONDS)),
    )
    return podcasts.withColumn(
        "words", tokenize(F.col("text"), STOP_WORDS)
    ).withColumns(
        {
            "terms": append_bigrams(F.col("words")),
            "figures": array_to_vector(numeric_features),
        }
    )


def term_weight_stages(documents: DataFrame) -> list[Transformer]:
    """Return TF-IDF stages mapping ``terms`` to ``term_weights``, or [] for an empty vocabulary."""
    vocabulary = Corpus.of(documents, "podcast_id").vocabulary(PODCAST_TERMS).collect()
    if not vocabulary:
        return []
    return [
        CountVectorizerModel.from_vocabulary(
            [row.term for row in vocabulary], "terms", "counts"
        ),
        ElementwiseProduct(
            scalingVec=[row.idf for row in vocabulary],
            inputCol="counts",
            outputCol="products",
        ),
        Normalizer(inputCol="products", outputCol="term_weights"),
    ]


def _train(
    podcasts: DataFrame, examples: DataFrame, evidence: float, passes: int, path: str
) -> dict:
    text_stages = term_weight_stages(podcasts.select("podcast_id", "text"))
    input_cols = [
        "scaled_figures",
        *(stage.getOutputCol() for stage in text_stages[-1:]),
    ]
    stages = [
        *text_stages,
        StandardScaler(inputCol="figures", outputCol="scaled_figures", withMean=True),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=REG_PARAM / evidence,
            standardization=False,
            maxIter=passes,
        ),
    ]
    partitioned = repartition_for_training(
        examples, examples.count(), "podcast_id", "label"
    )
    with persisted(_with_model_inputs(partitioned)) as training_data:
        Pipeline(stages=stages).fit(training_data).save(path)
    return {"stop_words": STOP_WORDS}


def _weighted_examples(podcasts: DataFrame, listens_for_half_weight: int) -> DataFrame:
    """Return one weighted row per podcast and label, since its listens share the same features."""
    listen_count = F.col("example_count")
    liked_count = F.col("liked_count")
    listen_weight = (
        1 / (listen_count + listens_for_half_weight) if listens_for_half_weight else 1.0
    )
    weighted_labels = (
        F.struct(F.lit(label).alias("label"), (count * listen_weight).alias("weight"))
        for label, count in ((1.0, liked_count), (0.0, listen_count - liked_count))
    )
    return podcasts.filter(listen_count > 0).select(
        "*", F.inline(F.array(*weighted_labels))
    )


def podcast_appeal_model(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    retrain: bool = False,
    listens_for_half_weight: int = LISTENS_FOR_HALF_WEIGHT,
    solver_passes: int = MAX_ITER,
) -> DataFrame:
    """Score all podcasts, including new ones, by the probability of a listen over 50% complete.

    Fits a logistic regression on text and episode statistics, holding out 20% of podcasts.
    Reuses the model saved in the warehouse unless none exists or ``retrain`` is set.

    Listens to the same podcast are not independent, and one popular podcast should not dominate
    the model. Each podcast's sample weight therefore saturates, reaching half its maximum at
    ``listens_for_half_weight``; set this to 0 to weight all listens equally. ``solver_passes`` caps
    the solver's iterations, as further ones mostly fit the rarest terms.
    """
    podcasts = materialize(_read_podcast_inputs(spark, source), "podcasts")
    examples = _weighted_examples(
        podcasts.filter("NOT is_holdout"), listens_for_half_weight
    )
    total_weight, positive_weight = examples.agg(
        fill_null(F.sum("weight"), 0.0),
        fill_null(F.sum(F.col("weight") * F.col("label")), 0.0),
    ).first()
    if 0 < positive_weight < total_weight:
        registry = ModelRegistry(Warehouse(spark, warehouse_dir), MODEL_NAME)
        train = partial(_train, podcasts, examples, total_weight, solver_passes)
        saved = registry.reuse_or_train(train, retrain)
        scored = PipelineModel.load(saved.path).transform(_with_model_inputs(podcasts))
        score = vector_to_array(F.col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed positive rate.
        scored = podcasts
        score = F.lit((positive_weight + 1) / (total_weight + 2))
    return scored.select(
        "podcast_id",
        "is_holdout",
        "example_count",
        "liked_count",
        score.alias("appeal_score"),
    )
