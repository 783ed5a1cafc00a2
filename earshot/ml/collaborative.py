"""Collaborative filtering: predict ratings using only observed ratings.

A prediction is the sum of the global mean, the user bias, the podcast bias and the dot product
of the user and podcast latent factors. Both biases are damped means, and ALS fits the factors
to the residuals that remain after subtracting them.
"""

from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Self

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.numeric import clip, dot, fill_null
from earshot.ml.preparation import SEED, num_training_partitions
from earshot.ml.registry import ModelRegistry, SavedModel
from earshot.ml.search import TILE_WEIGHTS, recommend_unrated
from earshot.operators.joins import lookup
from earshot.operators.ordered import with_global_row_number
from earshot.plans.tenancy import tenant_folder
from earshot.session import run_concurrently, materialize
from earshot.sources.warehouse import Warehouse

MODEL_NAME = "collaborative/all-tenants"
MAX_MODEL_AGE = timedelta(days=1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. ``damping`` is a pseudo-count that shrinks each bias towards zero."""

    factors: int = 16
    iterations: int = 5
    regularisation: float = 0.08
    damping: float = 1.0


@dataclass(frozen=True)
class RatingModel:
    """Biased ALS model. ``users`` and ``podcasts`` map each id to its index, bias and factors."""

    mean: float
    users: DataFrame
    podcasts: DataFrame

    @classmethod
    def train(
        cls, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> Self:
        rating_count, mean = ratings.agg(
            F.count("*"), fill_null(F.avg("rating"), 0.0)
        ).first()
        residuals = ratings.withColumn("residual", F.col("rating") - mean)
        tables = {}
        # Ratings vary more by user than by podcast, so remove the user bias first.
        for entity in ("user", "podcast"):
            tables[entity] = _biases(residuals, entity, config.damping)
            residuals = lookup(
                residuals, tables[entity], [f"{entity}_id"], "inner"
            ).withColumn("residual", F.col("residual") - F.col(f"{entity}_bias"))
        for entity, factors in _factorise(residuals, rating_count, config).items():
            index_col = f"{entity}_number"
            tables[entity] = tables[entity].join(
                factors.toDF(index_col, f"{entity}_factors"), index_col
            )
        return cls(mean, tables["user"], tables["podcast"])

    def save(self, path: str) -> dict:
        """Write the user and podcast tables and return the metadata that ``load`` needs."""
        tables = {"users": self.users, "podcasts": self.podcasts}
        spark = self.users.sparkSession
        run_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )
        return {"mean": self.mean}

    @classmethod
    def load(cls, spark: SparkSession, saved: SavedModel) -> Self:
        tables = (
            spark.read.parquet(f"{saved.path}/{name}") for name in ("users", "podcasts")
        )
        return cls(saved.details["mean"], *tables)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, which is null for users or podcasts not seen in training."""
        joined = lookup(
            lookup(pairs, self.users, ["user_id"]), self.podcasts, ["podcast_id"]
        )
        score = F.col("podcast_bias") + dot("user_factors", "podcast_factors")
        return joined.select(
            *pairs.columns, self._rating(score).alias("predicted_rating")
        )

    def recommend(
        self, ratings: DataFrame, n: int, tile_weights: int = TILE_WEIGHTS
    ) -> DataFrame:
        """Return the exact top ``n`` unrated podcasts for each known user in ``ratings``."""
        users = self.users.join(
            ratings.select("user_id").distinct(), "user_id", "left_semi"
        )
        user_factors = users.withColumnRenamed("user_factors", "factors")
        column_mapping = {"podcast_bias": "bias", "podcast_factors": "factors"}
        candidates = self.podcasts.withColumnsRenamed(column_mapping)
        top_n = recommend_unrated(user_factors, candidates, ratings, n, tile_weights)
        return top_n.join(self.users, "user_id").select(
            "user_id",
            "rank",
            "podcast_id",
            self._rating(F.col("score")).alias("confidence_score"),
        )

    def _rating(self, score: Column) -> Column:
        return clip(self.mean + F.col("user_bias") + score, 0.0, 1.0)


def load_or_train_rating_model(
    warehouse: Warehouse,
    ratings: DataFrame,
    tenant: str | None = None,
    retrain: bool = False,
    config: TrainingConfig = TrainingConfig(),
) -> RatingModel:
    """Load the saved model, training first if none is under a day old or ``retrain`` is set.

    Each tenant has its own model, separate from the model trained on all tenants.
    """
    name = MODEL_NAME if tenant is None else tenant_folder("collaborative", tenant)
    saved = ModelRegistry(warehouse, name).reuse_or_train(
        lambda path: RatingModel.train(ratings, config).save(path) | asdict(config),
        retrain,
        MAX_MODEL_AGE,
    )
    return RatingModel.load(warehouse.spark, saved)


def _biases(residuals: DataFrame, entity: str, damping: float) -> DataFrame:
    """Compute each user's or podcast's damped mean residual and assign a dense index for ALS."""
    bias = F.sum("residual") / (F.count("*") + damping)
    biases = residuals.groupBy(f"{entity}_id").agg(bias.alias(f"{entity}_bias"))
    return materialize(
        with_global_row_number(biases, [f"{entity}_id"], f"{entity}_number"),
        f"{entity}-biases",
    )


def _factorise(
    residuals: DataFrame, size: int, config: TrainingConfig
) -> dict[str, DataFrame]:
    """Fit ALS to the residuals and return the user and podcast latent factors by index."""
    factor_cols = ["id", F.col("features").cast("array<double>")]
    if size == 0:
        empty_factors = residuals.sparkSession.range(0).withColumn(
            "features", F.array()
        )
        return dict.fromkeys(("user", "podcast"), empty_factors.select(*factor_cols))
    model = ALS(
        userCol="user_number",
        itemCol="podcast_number",
        ratingCol="residual",
        rank=config.factors,
        maxIter=config.iterations,
        regParam=config.regularisation,
        numUserBlocks=num_training_partitions(size),
        numItemBlocks=num_training_partitions(size),
        seed=SEED,
    ).fit(residuals)
    return {
        "user": model.userFactors.select(*factor_cols),
        "podcast": model.itemFactors.select(*factor_cols),
    }
