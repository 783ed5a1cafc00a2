"""Content-based recommendations using text similarity to the podcasts a listener liked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numeric import clip
from earshot.ml import scoring
from earshot.ml.ratings import LIKE_THRESHOLD
from earshot.ml.term_search import TERM_TILE_WEIGHTS, recommend_unrated_by_terms
from earshot.ml.term_weights import PODCAST_TERMS, Corpus
from earshot.operators.joins import lookup
from earshot.session import materialize

PROFILE_SCHEMA = "user_id string, terms array<int>, weights array<double>"

# Long vectors are summed in chunks to bound the size of each Arrow batch.
WEIGHTS_PER_CHUNK = 256


def recommend_by_content(
    corpus: Corpus, ratings: DataFrame, n: int, tile_weights: int = TERM_TILE_WEIGHTS
) -> DataFrame:
    """Return the top ``n`` unrated podcasts by cosine similarity for each user with a like."""
    vocabulary = materialize(corpus.vocabulary(PODCAST_TERMS), "vocabulary")
    vectors = materialize(
        _unit_vectors(corpus.weights(vocabulary), "podcast_id"), "vectors"
    )
    top_n = recommend_unrated_by_terms(
        _build_user_profiles(ratings, vectors), vectors, ratings, n, tile_weights
    )
    score = clip(F.col("score"), 0.0, 1.0)
    return top_n.select(
        "user_id", "rank", "podcast_id", score.alias("confidence_score")
    )


def _unit_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Build one L2-normalised sparse vector per key, with at most one entry per vocabulary term."""
    grouped = weights.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("entries"),
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
    )
    normalised = F.transform("entries.weight", lambda weight: weight / F.col("length"))
    return grouped.select(
        key, F.col("entries.term_index").alias("terms"), normalised.alias("weights")
    )


def _build_user_profiles(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the L2-normalised mean vector of each user's liked podcasts."""
    liked = lookup(
        ratings.filter(F.col("rating") > LIKE_THRESHOLD),
        vectors,
        ["podcast_id"],
        "inner",
    )
    # Shuffle after joining the vectors so that tasks are balanced by the number of weights to sum.
    liked = liked.repartition("user_id").sortWithinPartitions("user_id", "podcast_id")
    chunk_starts = F.sequence(F.lit(1), F.array_size("terms"), F.lit(WEIGHTS_PER_CHUNK))
    chunks = liked.withColumn("start", F.explode(chunk_starts)).select(
        "user_id",
        *(
            F.slice(name, "start", WEIGHTS_PER_CHUNK).alias(name)
            for name in ("terms", "weights")
        )
    )
    # Grouping by term would keep the weights of all of a task's users in memory at once.
    return chunks.mapInArrow(scoring.sum_and_normalize_vectors, PROFILE_SCHEMA)
