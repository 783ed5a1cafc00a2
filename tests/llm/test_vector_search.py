import math
import random

import duckdb
import pytest

from earshot.llm import jobs
from earshot.llm.vector_search import top_inner_products
from earshot.session import create_local_dataframe
from earshot.sources.raw import table_path
from earshot.sql_twins import build_equivalent_sql
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import table, with_conflicting_columns


def create_vectors_df(spark, rows, element_type: str = "long"):
    return create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("tile_values, fan_in", [(1 << 19, 32), (40, 3)])
@pytest.mark.parametrize("number", ["long", "double"])
def test_results_match_brute_force_across_tile_sizes(
    spark, tile_values, fan_in, number
):
    # Small components produce many tied scores, and a third of the vectors are identical.
    rng = random.Random(0)
    vectors = {
        n: [rng.randint(-2, 2) if n % 3 else 1 for _ in range(4)]
        for n in range(-30, 170)
    }
    queries = {n: vector for n, vector in vectors.items() if n % 7 == 0}
    input_dfs = (
        create_vectors_df(spark, vectors_by_id.items(), number)
        for vectors_by_id in (queries, vectors)
    )
    neighbors_df = top_inner_products(
        *input_dfs, tile_values=tile_values, fan_in=fan_in
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force.top_inner_products(
        queries, vectors, 10
    )


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = {0: [2**31, 1], 1: [2**31, 0], 2: [2**31, 1], 3: [-(2**31), 5]}
    neighbors_df = top_inner_products(*[create_vectors_df(spark, vectors.items())] * 2)
    assert collect_sorted_tuples(neighbors_df) == brute_force.top_inner_products(
        vectors, vectors, 10
    )


def test_job_floors_components_and_excludes_invalid_vectors(spark):
    vectors = {
        0: [1.0, -0.0001],
        1: [0.5, 1.0],
        2: [0.25],
        3: [],
        4: [3e38, 0.0],
        100: None,
    }
    vectors |= {5: [math.nan, 1.0], 6: [-math.inf, 1.0], 200: [None, 1.0]}
    embeddings_df = table(
        spark, "embeddings", [{"vec_id": n, "embedding": vectors[n]} for n in vectors]
    )
    neighbors_df = jobs.nearest_embeddings(spark, {"embeddings": embeddings_df})
    assert [dtype for _, dtype in neighbors_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    scores = {4: 2**63 - 1, 1: 1024 * 512 - 1024, 2: 1024 * 256, 3: 0}
    assert collect_sorted_tuples(neighbors_df) == [
        (0, rank, *hit) for rank, hit in enumerate(scores.items(), 1)
    ]


def test_deduplicates_ids_and_optionally_includes_self_matches(spark):
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [(0, [2]), (0, [2]), (1, [1]), (1, [9]), (None, [5])])
    )
    neighbors_df = top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df, exclude_self=False
    )
    assert collect_sorted_tuples(neighbors_df) == [(0, 1, 0, 4), (0, 2, 1, 2)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = create_vectors_df(spark, [(0, [1])])
    empty_df = create_vectors_df(spark, [])
    for input_dfs in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
    ]:
        assert collect_sorted_tuples(top_inner_products(*input_dfs)) == []


def test_job_matches_equivalent_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(build_equivalent_sql("nearest_embeddings")).fetchall()
    assert collect_sorted_tuples(jobs.nearest_embeddings(spark, small)) == sorted(
        expected
    )
