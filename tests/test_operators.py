import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from earshot.operators.expectations import (
    ForeignKey,
    accepted_values,
    between,
    count_failures,
    primary_key,
    find_violations,
)
from earshot.operators.joins import (
    bloom_semi_join,
    estimate_hot_key_fractions,
    lookup,
    apply_bloom_filter,
)
from earshot.operators.ordered import exact_percentile, with_global_row_number
from earshot.operators.ranking import top_n_per_key
from earshot.operators.sliding import (
    find_first_bursts,
    replay_rate_limit,
    find_saturated_intervals,
)
from earshot.session import create_local_dataframe
from tests import brute_force
from tests.comparing import collect_sorted_tuples


def test_global_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn("score", F.col("id") * 37 % 11)
    expected = sorted(range(1000), key=lambda n: (-(n * 37 % 11), n))
    numbered_df = with_global_row_number(df, [F.desc("score"), "id"], "position")
    assert collect_sorted_tuples(numbered_df, "position", "id") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    ("percent", "interpolate"), [(95, True), (95, False), (0, True), (100, False)]
)
def test_percentiles_are_exact_for_groups_spanning_partitions(
    spark, settings, percent, interpolate
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    groups = {
        "hot": [rng.expovariate(1) for _ in range(3000)],
        "ties": [float(rng.randrange(4)) for _ in range(200)],
        "twenty": [float(n) for n in range(20)],
        "one": [7.5],
        None: [-1.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_dataframe(
        spark, [*rows, ("no values", None)], "key string, value double"
    )
    actual = dict(
        collect_sorted_tuples(
            exact_percentile(df, ["key"], "value", percent, "p", interpolate)
        )
    )
    assert actual == {
        key: pytest.approx(
            np.percentile(values, percent)
            if interpolate
            else sorted(values)[min(percent * len(values) // 100, len(values) - 1)]
        )
        for key, values in groups.items()
    }


def test_top_n_per_key_is_complete_for_large_n(spark):
    df = spark.range(9000).withColumn("key", (F.col("id") < 3).cast("int"))
    top_df = top_n_per_key(df, ["key"], [F.desc("id")], 1500)
    assert collect_sorted_tuples(top_df, "key", "rank", "id") == [
        *((0, rank, 9000 - rank) for rank in range(1, 1501)),
        *((1, rank, 3 - rank) for rank in range(1, 4)),
    ]


def create_skewed_facts(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 1000
    )
    return spark.range(60_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    facts = create_skewed_facts(spark)
    dimension = create_local_dataframe(
        spark, [(key, str(key)) for key in [*range(500), None]], "key long, v string"
    )
    expected_df = facts.join(dimension, "key", how)
    assert collect_sorted_tuples(
        lookup(facts, dimension, ["key"], how), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_hot_key_is_spread_across_join_partitions(spark, no_broadcasts, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    facts = create_skewed_facts(spark)
    joined = lookup(facts, facts.groupBy("key").count(), ["key"], nulls_match=True)
    partition_sizes = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 60_000
    assert max(size for _, size in partition_sizes) < 60_000 / 5


def test_only_hot_keys_are_selected_for_salting(spark):
    assert estimate_hot_key_fractions(spark.range(1_000_000), ["id"]) == {}
    fractions = sorted(
        estimate_hot_key_fractions(create_skewed_facts(spark), ["key"]).values()
    )
    assert fractions == pytest.approx([1 / 15, 1 / 3], abs=0.05)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(1_000_000)
    keys = spark.range(0, 2_000_000, 100)
    assert collect_sorted_tuples(bloom_semi_join(df, keys)) == collect_sorted_tuples(
        keys.filter("id < 1000000")
    )
    assert apply_bloom_filter(df, keys).count() < 10_100


def test_first_bursts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.randrange(-300, 3000)) for key in range(60) for _ in range(2 * key)
    ]
    rows += [(100, time) for time in (0, 1, 2, 3, 100)] + [(101, 7)] * 9
    expected = {}
    for key, time in sorted(rows):
        count = sum(
            other_key == key and time - 100 < other_time <= time
            for other_key, other_time in rows
        )
        if count >= 5:
            expected.setdefault(key, (key, time, count))
    df = create_local_dataframe(spark, rows, "key int, t long").withColumn(
        "t", F.timestamp_seconds("t")
    )
    bursts = find_first_bursts(df, "key", "t", 5, timedelta(seconds=100))
    actual = collect_sorted_tuples(
        bursts, "key", F.unix_seconds("reached_at"), "rows_in_window"
    )
    assert actual == sorted(expected.values())
    assert 100 not in expected and expected[101] == (101, 7, 9)


def generate_mixed_traffic():
    rng = random.Random(3)
    times = [("crawler", rng.randrange(-50, 300)) for _ in range(1500)]
    times += [("steady", time) for time in range(0, 600, 20)]
    times += [
        ("bursts", start + rng.randrange(3))
        for start in (90, 150, 191, 900)
        for _ in range(40)
    ]
    times += [
        (f"light {n}", rng.randrange(500)) for n in range(30) for _ in range(n % 7)
    ]
    rng.shuffle(times)
    requests = [
        (client, time, request_id) for request_id, (client, time) in enumerate(times)
    ]
    return requests + requests[:50]


@pytest.mark.parametrize(
    ("limit", "pack_size"), [(4, 10_000), (4, 7), (1, 50), (40, 50), (0, 50)]
)
def test_rate_limit_replay_matches_brute_force(spark, settings, limit, pack_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(pack_size)})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = create_local_dataframe(
        spark, generate_mixed_traffic(), "client string, micros long, id long"
    )
    result_df = replay_rate_limit(df, limit, timedelta(microseconds=100))
    expected = brute_force.accepted_in_window(generate_mixed_traffic(), limit, 100)
    assert collect_sorted_tuples(result_df, "id", "accepted_in_window") == sorted(
        expected.items()
    )


def test_saturated_intervals_are_separate_and_exclude_sparse_periods(spark):
    counts_by_period = {0: 1, 100: 2, 200: 3, 300: 2, 400: 2, 500: 1, 700: 5, 900: 9}
    rows = [
        ("a", period)
        for period, count in counts_by_period.items()
        for _ in range(count)
    ]
    saturated_df = find_saturated_intervals(
        create_local_dataframe(spark, rows, "client string, period long"), 4, 100
    )
    intervals = saturated_df.groupBy("stretch").agg(
        F.sort_array(F.collect_list("period"))
    )
    assert collect_sorted_tuples(intervals.drop("stretch")) == [
        ([100, 200, 300],),
        ([700],),
        ([900],),
    ]


def test_each_check_type_finds_its_violations(spark):
    rows = [
        (1, "a", 0),
        (1, "A", 10),
        (1, None, None),
        (None, "a", 11),
        (None, "", -1),
        (2, "a", 5),
    ]
    tables = {
        "child": create_local_dataframe(spark, rows, "id int, kind string, size int"),
        "parent": create_local_dataframe(spark, [(2,), (None,)], "id int"),
    }
    checks = [
        *primary_key("id"),
        ForeignKey("id", "parent"),
        accepted_values("kind", ["a"]),
        between("size", 0, 10),
    ]
    violations = find_violations(tables, "child", checks)
    assert dict(collect_sorted_tuples(violations.groupBy("check_name").count())) == {
        "not_null": 2,
        "unique": 1,
        "relationships": 3,
        "accepted_values": 2,
        "between": 2,
    }
    violation_counts = violations.groupBy("column_name", "check_name").count()
    assert collect_sorted_tuples(
        count_failures(tables, "child", checks)
    ) == collect_sorted_tuples(violation_counts)
    assert ("id", "unique", '{"id":1,"occurrences":3}') in collect_sorted_tuples(
        violations
    )
