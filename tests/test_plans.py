"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from earshot import jobs
from earshot.operators.expectations import ForeignKey
from earshot.operators.joins import null_safe_join
from earshot.plans.reporting.marts import enrich_events
from earshot.plans.warehouse.facts import FACT, read_fact
from earshot.sizing import estimate_input_bytes, shuffle_partitions, auto_size_shuffles
from earshot.sources.raw import read_table
from earshot.sources.warehouse import Warehouse
from earshot.streaming.events import get_valid_events, window_metrics

PURE_REPORTS = [
    "catalog_top_podcasts",
    "engagement_dashboard",
    "episode_history_features",
    "episode_tier_sentiment",
    "query_cost_report",
    "service_level_report",
    "system_metrics",
    "tenant_quota_usage",
    "top_episodes_by_engagement",
    "trending_episodes",
    "user_churn_preferences",
    "user_type_segments",
]


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scan(df, table: str) -> str:
    (scan,) = (
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and table in line
    )
    return scan


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, tiny, no_broadcasts, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast",
        get_executed_plan(getattr(jobs, name)(spark, tiny)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    scan = find_table_scan(
        jobs.trending_episodes(spark, tiny, tenant="org-000"), "listening_events"
    )
    assert (
        "EqualTo(tenant_id,org-000)" in scan
        and "GreaterThanOrEqual(event_timestamp" in scan
    )
    assert "session_id" not in scan
    assert "raw_content" not in find_table_scan(
        jobs.tenant_totals(spark, tiny), "rss_feeds"
    )


def test_duplicate_events_are_dropped_before_shuffle(spark, tiny):
    plan = get_executed_plan(read_fact(spark, tiny))
    assert re.search(
        r"Exchange hashpartitioning\(.*event_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_event_enrichment_uses_joins_instead_of_windows(spark, tiny):
    assert "Window" not in get_executed_plan(
        enrich_events(read_table(spark, tiny, "listening_events"))
    )


def test_joining_small_aggregates_does_not_shuffle_events(spark, medium, settings):
    events = read_table(spark, medium, "listening_events")
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                estimate_input_bytes(events) // 10
            )
        }
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(enrich_events(events))


def test_shuffle_partitions_scale_with_largest_input_and_reset_after_job(spark):
    def get_partitions_after_read(size_bytes):
        read_table(spark, {"numbers": spark.range(size_bytes // 8)}, "numbers")
        return shuffle_partitions(spark)

    assert get_partitions_after_read(2**40) == 8
    with auto_size_shuffles(spark):
        sizes = [2**20, 2**40, 2**35, 2**50]
        assert list(map(get_partitions_after_read, sizes)) == [8, 8192, 8192, 200_000]
    assert shuffle_partitions(spark) == 8


def test_foreign_key_check_with_few_orphans_does_not_shuffle_events(
    spark, medium, settings
):
    events, episodes = (
        read_table(spark, medium, n) for n in ("listening_events", "rss_episodes")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    orphans = ForeignKey("episode_id", "rss_episodes").orphans(events, episodes)
    assert "Exchange hashpartitioning" not in get_executed_plan(orphans)
    assert (
        orphans.count() == events.join(episodes, "episode_id", "left_anti").count() > 0
    )


@pytest.mark.parametrize("job", [jobs.episode_text_features, jobs.download_estimates])
def test_description_features_are_computed_before_shuffle(spark, tiny, job):
    after_shuffle, _, before_shuffle = get_executed_plan(job(spark, tiny)).partition(
        "Exchange"
    )
    assert "description#" in before_shuffle and "description#" not in after_shuffle


def test_each_message_is_parsed_once(spark, tiny):
    metrics = window_metrics(
        get_valid_events(read_table(spark, tiny, "event_messages"))
    )
    assert get_executed_plan(metrics).count("from_json") == 1


def test_date_filter_prunes_fact_table_partitions(spark, tiny, warehouse_dir):
    jobs.fct_listening_events(spark, tiny, warehouse_dir)
    day_df = (
        Warehouse(spark, warehouse_dir)
        .table(FACT)
        .read()
        .where("event_date = '2025-06-30'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-06-30", find_table_scan(day_df, FACT.name)
    )


def test_aqe_splits_skewed_join_with_aggregate(spark, no_broadcasts, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 0)")
    )
    joined = null_safe_join(facts, facts.groupBy("key").count(), ["key"])
    joined.collect()
    assert "skew=true" in get_executed_plan(joined)


def test_only_user_ids_are_read_from_before_the_feature_period(spark, tiny):
    plan = get_executed_plan(jobs.user_churn_preferences(spark, tiny))
    scans = re.findall("FileScan.*listening_events.*", plan)
    (unfiltered_scan,) = (
        scan for scan in scans if "GreaterThanOrEqual(event_timestamp" not in scan
    )
    assert unfiltered_scan.endswith("ReadSchema: struct<user_id:string>")
