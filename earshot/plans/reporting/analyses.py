"""Run the three standard analyses and publish their reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.analytics import audience, exploration, social
from earshot.plans.reporting import marts
from earshot.plans.runs import StepResult, record_run, run_step
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source, read_table, require_tables
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import PRODUCTION, Warehouse

Report = Callable[[SparkSession, Source], DataFrame]

REPORTS_LAYER = "reports"
RUN_SUMMARY = TableSpec(REPORTS_LAYER, "run_summary")


def _report_from_tables(build: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda spark, source: build(
        *(read_table(spark, source, name) for name in table_names)
    )


ANALYSES: dict[str, dict[str, Report]] = {
    "exploration": {
        "table_overview": exploration.table_overview,
        "table_previews": exploration.table_previews,
        "feed_inventory": exploration.feed_inventory,
        "event_breakdowns": audience.event_breakdowns,
    },
    "listener_behavior": {
        "top_active_users": audience.top_active_users,
        "engagement_segments": audience.engagement_segments,
        "platform_performance": _report_from_tables(
            marts.build_platform_summaries, "listening_events"
        ),
        "top_episodes_by_listens": audience.top_episodes_by_listens,
        "content_diversity_leaders": audience.content_diversity_leaders,
        "skip_behavior_bands": audience.skip_behavior_bands,
        "user_engagement_summary": _report_from_tables(
            marts.build_user_summaries, "listening_events"
        ),
    },
    "social_sentiment": {
        "sentiment_reach": social.sentiment_reach,
        "social_sentiment_by_platform": _report_from_tables(
            marts.build_network_sentiment, "social_mentions"
        ),
        "podcast_sentiment": social.podcast_sentiment,
        "notable_mentions": social.notable_mentions,
        "influence_tiers": social.influence_tiers,
        "daily_mention_trend": social.daily_mention_trend,
        "mention_hour_profile": social.mention_hour_profile,
        "podcast_social_profile": _report_from_tables(
            marts.build_social_profiles, "rss_feeds", "social_mentions"
        ),
        "episode_tier_sentiment": social.episode_tier_sentiment,
    },
}


def _publish_report(
    warehouse: Warehouse, source: Source, named_report: tuple[str, Report]
) -> StepResult:
    name, report = named_report
    spec = TableSpec(REPORTS_LAYER, name)
    return run_step(
        name, lambda: warehouse.publish(spec, report(warehouse.spark, source))
    )


def run_analysis_reports(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    target: str = PRODUCTION,
) -> DataFrame:
    """Run the exploration, listener and sentiment analyses in sequence and publish the results.

    Each report and the returned summary are written as tables in the ``reports`` layer. A failed
    report is flagged in the summary and does not stop the others.
    """
    require_tables(spark, source, exploration.EXPLORED_TABLES)
    warehouse = Warehouse(spark, warehouse_dir, target)
    results = [
        (analysis, result)
        for analysis, reports in ANALYSES.items()
        for result in run_concurrently(
            spark, partial(_publish_report, warehouse, source), reports.items()
        )
    ]
    record_run(warehouse, "run_analysis_reports", [result for _, result in results])
    summary = create_local_dataframe(
        spark,
        [
            (analysis, result.name, result.status, result.row_count)
            for analysis, result in results
        ],
        "analysis string, report string, status string, row_count bigint",
    )
    return warehouse.publish(RUN_SUMMARY, summary.coalesce(1))
