"""Full ingestion run: load every source into bronze, then build the reporting marts."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.ingestion.bronze import (
    EVENTS,
    FEED_EPISODES,
    FEEDS,
    MENTIONS,
    append_delivery,
    bronze_source,
    with_ingestion_date,
    with_mention_date,
)
from earshot.plans.ingestion.events import load_events, read_event_delivery
from earshot.plans.ingestion.feeds import (
    load_episodes,
    load_podcasts,
    read_parsed_fetches,
)
from earshot.plans.reporting.build import publish_marts
from earshot.plans.runs import record_run, run_step
from earshot.session import run_concurrently, create_local_dataframe
from earshot.sources.raw import Source, read_table, require_tables
from earshot.sources.warehouse import Warehouse

INPUTS = ("feed_fetches", "rss_feeds", "social_mentions", "listening_events")

# Representative models whose row counts are reported for the silver and gold layers.
REPORTED_MODELS = {"stg_rss_feeds": "silver", "podcast_social_profile": "gold"}


def ingest_all_sources(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Load feeds, mentions and events, rebuild the marts and return row counts for each layer.

    A failed step is logged, recorded in ``artifacts/run_results`` and reported with a null count,
    while the other steps continue. A rerun loads only the data that is still missing.
    """
    require_tables(spark, source, INPUTS)
    warehouse = Warehouse(spark, warehouse_dir)

    @cache
    def get_parsed_fetches() -> DataFrame:
        return read_parsed_fetches(spark, source)

    def ingest_feeds() -> DataFrame:
        polls = read_table(spark, source, "rss_feeds")
        append_delivery(warehouse.table(FEEDS), with_ingestion_date(polls), load_id)
        load_podcasts(warehouse, get_parsed_fetches())
        return warehouse.table(FEEDS).read()

    def ingest_episodes() -> DataFrame:
        load_episodes(warehouse, get_parsed_fetches())
        return warehouse.table(FEED_EPISODES).read()

    def ingest_mentions() -> DataFrame:
        mentions = read_table(spark, source, "social_mentions")
        append_delivery(warehouse.table(MENTIONS), with_mention_date(mentions), load_id)
        return warehouse.table(MENTIONS).read()

    def ingest_events() -> DataFrame:
        load_events(warehouse, read_event_delivery(spark, source), "append", load_id)
        return warehouse.table(EVENTS).read()

    load_results = [
        run_step(FEEDS.name, ingest_feeds),
        run_step(FEED_EPISODES.name, ingest_episodes),
    ]
    parallel_steps = {MENTIONS.name: ingest_mentions, EVENTS.name: ingest_events}
    load_results += run_concurrently(
        spark, lambda name: run_step(name, parallel_steps[name]), parallel_steps
    )
    mart_results = publish_marts(warehouse, bronze_source(warehouse))
    record_run(warehouse, "ingest_all_sources", load_results + mart_results)

    row_counts = [("bronze", load.name, load.row_count) for load in load_results]
    row_counts += [
        (REPORTED_MODELS[mart.name], mart.name, mart.row_count)
        for mart in mart_results
        if mart.name in REPORTED_MODELS
    ]
    return create_local_dataframe(
        spark, row_counts, "layer string, table_name string, row_count bigint"
    )
