"""Filter the raw tables by tenant so that any job can run for a single tenant."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.keys import title_slug
from earshot.operators.joins import lookup, with_size_stats
from earshot.plans.current import get_latest_episodes, get_latest_polls
from earshot.sources.raw import Source, read_all_tables

# Tables that can be filtered directly on tenant_id.
TENANT_KEYED_TABLES = ("listening_events", "api_requests", "audit_events", "tenants")


def filter_by_tenant(df: DataFrame, tenant: str | None) -> DataFrame:
    """Return the tenant's rows, or all rows if ``tenant`` is None."""
    return df if tenant is None else df.filter(F.col("tenant_id") == tenant)


def tenant_folder(parent_dir: str, tenant: str) -> str:
    """Return a per-tenant directory, so tenants cannot overwrite each other's output."""
    return f"{parent_dir.rstrip('/')}/tenant-{quote(tenant, safe='')}"


def scope_source_to_tenant(
    spark: SparkSession, source: Source, tenant: str
) -> dict[str, DataFrame]:
    """Return the raw tables of ``source``, filtered to the rows ``tenant`` may access.

    A feed and all its polls belong to the tenant on its latest poll. Episodes, episode metrics and
    social mentions inherit their feed's tenant. Tables that cannot be attributed to a tenant are
    omitted, so a job that needs one fails instead of exposing other tenants' rows.
    """
    tables = read_all_tables(spark, source)
    scoped_tables = {
        name: filter_by_tenant(tables[name], tenant)
        for name in TENANT_KEYED_TABLES
        if name in tables
    }

    def add_scoped_tables(tenant_keys: DataFrame, *table_names: str) -> None:
        keys = with_size_stats(tenant_keys)
        for name in tables.keys() & table_names:
            scoped_tables[name] = lookup(tables[name], keys, keys.columns, "left_semi")

    if "rss_feeds" in tables:
        feeds = filter_by_tenant(get_latest_polls(tables["rss_feeds"]), tenant)
        feed_urls = with_size_stats(feeds.select("feed_url"))
        add_scoped_tables(feed_urls, "rss_feeds")
        add_scoped_tables(
            feeds.select(title_slug("title").alias("podcast_id")).distinct(),
            "social_mentions",
        )
        if "rss_episodes" in tables:
            raw_episodes = tables["rss_episodes"]
            episodes = get_latest_episodes(raw_episodes).select(
                "episode_id", "feed_url"
            )
            tenant_episodes = lookup(
                episodes, feed_urls, ["feed_url"], "left_semi", traffic=raw_episodes
            )
            add_scoped_tables(
                tenant_episodes.select("episode_id"),
                "rss_episodes",
                "episode_performance",
            )
    return scoped_tables
