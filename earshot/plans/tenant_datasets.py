"""Partition the shared raw tables into one dataset per active tenant."""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.joins import lookup
from earshot.plans.current import get_latest_episodes, get_latest_polls
from earshot.session import run_concurrently, create_local_dataframe, materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import Table, TableSpec
from earshot.sources.warehouse import Warehouse

DATASET_SUFFIX = "_bronze"

# Shared table name -> join key used to look up each row's owning tenant.
OWNER_KEYS = {
    "listening_events": "tenant_id",
    "rss_feeds": "feed_url",
    "rss_episodes": "episode_id",
    "episode_performance": "episode_id",
}

SUMMARY_SCHEMA = (
    "tenant_id string, table_name string, dataset_name string, row_count bigint"
)


def dataset_table(warehouse: Warehouse, tenant: str, name: str) -> Table:
    """Return a table in the tenant's dataset, stored entirely under ``<root>/<tenant>_bronze``."""
    return warehouse.table(TableSpec(quote(tenant, safe="") + DATASET_SUFFIX, name))


def _build_owner_lookups(
    spark: SparkSession, source: Source, tenants: list[str]
) -> dict[str, DataFrame]:
    """Build a lookup per join key that maps its values to ``owner``, an index into ``tenants``."""
    by_tenant = create_local_dataframe(
        spark, enumerate(tenants), "owner int, tenant_id string"
    )
    feeds = get_latest_polls(read_table(spark, source, "rss_feeds")).select(
        "feed_url", "tenant_id"
    )
    by_feed = lookup(feeds, by_tenant, ["tenant_id"], "inner").drop("tenant_id")
    by_feed = materialize(by_feed, "feed-owners")
    raw_episodes = read_table(spark, source, "rss_episodes")
    episodes = get_latest_episodes(raw_episodes).select("episode_id", "feed_url")
    by_episode = lookup(episodes, by_feed, ["feed_url"], "inner", traffic=raw_episodes)
    by_episode = materialize(by_episode.drop("feed_url"), "episode-owners")
    return {"tenant_id": by_tenant, "feed_url": by_feed, "episode_id": by_episode}


def _verify_and_count_rows(
    staged: DataFrame, owner_lookup: DataFrame, key: str
) -> dict[int, int]:
    """Return row counts per owner, raising if any row is in the wrong tenant's partition."""
    joined = lookup(
        staged.select(key, "owner"),
        owner_lookup.withColumnRenamed("owner", "due"),
        [key],
    )
    is_mismatch = ~F.col("owner").eqNullSafe(F.col("due"))
    counts = (
        joined.groupBy("owner").agg(F.count("*"), F.count_if(is_mismatch)).collect()
    )
    if mismatch_count := sum(row[2] for row in counts):
        raise RuntimeError(
            f"{mismatch_count} rows were written for the wrong tenant, and not published"
        )
    return {owner: row_count for owner, row_count, _ in counts}


def publish_tenant_datasets(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one dataset per active tenant and return a row count reconciliation.

    Events are assigned by ``tenant_id``, feeds by the tenant on their latest poll, and episodes and
    their metrics by the episode's latest feed. Each table is partitioned in one pass and validated
    before it is published. A rerun overwrites the datasets and truncates those of tenants that are
    no longer active. Rows without an active owner are counted under a null tenant.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    active_tenants = read_table(spark, source, "tenants").filter(
        F.col("tenant_status") == "active"
    )
    tenants = sorted(
        {row.tenant_id for row in active_tenants.select("tenant_id").collect()}
    )
    owner_lookups = _build_owner_lookups(spark, source, tenants)
    staging_dir = f"{warehouse.root}/staging/{uuid.uuid4().hex}"

    def publish_table(name: str) -> list[tuple]:
        df = read_table(spark, source, name)
        key = OWNER_KEYS[name]
        path = f"{staging_dir}/{name}"
        with_owner = lookup(df, owner_lookups[key], [key], "inner")
        with_owner.hint("rebalance", "owner").write.partitionBy("owner").parquet(path)
        counts = _verify_and_count_rows(
            spark.read.schema(with_owner.schema).parquet(path), owner_lookups[key], key
        )

        summary = [(None, name, None, df.count() - sum(counts.values()))]
        for owner, tenant in enumerate(tenants):
            partition_path = f"{path}/owner={owner}" if owner in counts else None
            dataset_table(warehouse, tenant, name).replace_with_files(
                df.schema, partition_path
            )
            summary.append(
                (tenant, name, tenant + DATASET_SUFFIX, counts.get(owner, 0))
            )
        return summary

    active_datasets = {quote(tenant, safe="") + DATASET_SUFFIX for tenant in tenants}
    for dataset in set(warehouse.layers()) - active_datasets:
        for table in (
            warehouse.tables(dataset) if dataset.endswith(DATASET_SUFFIX) else ()
        ):
            table.replace_with_files(table.read().schema, None)

    summaries = run_concurrently(spark, publish_table, OWNER_KEYS)
    return create_local_dataframe(
        spark, [row for summary in summaries for row in summary], SUMMARY_SCHEMA
    )
