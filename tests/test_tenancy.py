from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earshot import cli, jobs
from earshot.plans import tenant_datasets
from earshot.plans.tenancy import tenant_folder, scope_source_to_tenant
from earshot.sources.raw import read_all_tables
from earshot.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.datasets import at, create_raw_df

EARLY, LATE = ({"ingestion_timestamp": at(day)} for day in ("2025-03-01", "2025-06-01"))


def test_catalog_is_scoped_by_current_feed_owner(spark, no_broadcasts):
    tables = {
        "rss_feeds": [
            {"feed_url": "bought", "title": "Old Name", "tenant_id": "theirs", **EARLY},
            {"feed_url": "bought", "title": "New Name", "tenant_id": "ours", **LATE},
            {"feed_url": "namesake", "title": "new name", "tenant_id": "ours", **LATE},
            {"feed_url": "sold", "title": "Sold", "tenant_id": "ours", **EARLY},
            {"feed_url": "sold", "title": "Sold", "tenant_id": "theirs", **LATE},
            {"feed_url": "unowned", **LATE},
        ],
        "rss_episodes": [
            {"episode_id": "came", "feed_url": "sold", **EARLY},
            {"episode_id": "came", "feed_url": "bought", **LATE},
            {"episode_id": "left", "feed_url": "bought", **EARLY},
            {"episode_id": "left", "feed_url": "sold", **LATE},
            {"episode_id": "stray", **LATE},
        ],
        "episode_performance": [
            {"episode_id": name} for name in ("came", "left", "stray")
        ],
        "social_mentions": [
            {"podcast_id": slug} for slug in ("new_name", "sold", None) * 2
        ],
        "query_log": [{"job_id": "anyone's"}],
    }
    source = {name: create_raw_df(spark, name, rows) for name, rows in tables.items()}
    tenant_source = scope_source_to_tenant(spark, source, "ours")
    assert collect_sorted_tuples(tenant_source["rss_feeds"], "feed_url") == [
        ("bought",),
        ("bought",),
        ("namesake",),
    ]
    assert collect_sorted_tuples(tenant_source["rss_episodes"], "episode_id") == [
        ("came",),
        ("came",),
    ]
    assert collect_sorted_tuples(
        tenant_source["episode_performance"], "episode_id"
    ) == [("came",)]
    assert collect_sorted_tuples(tenant_source["social_mentions"], "podcast_id") == [
        ("new_name",),
        ("new_name",),
    ]
    assert all(df.columns == source[name].columns for name, df in tenant_source.items())
    with pytest.raises(KeyError, match="query_log"):
        jobs.query_cost_report(spark, tenant_source)


@pytest.mark.parametrize("job", [jobs.tenant_totals, jobs.tenant_quota_usage])
def test_tenant_scoped_report_matches_filtered_shared_report(spark, rough, job):
    expected = collect_dicts(job(spark, rough).filter("tenant_id = 'org-000'"))
    assert expected
    assert_same_rows(
        collect_dicts(job(spark, scope_source_to_tenant(spark, rough, "org-000"))),
        expected,
    )


def test_tenant_scoped_run_does_not_modify_shared_tables(
    spark, tiny, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command = ["dim_podcast", tiny, "--warehouse-dir", warehouse_dir]
    assert cli.main(command) == cli.main([*command, "--only-tenant", "org-000"]) == 0
    shared_count, tenant_count = (
        Warehouse(spark, root).read("gold", "dim_podcast").count()
        for root in (warehouse_dir, tenant_folder(warehouse_dir, "org-000"))
    )
    assert 0 < tenant_count < shared_count


def test_tenant_folder_prevents_path_traversal():
    assert tenant_folder("/data/", "../gold") == "/data/tenant-..%2Fgold"


def test_tenant_datasets_are_isolated_and_emptied_on_decommission(
    spark, rough, warehouse_dir
):
    source = read_all_tables(spark, rough)
    warehouse = Warehouse(spark, warehouse_dir)
    summary_df = jobs.publish_tenant_datasets(spark, source, warehouse_dir).dropna()
    episode_counts_df = summary_df.filter("table_name = 'rss_episodes'").orderBy(
        F.desc("row_count")
    )
    active_id, decommissioned_id = (row.tenant_id for row in episode_counts_df.take(2))

    status = F.when(
        F.col("tenant_id") == decommissioned_id, "decommissioned"
    ).otherwise("active")
    source["tenants"] = source["tenants"].withColumn("tenant_status", status)
    jobs.publish_tenant_datasets(spark, source, warehouse_dir)
    tenant_source = scope_source_to_tenant(spark, rough, active_id)
    for name in tenant_datasets.OWNER_KEYS:
        published_df = warehouse.read(f"{active_id}_bronze", name)
        assert collect_sorted_tuples(published_df) == collect_sorted_tuples(
            tenant_source[name]
        )
        assert all(
            f"/{active_id}_bronze/" in file for file in published_df.inputFiles()
        )
        assert warehouse.read(f"{decommissioned_id}_bronze", name).count() == 0


def test_rows_assigned_to_wrong_tenant_are_not_published(
    spark, tiny, warehouse_dir, monkeypatch
):
    original_lookup = tenant_datasets.lookup

    def lookup_with_wrong_owner(df, owners_df, *args, **kwargs):
        joined_df = original_lookup(df, owners_df, *args, **kwargs)
        return (
            joined_df.withColumn("owner", F.lit(0))
            if "event_id" in df.columns
            else joined_df
        )

    monkeypatch.setattr(tenant_datasets, "lookup", lookup_with_wrong_owner)
    with pytest.raises(RuntimeError, match="wrong tenant"):
        jobs.publish_tenant_datasets(spark, tiny, warehouse_dir)
    assert not list(Path(warehouse_dir).glob("*_bronze/listening_events"))
