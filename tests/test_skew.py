"""Tests that results stay correct when one key has a third of the rows and broadcasts are off."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from earshot import jobs
from earshot.sources.raw import table_path
from earshot.sources.schemas import RAW_SCHEMAS
from earshot.sql_twins import build_equivalent_sql
from tests.brute_force import md5
from tests.comparing import assert_matches_sql

SKEWED_COLUMNS = {
    "listening_events": ("user_id", "episode_id", "podcast_id"),
    "rss_feeds": ("title",),
    "rss_episodes": ("feed_url", "published_date"),
    "social_mentions": ("podcast_id",),
    "audit_events": ("ip_address",),
    "query_log": ("query_hash",),
}


@pytest.fixture(scope="module")
def skewed(small, tmp_path_factory):
    """Write a dataset with each skewed column set to its mode in about a third of the rows."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    for name in RAW_SCHEMAS:
        table = pq.read_table(table_path(small, name))
        skew_mask = pa.array(
            int(md5(str(key)), 16) % 3 == 0 for key in table[0].to_pylist()
        )
        for column in SKEWED_COLUMNS.get(name, ()):
            counts = table[column].drop_null().value_counts()
            hot_key = counts.sort("descending", by="counts")[0]["values"]
            values = pc.if_else(skew_mask, hot_key, table[column])
            table = table.set_column(table.column_names.index(column), column, values)
        if name == "listening_events":
            duplicates = table.take(np.zeros(len(table) // 2, int))
            table = pa.concat_tables([table, duplicates])
        pq.write_table(table, table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "podcast_performance_metrics",
        "events_with_context",
        "quarantine_failed_events",
        "model_quality_checks",
        "episode_tier_sentiment",
        "episode_history_features",
        "user_content_features",
        "audit_severity_alerts",
        "query_time_baselines",
        "daily_podcast_metrics",
    ],
)
def test_job_matches_equivalent_sql_on_skewed_tables(
    spark, skewed, no_broadcasts, name
):
    assert_matches_sql(
        getattr(jobs, name)(spark, skewed), build_equivalent_sql(name), skewed
    )
