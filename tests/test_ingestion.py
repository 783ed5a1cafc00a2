import json
from datetime import date

import pytest

from earshot import jobs
from earshot.sources.raw import read_table, table_path
from tests import brute_force
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.datasets import at, create_raw_df


def build_feed_xml(content: str) -> str:
    return f'<?xml version="1.0"?><rss version="2.0"><channel>{content}</channel></rss>'


# All of these documents, including the malformed ones, are synthetic test data.
EDGE_CASE_FEEDS = [
    build_feed_xml(""),
    build_feed_xml(
        "<title/><title>second</title><language> </language><author>desk</author>"
    ),
    build_feed_xml(
        "<title>\n a <![CDATA[<b> </rss>]]> &amp; c\u00a0</title><itunes:author/>"
    ),
    build_feed_xml(
        "<category/>" + "".join(f"<category> {name}</category>" for name in "abcd")
    ),
    build_feed_xml(
        '<itunes:image href=" cover "/><image><title>logo</title><link>x</link></image>'
    ),
    build_feed_xml("<image><url>first</url></image><image><url>second</url></image>"),
    build_feed_xml(
        "<other><title>nested</title></other><item><title>of the item</title></item>"
    ),
    build_feed_xml("<item/>" * 51 + f"<description>{'🎧' * 50_000}</description>"),
    build_feed_xml(
        '<item><guid isPermaLink="no">g</guid></item><item><guid> g </guid></item>'
    ),
    build_feed_xml(
        "<item><itunes:episode>٣</itunes:episode><itunes:season>007</itunes:season></item>"
    ),
    build_feed_xml(
        f"<item><itunes:episode>{'9' * 19}</itunes:episode><description/></item>"
    ),
    build_feed_xml(
        '<item><enclosure url="v" type="video/mp4" length="1"/><enclosure url="untyped"/>'
        '<enclosure url="a" type="AUDIO/mpeg" length="3100000000"/>'
        '<enclosure url="b" type="audio/ogg"/><itunes:summary>s</itunes:summary></item>'
    ),
    "\ufeff" + build_feed_xml("<title>marked</title>") + "\n<!-- cached -->\n",
    "<!DOCTYPE rss><rss><channel><title>one</title></channel><channel/></rss >",
    """<!DOCTYPE rss [<!-- <!ENTITY a "no"> --><!ENTITY a 'The "A" &#169;&amp;'><!ENTITY a "late">
    <!ENTITY b.c "">]><rss><channel><title>&a;&b.c; <![CDATA[&a;]]> &amp;a;</title>
    <itunes:image href="&a;"/><item><title>&a; 1</title></item></channel></rss>""",
    '<!DOCTYPE rss [<!ENTITY unused SYSTEM "file:///nowhere">]><rss><channel/></rss>',
]
FAILED_FETCHES = [
    (None, build_feed_xml(""), "timeout"),
    (404, build_feed_xml(""), "http_error"),
    (200, None, "empty_body"),
    (200, " \n", "empty_body"),
    (200, "Service unavailable", "malformed_xml"),
    (200, build_feed_xml("<title>cut</title>")[:-6], "malformed_xml"),
    (200, build_feed_xml("<title>a&nbsp;b</title>"), "malformed_xml"),
    (200, "<html><body>moved</body></html>", "not_rss"),
    (200, "<feed><channel/></feed>", "not_rss"),
    (200, "<rss/>", "not_rss"),
    (200, build_feed_xml("") + "junk", "not_rss"),
    (200, build_feed_xml("") + "<rss><channel/></rss>", "not_rss"),
]


def create_fetches_df(spark, responses):
    rows = [
        {"fetch_id": -index, "http_status": status, "response_body": body}
        for index, (status, body, *_) in enumerate(responses, 1)
    ]
    defaults = {"feed_url": "https://feeds.example/a", "fetched_at": at("2025-07-01")}
    return create_raw_df(spark, "feed_fetches", rows, **defaults)


def parse_valid_fetches(fetches):
    channels = (
        (fetch, brute_force.parse_channel(fetch)) for fetch in collect_dicts(fetches)
    )
    return [(fetch, channel) for fetch, channel in channels if channel is not None]


@pytest.fixture(scope="module")
def fetches(spark, medium):
    synthetic_df = create_fetches_df(
        spark, [(200, body) for body in EDGE_CASE_FEEDS] + FAILED_FETCHES
    )
    return read_table(spark, medium, "feed_fetches").unionByName(synthetic_df)


def test_rejects_events_missing_required_column(spark, tiny, tmp_path):
    events = read_table(spark, tiny, "listening_events").drop("user_id")
    events.write.parquet(table_path(tmp_path, "listening_events"))
    with pytest.raises(ValueError, match="user_id"):
        jobs.ingest_listening_events(spark, str(tmp_path))


def test_event_loads_append_idempotently_or_replace(spark, warehouse_dir):
    def load(event_id, day, **options):
        event = {"event_id": event_id, "event_timestamp": at(day)}
        source = {
            "listening_events": create_raw_df(spark, "listening_events", [event, event])
        }
        return collect_sorted_tuples(
            jobs.load_event_delivery(spark, source, warehouse_dir, **options)
        )

    assert load("a", "2025-06-01") == load("a", "2025-06-01") == [(date(2025, 6, 1), 2)]
    assert load("late", "2025-06-01 23:59") == [(date(2025, 6, 1), 4)]
    assert load("b", "2025-06-02", mode="replace") == [(date(2025, 6, 2), 2)]


def test_incremental_load_appends_only_new_rows(spark, warehouse_dir):
    def load(*events, **options):
        rows = [
            {"event_id": event_id, "ingestion_timestamp": at(day)}
            for event_id, day in events
        ]
        source = {"listening_events": create_raw_df(spark, "listening_events", rows)}
        return (
            jobs.load_event_delivery(spark, source, warehouse_dir, **options)
            .first()
            .row_count
        )

    first_batch = [("a", "2025-06-01"), ("b", "2025-06-02"), ("b", "2025-06-02")]
    assert load(*first_batch) == 3
    assert load(*first_batch, ("c", "2025-06-02")) == 4
    assert load(*first_batch, first_batch[-1], ("d", "2025-06-03")) == 6
    assert load(*first_batch, load_id="resent on purpose") == 9


def test_ingestion_fails_on_missing_input(spark, tmp_path, warehouse_dir):
    with pytest.raises(FileNotFoundError, match="feed_fetches"):
        jobs.ingest_all_sources(spark, str(tmp_path), warehouse_dir)
