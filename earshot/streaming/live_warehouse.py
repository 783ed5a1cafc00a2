"""Streaming updates to the listening fact table and the gold podcast metrics."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.defaults import RUN_DATE
from earshot.operators.joins import bloom_semi_join, apply_bloom_filter
from earshot.operators.merge import upsert
from earshot.operators.reshape import union_by_name
from earshot.plans.runs import with_load_time
from earshot.plans.warehouse.dimensions import (
    DIM_EPISODES,
    DIM_PODCAST,
    dim_episodes,
    dim_podcast,
)
from earshot.plans.warehouse.facts import (
    FACT,
    IS_LIVE,
    load_new_events,
    prepare_fact_rows,
)
from earshot.plans.warehouse.performance import PERFORMANCE, podcast_performance
from earshot.plans.warehouse.staging import stage_events
from earshot.session import materialize
from earshot.sources.messages import read_message_stream
from earshot.sources.raw import Source, conform_to_raw_schema, read_table
from earshot.sources.tables import LoadId
from earshot.sources.warehouse import Warehouse
from earshot.streaming.events import get_valid_events
from earshot.streaming.listening import build_bronze_output
from earshot.streaming.outputs import build_foreach_batch_output, run_outputs

UPSERT_TRIGGER_INTERVAL = "5 minutes"

# Writer name under which the fact table counts batches and the metrics record the last one applied.
DELIVERIES = "live deliveries"


@dataclass(frozen=True)
class _LiveModels:
    warehouse: Warehouse
    run_date: date

    def build_missing(self, source: Source) -> None:
        spark = self.warehouse.spark
        fact_table = self.warehouse.table(FACT)
        for spec, build_dimension in {
            DIM_PODCAST: dim_podcast,
            DIM_EPISODES: dim_episodes,
        }.items():
            if not self.warehouse.table(spec).exists():
                build_dimension(
                    spark, source, self.warehouse.root, run_date=self.run_date
                )
        if not fact_table.exists():
            staged_events = stage_events(read_table(spark, source, "listening_events"))
            load_new_events(
                fact_table,
                staged_events,
                self.warehouse.table(DIM_EPISODES).read(),
                self.run_date,
            )
        fact_table.ensure(fact_table.read().select(F.lit(True).alias(IS_LIVE)).schema)

    def catch_up_metrics(self) -> None:
        if not self._metrics_are_current():
            self._refresh_metrics()

    def take(self, events: DataFrame) -> None:
        """Upsert a micro-batch, deduplicating against stored events so that replays are safe."""
        fact_table = self.warehouse.table(FACT)
        metrics_were_current = self._metrics_are_current()
        ingested_events = events.withColumnRenamed(
            "broker_timestamp", "ingestion_timestamp"
        )
        incoming_events = materialize(
            conform_to_raw_schema(ingested_events, "listening_events"), "arrivals"
        )
        event_ids = incoming_events.select("event_id").distinct()
        existing_rows = materialize(
            bloom_semi_join(fact_table.read(), event_ids), "stored-versions"
        )

        # The stored podcast_id comes from the catalogue, not the event, so it must not break ties.
        event_versions = incoming_events.unionByName(
            conform_to_raw_schema(existing_rows.drop("podcast_id"), "listening_events")
        )
        episodes = self.warehouse.table(DIM_EPISODES).read()
        deduplicated_rows = prepare_fact_rows(
            stage_events(event_versions), episodes, self.run_date
        )
        upsert_rows = materialize(
            deduplicated_rows.withColumn(IS_LIVE, F.lit(True)), "winners"
        )
        upsert(
            fact_table,
            upsert_rows,
            event_ids,
            LoadId(DELIVERIES, self._deliveries() + 1),
            replaced=existing_rows,
        )

        affected_podcasts = (
            union_by_name(
                rows.select("podcast_id") for rows in (upsert_rows, existing_rows)
            )
            .dropna()
            .distinct()
        )
        self._refresh_metrics(
            materialize(affected_podcasts, "podcasts") if metrics_were_current else None
        )

    def _deliveries(self) -> int:
        return self.warehouse.table(FACT).position(DELIVERIES) or 0

    def _metrics_are_current(self) -> bool:
        return (
            self.warehouse.table(PERFORMANCE).position(DELIVERIES) == self._deliveries()
        )

    def _refresh_metrics(self, affected_podcasts: DataFrame | None = None) -> None:
        """Recompute metrics for ``affected_podcasts``, or all. Unaffected events are not shuffled."""
        metrics_table = self.warehouse.table(PERFORMANCE)
        tables = map(self.warehouse.table, (DIM_PODCAST, DIM_EPISODES, FACT))
        podcasts, *inputs = (table.read() for table in tables)
        if affected_podcasts:
            podcasts, inputs = bloom_semi_join(podcasts, affected_podcasts), [
                apply_bloom_filter(rows, affected_podcasts) for rows in inputs
            ]
        live_event_count = F.count_if(IS_LIVE).alias("live_events")
        last_event_at = F.max("event_timestamp").alias("last_event_at")
        metrics = podcast_performance(
            podcasts, *inputs, live_event_count, last_event_at, is_stored=True
        )
        metrics = with_load_time(metrics, self.run_date)
        if affected_podcasts:
            metrics = metrics.unionByName(
                metrics_table.read().join(affected_podcasts, "podcast_id", "left_anti")
            )
        metrics_table.replace(metrics, LoadId(DELIVERIES, self._deliveries()))


def stream_to_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    *,
    checkpoint_dir: str | None = None,
    live: bool = False,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stream events into bronze and the listening fact table, and keep podcast metrics current.

    Missing dimension or fact tables are first built from the raw tables in ``source``; with a Kafka
    source they must already exist. Every message is appended to bronze. Each valid event, however
    late, is upserted by event_id and its podcast's metrics are refreshed. The result matches a full
    rebuild over historical and new events, plus the live event count and latest event timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    messages = read_message_stream(spark, source)
    models = _LiveModels(warehouse, run_date)
    models.build_missing(source)
    # Missing or stale metrics get a full refresh after the first upsert, or at the end if there
    # was none. A live stream may wait a long time for either, so it also refreshes at startup.
    if live:
        models.catch_up_metrics()
    fact_table = warehouse.table(FACT)
    upsert_output = build_foreach_batch_output(
        FACT.name,
        get_valid_events(messages),
        models.take,
        UPSERT_TRIGGER_INTERVAL,
        [fact_table],
    )
    run_outputs(
        warehouse,
        [build_bronze_output(warehouse, messages), upsert_output],
        checkpoint_dir,
        live,
    )
    models.catch_up_metrics()
    return warehouse.register(PERFORMANCE).drop("loaded_at")
