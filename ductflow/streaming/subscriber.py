"""End-to-end streaming pipeline for a single subscriber."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ductflow.jobs.ingest import store_entries
from ductflow.jobs.parallel import run_concurrently
from ductflow.jobs.subscriber import get_enriched_events, stage_messages, store_events
from ductflow.operators.audit import (
    MONITOR_STATE_SCHEMA,
    FleetMonitor,
    build_message_events,
)
from ductflow.operators.ingest import build_ingest_entries
from ductflow.operators.subscriptions import delivered_to
from ductflow.session import get_small_split_settings
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.folder import Folder
from ductflow.sources.store import Store
from ductflow.sources.table import Batch
from ductflow.sources.text_logs import write_text_logs
from ductflow.streaming.carried import OrderedStatefulJob


class SubscriberStream(OrderedStatefulJob):
    """Filters, monitors, logs and ingests each micro-batch, parsing its payloads only once.

    Final events are appended to the store and to ``logs``. Events for the next tick are
    provisional, so each batch overwrites them. The monitor state is committed last, so a batch
    replayed after a restart sees the same state and is written only to outputs that are missing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        subscriptions: DataFrame,
        subscriber: str,
        known_tables: DataFrame | None = None,
        settings: MonitorSettings = DEFAULTS,
    ):
        super().__init__(spark, output, MONITOR_STATE_SCHEMA, "tick")
        self.store = Store(spark, self.output)
        self.subscriptions = subscriptions
        self.subscriber = subscriber
        self.known_tables = known_tables
        self.settings = settings
        self.fixed_options = {"subscriber": subscriber}
        self.spark_settings = get_small_split_settings(spark)

    def take(self, messages: DataFrame, batch: Batch) -> None:
        super().take(delivered_to(messages, self.subscriptions, self.subscriber), batch)

    def advance(self, messages: DataFrame, now: Column, batch: Batch) -> DataFrame:
        staged_df = stage_messages(messages)

        def run_monitor() -> DataFrame:
            monitor = FleetMonitor(staged_df, self.settings, self.cases.open_rows())
            events = build_message_events(staged_df, self.settings).unionByName(
                monitor.events()
            )
            store_events(
                events.withColumn("is_final", col("ts") <= now), self.store, batch
            )
            self._log("logs", self.store.events.last_added().filter("is_final"), batch)
            return monitor.state()

        def run_ingest() -> None:
            store_entries(
                build_ingest_entries(staged_df), self.store, batch, self.known_tables
            )

        return run_concurrently(self.spark, run_monitor, run_ingest)[0].withColumn(
            "is_open", lit(True)
        )

    def flush(self) -> None:
        """Log the next tick's provisional events separately from the final events."""
        for batch in self.store.events.batches():
            self._log(
                "provisional_logs",
                self.store.events.read().filter("NOT is_final"),
                batch,
            )

    def results(self) -> DataFrame:
        return get_enriched_events(self.store)

    def _log(self, folder_name: str, events: DataFrame, batch: Batch) -> None:
        log_folder = Folder(self.spark, f"{self.output}/{folder_name}")
        log_folder.make_once(
            f"batch={batch.number}",
            lambda staging_path: write_text_logs(events, staging_path),
        )
