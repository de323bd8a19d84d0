"""Node inventory tables that are updated incrementally as new messages arrive."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from ductflow.functions.clock import utc_day
from ductflow.operators import births, registry
from ductflow.operators.topics import (
    LIFECYCLE_ROUTES,
    decode_topics,
    message_position,
    is_on_route,
)
from ductflow.sources.cases import CaseTable
from ductflow.sources.scratch import checkpointed
from ductflow.sources.table import Batch, Table


class NodeRegistry:
    """One row per registered node, with its current birth and births since its last death message."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def read(self) -> DataFrame:
        """Return the registry as of the latest merge."""
        return self.table.read(registry.REGISTRY_SCHEMA)

    def merged_days(self) -> list[date]:
        """Return the days whose birth and death messages have been merged, in order."""
        return [date.fromisoformat(batch.source) for batch in self.table.batches()]

    def merge(self, messages: DataFrame) -> None:
        """Merge birth and death messages past the high-water mark, with one commit per UTC day.

        A day may arrive in several increments, and replaying one is a no-op. Raises ``ValueError``
        on late data: a day with more such messages up to the high-water mark than were merged.
        """
        decoded = decode_topics(messages)
        last_position = self.table.note()
        is_new = (
            message_position() > lit(last_position).cast("array<bigint>")
            if last_position
            else lit(True)
        )
        daily_stats = (
            decoded.filter(is_on_route(*LIFECYCLE_ROUTES))
            .groupBy(utc_day("arrival_ts"))
            .agg(count_if(~is_new), count_if(is_new), F.max(message_position()))
            .collect()
        )
        # A day's batch number is the count of its messages merged so far.
        merged_counts = Counter(
            {date.fromisoformat(b.source): b.number for b in self.table.batches()}
        )
        if late_days := [
            day
            for day, old_count, _, _ in daily_stats
            if old_count > merged_counts[day]
        ]:
            raise ValueError(
                f"{min(late_days)} has new messages before one that is already merged"
            )
        changes = checkpointed(registry.compute_daily_changes(decoded.filter(is_new)))
        for day, _, new_count, max_position in sorted(daily_stats):
            if new_count:
                updated = registry.apply_changes(
                    self.read(), changes.filter(col("day") == day)
                )
                self.table.replace(
                    updated,
                    Batch(day.isoformat(), merged_counts[day] + new_count),
                    note=max_position,
                )


class HardwareHistory:
    """SCD Type 2 history of each node's hardware. Merges never read or rewrite closed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = CaseTable(spark, path, births.HARDWARE_SCHEMA, "valid_from")

    def read(self) -> DataFrame:
        """Return all versions. A node's current version has a null ``valid_to``."""
        return self.versions.all_rows().drop("first_birth_id")

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Merge birth messages, which must have arrived after those of all earlier batches."""
        if self.versions.table.holds(batch):
            return
        versions = births.build_hardware_versions(messages, self.versions.open_rows())
        self.versions.advance(versions.withColumn("is_open", isnull("valid_to")), batch)
