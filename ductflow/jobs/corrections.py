"""Correct metric table types and reprocess their quarantined metrics."""

from collections.abc import Collection, Mapping

from pyspark.sql.functions import coalesce, col, expr, lit

from ductflow.functions.clock import utc_day
from ductflow.functions.values import map_values
from ductflow.operators import ingest
from ductflow.operators.catalog import COLUMN_TYPES, VALUE_COLUMN
from ductflow.operators.skew import with_shuffle_hint
from ductflow.sources.scratch import materialize_to_parquet
from ductflow.sources.store import Store

_METRIC_KEY = ["ingest_id", "pos"]


def correct_types(store: Store, corrections: Mapping[str, str]) -> None:
    """Update table types in the catalog, skipping unknown tables. Stored readings are unchanged."""
    if invalid_types := set(corrections.values()) - set(COLUMN_TYPES):
        raise ValueError(
            f"types must be among {COLUMN_TYPES}, not {sorted(invalid_types)}"
        )
    if not corrections:
        return
    catalog = store.catalog.read()
    new_type = map_values("table_name", corrections)
    if not catalog.filter(new_type != col("column_type")).isEmpty():
        updated = catalog.withColumn("column_type", coalesce(new_type, "column_type"))
        batch = store.catalog.next_batch("corrections")
        store.catalog.replace(
            updated.withColumn("value_column", expr(VALUE_COLUMN)), batch
        )


def replay_quarantine(store: Store, table_names: Collection[str]) -> None:
    """Revalidate the given tables' quarantined device metrics against their current types.

    Valid metrics become readings flagged ``replayed``; the rest get an updated rejection reason.
    Only the affected quarantine partitions are rewritten. Readings are committed first and never
    written twice, so the job is safe to rerun after an interruption.
    """
    in_scope = col("table_name").isin(list(table_names)) & (col("route") == "DDATA")
    quarantined = store.quarantine.read().filter(in_scope)
    partitions = store.quarantine.partitions_of(quarantined)
    if not partitions:
        return
    reading_days = quarantined.select(utc_day("ts").cast("string")).distinct().collect()
    stored = store.readings.read(
        partitions=[f"scope=device/day={day}" for (day,) in reading_days]
    )
    pending = quarantined.join(
        with_shuffle_hint(stored.filter("replayed")), _METRIC_KEY, "left_anti"
    )
    entries = pending.withColumn("reason", lit(None).cast("string"))
    validated = materialize_to_parquet(
        ingest.conform_to_catalog(entries, store.catalog.read())
    )

    accepted = ingest.to_readings(validated).withColumn("replayed", lit(True))
    store.readings.append(accepted, store.readings.next_batch("replays"))
    unaffected = store.quarantine.read(partitions=partitions).filter(
        ~in_scope.eqNullSafe(True)
    )
    remaining = unaffected.unionByName(ingest.to_quarantine(validated))
    store.quarantine.append(
        remaining, store.quarantine.next_batch("replays"), replacing=partitions
    )
