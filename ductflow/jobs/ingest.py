"""Ingest messages into the catalog, readings, quarantine and receipts tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ductflow.jobs.parallel import run_concurrently
from ductflow.operators import ingest
from ductflow.operators.catalog import CATALOG_SCHEMA, DECLARING_ROUTES, declared_tables
from ductflow.operators.payloads import INGESTED_ROUTES, parse_messages
from ductflow.operators.skew import lookup_join, with_shuffle_hint
from ductflow.operators.topics import is_on_route
from ductflow.sources.scratch import checkpointed, materialize_to_parquet
from ductflow.sources.store import Store
from ductflow.sources.table import Batch, Table


def ingest_messages(
    messages: DataFrame,
    store: Store,
    batch: Batch,
    known_tables: DataFrame | None = None,
    routes: Sequence[str] = INGESTED_ROUTES,
) -> None:
    """Ingest one batch's messages on ``routes``. They are parsed once and staged as Parquet."""
    if pending := sorted(
        set().union(*_get_pending_routes(store, batch, routes).values())
    ):
        entries = materialize_to_parquet(
            ingest.build_ingest_entries(parse_messages(messages, *pending))
        )
        store_entries(entries, store, batch, known_tables, pending)


def store_entries(
    entries: DataFrame,
    store: Store,
    batch: Batch,
    known_tables: DataFrame | None = None,
    routes: Sequence[str] = INGESTED_ROUTES,
) -> None:
    """Extend the catalog, write each entry to readings or quarantine, and write receipts.

    Batches must arrive in message order, because a table's first declaration determines its type.
    Writes are idempotent per table, batch and route, so a batch can be retried after an interruption
    or rerun with more routes. ``entries`` is read several times. Node data does not change the
    catalog.
    """
    catalog = None
    if not set(routes).isdisjoint(DECLARING_ROUTES):
        catalog = extend_catalog(store.catalog, entries, known_tables)
    validated = ingest.conform_to_catalog(entries, catalog)
    transforms = {
        store.readings: ingest.to_readings,
        store.quarantine: ingest.to_quarantine,
        store.receipts: ingest.to_receipts,
    }
    writes = (
        partial(
            table.append,
            transforms[table](validated.filter(is_on_route(*pending))),
            batch._replace(parts=pending),
        )
        for table, pending in _get_pending_routes(store, batch, routes).items()
    )
    run_concurrently(entries.sparkSession, *writes)


def extend_catalog(
    catalog: Table, entries: DataFrame, known_tables: DataFrame | None = None
) -> DataFrame:
    """Insert any known or declared tables missing from the catalog, and return the full catalog.

    Most batches add no tables and skip the write, which keeps the file count low. Finding a table's
    first declaration requires a sort, so entries for existing tables are filtered out beforehand.
    """
    if catalog.batches():
        existing = catalog.read().selectExpr("table_name", "true AS is_listed")
        flagged = lookup_join(entries, existing, ["table_name"], spread_by="ingest_id")
        new_tables = declared_tables(flagged.filter("is_listed IS NULL"), known_tables)
        new_tables = checkpointed(
            new_tables.join(with_shuffle_hint(existing), "table_name", "left_anti")
        )
        if new_tables.isEmpty():
            return catalog.read()
    else:
        new_tables = declared_tables(entries, known_tables)
    catalog.append(new_tables, catalog.next_batch("declarations"))
    return catalog.read(CATALOG_SCHEMA)


def dry_run(entries: DataFrame, known_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog and validated entries that ingest would produce, without using a store."""
    entries = materialize_to_parquet(entries)
    catalog = checkpointed(declared_tables(entries, known_tables))
    return catalog, ingest.conform_to_catalog(entries, catalog)


def _get_pending_routes(
    store: Store, batch: Batch, routes: Sequence[str]
) -> dict[Table, tuple[str, ...]]:
    """Return the batch's uncommitted ``routes`` by table, omitting tables that are up to date.

    Node data produces no receipts.
    """
    receipt_routes = [route for route in routes if route in DECLARING_ROUTES]
    required = {
        store.readings: routes,
        store.quarantine: routes,
        store.receipts: receipt_routes,
    }
    missing = {
        table: table.lacks(batch._replace(parts=tuple(required[table])))
        for table in required
    }
    return {table: pending for table, pending in missing.items() if pending}
