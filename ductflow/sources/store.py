"""The tables that the ingest and monitor jobs write under one output folder."""

from pyspark.sql import SparkSession

from ductflow.sources.table import Table


class Store:
    """The output tables for a site's telemetry.

    All metrics share one long-format readings table. Its files are sorted by metric table and node,
    which clusters the data as well as partitioning by metric would, without the small files.
    Events that later messages can still change are partitioned separately from finalized ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.catalog = Table(spark, f"{path}/catalog")
        self.readings = Table(
            spark,
            f"{path}/readings",
            ("scope", "day"),
            sort_by=("table_name", "node_id", "ts"),
        )
        self.quarantine = Table(spark, f"{path}/quarantine", ("day",))
        self.receipts = Table(spark, f"{path}/receipts", ("day",))
        self.events = Table(spark, f"{path}/events", ("is_final", "channel", "day"))
