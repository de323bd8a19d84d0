"""Streaming alerts, raised as soon as the triggering message arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ductflow.functions.clock import utc_day
from ductflow.operators.payloads import MONITORED_ROUTES, check_readable, parse_messages
from ductflow.operators.rules import alert_rules, apply_rules
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.folder import Folder
from ductflow.sources.inputs import column_names, create_empty_df
from ductflow.streaming.job import StreamJob

_SCHEMA = (
    "ingest_id bigint, pos int, rule string, level string, ts timestamp, group_id string, "
    "node_id string, metric_name string, value_num double"
)


class AlertStream(StreamJob):
    """Emits threshold, critical-command and parse-error alerts.

    Each alert depends on a single message, so the job is stateless and batches may arrive in any
    order. Spark's file sink guarantees exactly-once output.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: MonitorSettings = DEFAULTS
    ):
        super().__init__(spark, output)
        self.settings = settings

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        validated_df = check_readable(parse_messages(stream, *MONITORED_ROUTES))
        alerts = apply_rules(validated_df, alert_rules(self.settings))
        return (
            alerts.select(*column_names(_SCHEMA), utc_day("ts").alias("day"))
            .writeStream.format("parquet")
            .partitionBy("day")
            .option("path", f"{self.output}/alerts")
        )

    def results(self) -> DataFrame:
        if not Folder(self.spark, self.output).exists("alerts"):
            return create_empty_df(self.spark, _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA).parquet(f"{self.output}/alerts").drop("day")
        )
