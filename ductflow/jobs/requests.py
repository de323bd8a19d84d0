"""Serve read-only table and dashboard requests from a store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ductflow.operators import catalog, dashboard
from ductflow.operators.views import metric_table, node_view, sensor_view
from ductflow.sources.store import Store

KINDS_WITH_METRIC = (
    "metric_table",
    "recent_metric_rows",
    "sensor_timeseries",
    "node_timeseries",
)
KINDS = (
    *KINDS_WITH_METRIC,
    *("table_statistics", "alarm_timeseries", "latest_readings", "recent_sensor_data"),
    *("available_metrics", "available_nodes", "available_devices"),
)


@dataclass(frozen=True)
class Request:
    """A request kind from ``KINDS`` and its arguments. Arguments that do not apply are ignored.

    ``metric`` is a metric name for time series requests, and a metric table name otherwise. Unless
    both bounds are given, in epoch milliseconds, the range defaults to the 24 hours before ``now``.
    """

    kind: str
    metric: str | None = None
    node: str | None = None
    device: str | None = None
    from_ms: int | None = None
    to_ms: int | None = None
    hours: float = dashboard.DEFAULT_HOURS
    limit: int = dashboard.DEFAULT_LIMIT
    now: datetime | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"the kind of request must be among {KINDS}, not {self.kind!r}"
            )
        if self.kind in KINDS_WITH_METRIC and self.metric is None:
            raise ValueError(f"{self.kind} needs a metric")


def answer(store: Store, request: Request) -> DataFrame:
    """Return the result of a request, reading only the relevant scope and day partitions.

    Raises :class:`~ductflow.operators.catalog.TableNotFoundError` for an unknown metric table.
    """
    readings = store.readings.read()
    tables = store.catalog.read(catalog.CATALOG_SCHEMA)
    sensors = sensor_view(readings)
    nodes = node_view(readings)
    metric = request.metric
    node = {"node_id": request.node}
    device = {"device_id": request.device}
    time_range = dashboard.TimeRange.requested(
        request.from_ms, request.to_ms, now=request.now
    )
    limit_args = {"limit": request.limit, "now": request.now}
    recent_args = {"hours": request.hours, **limit_args}
    handlers: dict[str, Callable[[], DataFrame]] = {
        "metric_table": lambda: metric_table(readings, tables, metric),
        "recent_metric_rows": lambda: dashboard.recent_metric_rows(
            readings, tables, metric, **recent_args
        ),
        "sensor_timeseries": lambda: dashboard.sensor_timeseries(
            sensors, metric, time_range, **node, **device
        ),
        "node_timeseries": lambda: dashboard.node_timeseries(
            nodes, metric, time_range, **node
        ),
        "table_statistics": lambda: catalog.table_statistics(tables, readings),
        "alarm_timeseries": lambda: dashboard.alarm_timeseries(nodes, time_range),
        "latest_readings": lambda: dashboard.latest_readings(
            sensors, **node, **limit_args
        ),
        "recent_sensor_data": lambda: dashboard.recent_sensor_data(
            sensors, **device, **recent_args
        ),
        "available_metrics": lambda: dashboard.available_metrics(sensors, nodes),
        "available_nodes": lambda: dashboard.available_nodes(sensors),
        "available_devices": lambda: dashboard.available_devices(sensors, **node),
    }
    return handlers[request.kind]()
