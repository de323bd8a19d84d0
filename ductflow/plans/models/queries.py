"""Queries that fit and apply room and node models."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ductflow.functions.clock import as_utc
from ductflow.models import early_death, rooms, takeover
from ductflow.plans.common import REPORT_DAY, REPORT_TIME
from ductflow.sources.folder import Folder
from ductflow.sources.inputs import read_input
from ductflow.sources.scratch import checkpointed, resolve_output_folder

TRAINING_END = REPORT_TIME - timedelta(days=2)


def device_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rooms by daily CO2 profile to find those that can share a schedule."""
    return rooms.device_usage_clusters(read_input(spark, data_dir, "sensor_data"))


def room_temperature_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each device's room temperature as a function of outside temperature."""
    return rooms.fit_room_temperature_models(read_input(spark, data_dir, "sensor_data"))


def co2_forecast(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Forecast each room's hourly CO2 level on ``day`` from the preceding days."""
    return rooms.co2_forecast(read_input(spark, data_dir, "sensor_data"), day)


def early_death_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Score births since ``training_end`` with a saved model, fitted on the first run."""
    cutoff = as_utc(training_end)
    sessions = checkpointed(
        early_death.build_session_features(read_input(spark, data_dir, "messages"))
    )
    model_path = Folder(spark, resolve_output_folder(spark, output)).make_once(
        f"early_death_model_{cutoff:%Y%m%dT%H%M%S}",
        lambda staging_path: early_death.fit_risk_model(sessions, cutoff).save(
            staging_path
        ),
    )
    holdout_df = sessions.filter(sessions.birth_ts >= cutoff)
    scored_df = early_death.score_sessions(
        holdout_df, LogisticRegressionModel.load(model_path)
    )
    return scored_df.select("birth_id", "group_id", "node_id", "died_early", "risk")


def suspicious_node_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank hourly node activity for signs of spoofing or takeover."""
    return takeover.score_hours(
        takeover.count_hourly_signals(read_input(spark, data_dir, "messages"))
    )
