"""Predict the risk that a node dies shortly after its birth message.

The model is a logistic regression on features available when the birth message arrives: the
reported hardware and how the node's previous session ended. Features are hashed, so the model has
a fixed size and scoring needs no join.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ductflow.functions.clock import as_utc
from ductflow.operators import liveness
from ductflow.operators.births import extract_birth_hardware
from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.topics import NODE_KEYS, decode_topics
from ductflow.settings import DEFAULTS, MonitorSettings
from ductflow.sources.scratch import checkpointed

FEATURES = ("hardware", "previous_end")
_NUM_HASHED_FEATURES = 1024
_REG_PARAM = 0.01


def build_session_features(
    messages: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Return each session with its features and ``died_early`` label."""
    sessions = (
        liveness.node_sessions(decode_topics(messages))
        .withColumn("died_early", liveness.died_early(settings))
        .withColumn("ending", expr("if(died_early, 'crash', end_reason)"))
    )
    hardware = extract_birth_hardware(messages, settings).selectExpr(
        "ingest_id birth_id", "hardware"
    )
    return (
        liveness.session_timeline()
        .neighbours(sessions, previous={"previous_end": "ending"})
        .join(with_shuffle_hint(hardware), "birth_id", "left")
        .fillna({"hardware": "", "previous_end": "none"})
        .select("birth_id", *NODE_KEYS, "birth_ts", "died_early", *FEATURES)
    )


def fit_risk_model(
    sessions: DataFrame, cutoff: datetime, settings: MonitorSettings = DEFAULTS
) -> LogisticRegressionModel:
    """Fit the model on sessions whose label is determined by messages before ``cutoff``.

    Sessions with identical features and label are aggregated first, so the solver iterates over
    only a few weighted rows. A pseudocount of 0.5 per class keeps the model well defined when the
    training data lacks a class.
    """
    labelled = sessions.filter(col("birth_ts") <= as_utc(cutoff) - settings.min_uptime)
    label = col("died_early").cast("double").alias("label")
    counts = labelled.groupBy(*FEATURES, label).agg(
        count("*").cast("double").alias("weight")
    )
    prior = sessions.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) label", "0.5D weight"
    )
    examples = checkpointed(counts.unionByName(prior, allowMissingColumns=True))
    return LogisticRegression(weightCol="weight", regParam=_REG_PARAM).fit(
        _hash_features(examples)
    )


def score_sessions(sessions: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``risk`` column with each session's predicted probability of early death."""
    risk = F.round(vector_to_array(col("probability"))[1], 6).alias("risk")
    return model.transform(_hash_features(sessions)).select(*sessions.columns, risk)


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)
