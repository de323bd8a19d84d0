"""Model tests using brute-force references, held-out data and synthetic scenarios."""

import statistics
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_seconds

from ductflow.models import early_death, kmeans, rooms, takeover
from ductflow.operators.sensor_health import sensor_anomalies
from ductflow.plans.common import REPORT_DAY
from ductflow.plans.models import queries as models
from ductflow.sources.inputs import read_input
from tests.support import (
    START_SECONDS,
    assert_same_rows,
    at,
    create_dataframe,
    messages,
    metric,
    payload,
    collect_rows,
    run_sql,
    topic,
    write_data_dir,
)

PLAUSIBLE_CO2 = """sensor_data WHERE metric_name = 'Inputs/CO2_ppm' AND isfinite(metric_value)
    AND metric_value BETWEEN 0 AND 5000 AND node_id IS NOT NULL AND device_id IS NOT NULL"""


def run_clustering(spark, points, partitions=1):
    rows = [(n, *point) for n, point in enumerate(points)]
    points_df = create_dataframe(spark, rows, "id int, x double, y double")
    result_df = kmeans.assign_clusters(
        points_df.repartition(partitions), ["id"], ["x", "y"], 4
    )
    _, labels, distances = zip(
        *sorted(collect_rows(result_df, "id", "cluster", "distance"))
    )
    return np.array(labels), np.array(distances)


def compute_inertia(points, labels):
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def test_kmeans_matches_brute_force_optimum_on_small_input(spark):
    points = np.random.default_rng(1).uniform(0, 100, (7, 2))
    labels, distances = run_clustering(spark, points)
    min_inertia = min(
        compute_inertia(points, np.array((0, *rest)))
        for rest in product(range(4), repeat=6)
    )
    assert (
        (distances**2).sum()
        == pytest.approx(compute_inertia(points, labels))
        == pytest.approx(min_inertia)
    )


def test_kmeans_clusters_outliers_separately_regardless_of_partitioning(spark):
    cluster_sizes = {(0, 0): 3000, (20, 0): 2000, (0, 30): 500, (5000, 5000): 2}
    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.normal(centre, 1, (size, 2)) for centre, size in cluster_sizes.items()]
    )
    labels, _ = run_clustering(spark, points)
    assert labels.tolist() == np.repeat(range(4), list(cluster_sizes.values())).tolist()
    assert run_clustering(spark, points, partitions=5)[0].tolist() == labels.tolist()


def test_kmeans_converges_on_overlapping_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    blob_centres = rng.normal(0, 2, (5, 2))
    points = np.vstack([rng.normal(centre, 1, (1100, 2)) for centre in blob_centres])

    def assign_labels(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    def compute_centroids(labels):
        return np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )

    def compute_reference_inertia():
        labels = assign_labels(rng.choice(points, 4, replace=False))
        for _ in range(40):
            labels = assign_labels(compute_centroids(labels))
        return compute_inertia(points, labels)

    labels, _ = run_clustering(spark, points)
    assert assign_labels(compute_centroids(labels)).tolist() == labels.tolist()
    assert compute_inertia(points, labels) <= 1.01 * min(
        compute_reference_inertia() for _ in range(20)
    )
    assert run_clustering(spark, points, partitions=3)[0].tolist() == labels.tolist()


def test_kmeans_cluster_count_is_capped_by_distinct_points(spark):
    labels, distances = run_clustering(spark, [(0.1, 0.7)] * 7 + [(4999.9, 0.3)] * 3)
    assert labels.tolist() == [0] * 7 + [1] * 3
    assert distances == pytest.approx(0, abs=1e-9)


def test_kmeans_has_no_empty_clusters_when_most_points_are_duplicates(spark):
    labels, _ = run_clustering(
        spark, [(0.0, 0.0), (900.0, 0.0)] * 20_000 + [(0.0, 0.1), (900.0, 0.1)]
    )
    assert sorted(np.bincount(labels)) == [1, 1, 20_000, 20_000]


def test_room_profiles_are_assigned_to_nearest_centroid(spark, fleet_dir):
    profiles = run_sql(
        fleet_dir,
        "SELECT node_id, device_id, list(mean ORDER BY block) FROM ("
        " SELECT node_id, device_id, hour(ts) // 3 AS block, avg(metric_value) AS mean"
        f" FROM {PLAUSIBLE_CO2} GROUP BY ALL) GROUP BY ALL HAVING count(*) = 8",
    )
    points = np.array([profile for *_, profile in sorted(collect_rows(profiles))])
    result = sorted(collect_rows(models.device_usage_clusters(spark, fleet_dir)))
    _, _, means, labels, distances = map(np.array, zip(*result))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert means == pytest.approx(points.mean(axis=1))
    assert labels.tolist() == centroid_distances.argmin(axis=1).tolist()
    assert distances == pytest.approx(centroid_distances.min(axis=1))


def test_forecast_outperforms_mean_baseline_on_held_out_day(spark, fleet_dir):
    forecast_df = models.co2_forecast(spark, fleet_dir).filter("actual IS NOT NULL")
    predicted, actual, baseline = np.array(
        collect_rows(forecast_df, "predicted", "actual", "baseline")
    ).T
    assert len(actual) >= 100
    assert abs(predicted - actual).mean() <= 0.7 * abs(baseline - actual).mean()


def test_forecast_covers_every_hour_without_data_leakage(spark, odd_dir):
    expected_sql = f"""
        WITH usable AS (FROM {PLAUSIBLE_CO2}), hours AS (
            SELECT node_id, device_id, avg(metric_value) AS baseline, unnest(range(
                TIMESTAMP '2025-03-09', TIMESTAMP '2025-03-10', INTERVAL 1 HOUR)) AS hour_ts
            FROM usable WHERE ts < '2025-03-09' GROUP BY node_id, device_id HAVING count(*) >= 24)
        SELECT node_id, device_id, hour_ts, avg(metric_value) AS actual, baseline
        FROM hours LEFT JOIN (SELECT *, date_trunc('hour', ts::TIMESTAMP) AS hour_ts FROM usable)
        USING (node_id, device_id, hour_ts) GROUP BY ALL"""
    expected = run_sql(odd_dir, expected_sql)
    readings_df = read_input(spark, odd_dir, "sensor_data")
    forecast_df = rooms.co2_forecast(readings_df, REPORT_DAY)
    assert_same_rows(
        collect_rows(forecast_df, *expected.column_names), collect_rows(expected)
    )

    train_only_forecast_df = rooms.co2_forecast(
        readings_df.filter(unix_seconds("ts") < START_SECONDS), REPORT_DAY
    )
    assert_same_rows(
        collect_rows(train_only_forecast_df.drop("actual")),
        collect_rows(forecast_df.drop("actual")),
    )
    assert np.isfinite(collect_rows(forecast_df, "predicted")).all()


def test_early_death_risk_meets_auc_and_calibration_targets_on_held_out_births(
    spark, tmp_path
):
    rng, rows = Random(4), []
    for node, (hardware, risk) in enumerate(
        [("steady", 0.05), ("flaky", 0.55), (7, 0.2)] * 8
    ):
        birth_payload = payload(metric("Hardware", hardware, "String"))
        crashed = False
        for hour in range(-72, 0):
            crashed = rng.random() < risk + 0.2 * crashed
            rows.append((at(hours=hour), topic("NBIRTH", f"n{node}"), birth_payload))
            rows.append(
                (
                    at(hours=hour, minutes=4 if crashed else 5),
                    topic("NDEATH", f"n{node}"),
                )
            )
    data_dir = write_data_dir(
        tmp_path, messages=[(n, *row) for n, row in enumerate(rows)]
    )
    labels, risk = np.array(
        collect_rows(models.early_death_risk(spark, data_dir), "died_early", "risk")
    ).T

    assert len(risk) == 24 * 24
    assert (np.sign(risk[labels == 1, None] - risk[labels == 0]).mean() + 1) / 2 >= 0.75
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_risk_model_ignores_messages_after_training_cutoff(spark, odd_dir):
    messages_df = read_input(spark, odd_dir, "messages")
    cutoff_ts = models.TRAINING_END.replace(day=7)
    fitted_models = [
        early_death.fit_risk_model(
            early_death.build_session_features(input_df), cutoff_ts
        )
        for input_df in (messages_df, messages_df.filter(col("arrival_ts") < cutoff_ts))
    ]
    assert fitted_models[0].coefficients.numNonzeros() > 0
    assert fitted_models[0].coefficients.toArray() == pytest.approx(
        fitted_models[1].coefficients.toArray()
    )


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, messages=[(1, at(), topic("NBIRTH"))])
    assert collect_rows(models.early_death_risk(spark, data_dir)) == [
        (1, "g", "n", False, 0.5)
    ]


def test_injected_takeovers_score_higher_than_consistently_noisy_node(spark):
    def build_message(node, minutes, seq, offset=0):
        payload_json = payload(
            timestamp=START_SECONDS + int(minutes * 60) + offset, seq=seq % 256
        )
        return at(minutes=minutes), topic("NDATA", node), payload_json

    # The spoofed messages and the command burst are synthetic test data.
    rows = [
        build_message(node, 5 * n, n)
        for node in ("spoofed", "commanded", "calm")
        for n in range(576)
    ]
    rows += [build_message("noisy", 5 * n, n * 7, offset=9000) for n in range(576)]
    rows += [
        build_message("spoofed", 600.5 + 5 * n, 3, offset=-4000) for n in range(12)
    ]
    rows += [
        (at(hours=30, seconds=n), topic("NCMD", "commanded"), "{bad") for n in range(8)
    ]
    scores_df = takeover.score_hours(
        takeover.count_hourly_signals(messages(spark, *rows))
    )
    first, second, *others = collect_rows(
        scores_df, "node_id", "hour_ts", "top_signal", "score"
    )

    assert first[:3] == ("spoofed", at(hours=10), "sequence_breaks")
    assert second[:3] == ("commanded", at(hours=30), "commands")
    assert len(others) == 4 * 48 - 2 and max(row[3] for row in others) < second[3] / 3


def test_long_attack_scores_as_high_as_short_attack(spark):
    # The attacks are synthetic: 20 sequence breaks in each affected hour.
    signals = [
        (
            "g",
            str(attack_hours),
            at(hours=hour),
            20 if hour < attack_hours else int(hour % 9 == 0),
        )
        for attack_hours in (1, 48)
        for hour in range(168)
    ]
    schema = (
        "group_id string, node_id string, hour_ts timestamp, sequence_breaks bigint"
    )
    ranked_df = takeover.score_hours(create_dataframe(spark, signals, schema))
    scores = [score for (score,) in collect_rows(ranked_df, "score")]
    assert scores[0] == scores[48] > 4 * scores[49]


def test_anomaly_baselines_are_numerically_stable_for_large_values(spark):
    values = [1e9 + n % 5 / 10 for n in range(40)]
    rows = [
        (at(minutes=-1 - n * n / 2), "n", "d", "m", value)
        for n, value in enumerate(values)
    ]
    anomalies_df = sensor_anomalies(
        create_dataframe(spark, [*rows, (at(), "n", "d", "m", 1e9 + 1)], "sensor_data")
    )
    assert collect_rows(anomalies_df, "baseline_stddev") == [
        pytest.approx((statistics.stdev(values),), 1e-5)
    ]


@pytest.mark.parametrize(
    "name", ["device_usage_clusters", "co2_forecast", "suspicious_node_scores"]
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).isEmpty()
