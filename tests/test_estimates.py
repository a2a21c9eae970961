"""Compare sketch estimates with exact results and evaluate models on held-out dates."""

import numpy as np
import pytest

from stopclock.models import route_profiles, split_by_date
from stopclock.models.arrival_correction import ArrivalCorrection
from stopclock.models.late_risk import LateRisk, build_journey_outcomes
from stopclock.operators import sketches
from stopclock.operators.predictions import get_arrival_predictions, with_final_offset
from stopclock.plans.views import TransitData
from stopclock.queries import models, punctuality, vehicles
from stopclock.queries.equivalent_sql import build_sql
from stopclock.scratch import stash
from tests.builders import (
    epoch,
    make_df,
    make_single_trip_timetable,
    collect_tuples,
    update,
)
from tests.comparison import assert_same_rows, run_sql


def test_approx_percentiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    delays = (
        run_sql(build_sql("trip_update_delays"), data_dir)
        .to_pandas()
        .dropna(subset="arrival_time_offset")
    )
    estimates = punctuality.approx_route_delay_quantiles(spark, data_dir).collect()
    assert {row.route_id for row in estimates} == {None, *delays.route_id}
    for row in estimates:
        values = (
            delays
            if row.level == "network"
            else delays[delays.route_id == row.route_id]
        ).arrival_time_offset
        assert row.nb_offsets == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_small_distinct_counts_are_exact(spark, messy_dir):
    exact_sql = f"""
        SELECT
            ['agency_day', 'agency', 'day', 'network'][grouping(agency_id, service_date) + 1] AS "level",
            agency_id, service_date, count(DISTINCT vehicle_id) AS nb_vehicles,
            count(DISTINCT trip_id) AS nb_trips, count(DISTINCT stop_id) AS nb_stops
        FROM ({build_sql("vehicle_records")}) GROUP BY CUBE (agency_id, service_date)"""
    assert_same_rows(
        vehicles.approx_fleet_coverage(spark, messy_dir), run_sql(exact_sql, messy_dir)
    )


def test_large_distinct_counts_are_within_tolerance(spark):
    feed = spark.range(300_000).selectExpr(
        "string(id % 2) AS agency_id",
        "timestamp_seconds(0) AS run_ts",
        """struct(
            struct(string(id) AS id) AS vehicle,
            struct(string(id DIV 4) AS trip_id) AS trip,
            string(NULL) AS stop_id) AS vehicle""",
    )
    (network,) = collect_tuples(
        sketches.estimate_fleet_coverage(feed).where("level = 'network'"),
        "nb_vehicles",
        "nb_trips",
        "nb_stops",
    )
    assert network == pytest.approx((300_000, 75_000, 0), rel=0.03)


def test_arrival_correction_has_lower_mae_than_feed_on_holdout(
    spark, data_root, capsys
):
    data_dir = f"{data_root}/sf0.01"
    predictions = models.learned_arrival_correction(spark, data_dir)
    last_date = (
        run_sql(build_sql("observed_stop_events"), data_dir)
        .to_pandas()
        .service_date.max()
    )
    expected_sql = f"""
        SELECT run_ts, entity_id, stop_sequence, trip_id, feed_offset, final_offset
        FROM ({build_sql("revised_predictions")}) WHERE service_date >= DATE '{last_date}' - 3"""
    assert_same_rows(
        predictions.drop("predicted_offset"), run_sql(expected_sql, data_dir)
    )
    baseline, actual, predicted = np.array(
        collect_tuples(predictions, "feed_offset", "final_offset", "predicted_offset")
    ).T
    assert np.abs(predicted - actual).mean() < 0.95 * np.abs(baseline - actual).mean()
    reported_maes = [
        float(line.split()[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_maes == pytest.approx(
        [np.abs(estimate - actual).mean() for estimate in (baseline, predicted)],
        abs=0.051,
    )


def test_late_trips_have_higher_risk_scores_on_holdout(spark, data_root, capsys):
    labels, risk = np.array(
        collect_tuples(
            models.learned_late_trip_risk(spark, f"{data_root}/sf0.1"),
            "ended_late",
            "risk",
        )
    ).T
    assert ((risk > 0) & (risk < 1)).all()
    auc = (risk[labels == 1, None] > risk[None, labels == 0]).mean()
    assert auc > 0.7
    assert float(capsys.readouterr().out.split()[1]) == pytest.approx(auc, abs=0.005)
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_reloaded_models_give_same_predictions_on_unlabeled_data(
    spark, messy_dir, tmp_path
):
    data = TransitData(spark, messy_dir)
    revised_predictions = stash(
        with_final_offset(get_arrival_predictions(data.delays, "stop_id"))
    )
    journeys = stash(
        build_journey_outcomes(data.events, data.table("trips"), data.calls)
    )
    for model_cls, df in (
        (ArrivalCorrection, revised_predictions),
        (LateRisk, journeys),
    ):
        train_df, test_df = split_by_date(df, df)
        assert max(collect_tuples(train_df, "service_date")) < min(
            collect_tuples(test_df, "service_date")
        )
        unlabeled_df = test_df.drop("final_offset", "ended_late")
        model_dir = str(tmp_path / model_cls.__name__)
        assert_same_rows(
            model_cls.fit(train_df, model_dir).predict(unlabeled_df),
            model_cls.load(spark, model_dir).predict(unlabeled_df),
        )


def test_models_predict_without_training_history(spark, inputs):
    scheduled_ts = epoch("2025-10-21 08:20")
    feed = [
        update(1, "2025-10-21 08:00", [(3, "C", scheduled_ts + 40)]),
        update(2, "2025-10-21 08:15", [(3, "C", scheduled_ts + 400)]),
    ]
    data_dir = inputs(**make_single_trip_timetable(), update_feed=feed)
    assert collect_tuples(
        models.learned_arrival_correction(spark, data_dir),
        "final_offset",
        "predicted_offset",
    ) == [(400, 40)]
    assert collect_tuples(
        models.learned_late_trip_risk(spark, data_dir), "ended_late", "risk"
    ) == [(True, pytest.approx(0.5))]
    assert collect_tuples(models.learned_route_profiles(spark, data_dir)) == [
        ("09", *[400] * 6, 0)
    ]


def test_route_profiles_are_time_band_means_assigned_to_nearest_centroid(
    spark, messy_dir
):
    hour_expr = (
        "hour(timezone('Europe/Paris', timezone('UTC', scheduled_arrival_time)))"
    )
    mean_expr = "avg(arrival_time_offset)"
    band_exprs = ", ".join(
        f"coalesce({mean_expr} FILTER ({hour_expr} // 4 = {n}), {mean_expr}) AS delay_{4 * n:02}"
        for n in range(6)
    )
    clustered = models.learned_route_profiles(spark, messy_dir)
    expected_sql = f"SELECT route_id, {band_exprs} FROM ({build_sql('observed_stop_events')}) GROUP BY route_id"
    assert_same_rows(clustered.drop("cluster_id"), run_sql(expected_sql, messy_dir))

    profiles = clustered.toPandas().set_index("cluster_id").drop(columns="route_id")
    centroids = profiles.groupby("cluster_id").mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(profiles.index)


def test_clustering_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(1)
    rows = [
        (f"{peak}-{n}", *(300 * np.eye(6)[peak] + rng.normal(0, 10, 6)))
        for peak in range(4)
        for n in range(8)
    ]
    schema = "route_id string, " + ", ".join(
        f"delay_{start:02} double" for start in range(0, 24, 4)
    )
    pairs = set(
        collect_tuples(
            route_profiles.cluster_profiles(make_df(spark, schema, rows)),
            "left(route_id, 1)",
            "cluster_id",
        )
    )
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]
