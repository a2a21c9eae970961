"""Queries that train models on the earlier days and evaluate them on the last four."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stopclock.models import route_profiles, split_by_date
from stopclock.models.arrival_correction import ArrivalCorrection
from stopclock.models.late_risk import LateRisk, build_journey_outcomes
from stopclock.operators.predictions import get_arrival_predictions, with_final_offset
from stopclock.plans.figures import Figure, report
from stopclock.plans.views import TransitData
from stopclock.scratch import checkpoint_with_metrics, create_scratch_folder, stash

log = logging.getLogger(__name__)


def learned_arrival_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the feed's early predictions on the test days, and report the MAE of the feed and the model."""
    predictions = get_arrival_predictions(
        TransitData(spark, data_dir).delays_by_trip, "entity_id", "stop_id"
    )
    train_df, test_df = split_by_date(
        stash(with_final_offset(predictions)), predictions
    )
    model_dir = create_scratch_folder(spark, "arrival-correction").path
    scored_df = ArrivalCorrection.fit(train_df, model_dir).predict(test_df)
    offset_cols = ["feed_offset", "final_offset", "predicted_offset"]
    scored_df, errors = checkpoint_with_metrics(
        scored_df.select(
            "run_ts", "entity_id", "stop_sequence", "trip_id", *offset_cols
        ),
        feed=expr("avg(abs(feed_offset - final_offset))"),
        model=expr("avg(abs(predicted_offset - final_offset))"),
    )
    log.info("Saved the model in %s", model_dir)
    job = "learned_arrival_correction"
    description = "seconds of mean absolute test error"
    metrics = [
        Figure.of(job, f"{name}_error", mae, f"{description} for the {name}", 1)
        for name, mae in errors.items()
    ]
    report(spark, metrics)
    return scored_df


def learned_late_trip_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of ending late for each journey on the test days, and report the ROC AUC."""
    data = TransitData(spark, data_dir)
    journeys = stash(
        build_journey_outcomes(data.events, data.table("trips"), data.calls)
    )
    train_df, test_df = split_by_date(journeys, journeys)
    model_dir = create_scratch_folder(spark, "late-risk").path
    scored_df = LateRisk.fit(train_df, model_dir).predict(test_df)
    scored_df, label_stats = checkpoint_with_metrics(
        scored_df.select("service_date", "trip_id", "route_id", "ended_late", "risk"),
        are_mixed=expr("min(ended_late) < max(ended_late)"),
    )
    eval_df = scored_df.selectExpr(
        "risk AS rawPrediction", "double(ended_late) AS label"
    )
    auc = (
        BinaryClassificationEvaluator().evaluate(eval_df)
        if label_stats["are_mixed"]
        else None
    )
    log.info("Saved the model in %s", model_dir)
    report(
        spark,
        [
            Figure.of(
                "learned_late_trip_risk",
                "area_under_roc",
                auc,
                "test area under the ROC curve",
                3,
            )
        ],
    )
    return scored_df


def learned_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's time-of-day delay profile and cluster assignment, and write the cluster centres."""
    clustered_df = route_profiles.cluster_profiles(
        route_profiles.build_delay_profiles(TransitData(spark, data_dir).events)
    )
    centres_path = f"{create_scratch_folder(spark, 'route-profiles').path}/centres"
    route_profiles.compute_cluster_centres(clustered_df).write.parquet(centres_path)
    log.info("Wrote the cluster centres to %s", centres_path)
    return clustered_df
