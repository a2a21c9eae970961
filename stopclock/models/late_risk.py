"""Predict the probability that a journey ends late, using data available before its service day.

Routes, hours and trips are target-encoded as historical mean delays, stored in tables of any size.
A logistic regression maps the resulting few features to a probability.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, expr, lit

from stopclock.functions.clock import SECONDS_PER_HOUR
from stopclock.functions.punctuality import NEARLY_ON_TIME_LIMIT
from stopclock.operators.delays import JOURNEY_KEY
from stopclock.operators.keys import last_per_key, prevent_broadcast
from stopclock.operators.timetable import compute_trip_spans
from stopclock.scratch import checkpoint

# Target-encoding groups, each with its key expression and the parent group its mean is shrunk towards.
_FEATURE_GROUPS = {
    "network": ("array('network')", None),
    "hour": (
        f"array('hour', string(weekday(service_date) >= 5), string(first_seconds DIV {SECONDS_PER_HOUR}))",
        "network",
    ),
    "route": ("array('route', route_id, string(direction_id))", "network"),
    "trip": ("array('trip', route_id, trip_id)", "route"),
}

# Smoothing weight of the parent group's mean, as a number of journeys.
_PRIOR_JOURNEYS = 20

# Final delay divided by the lateness threshold, clipped so that one outlier cannot dominate a trip's mean.
_LATENESS_SQL = f"greatest(least(final_offset / {NEARLY_ON_TIME_LIMIT}, 2), 0)"


def build_journey_outcomes(
    events: DataFrame, trips: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each observed journey's final delay and late flag, joined with its trip's timetable attributes."""
    outcomes = last_per_key(events, JOURNEY_KEY, ["stop_sequence"]).selectExpr(
        *JOURNEY_KEY,
        "route_id",
        "arrival_time_offset AS final_offset",
        f"arrival_time_offset > {NEARLY_ON_TIME_LIMIT} AS ended_late",
    )
    directions = trips.select("trip_id", "direction_id")
    return outcomes.join(
        prevent_broadcast(compute_trip_spans(calls)), "trip_id", "left"
    ).join(directions, "trip_id", "left")


def _with_features(
    journeys: DataFrame, history: DataFrame, leave_own_out: bool
) -> DataFrame:
    """Add `features`. Training uses leave-one-out group means to avoid target leakage."""
    own_count, own_sum = (1, _LATENESS_SQL) if leave_own_out else (0, 0)
    df = journeys
    for name, (key, parent) in _FEATURE_GROUPS.items():
        total = f"coalesce(lateness - {own_sum}, 0)"
        count = f"coalesce(nb_journeys - {own_count}, 0)"
        prior = f"{parent}_mean" if parent else 0
        smoothed_mean = expr(
            f"({total} + {_PRIOR_JOURNEYS} * {prior}) / ({count} + {_PRIOR_JOURNEYS})"
        )
        df = df.join(history, expr(f"group = {key}"), "left")
        df = df.withColumn(f"{name}_mean", smoothed_mean).drop(*history.columns)
    features = array(
        expr("trip_mean - network_mean"),
        expr("hour_mean - network_mean"),
        expr(
            f"coalesce(log(({SECONDS_PER_HOUR} + last_seconds - first_seconds) / {2 * SECONDS_PER_HOUR}), 0)"
        ),
    )
    return df.select(*journeys.columns, features.alias("features"))


@dataclass(frozen=True)
class LateRisk:
    """A fitted model holding per-group delay history and the logistic regression coefficients."""

    history: DataFrame
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, journeys: DataFrame, folder: str) -> "LateRisk":
        """Fit on the output of `build_journey_outcomes` and save the model to a new folder."""
        spark = journeys.sparkSession
        groups = journeys.withColumn(
            "group", explode(array(*(expr(key) for key, _ in _FEATURE_GROUPS.values())))
        )
        totals = groups.groupBy("group").agg(
            F.count("*").alias("nb_journeys"), expr(f"sum({_LATENESS_SQL}) AS lateness")
        )
        totals.write.parquet(f"{folder}/history")
        history = spark.read.schema(totals.schema).parquet(f"{folder}/history")

        examples = _with_features(journeys, history, leave_own_out=True).select(
            "ended_late", "features"
        )
        # Add one pseudo-example per class so that the fit is defined even for empty or single-class input.
        pseudo_examples = spark.range(2, numPartitions=1).selectExpr(
            "id = 1", "array(0D, 0D, 0D)"
        )
        training_df = examples.union(pseudo_examples).select(
            col("ended_late").cast("double").alias("label"),
            array_to_vector(col("features")).alias("features"),
        )
        lr_model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(
            checkpoint(training_df)
        )

        model = cls(
            history, lr_model.intercept, lr_model.coefficients.toArray().tolist()
        )
        coefficients = lit(model.intercept).alias("intercept"), lit(
            model.weights
        ).alias("weights")
        spark.range(1, numPartitions=1).select(*coefficients).write.parquet(
            f"{folder}/coefficients"
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LateRisk":
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{folder}/history"),
            *spark.read.parquet(f"{folder}/coefficients").first(),
        )

    def predict(self, journeys: DataFrame) -> DataFrame:
        """Add `risk`, predicted from each journey's date, route and timetable."""
        log_odds = sum(
            (col("features")[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.intercept),
        )
        risk = 1 / (1 + exp(-log_odds))
        return _with_features(journeys, self.history, leave_own_out=False).select(
            *journeys.columns, risk.alias("risk")
        )
