"""Bias correction for the feed's predicted delays, based on historical prediction errors.

The model is additive: each effect is a group's median residual after the preceding effects, shrunk
towards zero for small groups. Medians minimise absolute error and are robust to times that are off
by an hour. Effects are stored as tables that grow with the network.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor

from stopclock.functions.clock import SECONDS_PER_HOUR, local_seconds
from stopclock.settings import DEFAULTS, Settings

# Grouping columns for each effect, ordered from most general to most specific.
_EFFECT_FEATURES = {
    "horizon": ["kind", "horizon_band"],
    "time_of_day": ["is_far", "is_weekend", "hour"],
    "stop": ["is_far", "route_id", "stop_id"],
}

# Group size at which the effect is shrunk to half the median residual.
_SHRINKAGE = {"horizon": 1, "time_of_day": 50, "stop": 30}

# A delay of exactly 0 usually just repeats the timetable; one near an hour indicates a clock error.
_IS_CLOCK_FAULT = f"abs(abs(feed_offset) - {SECONDS_PER_HOUR}) < 900"
_PREDICTION_KIND_SQL = f"""CASE
    WHEN feed_offset = 0 THEN 'timetable'
    WHEN {_IS_CLOCK_FAULT} THEN if(feed_offset > 0, 'hour_late', 'hour_early')
    ELSE 'live' END"""


def _with_features(predictions: DataFrame, settings: Settings) -> DataFrame:
    return predictions.withColumns(
        {
            "kind": expr(_PREDICTION_KIND_SQL),
            "horizon_band": expr(
                f"if({_IS_CLOCK_FAULT}, 0, greatest(least(horizon DIV 300, 12), 0))"
            ),
            "is_far": expr("horizon >= 1500"),
            "is_weekend": expr("weekday(service_date) >= 5"),
            "hour": floor(
                local_seconds("run_ts", settings.timezone) / SECONDS_PER_HOUR
            ),
            "predicted_offset": expr("double(feed_offset)"),
        }
    )


def _add_effect(df: DataFrame, effect: DataFrame, join_keys: list[str]) -> DataFrame:
    corrected = expr("predicted_offset + coalesce(seconds, 0)")
    return (
        df.join(effect, join_keys, "left")
        .withColumn("predicted_offset", corrected)
        .drop("seconds")
    )


@dataclass(frozen=True)
class ArrivalCorrection:
    """A fitted model with one table of corrections, in seconds, per effect."""

    effects: dict[str, DataFrame]
    settings: Settings = DEFAULTS

    @classmethod
    def fit(
        cls, training_df: DataFrame, folder: str, settings: Settings = DEFAULTS
    ) -> "ArrivalCorrection":
        """Fit on predictions labelled with `final_offset` and save the model to a new folder."""
        spark = training_df.sparkSession
        df = _with_features(training_df, settings)
        effects = {}
        for name, features in _EFFECT_FEATURES.items():
            median_sql = "percentile_approx(final_offset - predicted_offset, 0.5, 200)"
            weight_sql = f"count(*) / (count(*) + {_SHRINKAGE[name]})"
            effect = df.groupBy(*features).agg(
                expr(f"{median_sql} * {weight_sql} AS seconds")
            )
            effect.write.parquet(f"{folder}/{name}")
            effects[name] = spark.read.schema(effect.schema).parquet(f"{folder}/{name}")
            df = _add_effect(df, effects[name], features)
        return cls(effects, settings)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "ArrivalCorrection":
        """Load a saved model."""
        return cls(
            {name: spark.read.parquet(f"{folder}/{name}") for name in _EFFECT_FEATURES},
            settings,
        )

    def predict(self, predictions: DataFrame) -> DataFrame:
        """Add `predicted_offset`, falling back to the feed's value when no effect matches."""
        df = _with_features(predictions, self.settings)
        for name, features in _EFFECT_FEATURES.items():
            df = _add_effect(df, self.effects[name], features)
        return df.select(*predictions.columns, "predicted_offset")
