"""The punctuality expressions as SQL functions, for analysts who work in Spark SQL."""

from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from stopclock.functions import punctuality as p
from stopclock.functions.clock import CLOCK_PATTERN, SECONDS_PER_DAY, SECONDS_PER_HOUR
from stopclock.settings import DEFAULTS, Settings


def _linear_ramp_sql(zero_at: int, one_at: int) -> str:
    return f"least(greatest((delay - ({zero_at})) / ({one_at - zero_at}), 0D), 1D)"


def register_sql_functions(
    spark: SparkSession, settings: Settings = DEFAULTS
) -> list[str]:
    """Register the temporary SQL functions in this session and return their names.

    Spark inlines these SQL expressions, so they add no overhead compared with the column functions.
    """
    timezone = ZoneInfo(settings.timezone).key
    day_start = settings.service_day_start_hour * SECONDS_PER_HOUR
    definitions = {
        "clock_seconds": f"""(clock STRING) RETURNS INT RETURN
            CASE WHEN clock RLIKE r'{CLOCK_PATTERN}' THEN
                try_cast(substring_index(clock, ':', 1) AS INT) * {SECONDS_PER_HOUR}
                + try_cast(substring(clock, -5, 2) AS INT) * 60
                + try_cast(substring(clock, -2, 2) AS INT)
            END""",
        "service_date": f"""(instant TIMESTAMP) RETURNS DATE RETURN date_from_unix_date(int(floor(
            (unix_seconds(from_utc_timestamp(instant, '{timezone}')) - {day_start}) / {SECONDS_PER_DAY})))""",
        "scheduled_instant": f"""(on_date DATE, after_midnight INT) RETURNS TIMESTAMP RETURN
            to_utc_timestamp(
                timestamp_seconds(unix_date(on_date) * {SECONDS_PER_DAY}L + after_midnight), '{timezone}')""",
        "minutes_between": """(earlier TIMESTAMP, later TIMESTAMP) RETURNS BIGINT RETURN
            floor(unix_seconds(later) / 60) - floor(unix_seconds(earlier) / 60)""",
        "on_time_status": f"""(delay BIGINT) RETURNS INT RETURN CASE
            WHEN delay IS NULL THEN {p.NO_DATA}
            WHEN delay <= {p.ON_TIME_LIMIT} THEN {p.ON_TIME}
            WHEN delay <= {p.NEARLY_ON_TIME_LIMIT} THEN {p.NEARLY_ON_TIME}
            ELSE {p.LATE} END""",
        "delay_color": f"""(delay DOUBLE) RETURNS STRUCT<r: DOUBLE, g: DOUBLE, b: DOUBLE> RETURN
            named_struct(
                'r', {_linear_ramp_sql(p.GREEN_DELAY_SECONDS, p.RED_DELAY_SECONDS)},
                'g', least({_linear_ramp_sql(p.BLUE_DELAY_SECONDS, p.GREEN_DELAY_SECONDS)}, {_linear_ramp_sql(p.RED_DELAY_SECONDS, p.GREEN_DELAY_SECONDS)}),
                'b', {_linear_ramp_sql(p.GREEN_DELAY_SECONDS, p.BLUE_DELAY_SECONDS)})""",
    }
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    return list(definitions)
