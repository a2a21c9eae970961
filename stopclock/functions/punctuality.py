"""On-time status classification and the map colour scale for delays."""

from pyspark.sql import Column
from pyspark.sql.functions import least, struct, when

from stopclock.functions import ColumnOrName, as_column

# Status codes stored in the fact table.
NO_DATA = -1
ON_TIME = 0
NEARLY_ON_TIME = 1
LATE = 9

# Maximum delay in seconds (inclusive) for each status.
ON_TIME_LIMIT = 120
NEARLY_ON_TIME_LIMIT = 300

# Delays in seconds at which the map colour is pure blue, green and red.
BLUE_DELAY_SECONDS = -60
GREEN_DELAY_SECONDS = 0
RED_DELAY_SECONDS = 300


def on_time_status(delay: ColumnOrName) -> Column:
    """Map a delay in seconds to a status code. Running early counts as on time."""
    delay = as_column(delay)
    return (
        when(delay.isNull(), NO_DATA)
        .when(delay <= ON_TIME_LIMIT, ON_TIME)
        .when(delay <= NEARLY_ON_TIME_LIMIT, NEARLY_ON_TIME)
        .otherwise(LATE)
    )


def delay_color(
    delay: ColumnOrName,
    blue_at: int = BLUE_DELAY_SECONDS,
    green_at: int = GREEN_DELAY_SECONDS,
    red_at: int = RED_DELAY_SECONDS,
) -> Column:
    """Map a delay to an (r, g, b) struct on a blue-green-red gradient. A null delay maps to black."""
    if not blue_at < green_at < red_at:
        raise ValueError("the colour stops must rise from blue through green to red")
    delay = as_column(delay)

    def linear_ramp(zero_at: int, one_at: int) -> Column:
        fraction = (delay - zero_at) / (one_at - zero_at)
        return when(fraction >= 1, 1.0).when(fraction > 0, fraction).otherwise(0.0)

    return struct(
        linear_ramp(green_at, red_at).alias("r"),
        least(linear_ramp(blue_at, green_at), linear_ramp(red_at, green_at)).alias("g"),
        linear_ramp(green_at, blue_at).alias("b"),
    )
