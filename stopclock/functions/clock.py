"""Column expressions for clock times, service days and local dates.

Time zones are always explicit, so no expression depends on the Spark session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from stopclock.functions import ColumnOrName, as_column
from stopclock.settings import DEFAULTS, Settings

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# H:MM:SS or HH:MM:SS; hours of 24 or more denote times past midnight.
CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"

# Timestamps are 64-bit microsecond counts; this limit leaves headroom for time zone conversion.
_MAX_EPOCH_SECONDS = 9 * 10**12


def clock_seconds(clock_time: ColumnOrName, same_day_only: bool = False) -> Column:
    """Parse a timetable clock time into seconds after midnight, or null if it is malformed.

    With `same_day_only`, a time of 24:00:00 or later fails the job instead of rolling over to the next day.
    """
    clock_time = as_column(clock_time)
    hours = substring_index(clock_time, ":", 1).try_cast("int")
    minutes = substring(clock_time, -5, 2).try_cast("int")
    seconds = substring(clock_time, -2, 2).try_cast("int")
    total = when(
        clock_time.rlike(CLOCK_PATTERN),
        hours * SECONDS_PER_HOUR + minutes * 60 + seconds,
    )
    if same_day_only:
        error = raise_error(concat(lit("Clock time past midnight: "), clock_time))
        return when(total >= SECONDS_PER_DAY, error).otherwise(total)
    return total


def format_clock_time(seconds: ColumnOrName) -> Column:
    """Format seconds after midnight as HH:MM:SS."""
    seconds = as_column(seconds)
    parts = floor(seconds / SECONDS_PER_HOUR), floor(seconds / 60) % 60, seconds % 60
    return when(seconds.isNotNull(), format_string("%02d:%02d:%02d", *parts))


def _wall_clock_epoch(timestamp: ColumnOrName, timezone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, timezone))


def from_epoch(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range (e.g. when a feed sends nanoseconds)."""
    epoch = as_column(epoch)
    return timestamp_seconds(
        when(epoch.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), epoch)
    )


def instant_at(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, which unlike naive datetimes ignore the host time zone."""
    return timestamp_micros(lit(micros).cast("long"))


def epoch_minute(epoch: ColumnOrName) -> Column:
    """Floor epoch seconds to epoch minutes. The result is exact even outside the timestamp range."""
    epoch = as_column(epoch)
    return call_function("div", epoch, lit(60)) - (epoch % 60 < 0).cast("int")


def epoch_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(epoch) / SECONDS_PER_DAY).cast("int"))


def local_date(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the calendar date of a timestamp in the given time zone."""
    return epoch_date(_wall_clock_epoch(timestamp, timezone))


def local_seconds(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the local wall-clock time of a timestamp, in seconds after midnight."""
    return pmod(_wall_clock_epoch(timestamp, timezone), SECONDS_PER_DAY).cast("int")


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO day of the week, from Monday (1) to Sunday (7)."""
    return weekday(date) + 1


def service_date(timestamp: ColumnOrName, settings: Settings = DEFAULTS) -> Column:
    """Return the service date of a timestamp. Times before `service_day_start_hour` belong to the previous day."""
    wall_clock = _wall_clock_epoch(timestamp, settings.timezone)
    return epoch_date(wall_clock - settings.service_day_start_hour * SECONDS_PER_HOUR)


def scheduled_instant(
    date: ColumnOrName, seconds: ColumnOrName, timezone: str
) -> Column:
    """Convert a local wall-clock time, given as `seconds` after midnight on `date`, to a UTC timestamp.

    An ambiguous time at the end of DST resolves to the earlier timestamp; a nonexistent time
    at the start of DST is shifted forward by an hour.
    """
    wall_clock = unix_date(date).cast("long") * SECONDS_PER_DAY + as_column(seconds)
    return to_utc_timestamp(timestamp_seconds(wall_clock), timezone)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from `start` to `end`."""
    return unix_seconds(end) - unix_seconds(start)


def time_slot(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains a timestamp."""
    return floor(unix_seconds(timestamp) / window_seconds)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of minute boundaries crossed, e.g. 08:00:59 to 08:01:01 is one minute."""
    return time_slot(end, 60) - time_slot(start, 60)
