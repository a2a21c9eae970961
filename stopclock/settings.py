"""Configuration for a transit network and its feed collection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        timezone: IANA time zone of the timetable's clock times.
        frequency_min: Minutes between collection runs. Positions up to this age are considered fresh.
        service_day_start_hour: Local hour at which a new service day starts.
        stale_from_min: Minimum age in minutes at which a position is reported as stale.
        hub_stop_id: Stop used for the dashboard's delay curve and as the origin of journey searches.
        hub_route_id: Route used for the dashboard's delay curve.
        refuse_missing_fields: Reject all facts from a run if any entity is missing a required field.
        refuse_past_midnight: Reject all facts from a run that needs a clock time of 24:00:00 or later.
        first_visit_only: On loop trips, match a position only to the first call at its stop instead of all calls.
        untyped_is_stop: Treat a stop's missing location type as type 0.
    """

    timezone: str = "Europe/Paris"
    frequency_min: int = 15
    service_day_start_hour: int = 4
    stale_from_min: int = 15
    hub_stop_id: str = "4271"
    hub_route_id: str = "09"
    refuse_missing_fields: bool = False
    refuse_past_midnight: bool = False
    first_visit_only: bool = False
    untyped_is_stop: bool = False

    def __post_init__(self) -> None:
        if self.frequency_min <= 0:
            raise ValueError("frequency_min must be positive")
        if not 0 <= self.service_day_start_hour < 24:
            raise ValueError("service_day_start_hour must be from 0 to 23")

    @property
    def refuses_runs(self) -> bool:
        """Whether any enabled validation rule can reject an entire run."""
        return self.refuse_missing_fields or self.refuse_past_midnight


DEFAULTS = Settings()
