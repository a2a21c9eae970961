"""Punctuality analytics for bus and tram networks, from GTFS timetables and live feeds."""

from stopclock.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
