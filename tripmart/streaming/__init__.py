"""File-based Structured Streaming jobs with exactly-once semantics across restarts."""

from tripmart.streaming.activity import (
    stream_hourly_totals,
    stream_pickup_spells,
    stream_zone_demand,
)
from tripmart.streaming.tables import (
    stream_dedupe_trips,
    stream_ingest_files,
    stream_process_trips,
    stream_route_late_trips,
    stream_star_load,
)

__all__ = [
    "stream_dedupe_trips",
    "stream_hourly_totals",
    "stream_ingest_files",
    "stream_pickup_spells",
    "stream_process_trips",
    "stream_route_late_trips",
    "stream_star_load",
    "stream_zone_demand",
]
