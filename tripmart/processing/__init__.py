"""Clean and enrich raw trips, write them to a date-partitioned table, and maintain that table."""

from tripmart.processing.cleaning import (
    process_text_trips,
    quarantine_rejected_trips,
    row_counts_by_file,
)
from tripmart.processing.corrections import reprocess_reissued_files
from tripmart.processing.identity import dedupe_trips, stable_trip_ids
from tripmart.processing.job import (
    process_trips,
    process_trips_sampled,
    read_date_range,
)
from tripmart.processing.maintenance import (
    compact_processed_table,
    refresh_late_partitions,
)
from tripmart.processing.sampling import sample_estimates, sample_trips_repeatable

__all__ = [
    "compact_processed_table",
    "dedupe_trips",
    "process_text_trips",
    "process_trips",
    "process_trips_sampled",
    "quarantine_rejected_trips",
    "read_date_range",
    "refresh_late_partitions",
    "reprocess_reissued_files",
    "row_counts_by_file",
    "sample_estimates",
    "sample_trips_repeatable",
    "stable_trip_ids",
]
