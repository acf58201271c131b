"""Pipelines that chain ingestion, processing and the star schema build under one storage root."""

from tripmart.plans.retention import expire_old_trips
from tripmart.plans.whole_run import (
    run_end_to_end,
    run_incrementally,
    run_on_uploaded_files,
)

__all__ = [
    "expire_old_trips",
    "run_end_to_end",
    "run_incrementally",
    "run_on_uploaded_files",
]
