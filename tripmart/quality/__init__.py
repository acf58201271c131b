"""Trip data quality checks: anomalies, outliers, duplicates, late arrivals, gaps and drift."""

from tripmart.quality.balances import charge_mismatches, unlisted_references
from tripmart.quality.completeness import (
    daily_volume_check,
    late_arrival_report,
    pickup_gaps,
)
from tripmart.quality.deliveries import misdated_trips, repeated_deliveries
from tripmart.quality.drift import distribution_drift
from tripmart.quality.outliers import cost_outliers, route_detours, suspect_trips
from tripmart.quality.profile import column_profile

__all__ = [
    "charge_mismatches",
    "column_profile",
    "cost_outliers",
    "daily_volume_check",
    "distribution_drift",
    "late_arrival_report",
    "misdated_trips",
    "pickup_gaps",
    "repeated_deliveries",
    "route_detours",
    "suspect_trips",
    "unlisted_references",
]
