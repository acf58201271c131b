"""Exactly-once file ingestion and reports on the source files."""

from tripmart.ingest.copying import ingest_new_files, ingest_validated_files
from tripmart.ingest.inspection import (
    duplicate_files,
    schema_drift_report,
    validate_files,
)
from tripmart.ingest.landing import apply_reissued_files, reissue_diff
from tripmart.ingest.layouts import load_merged_files, unify_trip_layouts
from tripmart.ingest.manifest import manifest_reconciliation
from tripmart.ingest.rows import ingest_successive_runs, ingest_trip_rows

__all__ = [
    "apply_reissued_files",
    "duplicate_files",
    "ingest_new_files",
    "ingest_successive_runs",
    "ingest_trip_rows",
    "ingest_validated_files",
    "load_merged_files",
    "manifest_reconciliation",
    "reissue_diff",
    "schema_drift_report",
    "unify_trip_layouts",
    "validate_files",
]
