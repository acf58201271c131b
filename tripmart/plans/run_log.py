"""The pipeline run log: a human-readable audit trail that also holds state for the next run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from tripmart.plans.storage import Storage
from tripmart.schemas import build_schema
from tripmart.sources.folders import Folder
from tripmart.sources.ledger import CommitLog, Record

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# The stage name under which the start and the end of a run are logged.
PIPELINE_STAGE = "run"

RUN_LOG_SCHEMA = build_schema(
    record_no=LongType(),
    **dict.fromkeys(
        ("recorded_at", "run_id", "stage", "outcome", "detail"), StringType()
    ),
)


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. The cause is chained, and no later stage is started."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The run failed at stage '{stage}'")
        self.stage = stage


class RunLog:
    """Appends one run's events to the log shared by all runs on the same storage."""

    def __init__(self, storage: Storage) -> None:
        self.run_id = uuid.uuid4().hex
        self._events = CommitLog(Folder(storage.spark, storage.run_log))

    def note(
        self, stage: str, outcome: str, detail: str | None = None, **state: Any
    ) -> None:
        """Log an event, along with any ``state`` needed by later runs."""
        level = logging.ERROR if outcome == "failed" else logging.INFO
        logger.log(level, "%s %s%s", stage, outcome, f": {detail}" if detail else "")
        event = {
            "run_id": self.run_id,
            "stage": stage,
            "outcome": outcome,
            "detail": detail,
        }
        self._events.append({**event, **state})

    def run_stage(self, stage: str, func: Callable[[], Result], **state: Any) -> Result:
        """Run a stage and log its outcome. A failure aborts the run with ``StageFailedError``."""
        try:
            result = func()
        except Exception as error:
            self.note(stage, "failed", f"{type(error).__name__}: {error}")
            self.note(PIPELINE_STAGE, "failed", f"at stage {stage}")
            raise StageFailedError(stage) from error
        self.note(stage, "succeeded", None if result is None else str(result), **state)
        return result

    def history(self) -> tuple[Record | None, list[Record]]:
        """Return the last successful run's end event, if any, and all later events, newest first."""
        events_since_success = []
        for event in self._events.newest_first():
            if (event["stage"], event["outcome"]) == (PIPELINE_STAGE, "succeeded"):
                return event, events_since_success
            events_since_success.append(event)
        return None, events_since_success

    def read(self) -> DataFrame:
        """Return the start, stage outcome and end events of every run."""
        return self._events.to_frame(RUN_LOG_SCHEMA)
