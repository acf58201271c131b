"""Tests that retrying tasks that fail midway, e.g. after executor loss, does not change results."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tripmart.operators.checkpoints import checkpoint_with_size
from tripmart.processing.cleaning import clean_trips
from tripmart.processing.job import ProcessedTable, process_into
from tripmart.sources.dataset import raw_trips
from tripmart.star.facts import FACT_COLUMNS, build_facts
from tripmart.star.schema import StarSchema


@pytest.fixture
def raw(spark, awkward):
    return raw_trips(spark, awkward)


@pytest.fixture
def unreliable(raw, configure):
    """Return the raw trips through tasks whose first attempt fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    return raw.repartition(2).mapInArrow(fail_first_attempt, raw.schema)


def test_checkpoint_counts_each_row_once(raw, unreliable):
    assert checkpoint_with_size(unreliable).rows == raw.count()


def test_processing_writes_and_reports_each_row_once(
    spark, raw, unreliable, as_if_large, tmp_path
):
    report = process_into(unreliable, str(tmp_path))
    assert (report.loaded_rows, report.processed_rows) == (
        raw.count(),
        clean_trips(raw).count(),
    )
    assert_same_rows(ProcessedTable(spark, str(tmp_path)).read(), clean_trips(raw))


def test_star_schema_has_stable_keys_and_unique_trip_ids(
    spark, raw, unreliable, as_if_large, tmp_path
):
    star = StarSchema(spark, str(tmp_path))
    star.rebuild(clean_trips(unreliable))
    facts_df = star.facts().select(*FACT_COLUMNS)
    assert_same_rows(facts_df, build_facts(clean_trips(raw)), ignore=["trip_id"])
    assert facts_df.select("trip_id").distinct().count() == facts_df.count()
