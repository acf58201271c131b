"""Check that stored tables recover from a failure at any step without losing or duplicating rows."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tests.stopping import stopped_at
from tripmart.schemas import build_schema
from tripmart.sources.dataset import create_small_df
from tripmart.sources.folders import Folder
from tripmart.sources.ledger import CommitLog
from tripmart.sources.load_table import LoadTable, IncompleteTableError
from tripmart.sources.parquet import NULL_PARTITION
from tripmart.sources.partitioned_table import PartitionedTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def rows(spark, *pairs):
    return create_small_df(spark, pairs, "day date, n bigint")


def collect_numbers(table):
    return sorted(row.n for row in table.read().collect())


def add_up(old, new):
    return old.union(new).groupBy("day").agg(F.sum("n").alias("n"))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "odd [name] {1}"


@pytest.fixture
def table(spark, folder):
    table = PartitionedTable(
        spark, str(folder), build_schema(day=DateType(), n=LongType()), "day"
    )
    table.overwrite(rows(spark, (MONDAY, 1), (None, 2)))
    return table


def test_commit_log_preserves_order_and_finds_records_by_name(spark, folder):
    commit_log = CommitLog(Folder(spark, str(folder)))
    assert commit_log.last() is None and commit_log.find("a/b*") is None
    for i in range(11):
        commit_log.append({"n": i}, "a/b*" if i == 3 else None)
    assert [record["n"] for record in commit_log.newest_first()] == list(
        range(10, -1, -1)
    )
    assert commit_log.find("a/b*")["n"] == 3
    assert commit_log.to_frame(build_schema(n=LongType())).count() == 11


def test_commit_log_ignores_names_of_uncommitted_records(spark, folder):
    commit_log = CommitLog(Folder(spark, str(folder)))
    with stopped_at(Folder, "write_text", call=2):
        commit_log.append({}, "stopped")
    assert commit_log.find("stopped") is None
    commit_log.append({}, "another")
    assert (
        commit_log.find("stopped") is None
        and commit_log.find("another")["record_no"] == 1
    )


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """Record the method name of every subsequent Py4J call to the JVM."""
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        if command.startswith("c\n"):
            calls.append(command.split("\n")[2])
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    return calls


def test_large_commit_log_avoids_directory_listing(spark, folder, jvm_calls):
    commit_log = CommitLog(Folder(spark, str(folder)))
    commit_log.append({}, "first")
    for record_no in range(2, 5001):
        (folder / f"{record_no:010d}.json").write_text(f'{{"record_no": {record_no}}}')
    jvm_calls.clear()
    assert commit_log.last()["record_no"] == 5000
    assert commit_log.append({}, "next")["record_no"] == 5001
    assert "listStatus" not in jvm_calls and len(jvm_calls) < 100
    assert commit_log.find("first")["record_no"] == 1
    assert len(jvm_calls) < 120


def test_append_avoids_per_file_jvm_calls(spark, table, folder, jvm_calls):
    table.max_rows_per_file, call_counts = 1, []
    for num_files in (2, 200):
        batch_df = spark.range(num_files).select(F.lit(MONDAY), "id").toDF("day", "n")
        jvm_calls.clear()
        table.append(batch_df)
        call_counts.append(len(jvm_calls))
    assert call_counts[1] < call_counts[0] + 20
    assert len(list(folder.glob(f"day={MONDAY}/*.parquet"))) == 203


@pytest.mark.parametrize("call", [1, 2, 3, 4, 5, 6])
def test_partition_swap_is_idempotent_after_failure(spark, table, folder, call):
    def recover_and_swap():
        table.recover()
        updated_df = table.read([str(MONDAY)]).withColumn("n", F.col("n") + 10)
        table.swap_partitions(updated_df, "raise", including=[NULL_PARTITION])

    with stopped_at(Folder, "move", call=call):
        recover_and_swap()
    recover_and_swap()
    assert collect_numbers(table) == [11]
    assert len(list(folder.glob("_replaced/day=*/*/*.parquet"))) == 2


def test_load_is_visible_only_after_commit(spark, folder):
    load_table = LoadTable(spark, str(folder))
    load_table.write(rows(spark, (MONDAY, 1)), partition_by=["day"])
    with stopped_at(CommitLog, "append"):
        load_table.write(rows(spark, (TUESDAY, 2)), partition_by=["day"])
    assert collect_numbers(load_table) == [1]
    record = load_table.write(rows(spark, (None, 3)), partition_by=["day"])
    assert (record["load_no"], record["total_rows"], collect_numbers(load_table)) == (
        2,
        2,
        [1, 3],
    )


def test_read_raises_after_interrupted_replace(spark, folder):
    load_table = LoadTable(spark, str(folder))
    load_table.write(rows(spark, (MONDAY, 1)))
    with stopped_at(CommitLog, "append"):
        load_table.write(rows(spark, (MONDAY, 2)), replace=True)
    with pytest.raises(IncompleteTableError):
        load_table.read()


def test_load_with_mismatched_schema_is_rejected(spark, folder):
    load_table = LoadTable(spark, str(folder))
    load_table.write(rows(spark, (MONDAY, 1)))
    with pytest.raises(ValueError, match="holds"):
        load_table.write(spark.range(1))


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(CommitLog, "append", 1), (Folder, "move", 3), (CommitLog, "append", 2)],
)
def test_append_is_idempotent_after_failure(spark, table, owner, step, call):
    batch_df = rows(spark, (MONDAY, 3), (TUESDAY, 4), (None, 5))
    with stopped_at(owner, step, call=call):
        table.append(batch_df, "delivery")
    for _ in range(2):
        table.append(batch_df, "delivery")
        assert collect_numbers(table) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("afterwards", [False, True])
def test_merge_is_idempotent_after_failure(spark, table, afterwards):
    batch_df = rows(spark, (None, 10), (TUESDAY, 20))
    with stopped_at(PartitionedTable, "overwrite_partitions", afterwards=afterwards):
        table.merge(batch_df, add_up, "delivery")
    table.merge(batch_df, add_up, "delivery")
    assert collect_numbers(table) == [1, 12, 20]


def test_recovers_partition_lost_during_overwrite(spark, table, folder):
    with stopped_at(PartitionedTable, "overwrite_partitions"):
        table.merge(rows(spark, (MONDAY, 10)), add_up, "first")
    shutil.rmtree(folder / f"day={MONDAY}")
    assert not table.is_finished()
    with pytest.raises(IncompleteTableError):
        table.read()
    table.append(rows(spark, (MONDAY, 5)), "second")
    assert collect_numbers(table) == [2, 5, 11]


def test_writes_leave_plain_parquet_and_clean_up_staging(spark, table, folder):
    table.append(rows(spark, (TUESDAY, 3)))
    table.merge(rows(spark, (TUESDAY, 4)), add_up)
    assert not list((folder / "_staging").iterdir())
    parquet_df = spark.read.parquet(f"{folder.parent}/odd*").select("day", "n")
    assert set(parquet_df.collect()) == {(MONDAY, 1), (None, 2), (TUESDAY, 7)}


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(rows(spark, (TUESDAY, 3)))
    assert table.partitions() == [TUESDAY.isoformat()]


@pytest.mark.parametrize(("clustered", "files"), [(True, 4), (False, 1)])
def test_clustered_rows_are_written_without_repartitioning(
    spark, table, folder, either_scale, clustered, files
):
    table.clustered = clustered
    table.overwrite(
        spark.range(8, numPartitions=4).select(F.lit(MONDAY), "id").toDF("day", "n")
    )
    assert len(list(folder.glob("day=*/*.parquet"))) == files


def test_large_partition_is_written_by_multiple_tasks(spark, table, folder, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    large_df = (
        spark.range(100_000, numPartitions=8)
        .select(F.lit(MONDAY), "id")
        .toDF("day", "n")
    )
    assert table.overwrite(large_df) == 100_000
    assert len(list(folder.glob("day=*/*.parquet"))) >= 4
