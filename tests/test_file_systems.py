"""Test that tasks use the session's storage settings or fail fast. All credentials are fake."""

import pytest

from tests.datasets import write_files
from tripmart.ingest.copying import ingest_folder
from tripmart.sources import file_systems
from tripmart.sources.file_systems import (
    UnsupportedStorageError,
    open_file_system,
    storage_settings,
)


@pytest.fixture
def arguments(monkeypatch):
    """Replace Arrow's remote file systems with stubs that return their constructor arguments."""
    for name in ("S3FileSystem", "HadoopFileSystem"):
        monkeypatch.setattr(
            file_systems.arrow_fs, name, lambda *args, **kwargs: (args, kwargs)
        )


def test_applies_session_s3_settings_with_per_bucket_overrides(
    spark, configure, arguments
):
    configure(
        {
            "spark.hadoop.fs.s3a.access.key": "general",
            "spark.hadoop.fs.s3a.bucket.trips.access.key": "own",
            "spark.hadoop.fs.s3a.bucket.other.encryption.key": "not for this bucket",
            "spark.hadoop.fs.s3a.aws.credentials.provider": "a.SimpleAWSCredentialsProvider",
            "fs.s3a.endpoint": "store.example",
            "fs.s3a.threads.max": "64",
        }
    )
    (_, s3_kwargs), path = open_file_system(
        "s3a://trips/raw%20files", storage_settings(spark)
    )
    assert s3_kwargs == {"access_key": "own", "endpoint_override": "store.example"}
    assert path == "trips/raw files"


def test_passes_hdfs_nameservices_to_hadoop(arguments):
    settings = {"dfs.nameservices": "lake"}
    actual = open_file_system("hdfs://lake/trips", settings)
    assert actual == ((("hdfs://lake", 0), {"extra_conf": settings}), "/trips")


@pytest.mark.parametrize(
    ("uri", "setting"),
    [
        ("s3a://trips/raw", "fs.s3a.encryption.key"),
        ("s3a://trips/raw", "fs.s3a.aws.credentials.provider"),
        ("gs://trips/raw", "fs.gs.auth.type"),
        ("abfss://trips@city/raw", "fs.azure.account.key.city"),
    ],
)
def test_rejects_settings_unsupported_by_tasks(arguments, uri, setting):
    with pytest.raises(UnsupportedStorageError, match=setting):
        open_file_system(uri, {setting: "made up"})


def test_ingests_files_through_viewfs_mount_table(spark, tmp_path):
    write_files(tmp_path / "in", {"a.parquet": b"content"})
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./trips", tmp_path.as_uri())
    ingest_folder(
        spark, *(f"viewfs://mounted/trips/{name}" for name in ("in", "raw", "metadata"))
    )
    assert (tmp_path / "raw/a.parquet").read_bytes() == b"content"
