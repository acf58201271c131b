"""Build Arrow file systems for use in tasks from the session's Hadoop configuration."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

HADOOP_PREFIX = "spark.hadoop."
S3_SCHEMES = ("s3", "s3a", "s3n")
HADOOP_SCHEMES = ("hdfs", "viewfs")

# Maps Hadoop S3 settings to the equivalent Arrow S3FileSystem arguments.
S3_ARGUMENTS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "assumed.role.arn": "role_arn",
}
# Credential providers covered by the settings above or by Arrow's default credential chain.
SUPPORTED_CREDENTIAL_PROVIDERS = (
    "Simple",
    "Temporary",
    "AssumedRole",
    "Environment",
    "Default",
    "Instance",
)
# Substrings of config keys that control authentication, connectivity or encryption.
ACCESS_SETTING_KEYWORDS = (
    "auth",
    "credential",
    "encryption",
    "endpoint",
    "key",
    "proxy",
    "sas",
    "token",
)
# Maps URI schemes to their Hadoop config namespace, which otherwise defaults to the scheme.
SETTING_FAMILIES = {
    **dict.fromkeys(S3_SCHEMES, "s3a"),
    **dict.fromkeys(("abfs", "abfss", "wasb", "wasbs"), "azure"),
}


class UnsupportedStorageError(ValueError):
    """Raised when the session's storage access settings cannot be applied to Arrow file I/O."""


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Hadoop file system settings without the ``spark.hadoop.`` prefix."""
    settings = {
        key.removeprefix(HADOOP_PREFIX): value
        for key, value in spark.conf.getAll.items()
    }
    return {
        key: value for key, value in settings.items() if key.startswith(("fs.", "dfs."))
    }


def open_file_system(
    uri: str, settings: Mapping[str, str]
) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, raising on unsupported access settings."""
    parsed_uri = urlsplit(quote(uri, safe="%/:@"))
    if parsed_uri.scheme in HADOOP_SCHEMES:
        host = f"{parsed_uri.scheme}://{parsed_uri.netloc}"
        hadoop_fs = arrow_fs.HadoopFileSystem(host, 0, extra_conf=dict(settings))
        return hadoop_fs, unquote(parsed_uri.path)

    prefix = f"fs.{SETTING_FAMILIES.get(parsed_uri.scheme, parsed_uri.scheme)}."
    fs_settings = _settings_with_prefix(settings, prefix)
    if parsed_uri.scheme not in S3_SCHEMES:
        _reject_unsupported_access_settings(fs_settings, prefix)
        return arrow_fs.FileSystem.from_uri(parsed_uri.geturl())

    global_settings = {
        key: value
        for key, value in fs_settings.items()
        if not key.startswith("bucket.")
    }
    fs_settings = global_settings | _settings_with_prefix(
        fs_settings, f"bucket.{parsed_uri.netloc}."
    )
    s3_kwargs = {
        S3_ARGUMENTS[key]: fs_settings.pop(key)
        for key in S3_ARGUMENTS
        if key in fs_settings
    }
    if fs_settings.get("connection.ssl.enabled") == "false":
        s3_kwargs["scheme"] = "http"
    providers = fs_settings.get("aws.credentials.provider", "").split(",")
    if all(
        any(name in provider for name in SUPPORTED_CREDENTIAL_PROVIDERS)
        for provider in providers
    ):
        del fs_settings["aws.credentials.provider"]
    _reject_unsupported_access_settings(fs_settings, prefix)
    return arrow_fs.S3FileSystem(**s3_kwargs), parsed_uri.netloc + unquote(
        parsed_uri.path
    )


def _settings_with_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key[len(prefix) :]: value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


def _reject_unsupported_access_settings(
    unused_settings: Mapping[str, str], prefix: str
) -> None:
    if keys := sorted(
        prefix + key
        for key in unused_settings
        if any(kw in key for kw in ACCESS_SETTING_KEYWORDS)
    ):
        raise UnsupportedStorageError(
            f"Tasks that copy files cannot apply {', '.join(keys)}"
        )
