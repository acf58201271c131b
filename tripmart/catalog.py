"""Registry of built-in queries. Each takes a session and a dataset path and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart import (
    ingest,
    models,
    plans,
    processing,
    quality,
    reports,
    star,
    streaming,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: getattr(package, name)
    for package in (
        ingest,
        processing,
        star,
        plans,
        quality,
        reports,
        models,
        streaming,
    )
    for name in package.__all__
}
