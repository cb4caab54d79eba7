"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablesight.plans import chart_jobs, model_jobs, profile_jobs, source_jobs, stream_jobs, text_jobs

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in _modules():
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def _modules():
    return [profile_jobs, chart_jobs, text_jobs, source_jobs, stream_jobs, model_jobs]
