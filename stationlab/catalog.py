"""Every runnable query and job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlab.plans import climate, distances, jobs, metadata, readings

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Name -> function taking (spark, archive folder) and returning a DataFrame."""
    modules = (readings, metadata, distances, climate, jobs)
    out: dict[str, Query] = {}
    for module in modules:
        for name, value in vars(module).items():
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", None) != module.__name__:
                continue
            if name.startswith("run_") or name[0].isupper() or name in {"read_ingested", "arrival_cuts"}:
                continue
            out[name] = value
    return dict(sorted(out.items()))
