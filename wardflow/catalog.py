"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.jobs import (
    cohorts,
    exports,
    flags,
    labs,
    models,
    patients,
    proposals,
    studies,
    trends,
    vitals,
)
from wardflow.streaming import current, snapshots, study

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_MODULES = (
    patients,
    flags,
    labs,
    cohorts,
    studies,
    exports,
    vitals,
    trends,
    models,
    proposals,
)
_MODULES = (*_BATCH_MODULES, snapshots, study, current)


def named_queries() -> dict[str, Query]:
    """Return all public job functions with a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
