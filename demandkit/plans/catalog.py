"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandkit.plans import (
    backtests,
    diagnostics,
    forecasting,
    full_run,
    ingestion,
    live,
    planning,
    preparation,
    quality,
    shared_panel,
    upkeep,
)

_JOB_MODULES = (
    full_run,
    ingestion,
    quality,
    preparation,
    shared_panel,
    diagnostics,
    forecasting,
    backtests,
    planning,
    upkeep,
    live,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' functions whose parameters start with (spark, data_dir), by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
