"""Job registry for the CLI, keyed by job name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarterbook.plans import (
    collection,
    consolidation,
    dashboard,
    estimates,
    incremental,
    intake,
    market,
    predictions,
    quality,
    refresh,
    registry,
    warehouse,
)
from quarterbook.streaming import jobs as streams

MODULES = (
    refresh,
    collection,
    intake,
    consolidation,
    dashboard,
    warehouse,
    quality,
    registry,
    incremental,
    streams,
    market,
    estimates,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}


def job_options(name: str) -> dict[str, type]:
    """Map the job's parameter names to their types, excluding the session and the input and output directories."""
    parameters = list(inspect.signature(JOBS[name]).parameters.values())[2:]
    return {
        parameter.name: parameter.annotation
        for parameter in parameters
        if parameter.name != "output_dir"
    }
