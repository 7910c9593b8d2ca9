"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cartwise.plans import (
    business,
    catalogue,
    evaluation,
    experiments,
    features,
    funnels,
    incremental,
    ingest,
    modelling,
    profiling,
    quality,
    sessions,
    stages,
    streams,
    uplift,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    stages,
    ingest,
    quality,
    sessions,
    funnels,
    catalogue,
    features,
    profiling,
    modelling,
    evaluation,
    uplift,
    experiments,
    business,
    incremental,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a :mod:`cartwise.plans` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
