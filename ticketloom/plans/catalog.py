"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketloom.plans import (
    analytics,
    changes,
    cleaning,
    ingestion,
    models,
    quality,
    questions,
    steps,
    streams,
)

JOB_MODULES = (
    ingestion,
    cleaning,
    questions,
    quality,
    analytics,
    changes,
    streams,
    models,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
