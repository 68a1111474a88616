"""Job lookup by name for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from grantline.plans import (
    discovery,
    exports,
    ingestion,
    monitoring,
    reports,
    snapshots,
    upkeep,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            ingestion,
            snapshots,
            monitoring,
            upkeep,
            exports,
            reports,
            discovery,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
