"""Job discovery for the CLI and for tests that cover every job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stationlake import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir, ...)``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, obj in vars(importlib.import_module(module.name)).items():
                is_candidate = (
                    inspect.isfunction(obj)
                    and obj.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_candidate and list(inspect.signature(obj).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = obj
    return jobs
