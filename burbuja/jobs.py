"""Job discovery.

A job is a public function in one of the job packages that takes ``spark`` and ``source`` (the
location of its input tables) as its first two parameters and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package and module order."""
    jobs = {}
    for name in PACKAGES:
        package = importlib.import_module(f"burbuja.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            jobs.update(
                {job.__name__: job for job in members if _is_job(job, module_info.name)}
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
