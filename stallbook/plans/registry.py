"""Registry of all jobs, keyed by name.

A job is any public function defined in one of the packages below whose first parameter is named ``spark``.
"""

from collections.abc import Callable, Iterator
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "loading",
    "reports",
    "plans",
    "lifecycle",
    "replay",
    "maintenance",
    "streaming",
    "estimates",
    "seeding",
)


def _discover_jobs(package: str) -> Iterator[tuple[str, Job]]:
    for module_info in iter_modules(import_module(package).__path__, f"{package}."):
        for name, function in getmembers(import_module(module_info.name), isfunction):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and next(iter(signature(function).parameters), None) == "spark"
            ):
                yield name, function


JOBS: dict[str, Job] = {
    name: job
    for package in _PACKAGES
    for name, job in _discover_jobs(f"stallbook.{package}")
}
