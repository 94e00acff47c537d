"""Discover the reports, jobs and models that run on a folder of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from auditmarts import jobs, models, plans


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    entry_points = {}
    for package in (jobs, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            entry_points.update(
                inspect.getmembers(
                    importlib.import_module(module_info.name), _is_entry_point
                )
            )
    return dict(sorted(entry_points.items()))


def _is_entry_point(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
