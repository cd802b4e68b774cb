"""Registry of jobs that require only a Spark session and a data directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from grantlens import plans, streaming


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in `plans` and `streaming` whose required parameters are `spark` and `data_dir`."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")
