"""Job discovery. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tradeloom import analytics, models, monitoring, plans, streaming

Jobs = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> Jobs:
    return discover_jobs(plans, streaming, monitoring, analytics, models)


def discover_jobs(*packages: ModuleType) -> Jobs:
    modules = (
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
