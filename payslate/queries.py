"""Discovery of built-in queries: the public functions that take a session and a folder of Parquet tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_PACKAGES = ("analytics", "audits", "jobs", "models", "plans", "streaming")


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in payroll queries, keyed by name."""
    packages = (importlib.import_module(f"payslate.{name}") for name in _QUERY_PACKAGES)
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(inspect.signature(function))
    }


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters) == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
