"""Discover the library's queries and load their independent reference SQL implementations."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tillworks.plans", "tillworks.streaming", "tillworks.models")


def all_queries() -> dict[str, Query]:
    """Return all public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    param_names = list(inspect.signature(member).parameters)
                    if param_names[:2] == ["spark", "data_dir"] and not name.startswith(
                        "_"
                    ):
                        queries[name] = member
    return queries


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB SQL over the input tables, or None if it has no fixed result."""
    for package in _PACKAGES:
        query_file = files(package) / "sql" / f"{name}.sql"
        if query_file.is_file():
            shared_file = files("tillworks.operators") / "sql" / "parsed_inputs.sql"
            return f"{shared_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
    return None
