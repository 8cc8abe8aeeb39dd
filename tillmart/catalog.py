"""Discovery of named queries that can run on a directory of landing tables."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillmart import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in :mod:`tillmart.plans`, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and _is_query(member)
            ):
                queries[name] = member
    return queries


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )
