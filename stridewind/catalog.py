"""Registry of built-in queries by name. Each takes a Spark session and a directory of recorded tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

DOMAINS = ("ingest", "core", "monitoring", "motion", "weather", "learning")


def _required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def get_domain_queries(domain: str) -> dict[str, Query]:
    """Return the public functions in a domain's ``queries`` module that require only ``spark`` and ``data_dir``."""
    functions = inspect.getmembers(
        import_module(f"stridewind.plans.{domain}.queries"), inspect.isfunction
    )
    return {
        name: function
        for name, function in functions
        if not name.startswith("_")
        and _required_arguments(function) == ["spark", "data_dir"]
    }


def all_queries() -> dict[str, Query]:
    """Return the queries of all domains, keyed by name."""
    return {
        name: query
        for domain in DOMAINS
        for name, query in get_domain_queries(domain).items()
    }
