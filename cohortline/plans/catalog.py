"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortline.plans import (
    churn,
    dashboard,
    engagement,
    estimates,
    forecasts,
    funnel,
    listening,
    loads,
    payments,
    quality,
    retention,
)

_QUERY_MODULES = (
    funnel,
    retention,
    churn,
    dashboard,
    engagement,
    listening,
    payments,
    quality,
    loads,
    estimates,
    forecasts,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
