"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from ratecast.plans import (
    averages,
    backtests,
    csv_files,
    forecasts,
    models,
    national,
    profiles,
    quality,
    reports,
    revisions,
    series_trends,
    streams,
)

QUERY_MODULES = (
    reports,
    csv_files,
    quality,
    profiles,
    averages,
    national,
    forecasts,
    series_trends,
    backtests,
    models,
    revisions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
