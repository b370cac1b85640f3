"""Named queries: every report and job as a function of a SparkSession and a data directory.

Queries never modify their input directory. Those that write do so under the cluster's shared
checkpoint directory and return the written data. Where a query can be expressed in SQL, its module
also defines a reference DuckDB statement named after it, and the tests assert that both match.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spinlog.queries import (
    estimates,
    exports,
    fetched,
    models,
    overview,
    streams,
    tracks,
    upkeep,
)

MODULES = (fetched, models, overview, tracks, exports, upkeep, streams, estimates)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB statement equivalent to a query with its default parameters, if any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
