"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adshelf.queries import (
    changes,
    estimates,
    exchange,
    jobs,
    learned,
    lists,
    models,
    quality,
    requests,
    streams,
    traffic,
)

Query = Callable[..., DataFrame]

_MODULES = (
    jobs,
    exchange,
    models,
    lists,
    changes,
    requests,
    quality,
    traffic,
    streams,
    estimates,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
