"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from namesieve.queries import (
    embeddings,
    matches,
    networks,
    news,
    predictions,
    press,
    refreshes,
    scores,
    search,
    streams,
    upkeep,
    watchlists,
)

_MODULES = (
    refreshes,
    upkeep,
    news,
    watchlists,
    embeddings,
    matches,
    search,
    press,
    scores,
    networks,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
