"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from tickloom.queries import (
    evaluation,
    feed_health,
    forecasts,
    ingest,
    market,
    marts,
    quality,
    storage,
    streams,
    volatility,
)

MODULES = (
    ingest,
    feed_health,
    volatility,
    forecasts,
    evaluation,
    market,
    storage,
    marts,
    quality,
    streams,
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    members = (
        (name, member)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    )
    return {
        name: member
        for name, member in members
        if member.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in MODULES
    for name, query in public_functions(module).items()
}
