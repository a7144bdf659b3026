"""Catalog for looking up reports by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    attention,
    indicators,
    jobs,
    models,
    network,
    posts,
    prices,
    profiles,
    streams,
    topic,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            topic,
            posts,
            prices,
            indicators,
            profiles,
            attention,
            streams,
            network,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
