"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemesh.plans import (
    accuracy,
    factors,
    inputs,
    matrix,
    neighborhood,
    similarity,
    streams,
    upkeep,
)

MODULES = (inputs, matrix, similarity, neighborhood, accuracy, factors, upkeep, streams)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all `(spark, data_dir, ...)` functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(plan: Callable[..., DataFrame]) -> bool:
    """Return whether the plan accepts an `output` directory."""
    return "output" in inspect.signature(plan).parameters
