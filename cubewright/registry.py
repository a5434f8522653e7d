"""Registry of batch queries by name. Each takes a session and a source and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cubewright import fulfilment, graphs, jobs, models, plans, quality, sales, sketches

PACKAGES = (plans, jobs, quality, sales, fulfilment, graphs, sketches, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
