"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.models import queries as models
from martwright.plans import queries as plans
from martwright.predictions import queries as predictions
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from martwright.sources import queries as sources
from martwright.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (sources, models, plans, quality, reports, streaming, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
