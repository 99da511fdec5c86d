"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from storefront.analytics import queries as analytics
from storefront.learning import queries as learning
from storefront.models import queries as models
from storefront.plans import queries as plans
from storefront.quality import queries as quality
from storefront.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Reports only read raw tables, so their data directory can also be a warehouse.
REPORTS = _collect_public_functions(quality, analytics, learning)

QUERIES = {**_collect_public_functions(models, plans, streaming), **REPORTS}
