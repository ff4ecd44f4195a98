"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockweave.queries import (
    catalog,
    fields,
    files,
    imports,
    records,
    runs,
    steps,
    stock_log,
    syncs,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        catalog,
        fields,
        files,
        imports,
        records,
        runs,
        steps,
        stock_log,
        syncs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
