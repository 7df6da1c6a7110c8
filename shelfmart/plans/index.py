"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmart.plans import (
    catalog,
    estimates,
    feeds,
    history,
    pages,
    quality,
    sales,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        pages,
        feeds,
        catalog,
        star,
        sales,
        history,
        quality,
        streams,
        estimates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
