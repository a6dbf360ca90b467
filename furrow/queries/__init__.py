"""Named queries, each a function that takes a Spark session and a data folder path.

The folder stores each table as `<name>.parquet`. Queries that write data run the actual job, with outputs
in a new directory under the shared folder. Where a query can be expressed in SQL, the adjacent `<QUERY>_SQL`
constant holds the DuckDB equivalent, which the tests use to validate the query's result.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from furrow.queries import (
    enrichment,
    ingestion,
    quality,
    records,
    scoring,
    streams,
    training,
    yields,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        ingestion,
        enrichment,
        records,
        quality,
        yields,
        training,
        scoring,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
