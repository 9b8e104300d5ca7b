"""Registry of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loopmart.queries import (
    audits,
    file_loads,
    maintenance,
    models,
    repairs,
    reports,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        file_loads,
        maintenance,
        repairs,
        reports,
        audits,
        traffic,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
