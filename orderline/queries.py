"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderline.cleaning import queries as cleaning
from orderline.models import queries as models
from orderline.plans import queries as plans
from orderline.profiling import queries as profiling
from orderline.reports import queries as reports
from orderline.streaming import queries as streaming
from orderline.validation import queries as validation
from orderline.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        profiling,
        cleaning,
        warehouse,
        validation,
        reports,
        models,
        plans,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
