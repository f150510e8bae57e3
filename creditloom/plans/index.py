"""Registry mapping query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import (
    data_quality,
    evaluation,
    history,
    intake,
    modelling,
    portfolio,
    preparation,
    streams,
)

_MODULES = (
    data_quality,
    preparation,
    history,
    portfolio,
    evaluation,
    modelling,
    intake,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
