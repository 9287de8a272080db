"""Registry of built-in plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalyard.plans import (
    api,
    correlation,
    dashboards,
    ingest,
    search,
    storage,
    streams,
    traces,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, storage, api, search, dashboards, correlation, traces, streams)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
