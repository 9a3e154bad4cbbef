"""Registry of built-in reports, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from watchtally.plans import (
    catalog,
    core,
    discovery,
    estimates,
    maintenance,
    quality,
    viewing,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        core,
        quality,
        catalog,
        maintenance,
        viewing,
        discovery,
        estimates,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
