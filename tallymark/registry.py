"""Registry of built-in reports. Each takes a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

ReportFunction = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is a report.
_REPORT_MODULES = (
    "tallymark.plans.quality.queries",
    "tallymark.plans.quality.drilldowns",
    "tallymark.plans.monitoring.queries",
    "tallymark.plans.customers.queries",
    "tallymark.plans.landing.queries",
    "tallymark.plans.retail.queries",
    "tallymark.plans.retail.drilldowns",
    "tallymark.plans.shop.queries",
    "tallymark.plans.shop.drilldowns",
    "tallymark.plans.catalog.queries",
    "tallymark.plans.catalog.drilldowns",
    "tallymark.plans.staff.queries",
    "tallymark.streaming.queries",
)


def reports() -> dict[str, ReportFunction]:
    """Return all report functions keyed by name, in module order."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
