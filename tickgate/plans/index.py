"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickgate.plans import (
    audits,
    catalog,
    checks,
    estimates,
    loading,
    market,
    models,
    producer,
    streams,
    warehouse,
)

_MODULES = (
    producer,
    loading,
    checks,
    audits,
    catalog,
    warehouse,
    market,
    streams,
    estimates,
    models,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


def describe_plans() -> str:
    """Return a text listing of each plan's name and the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
    }
    return "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )
