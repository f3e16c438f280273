"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.plans import (
    accounts,
    lakes,
    loads,
    models,
    order_books,
    questions,
    spreads,
    staging,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    order_books,
    spreads,
    lakes,
    staging,
    loads,
    questions,
    accounts,
    streams,
    models,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.getmodule(plan) is module and not name.startswith("_")
}
