"""Null-check predicates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
