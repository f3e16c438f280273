"""Constraints that source rows must satisfy to be loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.times import utc_date
from spreadhouse.operators.frames import union_with_label
from spreadhouse.operators.joins import fits_broadcast, lookup_join
from spreadhouse.schemas import AMOUNT, ENTITY_COLUMNS
from spreadhouse.storage import materialize
from spreadhouse.warehouse.model import MAX_LENGTHS, USERS, ZERO_IF_NULL, Dimension

UNKNOWN_USER = "user_id:unknown"


def _row_violation_conditions(entity: str) -> dict[str, Column]:
    """Return the violation condition of each row-level constraint, keyed by ``column:rule``."""
    required = (
        name
        for name in ENTITY_COLUMNS[entity]
        if name not in ZERO_IF_NULL.get(entity, ())
    )
    return {f"{name}:null": F.col(name).isNull() for name in required} | {
        f"{name}:too_long": F.length(name) > limit
        for name, limit in MAX_LENGTHS[entity].items()
    }


def is_well_formed(entity: str) -> Column:
    """Check a row's not-null and length constraints, but not whether its user exists."""
    return reduce(
        and_, (~violation for violation in _row_violation_conditions(entity).values())
    )


def reasons(entity: str, is_known_user: Column | None = None) -> Column:
    """Return a row's violations as a sorted, comma-separated string, empty if there are none."""
    violations = _row_violation_conditions(entity)
    if is_known_user is not None:
        violations[UNKNOWN_USER] = F.col("user_id").isNotNull() & ~is_known_user
    return F.concat_ws(
        ",", *(F.when(violations[reason], reason) for reason in sorted(violations))
    )


def conformed_columns(entity: str) -> dict[str, Column]:
    """Return the columns that :func:`conform` adds or replaces."""
    zero_filled = {
        name: F.coalesce(name, F.lit(0).cast(AMOUNT))
        for name in ZERO_IF_NULL.get(entity, ())
    }
    return {**zero_filled, "event_date": utc_date("event_timestamp")}


def conform(entity: str, facts: DataFrame) -> DataFrame:
    """Conform facts to the warehouse: add ``event_date`` and fill null deposit amounts with 0."""
    return facts.withColumns(conformed_columns(entity))


def eligible_members(dimension: Dimension, candidates: DataFrame) -> DataFrame:
    """Return the distinct, non-null candidates within the dimension's maximum length."""
    has_valid_length = F.length(dimension.name) <= dimension.max_length
    return candidates.filter(has_valid_length).select(dimension.name).distinct()


def listed_users(users: DataFrame) -> DataFrame:
    """Return the distinct source user ids that are valid for the user dimension."""
    return eligible_members(USERS, users)


def with_violation_reasons(
    entity: str, facts: DataFrame, users: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column to source facts, given the distinct known ``users``."""
    known_users = users.select("user_id", F.lit(True).alias("_listed"))
    joined = lookup_join(facts, known_users, ["user_id"], "left")
    is_known_user = F.col("_listed").isNotNull()
    return joined.withColumn("reasons", reasons(entity, is_known_user)).drop("_listed")


def valid_facts(entity: str, facts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the source facts that satisfy all constraints, given the distinct known ``users``."""
    well_formed = facts.filter(is_well_formed(entity))
    known_users = users.select("user_id")
    if fits_broadcast(known_users):
        return lookup_join(well_formed, known_users, ["user_id"], "left_semi")
    # A load reads the result several times. There are usually few unknown users, so an anti join
    # against them avoids shuffling the facts.
    unknown_users = (
        well_formed.select("user_id")
        .distinct()
        .join(known_users, "user_id", "left_anti")
    )
    return lookup_join(
        well_formed, materialize(unknown_users), ["user_id"], "left_anti"
    )


def invalid_users(users: DataFrame) -> DataFrame:
    """Return the source rows rejected by the user dimension, with their ``reasons``."""
    return users.withColumn("reasons", reasons("users")).filter(F.col("reasons") != "")


def constraint_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return every source row that a load would reject, with all its violation reasons."""
    users = listed_users(sources["users"])
    checked = {
        entity: (
            invalid_users(df)
            if entity == "users"
            else with_violation_reasons(entity, df, users)
        )
        for entity, df in sources.items()
    }
    invalid = union_with_label(checked, "entity").filter(F.col("reasons") != "")
    return invalid.select("entity", "id", "user_id", "batch_date", "reasons")
