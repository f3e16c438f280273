"""Streaming metrics for deposits, withdrawals and events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadhouse.accounts.transactions import union_transactions, is_deposit
from spreadhouse.functions.activity import (
    is_complete,
    is_login,
    is_qualifying_transaction,
    login_sort_key,
)
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.numbers import total
from spreadhouse.functions.times import MINUTE, utc_date
from spreadhouse.schemas import (
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    TOTAL,
    record_schema,
    schema_of,
)
from spreadhouse.sinks.load_table import LoadTable
from spreadhouse.sinks.merge_table import MergeTable
from spreadhouse.streaming.feeds import batch_name, start_batches
from spreadhouse.warehouse.loader import LoadPolicy, Repeats, load_batch
from spreadhouse.warehouse.store import Warehouse


def start_fact_load(
    facts: DataFrame,
    entity: str,
    warehouse: Warehouse,
    interval: timedelta | None = 10 * MINUTE,
) -> StreamingQuery:
    """Load one entity's stream into the star schema, skipping exact duplicates.

    Each micro-batch is a regular named load, so daily loads can run between micro-batches.
    Invalid rows are quarantined.
    """
    policy = LoadPolicy(quarantine=True, repeats=Repeats.SKIP_EQUAL_ROWS)
    checkpoint = f"{warehouse.root}/checkpoint/{entity}"

    def load_facts(batch: DataFrame, batch_no: int) -> None:
        load_name = batch_name(warehouse.spark, checkpoint, batch_no)
        load_batch(warehouse, {entity: batch}, load_name, policy=policy)

    return start_batches(facts, load_facts, checkpoint, interval)


def _deduplicate_across_batches(
    seen: LoadTable, batch: DataFrame, batch_no: int
) -> DataFrame:
    """Return the distinct rows not found in earlier micro-batches, recording them in ``seen``."""
    if not seen.has(batch_no):
        seen.append(seen.unseen(batch.distinct(), batch.columns), batch_no)
    return seen.read(loads=[batch_no]).withColumn("year", F.year("event_date"))


def deposit_totals_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the output table of :func:`start_deposit_totals`."""
    metrics = {"deposit_count": LONG, "total_amount": TOTAL}
    schema = schema_of(currency=TEXT, event_date=DATE, **metrics, load_no=INT, year=INT)
    path = f"{root}/deposit_totals"
    return MergeTable(
        spark, path, schema, key=("currency", "event_date"), partition="year"
    )


def start_deposit_totals(
    deposits: DataFrame, root: str, interval: timedelta | None = MINUTE
) -> StreamingQuery:
    """Maintain the count and sum of deduplicated, completed deposits per currency and day."""
    spark = deposits.sparkSession
    totals = deposit_totals_table(spark, root)
    deposit_schema = record_schema("deposits").add("event_date", DATE)
    seen = LoadTable(spark, f"{root}/seen_deposits", deposit_schema)

    def update_totals(batch: DataFrame, batch_no: int) -> None:
        increments = (
            _deduplicate_across_batches(seen, batch, batch_no)
            .groupBy("currency", "event_date", "year")
            .agg(
                F.count("*").alias("deposit_count"),
                total(F.col("amount")).alias("total_amount"),
            )
        )
        totals.accumulate(increments, batch_no)

    completed = (
        deposits.filter(is_complete() & all_not_null("event_timestamp", "currency"))
        .withColumn("event_date", utc_date("event_timestamp"))
        .select(*deposit_schema.names)
    )
    return start_batches(
        completed, update_totals, f"{root}/checkpoint/deposit_totals", interval
    )


_ROLES = ("depositors", "withdrawers", "active_users")


def active_users_table(spark: SparkSession, root: str) -> MergeTable:
    """Return the output table of :func:`start_active_users`."""
    schema = schema_of(
        event_date=DATE, **dict.fromkeys(_ROLES, LONG), load_no=INT, year=INT
    )
    return MergeTable(
        spark, f"{root}/active_users", schema, key=("event_date",), partition="year"
    )


def start_active_users(
    deposits: DataFrame,
    withdrawals: DataFrame,
    root: str,
    interval: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Maintain exact daily counts of distinct users who deposited, withdrew, or did either."""
    spark = deposits.sparkSession
    counts = active_users_table(spark, root)
    user_role_schema = schema_of(event_date=DATE, user_id=TEXT, role=TEXT)
    seen = LoadTable(spark, f"{root}/seen_users", user_role_schema)

    def update_counts(batch: DataFrame, batch_no: int) -> None:
        increments = (
            _deduplicate_across_batches(seen, batch, batch_no)
            .groupBy("event_date", "year")
            .agg(*(F.count_if(F.col("role") == role).alias(role) for role in _ROLES))
        )
        counts.accumulate(increments, batch_no)

    transaction_role = F.when(is_deposit(), "depositors").otherwise("withdrawers")
    user_roles = (
        union_transactions(deposits, withdrawals)
        .filter(is_qualifying_transaction())
        .select(
            utc_date("event_timestamp").alias("event_date"),
            "user_id",
            F.explode(F.array(transaction_role, F.lit("active_users"))).alias("role"),
        )
    )
    return start_batches(
        user_roles, update_counts, f"{root}/checkpoint/active_users", interval
    )


def _latest_logins(logins: DataFrame) -> DataFrame:
    per_user = logins.groupBy("user_id").agg(
        F.max(login_sort_key("last_login_at", "login_name")).alias("latest"),
        F.sum("login_count").alias("login_count"),
        F.max("load_no").alias("load_no"),
    )
    return per_user.select("*", "latest.*")


def last_logins_table(spark: SparkSession, root: str) -> LoadTable:
    """Return the output table of :func:`start_last_logins`; ``current()`` has one row per user."""
    schema = schema_of(
        user_id=TEXT, last_login_at=TIMESTAMP, login_name=TEXT, login_count=LONG
    )
    return LoadTable(spark, f"{root}/last_logins", schema, fold=_latest_logins)


def start_last_logins(
    events: DataFrame, root: str, interval: timedelta | None = 10 * MINUTE
) -> StreamingQuery:
    """Maintain each user's latest login and login count.

    A late-arriving login never replaces a newer one. The output table doubles as the state, and
    each micro-batch appends one row per user in that batch.
    """
    table = last_logins_table(events.sparkSession, root)

    def append_latest_logins(batch: DataFrame, batch_no: int) -> None:
        table.append(
            _latest_logins(batch.withColumn("load_no", F.lit(batch_no))), batch_no
        )

    logins = events.filter(is_login()).select(
        "user_id",
        F.col("event_timestamp").alias("last_login_at"),
        F.col("event_name").alias("login_name"),
        F.lit(1).alias("login_count"),
    )
    return start_batches(
        logins, append_latest_logins, f"{root}/checkpoint/last_logins", interval
    )
