"""A type 2 slowly changing dimension of user activity status and depositor tier."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadhouse.functions.activity import is_qualifying_transaction
from spreadhouse.functions.times import utc_date
from spreadhouse.operators.frames import union_with_label
from spreadhouse.schemas import BOOLEAN, DATE, LONG, TEXT, schema_of
from spreadhouse.sinks.load_table import LoadTable

_STATE_COLUMNS = ("depositor_tier", "is_active")
_VALIDITY_RANGE_SCHEMA = schema_of(
    user_id=TEXT, valid_from=DATE, valid_to=DATE, depositor_tier=TEXT, is_active=BOOLEAN
)
_DAILY_ACTIVITY_SCHEMA = schema_of(
    user_id=TEXT, day=DATE, entity=TEXT, occurrences=LONG
)


def _get_latest_ranges(ranges: DataFrame) -> DataFrame:
    """Return each user's validity ranges from the latest load that affected that user."""
    latest_load_no = F.max("load_no").over(Window.partitionBy("user_id"))
    return ranges.withColumn("newest", latest_load_no).filter(
        F.col("load_no") == F.col("newest")
    )


@dataclass(frozen=True)
class StatusHistory:
    """Status history for every user in the users source, stored under ``root``.

    A user is a ``frequent`` depositor after ``frequent_from`` complete, positive deposits, and
    ``occasional`` or ``none`` before that. Any complete, positive transaction makes the user active
    for ``active_days``. Neither threshold may change over the lifetime of the stored history.

    Loads are pre-aggregated to counts per user and day, which bounds the skew from high-volume
    users such as bots. Late-arriving transactions and user records correct history retroactively.
    """

    spark: SparkSession
    root: str
    frequent_from: int = 5
    active_days: int = 30

    @property
    def ranges(self) -> LoadTable:
        """The table holding, for each load, the full recomputed history of the affected users."""
        return LoadTable(
            self.spark,
            f"{self.root}/ranges",
            _VALIDITY_RANGE_SCHEMA,
            fold=_get_latest_ranges,
        )

    def update(self, batch: Mapping[str, DataFrame], load_no: int) -> None:
        """Ingest any combination of users, deposits and withdrawals. Loads are idempotent."""
        activity_table = LoadTable(
            self.spark, f"{self.root}/evidence", _DAILY_ACTIVITY_SCHEMA
        )
        events_df = union_with_label(
            {entity: _count_daily_activity(entity, df) for entity, df in batch.items()},
            "entity",
        )
        activity_table.append(
            events_df.groupBy(*events_df.columns).agg(
                F.count("*").alias("occurrences")
            ),
            load_no,
        )
        affected_users_df = (
            activity_table.read(loads=[load_no]).select("user_id").distinct()
        )
        activity_df = activity_table.read().join(
            affected_users_df, "user_id", "left_semi"
        )
        self.ranges.append(self._ranges(activity_df), load_no)

    def read(self) -> DataFrame:
        """Return one row per user and status period. ``valid_to`` is exclusive, or null if open."""
        return self.ranges.current()

    def on_day(self, day: date) -> DataFrame:
        """Return the status as of ``day`` for every user whose history had started by then."""
        has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > day)
        snapshot_df = self.read().filter((F.col("valid_from") <= day) & has_not_ended)
        return snapshot_df.select("user_id", *_STATE_COLUMNS)

    def _ranges(self, activity_df: DataFrame) -> DataFrame:
        # Each transaction day emits a +1 row to open an active period and a -1 row to close it.
        is_user_record = F.col("entity") == "users"
        activity_delta = F.col("spell")
        boundaries_df = activity_df.withColumn(
            "spell",
            F.explode(F.when(is_user_record, F.lit([0])).otherwise(F.lit([1, -1]))),
        )
        effective_date = F.when(
            activity_delta < 0, F.date_add("day", self.active_days)
        ).otherwise(F.col("day"))
        deposit_count = F.when(
            (F.col("entity") == "deposits") & (activity_delta > 0), F.col("occurrences")
        )
        changes_df = boundaries_df.groupBy(
            "user_id", effective_date.alias("valid_from")
        ).agg(
            F.sum(activity_delta).alias("spells"),
            F.sum(deposit_count).alias("deposits"),
            F.bool_or(is_user_record).alias("listed"),
        )

        user_window = Window.partitionBy("user_id")
        ordered_window = user_window.orderBy("valid_from")
        cumulative_deposits = F.sum("deposits").over(ordered_window)
        tier = F.when(cumulative_deposits >= self.frequent_from, "frequent").when(
            cumulative_deposits > 0, "occasional"
        )
        states_df = changes_df.withColumns(
            {
                "depositor_tier": tier.otherwise("none"),
                "is_active": F.sum("spells").over(ordered_window) > 0,
                "listed": F.bool_or("listed").over(user_window),
            }
        )
        state = F.struct(*_STATE_COLUMNS)
        return (
            states_df.withColumn(
                "unchanged", state.eqNullSafe(F.lag(state).over(ordered_window))
            )
            .filter(F.col("listed") & ~F.col("unchanged"))
            .withColumn("valid_to", F.lead("valid_from").over(ordered_window))
        )


def _count_daily_activity(entity: str, df: DataFrame) -> DataFrame:
    if entity == "users":
        return df.dropna(subset="user_id").select(
            "user_id", F.col("batch_date").alias("day")
        )
    return df.filter(is_qualifying_transaction()).select(
        "user_id", utc_date("event_timestamp").alias("day")
    )
