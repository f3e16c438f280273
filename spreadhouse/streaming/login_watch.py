"""Flag withdrawals that have no matching recent login.

A withdrawal is flagged as soon as it arrives without a matching login, and cleared if that login
arrives later, regardless of the delay. A stream-stream outer join could do neither: it waits for
the watermark before emitting unmatched rows, and drops late data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadhouse.functions.activity import is_login
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import HOUR, MINUTE, floor_timestamp, shift, utc_date
from spreadhouse.operators.frames import union_with_label
from spreadhouse.operators.joins import lookup_join
from spreadhouse.schemas import DATE, TIMESTAMP, TEXT, record_schema, schema_of
from spreadhouse.sinks.load_table import LoadTable, collect_event_dates
from spreadhouse.storage import materialize
from spreadhouse.streaming.feeds import start_batches

_TIME = "event_timestamp"
_PERIOD = ["user_id", "period"]
_MOMENT = ["user_id", _TIME]


def _compute_login_coverage(logins: DataFrame, within: timedelta) -> DataFrame:
    """Compute the time ranges that logins cover in each tumbling window of length ``within``.

    A login covers the rest of its own window, and the next until ``within`` has elapsed. One row
    per user and window can therefore summarize any number of logins.
    """
    is_next_period = F.col("is_next_period")
    boundary = F.when(is_next_period, shift(_TIME, within)).otherwise(F.col(_TIME))
    spans = logins.withColumn("is_next_period", F.explode(F.lit([False, True]))).select(
        "user_id",
        floor_timestamp(boundary, within).alias("period"),
        F.when(~is_next_period, boundary).alias("covered_from"),
        F.when(is_next_period, boundary).alias("covered_until"),
    )
    return _merge_coverage_spans(spans).withColumn("event_date", utc_date("period"))


def _merge_coverage_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_PERIOD).agg(
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )


def _with_explained_flag(withdrawals: DataFrame, coverage: DataFrame) -> DataFrame:
    event_time = F.col(_TIME)
    is_covered = (event_time >= F.col("covered_from")) | (
        event_time <= F.col("covered_until")
    )
    joined = lookup_join(
        withdrawals, _merge_coverage_spans(coverage), _PERIOD, "left", likely_small=True
    )
    return joined.withColumn("explained", F.coalesce(is_covered, F.lit(False)))


@dataclass(frozen=True)
class LoginMonitor:
    """Match withdrawals to logins using tables under ``root``.

    ``within`` must not change for the lifetime of those tables.
    """

    spark: SparkSession
    root: str
    within: timedelta = HOUR

    @property
    def flagged(self) -> LoadTable:
        """Table of withdrawals that had no matching login on arrival."""
        schema = (
            record_schema("withdrawals")
            .add("period", TIMESTAMP)
            .add("event_date", DATE)
        )
        return LoadTable(self.spark, f"{self.root}/flagged", schema)

    @property
    def cleared(self) -> LoadTable:
        """Table of user ids and timestamps of flagged withdrawals cleared by a late login."""
        schema = schema_of(user_id=TEXT, event_timestamp=TIMESTAMP)
        return LoadTable(self.spark, f"{self.root}/cleared", schema)

    @property
    def _logins(self) -> LoadTable:
        coverage_fields = {"covered_from": TIMESTAMP, "covered_until": TIMESTAMP}
        schema = schema_of(
            user_id=TEXT, period=TIMESTAMP, **coverage_fields, event_date=DATE
        )
        return LoadTable(self.spark, f"{self.root}/login_coverage", schema)

    def start(
        self,
        withdrawals: DataFrame,
        events: DataFrame,
        interval: timedelta | None = MINUTE,
    ) -> StreamingQuery:
        """Monitor both streams. A login covers its user's withdrawals for ``within``, inclusive."""
        streams = {
            "withdrawal": withdrawals.filter(all_not_null(*_MOMENT)),
            "login": events.filter(is_login()).select(*_MOMENT),
        }
        checkpoint = f"{self.root}/checkpoint/login_watch"
        return start_batches(
            union_with_label(streams, "feed"), self._take_in, checkpoint, interval
        )

    def unexplained(self) -> DataFrame:
        """Return the flagged withdrawals that have not been cleared."""
        unresolved = lookup_join(
            self.flagged.read(), self.cleared.read(), _MOMENT, "left_anti"
        )
        return unresolved.select("id", *_MOMENT, "amount", "currency", "interface")

    def _take_in(self, batch: DataFrame, batch_no: int) -> None:
        batch = materialize(batch, ["feed"])
        logins = batch.filter(F.col("feed") == "login")
        self._logins.append(_compute_login_coverage(logins, self.within), batch_no)
        self._clear_earlier_flags(batch_no)

        period = floor_timestamp(_TIME, self.within)
        withdrawals = batch.filter(F.col("feed") == "withdrawal").withColumns(
            {"period": period, "event_date": utc_date(period)}
        )
        coverage = self._logins.read(days=collect_event_dates(withdrawals)).join(
            withdrawals.select(*_PERIOD).distinct(), _PERIOD, "left_semi"
        )
        checked_withdrawals = _with_explained_flag(withdrawals, coverage)
        self.flagged.append(checked_withdrawals.filter(~F.col("explained")), batch_no)

    def _clear_earlier_flags(self, batch_no: int) -> None:
        if self.flagged.last_load(before=batch_no) is not None:
            new_coverage = self._logins.read(loads=[batch_no])
            flags = self.flagged.read(days=collect_event_dates(new_coverage))
            earlier_flags = flags.filter(F.col("load_no") < batch_no)
            explained = _with_explained_flag(earlier_flags, new_coverage).filter(
                "explained"
            )
            self.cleared.append(explained.select(*_MOMENT).distinct(), batch_no)
