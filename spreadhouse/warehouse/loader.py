"""Load a batch into the star schema.

A load first materializes its results in scratch storage: new dimension members with their surrogate
keys, and every fact with its keys or rejection reasons. It then writes the quarantine and
dimensions before the facts, so a stored fact never references a missing dimension member.

A batch is identified by a date or an arbitrary name, and the warehouse assigns it the next load
number, so batches can arrive in any order. Rerunning a batch resumes an interrupted run and is
otherwise a no-op. Until the first named batch, callers may instead supply their own ascending load
numbers; each number must then always identify the same batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.concurrency import run_concurrently
from spreadhouse.functions.times import utc_month
from spreadhouse.operators.frames import union_all, union_with_label
from spreadhouse.operators.joins import SALT_COL, fits_broadcast, lookup_join
from spreadhouse.operators.keys import assign_keys
from spreadhouse.session import estimate_input_splits
from spreadhouse.sinks.load_table import LoadOrderError, LoadTable, repartition_by_month
from spreadhouse.storage import DENSE_CODEC, materialize, scratch_scope
from spreadhouse.warehouse import constraints
from spreadhouse.warehouse.model import (
    DIMENSIONS,
    FACTS,
    TABLES,
    USERS,
    Dimension,
    Fact,
)
from spreadhouse.warehouse.stage import Stage, empty_stage_table, build_stage_tables
from spreadhouse.warehouse.store import Warehouse, to_dimension_lookup

# A fact load is considered large if its source files exceed this fraction of an input split.
_LARGE_LOAD_SPLITS = 0.5


class Repeats(Enum):
    """Deduplication strategy for valid fact rows."""

    KEEP = "keep"
    """Append all rows, including duplicates."""
    SKIP_STORED_IDS = "skip-stored-ids"
    """Skip ids stored by an earlier load, but keep duplicate ids within the batch."""
    SKIP_EQUAL_ROWS = "skip-equal-rows"
    """Deduplicate on all source columns, both within and across batches."""


@dataclass(frozen=True)
class LoadPolicy:
    """Options for handling invalid and duplicate rows. Use one policy for all loads of a warehouse.

    Without ``quarantine``, any invalid row fails the load before anything is written. With
    ``release_waiting``, facts quarantined only because of an unknown user are reprocessed by the
    load that adds that user.
    """

    quarantine: bool = False
    repeats: Repeats = Repeats.KEEP
    release_waiting: bool = False


class InvalidBatchError(ValueError):
    """Raised when a batch has invalid rows; ``counts`` holds row counts per entity and reason."""

    def __init__(self, counts: Mapping[tuple[str, str], int]):
        self.counts = dict(counts)
        details = (
            f"{entity} {reason} ({count})"
            for (entity, reason), count in self.counts.items()
        )
        super().__init__(f"batch refused: {', '.join(sorted(details))}")


# A batch identifier: a date, a name or a caller-supplied load number.
Batch = date | str | int


@dataclass(frozen=True)
class _LoadAttempt:
    """An attempt to load a batch, with its load number and those of earlier interrupted attempts."""

    number: int
    name: str | None = None
    stopped: tuple[int, ...] = ()

    @classmethod
    def of(cls, warehouse: Warehouse, batch: Batch) -> _LoadAttempt:
        if not isinstance(batch, int):
            previous_attempts = warehouse.ledger.attempts(str(batch))
            return cls(warehouse.next_load_no(), str(batch), tuple(previous_attempts))
        allocated_range = warehouse.ledger.given_out()
        if allocated_range and batch >= allocated_range.start:
            raise LoadOrderError(
                f"{warehouse.root} numbers its own loads; name the batch instead"
            )
        return cls(batch)

    def has_written(self, table: LoadTable) -> bool:
        return any(map(table.has, (self.number, *self.stopped)))


def get_committed_load(warehouse: Warehouse, batch: Batch) -> int | None:
    """Return the load number that committed a dated or named batch, if any."""
    return None if isinstance(batch, int) else warehouse.ledger.accepted_as(str(batch))


def load_batch(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    batch: Batch,
    *,
    policy: LoadPolicy = LoadPolicy(),
    loaded_at: datetime | None = None,
) -> None:
    """Load any of the four sources, keyed by entity, without writing staging tables."""
    load_staged(
        warehouse,
        build_stage_tables(sources),
        batch,
        policy=policy,
        loaded_at=loaded_at,
    )


def stage_and_load(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], batch: Batch, **options
) -> None:
    """Write the staging tables, run :func:`load_staged` on them, then clear them.

    Use for sources that are expensive to read. Staged data left by a rejected or interrupted batch
    is not loaded.
    """
    stage = Stage(warehouse.spark, f"{warehouse.root}/stage")
    staged = {table: stage.read(table) for table in stage.write(sources, afresh=True)}
    load_staged(warehouse, staged, batch, **options)
    stage.clear()


def load_staged(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    batch: Batch,
    *,
    policy: LoadPolicy = LoadPolicy(),
    loaded_at: datetime | None = None,
    set_aside: Mapping[LoadTable, DataFrame] | None = None,
) -> None:
    """Load each warehouse table that has a staging table in ``staged``.

    New rows are timestamped with ``loaded_at``, which defaults to the current time. ``set_aside``
    maps additional tables to rows that are written in the same step as the quarantine.
    """
    if get_committed_load(warehouse, batch) is not None:
        return
    spark = warehouse.spark
    attempt = _LoadAttempt.of(warehouse, batch)
    load_timestamp = F.lit(loaded_at or datetime.now(timezone.utc))
    if policy.release_waiting and USERS.table in staged:
        # New users can release quarantined rows for fact tables that are absent from this batch.
        staged = {
            fact.table: empty_stage_table(spark, fact.table) for fact in FACTS
        } | dict(staged)
    pending_tables = {
        name
        for name in staged
        if not attempt.has_written(warehouse.table(TABLES[name]))
    }
    pending_facts = [
        f
        for f in FACTS
        if f.table in pending_tables and warehouse.table(f).awaits(attempt.number)
    ]
    # A named batch may have been corrected before a retry, so check for new members again.
    pending_dimensions = [
        d for d in DIMENSIONS if d.table in (staged if attempt.name else pending_tables)
    ]

    def find_new_members(dimension: Dimension) -> DataFrame | None:
        return _new_members(
            warehouse, dimension, staged[dimension.table], attempt.number
        )

    def append_to_tables(tables: Mapping[LoadTable, DataFrame]) -> None:
        timestamped = {
            table: df.withColumn("create_at", load_timestamp)
            for table, df in tables.items()
        }
        run_concurrently(
            spark,
            timestamped,
            lambda table: table.append(timestamped[table], attempt.number),
        )

    with scratch_scope(spark):
        member_results = run_concurrently(spark, pending_dimensions, find_new_members)
        new_members = {
            dimension: df for dimension, df in member_results.items() if df is not None
        }
        preparer = _FactPreparer(warehouse, new_members, attempt, policy)
        facts = run_concurrently(
            spark, pending_facts, lambda fact: preparer.run(fact, staged[fact.table])
        )

        valid_by_table = {
            warehouse.table(fact): constraints.conform(
                fact.entity, df.filter("is_valid")
            )
            for fact, df in facts.items()
        }
        invalid_by_entity = {
            fact.entity: df.filter(~F.col("is_valid")) for fact, df in facts.items()
        }
        if USERS.table in staged:
            invalid_by_entity["users"] = constraints.invalid_users(staged[USERS.table])

        rejected_by_table = dict(set_aside or {})
        if policy.quarantine:
            rejected_by_table |= {
                warehouse.quarantine(entity): df
                for entity, df in invalid_by_entity.items()
            }
        elif invalid_by_entity:
            _raise_if_invalid(invalid_by_entity)
        if attempt.name:
            warehouse.ledger.begin(attempt.name, attempt.number)
        append_to_tables(
            {warehouse.table(dimension): df for dimension, df in new_members.items()}
            | {
                table: df
                for table, df in rejected_by_table.items()
                if not attempt.has_written(table)
            }
        )
        append_to_tables(valid_by_table)
    if attempt.name:
        warehouse.ledger.accept(attempt.number)


def _new_members(
    warehouse: Warehouse, dimension: Dimension, candidates_df: DataFrame, load_no: int
) -> DataFrame | None:
    """Return new dimension members with the next surrogate keys, or ``None`` if there are none."""
    table = warehouse.table(dimension)
    eligible_df = constraints.eligible_members(dimension, candidates_df)
    new_df = eligible_df.join(table.read(), dimension.name, "left_anti")
    keyed_df = assign_keys(new_df, dimension.key, after=table.last_key(dimension.key))
    return (
        None if keyed_df.isEmpty() else keyed_df.withColumn("load_no", F.lit(load_no))
    )


def _raise_if_invalid(invalid_by_entity: Mapping[str, DataFrame]) -> None:
    violations_df = union_with_label(invalid_by_entity, "entity").select(
        "entity", F.explode(F.split("reasons", ",")).alias("reason")
    )
    counts = violations_df.groupBy("entity", "reason").count().collect()
    if counts:
        raise InvalidBatchError(
            {(entity, reason): count for entity, reason, count in counts}
        )


def _require_dimension_key(dimension: Dimension) -> Column:
    """Return a foreign key expression that raises an error if the key is null for a valid fact.

    This can only happen if the same load number was used for two batches.
    """
    error_message = (
        f"{dimension.table} lacks a value of this load; was its number used before?"
    )
    return F.coalesce(
        dimension.foreign_key, F.when(F.col("is_valid"), F.raise_error(error_message))
    )


@dataclass(frozen=True)
class _FactPreparer:
    """Validates facts and resolves their keys against both existing and new dimension members."""

    warehouse: Warehouse
    new_members: Mapping[Dimension, DataFrame]
    load: _LoadAttempt
    policy: LoadPolicy

    def run(self, fact: Fact, df: DataFrame) -> DataFrame:
        """Return fact rows flagged with ``is_valid``, with surrogate keys assigned to valid rows."""
        is_large = estimate_input_splits(df) > _LARGE_LOAD_SPLITS
        df = df.withColumn("received_load", F.lit(self.load.number))
        if self.policy.release_waiting:
            df = df.unionByName(self._released(fact).select(*df.columns))
        should_deduplicate = self.policy.repeats is Repeats.SKIP_EQUAL_ROWS
        # Join users last, so that any shuffle is limited to the one join that may need it.
        for dimension in reversed(fact.dimensions):
            lookup_df = to_dimension_lookup(dimension, self._members(dimension))
            colocate_by = (
                ("id", "event_timestamp")
                if should_deduplicate and dimension is USERS
                else ()
            )
            df = lookup_join(
                df, lookup_df, [dimension.column], "left", together=colocate_by
            )
        reasons = constraints.reasons(fact.entity, F.col(USERS.foreign_key).isNotNull())
        df = df.withColumn("reasons", reasons).withColumn(
            "is_valid", F.col("reasons") == ""
        )
        df = df.withColumns(
            {d.foreign_key: _require_dimension_key(d) for d in fact.dimensions}
        )

        table = self.warehouse.table(fact)
        if should_deduplicate:
            df = self._without_equal_rows(fact, df)
        elif (
            self.policy.repeats is Repeats.SKIP_STORED_IDS
            and table.last_load() is not None
        ):
            df = self._without_stored_ids(fact, df)
        # There is no shuffle after key assignment, so the last one determines the output files.
        # A large load already shuffled by user produces large enough files without repartitioning.
        if not is_large or fits_broadcast(
            to_dimension_lookup(USERS, self._members(USERS))
        ):
            df = repartition_by_month(df, utc_month("event_timestamp"))
        last_key = table.last_key(fact.key)
        return assign_keys(
            df, fact.key, after=last_key, only="is_valid", compression=DENSE_CODEC
        )

    def _members(self, dimension: Dimension) -> DataFrame:
        existing_df = self.warehouse.read(dimension)
        new_df = self.new_members.get(dimension)
        return existing_df if new_df is None else union_all([existing_df, new_df])

    def _released(self, fact: Fact) -> DataFrame:
        """Return facts quarantined only because of an unknown user that this batch adds.

        Each user is inserted only once, so no fact is released twice.
        """
        is_unknown_user = F.col("reasons") == constraints.UNKNOWN_USER
        quarantined_df = self.warehouse.quarantine(fact.entity).read()
        is_current_batch = F.col("load_no").isin(self.load.number, *self.load.stopped)
        unmatched_df = quarantined_df.filter(is_unknown_user & ~is_current_batch)
        new_users_df = self._members(USERS).filter(is_current_batch).select("user_id")
        released_df = lookup_join(unmatched_df, new_users_df, ["user_id"], "left_semi")
        return released_df.withColumnRenamed("load_no", "received_load")

    def _without_stored_ids(self, fact: Fact, df: DataFrame) -> DataFrame:
        ids_df = materialize(df.select("id").distinct())
        # Ids increase over time, so a range filter lets the scan skip most older files.
        in_range = F.col("id").between(*ids_df.agg(F.min("id"), F.max("id")).first())
        existing_ids_df = self.warehouse.table(fact).stored_among(ids_df, in_range)
        existing_ids_df = existing_ids_df.withColumn("_stored", F.lit(True))
        flagged_df = lookup_join(df, existing_ids_df, ["id"], "left", likely_small=True)
        return flagged_df.filter(F.col("_stored").isNull() | ~F.col("is_valid")).drop(
            "_stored"
        )

    def _without_equal_rows(self, fact: Fact, df: DataFrame) -> DataFrame:
        """Deduplicate valid rows within the batch and against the stored fact table.

        Invalid rows are all kept unchanged. Any shuffle by user has already colocated duplicates.
        """
        is_valid = F.col("is_valid")
        conformed_columns = {
            name: F.when(is_valid, value).otherwise(
                F.col(name) if name in df.columns else None
            )
            for name, value in constraints.conformed_columns(fact.entity).items()
        }
        salt_columns = [SALT_COL] if SALT_COL in df.columns else []
        dedup_window = Window.partitionBy(*fact.columns, *salt_columns).orderBy(
            F.asc_nulls_last("batch_date")
        )
        unbounded_window = dedup_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "_copy": F.row_number().over(dedup_window),
            "received_load": F.min("received_load").over(unbounded_window),
        }
        ranked_df = df.withColumns(conformed_columns).withColumns(window_columns)
        deduplicated_df = ranked_df.filter((F.col("_copy") == 1) | ~is_valid).drop(
            "_copy", *salt_columns
        )
        key_columns = [*fact.columns, "event_date"]
        return (
            self.warehouse.table(fact)
            .unseen(deduplicated_df, key_columns, only="is_valid")
            .drop("event_date")
        )
