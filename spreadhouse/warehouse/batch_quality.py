"""Data quality metrics for daily batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.times import utc_date
from spreadhouse.operators.frames import union_with_label
from spreadhouse.operators.joins import lookup_join
from spreadhouse.schemas import ENTITY_COLUMNS


def batch_quality_report(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate, late, resent and changed rows per entity and ``batch_date``.

    A row is late if its event date precedes its batch date, and resent if its id appeared in an
    earlier batch. A resent row counts as changed unless an earlier batch had an identical row.
    """
    reports = {
        entity: _report(df, ENTITY_COLUMNS[entity]) for entity, df in facts.items()
    }
    return union_with_label(reports, "entity")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _report(df: DataFrame, record_columns: tuple[str, ...]) -> DataFrame:
    batch_date = F.col("batch_date")
    delay_days = F.datediff(batch_date, utc_date("event_timestamp"))
    batch_stats = (
        df.groupBy(batch_date, *record_columns)
        .count()
        .groupBy(batch_date)
        .agg(
            F.sum("count").alias("source_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            _count_rows_where(delay_days > 0).alias("late_rows"),
            F.greatest(F.max(delay_days), F.lit(0)).alias("max_delay_days"),
        )
    )
    # Few ids appear in multiple batches, and only their rows need a cross-batch comparison.
    rows_with_id = df.filter(F.col("id").isNotNull())
    recurring_ids = (
        rows_with_id.groupBy("id")
        .agg(
            F.min(batch_date).alias("id_first_sent"),
            F.max(batch_date).alias("id_last_sent"),
        )
        .filter(F.col("id_first_sent") < F.col("id_last_sent"))
    )
    is_resent = batch_date > F.col("id_first_sent")
    resend_stats = (
        lookup_join(rows_with_id, recurring_ids, ["id"], likely_small=True)
        .groupBy(batch_date, "id_first_sent", *record_columns)
        .count()
        .withColumn(
            "row_first_sent",
            F.min(batch_date).over(Window.partitionBy(*record_columns)),
        )
        .groupBy(batch_date)
        .agg(
            _count_rows_where(is_resent).alias("resent_rows"),
            _count_rows_where(
                is_resent & (batch_date == F.col("row_first_sent"))
            ).alias("changed_rows"),
        )
    )
    return batch_stats.join(resend_stats, "batch_date", "left").fillna(
        0, ["resent_rows", "changed_rows"]
    )
