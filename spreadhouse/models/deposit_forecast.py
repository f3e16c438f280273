"""Daily deposit count forecasts per currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.activity import is_complete
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import DAY, start_of_day, utc_date


def forecast_deposit_volume(
    deposits: DataFrame, train_start: date, train_end: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily deposit counts using a linear trend with a separate intercept per weekday.

    The model is fitted on ``train_start`` through ``train_end``. Days without deposits count as 0,
    and ``actual`` is returned with each forecast. Least squares has a closed form here: the slope
    is computed from values centred on their weekday means. Aggregation leaves one row per currency
    and day, so all currencies are fitted at once with window functions.
    """
    training_days = (train_end - train_start).days + 1
    if training_days < 8:
        raise ValueError("a trend and seven weekdays need at least eight training days")
    total_days = training_days + horizon_days
    event_time = F.col("event_timestamp")
    day_no = F.col("day_no")
    actual = F.col("actual")
    in_date_range = (event_time >= start_of_day(train_start)) & (
        event_time < start_of_day(train_start + total_days * DAY)
    )
    is_training = day_no < training_days

    daily_counts_df = (
        deposits.filter(is_complete() & all_not_null("currency") & in_date_range)
        .groupBy(
            "currency",
            F.datediff(utc_date(event_time), F.lit(train_start)).alias("day_no"),
        )
        .count()
        .groupBy("currency")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day_no, "count"))).alias(
                "counts"
            ),
            F.bool_or(is_training).alias("is_known"),
        )
        .filter("is_known")
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(total_days - 1))))
        .select(
            "currency",
            day_no,
            (day_no % 7).alias("weekday"),
            F.coalesce(F.try_element_at("counts", day_no), F.lit(0)).alias("actual"),
        )
    )
    currency_window = Window.partitionBy("currency")
    weekday_window = Window.partitionBy("currency", "weekday")
    centred_df = daily_counts_df.withColumns(
        {
            "offset": day_no - F.avg(F.when(is_training, day_no)).over(weekday_window),
            "level": F.avg(F.when(is_training, actual)).over(weekday_window),
        }
    )
    offset, level = F.col("offset"), F.col("level")
    slope = F.regr_slope(actual - level, F.when(is_training, offset)).over(
        currency_window
    )
    event_date = F.date_add(F.lit(train_start), day_no).alias("event_date")
    return (
        centred_df.withColumn("forecast", level + slope * offset)
        .filter(~is_training)
        .select("currency", event_date, "forecast", actual)
    )
