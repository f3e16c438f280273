"""Strict numeric parsing and exact decimal arithmetic on amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadhouse.schemas import AMOUNT, TOTAL

# Spark's built-in casts also accept "NaN", "inf", "1d" and hexadecimal, which are not valid prices.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def parse_double(text: Column, *, trim: bool = False) -> Column:
    """Parse ``text`` as a finite double, or null if invalid. ``trim`` allows whitespace padding."""
    padding = r"\s*+" if trim else ""
    number = text.try_cast("double")
    is_well_formed = text.rlike(rf"\A{padding}{NUMBER_PATTERN}{padding}\z")
    return F.when(is_well_formed & (F.abs(number) < float("inf")), number)


def parse_doubles(texts: Column) -> Column:
    """Apply :func:`parse_double` with trimming to each element of an array."""
    # Fast path: most arrays contain only digits and decimal points, where a plain cast is strict
    # enough. A single regex match detects them.
    is_plain = F.array_join(texts, "").rlike(r"\A[\d.]{0,300}+\z")
    parsed_elements = F.transform(texts, lambda text: parse_double(text, trim=True))
    return F.when(is_plain, texts.try_cast("array<double>")).otherwise(parsed_elements)


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or null if invalid."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as a decimal rounded half up to 18 places; null if invalid or out of range."""
    # Handle extreme exponents in floating point; a decimal cast would expand every digit.
    magnitude = F.abs(parse_double(text))
    return F.when(magnitude < 1e-20, F.lit(0).cast(AMOUNT)).when(
        magnitude < 1e19, text.try_cast(AMOUNT)
    )


def negate(amount: Column) -> Column:
    """Negate ``amount`` at full precision; Spark's unary minus rounds decimals to 34 digits."""
    return F.lit(0) - amount


def total(amount: Column) -> Column:
    """Aggregate ``amount`` into an exact sum, defaulting to 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(TOTAL))
