"""Casts that fail the job on malformed text instead of yielding null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(col: Column, to_type: str, what: str) -> Column:
    """Cast text to ``to_type``; null stays null, text that does not convert raises."""
    converted = col.try_cast(to_type)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: cannot read as {to_type}: "), col)),
    ).otherwise(converted)


def strict_date(col: Column, fmt: str, what: str) -> Column:
    """Parse a date from text with ``fmt``; null stays null, other text raises."""
    parsed = F.try_to_timestamp(col, F.lit(fmt)).cast("date")
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: not a {fmt} date: "), col)),
    ).otherwise(parsed)
