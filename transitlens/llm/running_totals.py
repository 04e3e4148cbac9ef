"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder


def running_totals(rows: DataFrame, group: str, order: str, amounts: list[str], work: WorkFolder, name: str) -> DataFrame:
    """``rows`` with ``<amount>_before`` for each amount: its sum over the group's earlier rows.

    ``order`` is a 64-bit hash that sets the order in a group, and ``group`` has no nulls.
    Each group is cut into ranges of that hash, about the square root of the number of
    rows: totals of whole ranges are added up first, then the rows within each range.
    ``rows`` is read several times, so it should be a stored table.
    """
    bits = max(1, (max(1, rows.count()).bit_length() + 1) // 2)
    # The sign bit is flipped so that ranges rise with the signed hash.
    ranged = rows.withColumn("range", F.shiftrightunsigned(F.col(order).bitwiseXOR(F.lit(-(1 << 63))), 64 - bits))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(group, "range").agg(*[F.sum(a).alias(a) for a in amounts])
    starts = work.save(name, sums.select(
        group, "range", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"{a}_start") for a in amounts]))
    within = Window.partitionBy(group, "range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(starts, [group, "range"]).select(
        *[ranged[c] for c in rows.columns],
        *[(F.col(f"{a}_start") + F.coalesce(F.sum(a).over(within), F.lit(0))).alias(f"{a}_before") for a in amounts],
    )
