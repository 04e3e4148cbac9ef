"""Outage history of the realtime feeds, from their poll log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.operators.realtime import as_of_instant


def feed_outages(polls: DataFrame, as_of: str, minutes: int = 3) -> DataFrame:
    """Every period of more than ``minutes`` without a successful poll of a feed.

    An outage lasts from one successful poll (or the feed's first poll) to the
    next; without a next one it is open and measured to ``as_of``.
    ``failed_polls`` counts the failures meanwhile; 0 means polls were missing.

    A feed's polls are ordered within each day only; what a day needs from the
    days around it comes from one summary row per feed and day.
    """
    instants = polls.groupBy("feed_name", "polled_at").agg(
        F.max("http_success").alias("ok"), F.count_if(~F.col("http_success")).alias("failed"))
    first = polls.groupBy("feed_name").agg(F.min("polled_at").alias("first_poll"))
    marked = instants.join(first, "feed_name").select(
        "feed_name", "polled_at", "failed", F.floor(F.unix_seconds("polled_at") / 86400).alias("day"),
        F.when(F.col("ok") | (F.col("polled_at") == F.col("first_poll")), F.col("polled_at")).alias("mark"))

    days = marked.groupBy("feed_name", "day").agg(F.min("mark").alias("first_mark"), F.max("mark").alias("last_mark"))
    so_far = Window.partitionBy("feed_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    to_come = Window.partitionBy("feed_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select("feed_name", "day", F.max("last_mark").over(so_far).alias("mark_before"),
                         F.min("first_mark").over(to_come).alias("mark_after"))

    day = Window.partitionBy("feed_name", "day")
    up_to_now = day.orderBy("polled_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = day.orderBy(F.desc("polled_at")).rowsBetween(Window.unboundedPreceding, -1)
    periods = marked.select("feed_name", "day", "failed", F.max("mark").over(up_to_now).alias("started_in_day"),
                            F.min("mark").over(later).alias("ended_in_day")).join(around, ["feed_name", "day"])
    summed = periods.groupBy(
        "feed_name", F.coalesce("started_in_day", "mark_before").alias("started_at"),
        F.coalesce("ended_in_day", "mark_after").alias("ended_at"),
    ).agg(F.sum("failed").alias("failed_polls"))
    micros = F.unix_micros(F.coalesce(F.col("ended_at"), as_of_instant(as_of))) - F.unix_micros("started_at")
    return summed.where(micros > minutes * 60_000_000).select(
        "feed_name", "started_at", "ended_at", F.floor(micros / 1_000_000).cast("bigint").alias("outage_seconds"), "failed_polls")
