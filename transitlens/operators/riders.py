"""What running times mean for passengers: how far predictions hold, and how long uneven service makes them wait."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import round_ratio

MICROS = 1_000_000
MINUTE = 60 * MICROS


def arrival_prediction_accuracy(log: DataFrame, settled_minutes: int = 5) -> DataFrame:
    """Per route and minutes ahead, the error of predicted arrivals against the one finally reported.

    A visit's last report states its arrival.  If that report was made more than
    ``settled_minutes`` before the arrival, nobody saw the vehicle arrive and the
    visit is left out.  Earlier reports are its predictions, grouped by how many
    minutes (down to a multiple of 5) before the arrival they were made.
    """
    visit = ["start_date", "trip_id", "stop_sequence", "stop_id"]
    report = [*visit, "trip_update_timestamp", "arrival_time"]
    # One exchange by visit serves both the distinct step and the window.
    reports = log.select(*report, "route_id").dropna(subset=report).repartition(*visit).distinct()
    told, due = F.unix_micros("trip_update_timestamp"), F.unix_micros("arrival_time")
    last = F.max(F.struct(told.alias("told"), due.alias("due"))).over(Window.partitionBy(*visit))
    known = reports.select("route_id", told.alias("told"), due.alias("due"), last.alias("last"))
    arrival = F.col("last.due")
    predictions = known.where(
        (arrival - F.col("last.told") <= settled_minutes * MINUTE) & (F.col("told") < F.col("last.told")) & (F.col("told") <= arrival)
    ).select("route_id", (F.floor((arrival - F.col("told")) / (5 * MINUTE)) * 5).alias("minutes_ahead"), (F.col("due") - arrival).alias("error"))
    n = F.count(F.lit(1))
    return predictions.groupBy("route_id", "minutes_ahead").agg(
        n.alias("predictions"),
        round_ratio(F.sum("error"), n * MICROS).alias("avg_error_seconds"),
        round_ratio(F.sum(F.abs("error")), n * MICROS).alias("avg_abs_error_seconds"),
    )


def scheduled_arrivals(timed_stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """When known trips are due at their stops: the part of the stop events that delays depend on."""
    return timed_stop_times.join(trips, "trip_id", "left_semi").select(
        "trip_id", "stop_sequence", "stop_id", "scheduled_arrival_seconds").where("scheduled_arrival_seconds is not null")


def passenger_wait_time(log: DataFrame, arrivals_due: DataFrame) -> DataFrame:
    """Per route, the mean wait of passengers who come at random, with the gaps that were run and those that were planned.

    More passengers arrive in a long gap than in a short one, so the mean wait is
    sum(gap squared) / (2 * sum(gap)).  Gaps lie between consecutive vehicles of a
    route and direction at a stop on one service date; planned and actual times
    each have their own order.  ``log`` may hold many updates of a visit: the latest counts.
    """
    newest = ["trip_update_timestamp", "feed_timestamp", "fetched_at", "arrival_time", "schedule_relationship", "route_id", "direction_id"]
    latest = log.groupBy("start_date", "trip_id", "stop_sequence", "stop_id").agg(F.max(F.struct(*newest)).alias("last"))
    seen = latest.where("start_date is not null and last.arrival_time is not null"
                        " and coalesce(last.schedule_relationship, '') <> 'CANCELED'")
    line = ["start_date", "route_id", "direction_id", "stop_id"]
    visits = seen.join(arrivals_due, ["trip_id", "stop_sequence", "stop_id"]).select(
        "start_date", "last.route_id", "last.direction_id", "stop_id", "trip_id", "stop_sequence",
        (F.col("scheduled_arrival_seconds") * MICROS).alias("planned"), F.unix_micros("last.arrival_time").alias("actual"),
    ).repartition(*line).distinct()

    def gap(time: str):
        # Squares of microseconds need more than 64 bits.
        return (F.col(time) - F.lag(time).over(Window.partitionBy(*line).orderBy(time))).cast("decimal(18,0)")

    def squares(gaps: str):
        return F.sum(F.col(gaps) * F.col(gaps)).alias(f"{gaps}_squares")

    def wait(gaps: str):
        return F.col(f"{gaps}_squares").cast("double") / F.col(gaps).cast("double") / (2 * MINUTE)

    # A line's two orders have their first vehicle, which ends no gap, in different rows.
    totals = visits.select("route_id", gap("planned").alias("planned"), gap("actual").alias("actual")).groupBy("route_id").agg(
        F.count("actual").alias("gaps"), squares("planned"), squares("actual"), F.sum("planned").alias("planned"), F.sum("actual").alias("actual"))
    return totals.where("planned > 0 and actual > 0").select(
        "route_id", "gaps", wait("planned").alias("scheduled_wait_minutes"), wait("actual").alias("actual_wait_minutes"))
