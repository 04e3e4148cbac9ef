"""Forecasts of a trip's delay at its remaining stops, from its delays so far."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def remaining_stops(steps: DataFrame) -> DataFrame:
    """The second half of each trip run's reported stops, with what the first half (rounded up) tells.

    ``last_delay`` is the delay at the last known stop, ``trend`` the minutes added
    per known stop (slope of a straight line through them, 0 for a single stop) and
    ``ahead`` the number of stops since the last known one.
    """
    run = Window.partitionBy("start_date", "trip_id")
    numbered = steps.select(
        "start_date", "trip_id", "stop_sequence", "delay_minutes",
        F.row_number().over(run.orderBy("stop_sequence")).alias("number"), F.count(F.lit(1)).over(run).alias("stops"))
    known = F.col("number") * 2 <= F.col("stops") + 1
    delay, number = F.when(known, F.col("delay_minutes")), F.when(known, F.col("number"))
    told = numbered.select(
        "*", F.max_by(delay, number).over(run).alias("last_delay"), F.max(number).over(run).alias("last_number"),
        F.coalesce(F.regr_slope(delay, number).over(run), F.lit(0.0)).alias("trend"))
    return told.where(~known).withColumn("ahead", F.col("number") - F.col("last_number")).drop("number", "last_number", "stops")


def delay_forecast(steps: DataFrame, first_date: str) -> DataFrame:
    """Per remaining stop of the trip runs from ``first_date`` on, the delay expected there.

    A trip that has been losing time goes on losing some: the forecast adds
    ``ahead * (drift + persistence * trend)`` to the last known delay.  Both numbers
    are fitted by least squares to all runs before ``first_date``; without such
    runs, the last known delay is the forecast.
    """
    stops = remaining_stops(steps).checkpoint()
    drift, momentum = F.col("ahead"), F.col("ahead") * F.col("trend")
    gain = F.col("delay_minutes") - F.col("last_delay")
    # Five sums, whatever the number of runs.
    sums = stops.where(F.col("start_date") < F.lit(first_date).cast("date")).agg(*[
        F.coalesce(F.sum(a * b), F.lit(0)).cast("double")
        for a, b in [(drift, drift), (drift, momentum), (momentum, momentum), (drift, gain), (momentum, gain)]]).first()
    dd, dm, mm, dg, mg = sums
    a, b = np.linalg.pinv(np.array([[dd, dm], [dm, mm]])) @ np.array([dg, mg])
    return stops.where(F.col("start_date") >= F.lit(first_date).cast("date")).select(
        "start_date", "trip_id", "stop_sequence", (F.col("last_delay") + drift * float(a) + momentum * float(b)).alias("forecast_delay_minutes"))
