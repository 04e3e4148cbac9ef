"""transitlens: public-transport analytics on Spark.

Loads GTFS timetables, GTFS-Realtime trip updates and council-area
boundaries, models them as staging, dimension, fact and mart DataFrames,
and answers questions about service coverage, route lengths, scheduled
corridor speeds and how delay builds along a trip.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver.  ``transitlens.plans.jobs`` wires operators to
stored tables and is what a scheduler calls.
"""

__version__ = "0.1.0"
