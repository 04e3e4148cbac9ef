"""Fixed vocabularies of the transit model.

These values are part of the published data model: transport-mode codes
of the GTFS ``route_type`` field with their display names, the time-of-day
buckets of scheduled departures, and the city corridors searched for in
stop names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# route_type code -> label used by the route dimension.  Any other code,
# or null, is "Other" there and "Unknown" in the dashboard-style selections.
ROUTE_TYPE_LABELS = {
    0: "Tram",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    701: "Regional Bus",
    712: "Express Bus",
}

# Departure-hour buckets, in display order: (label, first hour, last hour).
AM_PEAK = "AM Peak (7-9h)"
MID_DAY = "Mid Day (10-15h)"
PM_PEAK = "PM Peak (16-18h)"
OFF_PEAK = "Off Peak"
TIME_BUCKETS = [(AM_PEAK, 7, 9), (MID_DAY, 10, 15), (PM_PEAK, 16, 18)]
BUCKET_ORDER = [AM_PEAK, MID_DAY, PM_PEAK, OFF_PEAK]

# City corridors: (text sought in a stop name, corridor label), first match wins.
CORRIDOR_RULES = [
    ("King William", "King William St"),
    ("Grenfell", "Grenfell St"),
    ("North Tce", "North Tce"),
    ("Currie", "Currie St"),
    ("Victoria Sq", "Victoria Sq"),
]
NON_CORRIDOR = "Other CBD / Non-CBD"


def route_type_label(route_type: Column, otherwise: str) -> Column:
    """Readable mode name for a route_type code, ``otherwise`` for the rest."""
    expr = None
    for code, label in ROUTE_TYPE_LABELS.items():
        cond = route_type == F.lit(code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def departure_bucket(hour: Column) -> Column:
    """Time-of-day bucket of a departure hour (0-23); null hour gives null."""
    expr = None
    for label, lo, hi in TIME_BUCKETS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(hour.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(OFF_PEAK))


def bucket_position(bucket: Column) -> Column:
    """1-based display position of a time bucket; null for unknown text."""
    expr = None
    for i, label in enumerate(BUCKET_ORDER, start=1):
        cond = bucket == F.lit(label)
        expr = F.when(cond, F.lit(i).cast("bigint")) if expr is None else expr.when(cond, F.lit(i).cast("bigint"))
    return expr


def corridor_of(from_name: Column, to_name: Column, rules=None) -> Column:
    """Label of the first rule whose text is a case-sensitive substring of either name."""
    rules = CORRIDOR_RULES if rules is None else rules
    expr = None
    for text, label in rules:
        cond = F.coalesce(from_name.contains(text), F.lit(False)) | F.coalesce(to_name.contains(text), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NON_CORRIDOR)
