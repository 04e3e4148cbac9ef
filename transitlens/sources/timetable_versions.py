"""Every delivered timetable, so that a past day can be replayed with the timetable of its time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.storage import TableStore

DELIVERIES = "deliveries"


def row_changes(deliveries: dict[int, DataFrame], end: int) -> DataFrame:
    """For each numbered delivery below ``end`` and each row: how often it occurs, and the change since the number before.

    A row is shuffled once, with its count in each delivery, and compared where
    it is grouped, so that one grouping serves any number of deliveries.  Nulls
    equal each other.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.withColumn("delivery", F.lit(number)) for number, rows in deliveries.items()])
    columns = [c for c in rows.columns if c != "delivery"]
    counted = rows.groupBy(*columns).agg(*[F.count_if(F.col("delivery") == number).alias(f"in_{number}") for number in deliveries])
    count = lambda number: F.col(f"in_{number}") if number in deliveries else F.lit(0).cast("long")
    changes = [F.struct(F.lit(number).alias("delivery"), count(number).alias("total"), (count(number) - count(number - 1)).alias("change"))
               for number in range(end)]
    return counted.select(*columns, F.inline(F.array(*changes))).where("total > 0 or change <> 0")


class TimetableVersions:
    """Deliveries of timetable members under one root folder, each valid from a date until the next one's.

    A delivery's members are stored whole, so that reading a day's timetable is a
    plain scan.  A delivery counts once all its members are written: only then does
    the list of deliveries, replaced atomically, name their versions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def deliveries(self) -> dict[str, dict[str, str]]:
        """For each valid-from date, in order, the stored version of each member."""
        if not self.store.exists(DELIVERIES):
            return {}
        # One row for each delivery and member.
        found: dict[str, dict[str, str]] = {}
        for r in sorted(self.store.read(DELIVERIES).collect()):
            found.setdefault(str(r.valid_from), {})[r.member] = r.version
        return found

    def add(self, valid_from: str, members: dict[str, DataFrame]) -> bool:
        """Store a delivery, and say whether that changed anything.

        A delivery that is stored already, with the same rows, changes nothing.
        One with other rows for the same date corrects it.
        """
        known = self.deliveries()
        stored = known.get(valid_from, {})
        same = (row_changes({0: self.store.read(name, version), 1: members[name]}, 2).where("delivery = 1 and change <> 0").isEmpty()
                for name, version in stored.items())
        if stored.keys() == members.keys() and all(same):
            return False
        known[valid_from] = {}
        for name, rows in members.items():
            self.store.overwrite(name, rows)
            known[valid_from][name] = self.store.current_version(name)
        rows = [(date, name, version) for date, versions in known.items() for name, version in versions.items()]
        listed = self.spark.createDataFrame(rows, "valid_from string, member string, version string")
        self.store.overwrite(DELIVERIES, listed.withColumn("valid_from", F.col("valid_from").cast("date")).coalesce(1))
        return True

    def valid_on(self, date: str) -> dict[str, DataFrame]:
        """The members of the latest delivery valid from ``date`` or earlier; before the first one, none."""
        past = [versions for valid_from, versions in self.deliveries().items() if valid_from <= date]
        return {name: self.store.read(name, version) for name, version in past[-1].items()} if past else {}

    def history(self) -> DataFrame:
        """Per member and delivery: its rows, and how many were added and removed since the delivery before.

        Rows are compared whole and as often as they occur, so a changed row is one removed and one added.
        """
        known = self.deliveries()
        numbers = self.spark.createDataFrame(list(enumerate(known)), "delivery int, valid_from string")
        reports = []
        for name in sorted({name for versions in known.values() for name in versions}):
            # A delivery without the member has none of its rows.
            stored = {i: self.store.read(name, versions[name]) for i, versions in enumerate(known.values()) if name in versions}
            counts = row_changes(stored, len(known)).groupBy("delivery").agg(
                F.sum("total").alias("rows_total"), F.sum(F.greatest("change", F.lit(0))).alias("rows_added"),
                F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_removed"))
            reports.append(numbers.join(counts, "delivery", "left").select(
                F.lit(name).alias("member"), F.col("valid_from").cast("date").alias("valid_from"),
                *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_total", "rows_added", "rows_removed")]))
        return reduce(DataFrame.union, reports)
